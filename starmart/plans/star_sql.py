"""DuckDB SQL that restates the star schema over the staging table ``pet_sale_extract``.

Tests compare the Spark plans with these statements; ids use the same content hash as
:mod:`starmart.functions.keys` (MD5 of the length-prefixed parts, first 15 hex digits).
"""

from __future__ import annotations

from starmart.schemas import SELLER_ATTRIBUTES, STORE_ATTRIBUTES


def key_sql(cols: list[str]) -> str:
    """DuckDB form of the content-hash key over ``cols`` (NULL parts encoded as ``~``)."""
    parts = " || ".join(f"coalesce(length({c})::VARCHAR || ':' || {c}, '~')" for c in cols)
    return f"('0x' || substr(md5({parts}), 1, 16))::UBIGINT::BIT::BIGINT"


def strict_key_sql(cols: list[str]) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return f"CASE WHEN {complete} THEN {key_sql(cols)} END"


def money_sum_sql(col: str) -> str:
    return f"CAST(SUM(CAST({col} AS DECIMAL(38,10))) AS DOUBLE)"


def money_mean_sql(col: str) -> str:
    return f"({money_sum_sql(col)} / NULLIF(COUNT({col}), 0))"


def iso_date_sql(col: str) -> str:
    """DuckDB form of the time-mart date reading."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    pat = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?$"
    return (
        f"CASE WHEN regexp_matches({t}, '{pat}', 's') THEN try_strptime("
        f"regexp_extract({t}, '{pat}', 1, 's') || '-' || lpad(regexp_extract({t}, '{pat}', 2, 's'), 2, '0')"
        f" || '-' || lpad(regexp_extract({t}, '{pat}', 3, 's'), 2, '0'), '%Y-%m-%d')::DATE END"
    )


STAR_CTES = f"""
dim_products AS (
  SELECT product_id, product_name, product_category, product_price FROM (
    SELECT CAST(sale_product_id AS BIGINT) AS product_id, product_name, product_category, product_price,
           row_number() OVER (PARTITION BY sale_product_id ORDER BY product_name ASC NULLS FIRST,
             product_category ASC NULLS FIRST, product_price ASC NULLS FIRST) AS rn
    FROM pet_sale_extract) WHERE rn = 1),
dim_customers AS (
  SELECT customer_id, first_name, last_name, country FROM (
    SELECT CAST(sale_customer_id AS BIGINT) AS customer_id, customer_first_name AS first_name,
           customer_last_name AS last_name, customer_country AS country,
           row_number() OVER (PARTITION BY sale_customer_id ORDER BY customer_first_name ASC NULLS FIRST,
             customer_last_name ASC NULLS FIRST, customer_country ASC NULLS FIRST) AS rn
    FROM pet_sale_extract) WHERE rn = 1),
dim_stores AS (
  SELECT *, {key_sql(STORE_ATTRIBUTES)} AS store_id
  FROM (SELECT DISTINCT {", ".join(STORE_ATTRIBUTES)} FROM pet_sale_extract)),
dim_suppliers AS (
  SELECT *, {key_sql(SELLER_ATTRIBUTES)} AS supplier_id
  FROM (SELECT DISTINCT {", ".join(SELLER_ATTRIBUTES)} FROM pet_sale_extract)),
fact_sales AS (
  SELECT CAST(sale_product_id AS BIGINT) AS product_id, CAST(sale_customer_id AS BIGINT) AS customer_id,
         {strict_key_sql(STORE_ATTRIBUTES)} AS store_id,
         {strict_key_sql(SELLER_ATTRIBUTES)} AS supplier_id,
         product_price AS price, product_rating AS rating, product_reviews AS review_id,
         sale_date AS order_date
  FROM pet_sale_extract)
"""

DIM_PRODUCTS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_products"
DIM_CUSTOMERS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_customers"
DIM_STORES_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_stores"
DIM_SUPPLIERS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_suppliers"
FACT_SALES_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_sales"
FACT_SALES_NULL_SAFE_SQL = f"""
SELECT CAST(sale_product_id AS BIGINT) AS product_id, CAST(sale_customer_id AS BIGINT) AS customer_id,
       {key_sql(STORE_ATTRIBUTES)} AS store_id, {key_sql(SELLER_ATTRIBUTES)} AS supplier_id,
       product_price AS price, product_rating AS rating, product_reviews AS review_id,
       sale_date AS order_date
FROM pet_sale_extract
"""
