"""DuckDB SQL restating the second star model of :mod:`starmart.plans.quantity`."""

from __future__ import annotations

from starmart.plans.quantity import STORE_KEY, VENDOR_KEY
from starmart.plans.star_sql import iso_date_sql, key_sql, strict_key_sql

QUANTITY_DIM_PRODUCTS_SQL = """
SELECT product_id, product_name AS name, product_category AS category, product_brand AS brand,
       CAST(product_price AS DECIMAL(18,2)) AS price, CAST(product_rating AS DECIMAL(18,2)) AS rating,
       product_reviews AS reviews
FROM (SELECT CAST(sale_product_id AS BIGINT) AS product_id, *, row_number() OVER (PARTITION BY sale_product_id
        ORDER BY product_name NULLS FIRST, product_category NULLS FIRST, product_brand NULLS FIRST,
                 product_price NULLS FIRST, product_rating NULLS FIRST, product_reviews NULLS FIRST) AS rn
      FROM pet_sale_extract WHERE sale_product_id IS NOT NULL) WHERE rn = 1
"""

QUANTITY_DIM_CUSTOMERS_SQL = """
SELECT customer_id, concat_ws(' ', customer_first_name, customer_last_name) AS full_name,
       customer_email AS email, customer_country AS country, customer_age AS age
FROM (SELECT CAST(sale_customer_id AS BIGINT) AS customer_id, *, row_number() OVER (PARTITION BY sale_customer_id
        ORDER BY customer_first_name NULLS FIRST, customer_last_name NULLS FIRST, customer_email NULLS FIRST,
                 customer_country NULLS FIRST, customer_age NULLS FIRST) AS rn
      FROM pet_sale_extract WHERE sale_customer_id IS NOT NULL) WHERE rn = 1
"""

QUANTITY_DIM_STORES_SQL = f"""
SELECT {key_sql(STORE_KEY)} AS store_id, store_name AS name, store_city AS city, store_country AS country
FROM (SELECT DISTINCT store_name, store_city, store_country FROM pet_sale_extract
      WHERE store_name IS NOT NULL AND store_city IS NOT NULL AND store_country IS NOT NULL)
"""

QUANTITY_DIM_SUPPLIERS_SQL = f"""
SELECT {key_sql(VENDOR_KEY)} AS supplier_id, supplier_name AS name, supplier_country AS country
FROM (SELECT DISTINCT supplier_name, supplier_country FROM pet_sale_extract
      WHERE supplier_name IS NOT NULL AND supplier_country IS NOT NULL)
"""

# sale_id is open (unique per row); comparisons leave it out.
QUANTITY_FACT_SALES_SQL = f"""
SELECT CAST(0 AS BIGINT) AS sale_id, {iso_date_sql("sale_date")} AS sale_date,
       CAST(sale_product_id AS BIGINT) AS product_id, CAST(sale_customer_id AS BIGINT) AS customer_id,
       {strict_key_sql(STORE_KEY)} AS store_id, {strict_key_sql(VENDOR_KEY)} AS supplier_id,
       sale_quantity AS quantity, CAST(sale_total_price AS DECIMAL(18,2)) AS total_price
FROM pet_sale_extract
"""
