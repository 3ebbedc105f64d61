"""DuckDB SQL restating the checks of :mod:`starmart.plans.quality` over the stored tables."""

from __future__ import annotations

from starmart.plans.star_sql import STAR_CTES, iso_date_sql, money_sum_sql
from starmart.schemas import EXTRACT_COLUMN_NAMES, SELLER_ATTRIBUTES, STAGING_COLUMNS, STORE_ATTRIBUTES

STAR_KEY_CHECK_SQL = f"WITH {STAR_CTES}" + " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, COUNT(*) AS occurrences
        FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"""
    for t, k in [
        ("dim_products", "product_id"),
        ("dim_customers", "customer_id"),
        ("dim_stores", "store_id"),
        ("dim_suppliers", "supplier_id"),
    ]
)


def _distinct_expr(name: str, kind: str) -> str:
    return f"({name} + 0.0)" if kind == "double" else name


SOURCE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({n}) AS null_count,
        COUNT(DISTINCT {_distinct_expr(n, k)}) AS distinct_count FROM pet_sale_extract"""
    for n, k in STAGING_COLUMNS + [("extract_file", "string")]
)

KEY_CONFLICTS_SQL = """
SELECT 'product' AS entity, CAST(sale_product_id AS BIGINT) AS source_id,
       COUNT(DISTINCT (product_name, product_category, product_price)) AS variants, COUNT(*) AS rows
FROM pet_sale_extract WHERE sale_product_id IS NOT NULL GROUP BY sale_product_id
HAVING COUNT(DISTINCT (product_name, product_category, product_price)) > 1
UNION ALL
SELECT 'customer', CAST(sale_customer_id AS BIGINT),
       COUNT(DISTINCT (customer_first_name, customer_last_name, customer_country)), COUNT(*)
FROM pet_sale_extract WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id
HAVING COUNT(DISTINCT (customer_first_name, customer_last_name, customer_country)) > 1
"""

RECONCILE_LAYERS_SQL = f"""
WITH {STAR_CTES},
category_report AS (
  SELECT d.product_category, {money_sum_sql("f.price")} AS total_revenue, COUNT(*) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products d ON f.product_id = d.product_id GROUP BY d.product_category)
SELECT 'staging_rows' AS check_name, CAST(COUNT(*) AS DOUBLE) AS value FROM pet_sale_extract
UNION ALL SELECT 'fact_rows', COUNT(*) FROM fact_sales
UNION ALL SELECT 'staging_revenue', CAST(SUM(CAST(product_price AS DECIMAL(38,10))) AS DOUBLE) FROM pet_sale_extract
UNION ALL SELECT 'fact_revenue', CAST(SUM(CAST(price AS DECIMAL(38,10))) AS DOUBLE) FROM fact_sales
UNION ALL SELECT 'report_revenue', CAST(SUM(CAST(total_revenue AS DECIMAL(38,10))) AS DOUBLE) FROM category_report
UNION ALL SELECT 'report_sales', SUM(total_sales) FROM category_report
UNION ALL SELECT 'facts_without_product', COUNT(*) FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id)
UNION ALL SELECT 'facts_without_customer', COUNT(*) FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT 'facts_without_store', COUNT(*) FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_stores d WHERE d.store_id = f.store_id)
UNION ALL SELECT 'facts_without_supplier', COUNT(*) FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_suppliers d WHERE d.supplier_id = f.supplier_id)
"""


def _any_null_sql(cols: list[str]) -> str:
    return " OR ".join(f"{c} IS NULL" for c in cols)


STAGING_VALIDATION_SQL = f"""
SELECT extract_file, id, failed FROM (
  SELECT extract_file, id, list_filter([
    CASE WHEN sale_product_id IS NULL THEN 'no_product_id' END,
    CASE WHEN sale_customer_id IS NULL THEN 'no_customer_id' END,
    CASE WHEN product_price IS NULL THEN 'no_price' END,
    CASE WHEN {iso_date_sql("sale_date")} IS NULL THEN 'date_unreadable' END,
    CASE WHEN {_any_null_sql(STORE_ATTRIBUTES)} THEN 'store_incomplete' END,
    CASE WHEN {_any_null_sql(SELLER_ATTRIBUTES)} THEN 'seller_incomplete' END], lambda x: x IS NOT NULL) AS failed
  FROM pet_sale_extract) WHERE len(failed) > 0
"""

STAGING_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY extract_file, id) AS rn FROM pet_sale_extract) WHERE rn = 1
"""

_OTHERS = ", ".join(["extract_file"] + [c for c in EXTRACT_COLUMN_NAMES if c != "id"])

NEAR_DUPLICATE_SALES_SQL = f"""
SELECT extract_file, min(id) AS first_id, COUNT(DISTINCT id) AS ids, COUNT(*) AS rows
FROM pet_sale_extract GROUP BY {_OTHERS} HAVING COUNT(DISTINCT id) > 1
"""

EXTRACT_COMPLETENESS_CHECK_SQL = """
WITH announced AS (
  SELECT file_name, arg_max(expected_rows, sent_at) AS expected_rows FROM extract_manifest GROUP BY file_name),
staged AS (
  SELECT extract_file AS file_name, COUNT(DISTINCT id) AS staged_records, COUNT(*) AS staged_rows
  FROM pet_sale_extract GROUP BY extract_file),
landed AS (SELECT DISTINCT file_name FROM landing_csv_files),
names AS (SELECT file_name FROM announced UNION SELECT file_name FROM staged UNION SELECT file_name FROM landed)
SELECT n.file_name, a.expected_rows, coalesce(s.staged_records, 0) AS staged_records,
       coalesce(s.staged_rows, 0) AS staged_rows, l.file_name IS NOT NULL AS landed,
       CASE WHEN a.file_name IS NULL THEN 'unannounced'
            WHEN s.file_name IS NULL AND l.file_name IS NULL THEN 'missing'
            WHEN l.file_name IS NOT NULL AND s.file_name IS NULL THEN 'pending'
            WHEN a.expected_rows IS NOT NULL AND a.expected_rows <> coalesce(s.staged_records, 0) THEN 'count_mismatch'
            WHEN coalesce(s.staged_rows, 0) > coalesce(s.staged_records, 0) THEN 'loaded_twice'
            ELSE 'ok' END AS status
FROM names n LEFT JOIN announced a USING (file_name) LEFT JOIN staged s USING (file_name)
LEFT JOIN landed l USING (file_name)
"""


def _classify_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"

    def real(pat: str, y: int, m: int, d: int) -> str:
        def g(i: int) -> str:
            return f"regexp_extract({t}, '{pat}', {i}, 's')"

        return (
            f"(regexp_matches({t}, '{pat}', 's') AND try_strptime({g(y)} || '-' || lpad({g(m)}, 2, '0')"
            f" || '-' || lpad({g(d)}, 2, '0'), '%Y-%m-%d') IS NOT NULL)"
        )

    return f"""CASE WHEN {col} IS NULL THEN 'null' WHEN {t} = '' THEN 'empty'
      WHEN {real("^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", 1, 2, 3)} THEN 'iso'
      WHEN {real("^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T].*$", 1, 2, 3)} THEN 'iso_with_time'
      WHEN {real("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 3, 1, 2)} THEN 'month_first'
      WHEN {real("^([0-9]{1,2})\\.([0-9]{1,2})\\.([0-9]{4})$", 3, 2, 1)} THEN 'day_dotted'
      ELSE 'invalid' END"""


DATE_PARSE_FAILURES_SQL = f"""
SELECT date_format, rows, rows / SUM(rows) OVER () AS share, date_format IN ('iso', 'iso_with_time')
       AS read_by_time_mart
FROM (SELECT {_classify_sql("sale_date")} AS date_format, COUNT(*) AS rows FROM pet_sale_extract GROUP BY 1)
"""
