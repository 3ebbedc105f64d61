"""DuckDB SQL restating the reports of :mod:`starmart.plans.quantity_reports` over ``pet_sale_extract``.

These join sale rows to the dimensions directly, without the per-key pre-aggregation the Spark
plans use, so they check that the pre-aggregation changes nothing.
"""

from __future__ import annotations

from starmart.plans.analysis_sql import any_date_sql
from starmart.plans.quantity_reports import AGE_BANDS, EXPIRY_WINDOWS
from starmart.plans.quantity_sql import QUANTITY_DIM_CUSTOMERS_SQL, QUANTITY_DIM_PRODUCTS_SQL
from starmart.plans.star_sql import iso_date_sql, money_sum_sql

BRAND_REVENUE_SQL = f"""
WITH dim AS ({QUANTITY_DIM_PRODUCTS_SQL}),
fact AS (SELECT CAST(sale_product_id AS BIGINT) AS product_id, sale_quantity,
                CAST(sale_total_price AS DECIMAL(18,2)) AS total_price FROM pet_sale_extract)
SELECT d.brand, d.category, COUNT(DISTINCT f.product_id) AS products, COUNT(*) AS sales,
       SUM(f.sale_quantity) AS units, {money_sum_sql("f.total_price")} AS charged_amount
FROM fact f LEFT JOIN dim d ON f.product_id = d.product_id
GROUP BY d.brand, d.category
"""


def _age_band_sql(col: str) -> str:
    whens = " ".join(f"WHEN {col} >= {lower} THEN '{label}'" for lower, label in reversed(AGE_BANDS))
    return f"CASE WHEN {col} IS NULL OR {col} < {AGE_BANDS[0][0]} THEN 'unknown' {whens} END"


CUSTOMER_AGE_BANDS_SQL = f"""
WITH dim AS ({QUANTITY_DIM_CUSTOMERS_SQL}),
fact AS (SELECT CAST(sale_customer_id AS BIGINT) AS customer_id, sale_quantity,
                CAST(sale_total_price AS DECIMAL(18,2)) AS total_price FROM pet_sale_extract)
SELECT {_age_band_sql("d.age")} AS age_band, d.country, COUNT(DISTINCT f.customer_id) AS customers,
       COUNT(*) AS sales, SUM(f.sale_quantity) AS units, {money_sum_sql("f.total_price")} AS charged_amount
FROM fact f LEFT JOIN dim d ON f.customer_id = d.customer_id
GROUP BY 1, 2
"""

STORE_SELLER_MATRIX_SQL = f"""
SELECT store_country, seller_country, COALESCE(store_country <> seller_country, false) AS cross_border,
       COUNT(*) AS sales, SUM(sale_quantity) AS units, {money_sum_sql("sale_total_price")} AS revenue
FROM pet_sale_extract
GROUP BY store_country, seller_country
"""

_EXPIRY_WINDOW_COLUMNS = ",\n       ".join(
    f"COALESCE(SUM(CASE WHEN days_left BETWEEN 0 AND {n} THEN units END), 0) AS units_within_{n}"
    for n in EXPIRY_WINDOWS
)

PRODUCT_EXPIRY_EXPOSURE_SQL = f"""
WITH r AS (
  SELECT product_category AS category, sale_quantity AS units,
         date_diff('day', {any_date_sql("sale_date")}, {any_date_sql("product_expiry_date")}) AS days_left
  FROM pet_sale_extract)
SELECT category, COUNT(*) AS sales,
       COALESCE(SUM(CASE WHEN days_left IS NOT NULL THEN units END), 0) AS dated_units,
       {_EXPIRY_WINDOW_COLUMNS},
       COALESCE(SUM(CASE WHEN days_left < 0 THEN units END), 0) AS units_after_expiry,
       COUNT(*) FILTER (WHERE days_left IS NULL) AS undated_sales,
       COALESCE(SUM(CASE WHEN days_left IS NULL THEN units END), 0) AS undated_units
FROM r GROUP BY category
"""

MONTHLY_NEW_CUSTOMERS_SQL = f"""
WITH f AS (
  SELECT CAST(sale_customer_id AS BIGINT) AS customer_id, {iso_date_sql("sale_date")} AS d,
         CAST(sale_total_price AS DECIMAL(18,2)) AS total_price
  FROM pet_sale_extract),
pm AS (
  SELECT customer_id, year(d) AS year, month(d) AS month,
         SUM(CAST(total_price AS DECIMAL(38,10))) AS amount
  FROM f WHERE customer_id IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2, 3),
firsts AS (SELECT customer_id, MIN(year * 12 + month) AS first_idx FROM pm GROUP BY customer_id)
SELECT year, month,
       COUNT(*) FILTER (WHERE year * 12 + month = first_idx) AS new_customers,
       COUNT(*) FILTER (WHERE year * 12 + month > first_idx) AS returning_customers,
       CAST(SUM(amount) FILTER (WHERE year * 12 + month = first_idx) AS DOUBLE) AS new_revenue,
       CAST(SUM(amount) FILTER (WHERE year * 12 + month > first_idx) AS DOUBLE) AS returning_revenue
FROM pm JOIN firsts USING (customer_id)
GROUP BY year, month
"""

COHORT_RETENTION_SQL = f"""
WITH f AS (
  SELECT CAST(sale_customer_id AS BIGINT) AS customer_id, {iso_date_sql("sale_date")} AS d,
         CAST(sale_total_price AS DECIMAL(18,2)) AS total_price
  FROM pet_sale_extract),
pm AS (
  SELECT customer_id, year(d) * 12 + month(d) - 1 AS idx, SUM(CAST(total_price AS DECIMAL(38,10))) AS amount
  FROM f WHERE customer_id IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2),
firsts AS (SELECT customer_id, MIN(idx) AS first_idx FROM pm GROUP BY customer_id),
sizes AS (SELECT first_idx, COUNT(*) AS cohort_customers FROM firsts GROUP BY first_idx)
SELECT CAST(first_idx // 12 AS INTEGER) AS cohort_year, CAST(first_idx % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(idx - first_idx AS INTEGER) AS months_since_first, s.cohort_customers,
       COUNT(*) AS active_customers, COUNT(*) / s.cohort_customers AS retention,
       CAST(SUM(amount) AS DOUBLE) AS charged_amount
FROM pm JOIN firsts USING (customer_id) JOIN sizes s USING (first_idx)
GROUP BY first_idx, idx - first_idx, s.cohort_customers
"""

REPEAT_PURCHASE_GAPS_SQL = f"""
WITH dim AS ({QUANTITY_DIM_CUSTOMERS_SQL}),
days AS (
  SELECT DISTINCT CAST(sale_customer_id AS BIGINT) AS customer_id, {iso_date_sql("sale_date")} AS d
  FROM pet_sale_extract),
g AS (
  SELECT customer_id, date_diff('day', lag(d) OVER (PARTITION BY customer_id ORDER BY d), d) AS gap
  FROM days WHERE customer_id IS NOT NULL AND d IS NOT NULL),
c AS (
  SELECT customer_id, COUNT(gap) AS gaps, SUM(gap) AS gap_days, MIN(gap) AS min_gap, MAX(gap) AS max_gap
  FROM g GROUP BY customer_id)
SELECT d.country, COUNT(*) AS customers, COUNT(*) FILTER (WHERE c.gaps > 0) AS repeat_customers,
       SUM(c.gaps) AS gaps, CAST(SUM(c.gap_days) AS DOUBLE) / NULLIF(SUM(c.gaps), 0) AS avg_gap_days,
       MIN(c.min_gap) AS min_gap_days, MAX(c.max_gap) AS max_gap_days
FROM c LEFT JOIN dim d ON c.customer_id = d.customer_id
GROUP BY d.country
"""

QUANTITY_REPORT_SQL = {
    "brand_revenue": BRAND_REVENUE_SQL,
    "customer_age_bands": CUSTOMER_AGE_BANDS_SQL,
    "store_seller_matrix": STORE_SELLER_MATRIX_SQL,
    "product_expiry_exposure": PRODUCT_EXPIRY_EXPOSURE_SQL,
    "monthly_new_customers": MONTHLY_NEW_CUSTOMERS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "repeat_purchase_gaps": REPEAT_PURCHASE_GAPS_SQL,
}
