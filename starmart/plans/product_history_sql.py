"""DuckDB SQL restating :mod:`starmart.plans.product_history` over ``pet_sale_extract``."""

from __future__ import annotations

from starmart.plans.analysis_sql import any_date_sql

DIM_PRODUCTS_HISTORY_SQL = f"""
WITH sales AS (
  SELECT CAST(sale_product_id AS BIGINT) AS product_id, {any_date_sql("sale_date")} AS day,
         product_name, product_category, product_price
  FROM pet_sale_extract WHERE sale_product_id IS NOT NULL),
days AS (
  SELECT * FROM sales WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY product_name ASC NULLS FIRST,
    product_category ASC NULLS FIRST, product_price ASC NULLS FIRST) = 1),
compared AS (
  SELECT *, lag(day) OVER w AS last_day, lag(product_name) OVER w AS last_name,
         lag(product_category) OVER w AS last_category, lag(product_price) OVER w AS last_price
  FROM days WINDOW w AS (PARTITION BY product_id ORDER BY day)),
starts AS (
  SELECT * FROM compared
  WHERE last_day IS NULL OR product_name IS DISTINCT FROM last_name
    OR product_category IS DISTINCT FROM last_category OR product_price IS DISTINCT FROM last_price)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, product_name, product_category, product_price,
       day AS valid_from, lead(day) OVER w - 1 AS valid_to
FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY day)
"""
