"""DuckDB SQL restating :mod:`starmart.plans.forecast` over ``pet_sale_extract``, with a horizon of 12."""

from __future__ import annotations

from starmart.plans.analysis_sql import any_date_sql
from starmart.plans.star_sql import STAR_CTES

REVENUE_FORECAST_SQL = f"""
WITH {STAR_CTES},
dated AS (
  SELECT p.product_category AS category, f.price, {any_date_sql("order_date")} AS d
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id),
sales AS (SELECT category, year(d) * 12 + month(d) - 1 AS m, CAST(price AS DECIMAL(38,10)) AS price FROM dated WHERE d IS NOT NULL),
months AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM sales),
history AS (
  SELECT c.category, months.m, CAST(coalesce(SUM(s.price), 0) AS DOUBLE) AS y
  FROM (SELECT DISTINCT category FROM sales) c CROSS JOIN months
  LEFT JOIN sales s ON s.category IS NOT DISTINCT FROM c.category AND s.m = months.m GROUP BY ALL),
line AS (
  SELECT category, avg(m) AS mid, avg(y) AS level,
         coalesce((COUNT(*) * SUM(m * y) - SUM(m) * SUM(y)) / NULLIF(COUNT(*) * SUM(m * m) - SUM(m) * SUM(m), 0), 0) AS slope
  FROM history GROUP BY category),
season AS (
  SELECT h.category, h.m % 12 AS month, avg(h.y - level - slope * (h.m - mid)) AS seasonal
  FROM history h JOIN line l ON h.category IS NOT DISTINCT FROM l.category GROUP BY ALL),
ahead AS (SELECT (SELECT max(m) FROM months) + unnest(range(1, 13)) AS m),
forecast AS (
  SELECT l.category, a.m, level + slope * (a.m - mid) AS trend, coalesce(s.seasonal, 0) AS seasonal
  FROM line l CROSS JOIN ahead a LEFT JOIN season s ON s.category IS NOT DISTINCT FROM l.category AND s.month = a.m % 12)
SELECT category AS product_category, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month,
       round(trend, 4) AS trend, round(seasonal, 4) AS seasonal, round(trend + seasonal, 4) AS forecast
FROM forecast
"""
