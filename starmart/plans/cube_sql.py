"""DuckDB SQL restating :mod:`starmart.plans.cube` over ``pet_sale_extract``."""

from __future__ import annotations

from starmart.plans.analysis_sql import any_date_sql
from starmart.plans.star_sql import STAR_CTES, money_sum_sql

SALES_CUBE_SQL = f"""
WITH {STAR_CTES},
sales AS (
  SELECT CAST(year({any_date_sql("s.sale_date")}) AS INTEGER) AS year, p.product_category, c.country AS customer_country,
         s.store_country, s.product_price AS price, s.sale_customer_id AS customer_id
  FROM pet_sale_extract s LEFT JOIN dim_products p ON p.product_id = s.sale_product_id
  LEFT JOIN dim_customers c ON c.customer_id = s.sale_customer_id)
SELECT concat_ws(',', CASE WHEN GROUPING(year) = 0 THEN 'year' END,
         CASE WHEN GROUPING(product_category) = 0 THEN 'product_category' END,
         CASE WHEN GROUPING(customer_country) = 0 THEN 'customer_country' END,
         CASE WHEN GROUPING(store_country) = 0 THEN 'store_country' END) AS level,
       year, product_category, customer_country, store_country,
       {money_sum_sql("price")} AS total_revenue, COUNT(*) AS orders_count, COUNT(DISTINCT customer_id) AS customers_count
FROM sales GROUP BY CUBE (year, product_category, customer_country, store_country)
"""
