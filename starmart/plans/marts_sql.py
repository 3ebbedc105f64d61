"""DuckDB SQL restating the consolidated marts and the fact's serial ids over ``pet_sale_extract``."""

from __future__ import annotations

from starmart.plans.reports_sql import (
    _CUSTOMER_ROWS,
    _DATED,
    _MONTH_ROWS,
    _PRODUCT_ROWS,
    _STORE_ROWS,
    _SUPPLIER_ROWS,
    _with,
)
from starmart.plans.star_sql import money_sum_sql

MART_PRODUCTS_SQL = _with(_PRODUCT_ROWS) + f""",
per_category AS (
  SELECT d.product_category, {money_sum_sql("f.price")} AS category_revenue
  FROM fact_sales f LEFT JOIN dim_products d ON f.product_id = d.product_id GROUP BY d.product_category)
SELECT p.product_id, p.product_name, p.product_category, p.total_revenue, p.total_sales, p.avg_rating,
       p.review_count,
       CAST(row_number() OVER (ORDER BY p.total_sales DESC, p.total_revenue DESC NULLS LAST,
                               p.product_id ASC NULLS FIRST) AS INTEGER) AS sales_rank,
       c.category_revenue,
       CASE WHEN c.category_revenue <> 0 THEN p.total_revenue / c.category_revenue END AS category_share
FROM product_rows p LEFT JOIN per_category c ON p.product_category IS NOT DISTINCT FROM c.product_category
"""

MART_CUSTOMERS_SQL = _with(_CUSTOMER_ROWS) + """,
per_country AS (SELECT country, COUNT(customer_id) AS customers_count FROM customer_rows GROUP BY country)
SELECT r.customer_id, r.customer_name, r.country, r.total_spent, r.avg_check, r.orders_count,
       CAST(row_number() OVER (ORDER BY r.total_spent DESC NULLS LAST, r.orders_count DESC,
                               r.customer_id ASC NULLS FIRST) AS INTEGER) AS spend_rank,
       c.customers_count AS country_customers
FROM customer_rows r LEFT JOIN per_country c ON r.country IS NOT DISTINCT FROM c.country
"""

MART_TIME_SQL = _with(_DATED, _MONTH_ROWS) + f""",
per_year AS (SELECT CAST(year(d) AS INTEGER) AS year, {money_sum_sql("price")} AS year_revenue,
                    COUNT(*) AS year_orders FROM dated GROUP BY 1)
SELECT m.year, m.month, m.total_revenue, m.orders_count, m.avg_order_value, y.year_revenue, y.year_orders,
       CASE WHEN y.year_revenue <> 0 THEN m.total_revenue / y.year_revenue END AS year_share
FROM month_rows m LEFT JOIN per_year y ON m.year IS NOT DISTINCT FROM y.year
ORDER BY m.year NULLS FIRST, m.month NULLS FIRST
"""

MART_STORES_SQL = _with(_STORE_ROWS) + """,
per_place AS (SELECT store_city, store_state, CAST(SUM(revenue) AS DOUBLE) AS city_state_revenue
              FROM store_rows GROUP BY store_city, store_state)
SELECT s.store_id, s.store_name, s.store_city, s.store_state, s.total_revenue, s.avg_check, s.orders_count,
       CAST(row_number() OVER (ORDER BY s.total_revenue DESC NULLS LAST, s.orders_count DESC,
            s.store_name ASC NULLS FIRST, s.store_city ASC NULLS FIRST, s.store_state ASC NULLS FIRST,
            s.store_id ASC NULLS FIRST) AS INTEGER) AS revenue_rank,
       p.city_state_revenue
FROM store_rows s LEFT JOIN per_place p
  ON s.store_city IS NOT DISTINCT FROM p.store_city AND s.store_state IS NOT DISTINCT FROM p.store_state
"""

MART_SUPPLIERS_SQL = _with(_SUPPLIER_ROWS) + """,
per_country AS (SELECT seller_country, CAST(SUM(revenue) AS DOUBLE) AS country_revenue,
                       COUNT(supplier_id) AS country_suppliers FROM supplier_rows GROUP BY seller_country)
SELECT s.supplier_id, s.supplier_name, s.seller_country, s.total_revenue, s.avg_price, s.orders_count,
       CAST(row_number() OVER (ORDER BY s.total_revenue DESC NULLS LAST, s.orders_count DESC,
            s.supplier_name ASC NULLS FIRST, s.seller_country ASC NULLS FIRST,
            s.supplier_id ASC NULLS FIRST) AS INTEGER) AS revenue_rank,
       c.country_revenue, c.country_suppliers
FROM supplier_rows s LEFT JOIN per_country c ON s.seller_country IS NOT DISTINCT FROM c.seller_country
"""

MART_QUALITY_SQL = _with(_PRODUCT_ROWS) + """,
corr_row AS (
  SELECT CASE WHEN COUNT(*) >= 2 AND stddev_samp(avg_rating) > 0 AND stddev_samp(total_sales) > 0
              THEN corr(avg_rating, total_sales) END AS rating_sales_correlation
  FROM product_rows WHERE avg_rating IS NOT NULL)
SELECT p.product_id, p.product_name, p.product_category, p.avg_rating, p.total_sales, p.review_count,
       CAST(row_number() OVER (ORDER BY p.avg_rating DESC NULLS LAST, p.total_sales DESC,
                               p.product_id ASC NULLS FIRST) AS INTEGER) AS best_rank,
       CAST(row_number() OVER (ORDER BY p.avg_rating ASC NULLS FIRST, p.total_sales DESC,
                               p.product_id ASC NULLS FIRST) AS INTEGER) AS worst_rank,
       c.rating_sales_correlation
FROM product_rows p, corr_row c
"""

# Ids follow the order of all fact columns; identical rows are interchangeable.
FACT_SERIAL_IDS_SQL = _with() + """
SELECT CAST(row_number() OVER (ORDER BY product_id NULLS FIRST, customer_id NULLS FIRST, store_id NULLS FIRST,
            supplier_id NULLS FIRST, price NULLS FIRST, rating NULLS FIRST, review_id NULLS FIRST,
            order_date NULLS FIRST) AS BIGINT) AS id,
       product_id, customer_id, store_id, supplier_id, price, rating, review_id, order_date
FROM fact_sales
"""

MART_SQL = {
    "mart_products": MART_PRODUCTS_SQL,
    "mart_customers": MART_CUSTOMERS_SQL,
    "mart_time": MART_TIME_SQL,
    "mart_stores": MART_STORES_SQL,
    "mart_suppliers": MART_SUPPLIERS_SQL,
    "mart_quality": MART_QUALITY_SQL,
}
