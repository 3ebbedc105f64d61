"""DuckDB SQL restating each of the eighteen reports over ``pet_sale_extract``.

Used by the tests as an independent statement of what each report returns.
"""

from __future__ import annotations

from starmart.plans.star_sql import STAR_CTES, iso_date_sql, money_mean_sql, money_sum_sql

_PRODUCT_ROWS = f"""
product_rows AS (
  SELECT f.product_id, d.product_name, d.product_category,
         {money_sum_sql("f.price")} AS total_revenue, COUNT(*) AS total_sales,
         {money_mean_sql("f.rating")} AS avg_rating, COUNT(f.review_id) AS review_count
  FROM fact_sales f LEFT JOIN dim_products d ON f.product_id = d.product_id
  GROUP BY f.product_id, d.product_name, d.product_category)
"""

_CUSTOMER_ROWS = f"""
customer_rows AS (
  SELECT f.customer_id, concat_ws(' ', d.first_name, d.last_name) AS customer_name, d.country,
         {money_sum_sql("f.price")} AS total_spent, {money_mean_sql("f.price")} AS avg_check,
         COUNT(*) AS orders_count
  FROM fact_sales f LEFT JOIN dim_customers d ON f.customer_id = d.customer_id
  GROUP BY f.customer_id, d.first_name, d.last_name, d.country)
"""

_DATED = f"""
dated AS (SELECT {iso_date_sql("order_date")} AS d, price FROM fact_sales)
"""

_MONTH_ROWS = f"""
month_rows AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         {money_sum_sql("price")} AS total_revenue, COUNT(*) AS orders_count,
         {money_mean_sql("price")} AS avg_order_value
  FROM dated GROUP BY 1, 2)
"""

_STORE_ROWS = f"""
store_rows AS (
  SELECT f.store_id, d.store_name, d.store_city, d.store_state,
         {money_sum_sql("f.price")} AS total_revenue, {money_mean_sql("f.price")} AS avg_check,
         COUNT(*) AS orders_count, SUM(CAST(f.price AS DECIMAL(38,10))) AS revenue
  FROM fact_sales f LEFT JOIN dim_stores d ON f.store_id = d.store_id
  GROUP BY f.store_id, d.store_name, d.store_city, d.store_state)
"""

_SUPPLIER_ROWS = f"""
supplier_rows AS (
  SELECT f.supplier_id, concat_ws(' ', d.seller_first_name, d.seller_last_name) AS supplier_name,
         d.seller_country, {money_sum_sql("f.price")} AS total_revenue,
         {money_mean_sql("f.price")} AS avg_price, COUNT(*) AS orders_count,
         SUM(CAST(f.price AS DECIMAL(38,10))) AS revenue
  FROM fact_sales f LEFT JOIN dim_suppliers d ON f.supplier_id = d.supplier_id
  GROUP BY f.supplier_id, d.seller_first_name, d.seller_last_name, d.seller_country)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join([STAR_CTES, *ctes])


TOP_PRODUCTS_SQL = _with(_PRODUCT_ROWS) + """
SELECT product_id, product_name, product_category, total_revenue, total_sales FROM product_rows
ORDER BY total_sales DESC, total_revenue DESC NULLS LAST, product_id ASC NULLS FIRST LIMIT 10
"""

REVENUE_BY_CATEGORY_SQL = _with() + f"""
SELECT d.product_category, {money_sum_sql("f.price")} AS total_revenue, COUNT(*) AS total_sales
FROM fact_sales f LEFT JOIN dim_products d ON f.product_id = d.product_id
GROUP BY d.product_category ORDER BY total_revenue DESC NULLS LAST
"""

PRODUCT_RATING_REVIEWS_SQL = _with(_PRODUCT_ROWS) + """
SELECT product_id, product_name, product_category, avg_rating, review_count FROM product_rows
ORDER BY avg_rating DESC NULLS LAST
"""

TOP_CUSTOMERS_SQL = _with(_CUSTOMER_ROWS) + """
SELECT customer_id, customer_name, country, total_spent, avg_check, orders_count FROM customer_rows
ORDER BY total_spent DESC NULLS LAST, orders_count DESC, customer_id ASC NULLS FIRST LIMIT 10
"""

CUSTOMERS_BY_COUNTRY_SQL = _with() + """
SELECT d.country, COUNT(DISTINCT f.customer_id) AS customers_count
FROM fact_sales f LEFT JOIN dim_customers d ON f.customer_id = d.customer_id
GROUP BY d.country ORDER BY customers_count DESC
"""

CUSTOMER_AVG_CHECK_SQL = _with(_CUSTOMER_ROWS) + """
SELECT customer_id, customer_name, country, avg_check, orders_count, total_spent FROM customer_rows
ORDER BY avg_check DESC NULLS LAST
"""

MONTHLY_TRENDS_SQL = _with(_DATED, _MONTH_ROWS) + """
SELECT year, month, total_revenue, orders_count FROM month_rows ORDER BY year NULLS FIRST, month NULLS FIRST
"""

YEARLY_TRENDS_SQL = _with(_DATED) + f"""
SELECT CAST(year(d) AS INTEGER) AS year, {money_sum_sql("price")} AS total_revenue, COUNT(*) AS orders_count,
       {money_mean_sql("price")} AS avg_order_value
FROM dated GROUP BY 1 ORDER BY year NULLS FIRST
"""

AVG_ORDER_BY_MONTH_SQL = _with(_DATED, _MONTH_ROWS) + """
SELECT year, month, avg_order_value FROM month_rows ORDER BY year NULLS FIRST, month NULLS FIRST
"""

TOP_STORES_SQL = _with(_STORE_ROWS) + """
SELECT store_id, store_name, store_city, store_state, total_revenue, avg_check, orders_count FROM store_rows
ORDER BY total_revenue DESC NULLS LAST, orders_count DESC, store_name ASC NULLS FIRST,
         store_city ASC NULLS FIRST, store_state ASC NULLS FIRST, store_id ASC NULLS FIRST LIMIT 5
"""

STORES_BY_CITY_STATE_SQL = _with(_STORE_ROWS) + """
SELECT store_city, store_state, CAST(SUM(revenue) AS DOUBLE) AS total_revenue,
       CAST(SUM(orders_count) AS BIGINT) AS orders_count, AVG(avg_check) AS avg_check
FROM store_rows GROUP BY store_city, store_state ORDER BY total_revenue DESC NULLS LAST
"""

STORE_AVG_CHECK_SQL = _with(_STORE_ROWS) + """
SELECT store_id, store_name, store_city, store_state, avg_check, orders_count, total_revenue FROM store_rows
ORDER BY avg_check DESC NULLS LAST
"""

TOP_SUPPLIERS_SQL = _with(_SUPPLIER_ROWS) + """
SELECT supplier_id, supplier_name, seller_country, total_revenue, avg_price, orders_count FROM supplier_rows
ORDER BY total_revenue DESC NULLS LAST, orders_count DESC, supplier_name ASC NULLS FIRST,
         seller_country ASC NULLS FIRST, supplier_id ASC NULLS FIRST LIMIT 5
"""

SUPPLIER_AVG_PRICE_SQL = _with(_SUPPLIER_ROWS) + """
SELECT supplier_id, supplier_name, seller_country, avg_price, orders_count, total_revenue FROM supplier_rows
ORDER BY avg_price DESC NULLS LAST
"""

SUPPLIERS_BY_COUNTRY_SQL = _with(_SUPPLIER_ROWS) + """
SELECT seller_country, CAST(SUM(revenue) AS DOUBLE) AS total_revenue, COUNT(supplier_id) AS suppliers_count,
       CAST(SUM(orders_count) AS BIGINT) AS orders_count
FROM supplier_rows GROUP BY seller_country ORDER BY total_revenue DESC NULLS LAST
"""

BEST_WORST_PRODUCTS_SQL = _with(_PRODUCT_ROWS) + """
(SELECT product_id, product_name, product_category, avg_rating, total_sales, review_count, 'best' AS segment
 FROM product_rows ORDER BY avg_rating DESC NULLS LAST, total_sales DESC, product_id ASC NULLS FIRST LIMIT 10)
UNION ALL
(SELECT product_id, product_name, product_category, avg_rating, total_sales, review_count, 'worst' AS segment
 FROM product_rows ORDER BY avg_rating ASC NULLS FIRST, total_sales DESC, product_id ASC NULLS FIRST LIMIT 10)
"""

RATING_SALES_CORRELATION_SQL = _with(_PRODUCT_ROWS) + """
SELECT CASE WHEN COUNT(*) >= 2 AND stddev_samp(avg_rating) > 0 AND stddev_samp(total_sales) > 0
            THEN corr(avg_rating, total_sales) END AS rating_sales_correlation
FROM product_rows WHERE avg_rating IS NOT NULL
"""

MOST_REVIEWS_SQL = _with(_PRODUCT_ROWS) + """
SELECT product_id, product_name, product_category, avg_rating, total_sales, review_count FROM product_rows
ORDER BY review_count DESC, total_sales DESC, product_id ASC NULLS FIRST LIMIT 10
"""

REPORT_SQL = {
    "report_products_top10": TOP_PRODUCTS_SQL,
    "report_products_revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "report_products_rating_reviews": PRODUCT_RATING_REVIEWS_SQL,
    "report_customers_top10": TOP_CUSTOMERS_SQL,
    "report_customers_by_country": CUSTOMERS_BY_COUNTRY_SQL,
    "report_customers_avg_check": CUSTOMER_AVG_CHECK_SQL,
    "report_time_monthly_trends": MONTHLY_TRENDS_SQL,
    "report_time_yearly_trends": YEARLY_TRENDS_SQL,
    "report_time_avg_order_by_month": AVG_ORDER_BY_MONTH_SQL,
    "report_stores_top5": TOP_STORES_SQL,
    "report_stores_by_city_state": STORES_BY_CITY_STATE_SQL,
    "report_stores_avg_check": STORE_AVG_CHECK_SQL,
    "report_suppliers_top5": TOP_SUPPLIERS_SQL,
    "report_suppliers_avg_price": SUPPLIER_AVG_PRICE_SQL,
    "report_suppliers_by_country": SUPPLIERS_BY_COUNTRY_SQL,
    "report_quality_best_worst_products": BEST_WORST_PRODUCTS_SQL,
    "report_quality_rating_sales_correlation": RATING_SALES_CORRELATION_SQL,
    "report_quality_most_reviews": MOST_REVIEWS_SQL,
}
