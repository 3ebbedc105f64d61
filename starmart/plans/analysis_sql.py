"""DuckDB SQL restating the analyses of :mod:`starmart.plans.analysis` over ``pet_sale_extract``."""

from __future__ import annotations

from starmart.plans.reports_sql import _DATED, _MONTH_ROWS, _PRODUCT_ROWS, _with
from starmart.plans.star_sql import key_sql, money_mean_sql, money_sum_sql


def any_date_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    iso = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?$"
    mdy = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    dmy = "^([0-9]{1,2})\\.([0-9]{1,2})\\.([0-9]{4})$"

    def build(pat: str, y: int, m: int, d: int) -> str:
        def g(i: int) -> str:
            return f"regexp_extract({t}, '{pat}', {i}, 's')"
        return (
            f"CASE WHEN regexp_matches({t}, '{pat}', 's') THEN try_strptime({g(y)} || '-' || lpad({g(m)}, 2, '0')"
            f" || '-' || lpad({g(d)}, 2, '0'), '%Y-%m-%d')::DATE END"
        )

    return f"coalesce({build(iso, 1, 2, 3)}, {build(mdy, 3, 1, 2)}, {build(dmy, 3, 2, 1)})"


PERIOD_COMPARISON_SQL = _with(_DATED, _MONTH_ROWS) + """,
m AS (SELECT year, month, year * 12 + month - 1 AS idx, total_revenue FROM month_rows
      WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT m.year, m.month, m.total_revenue, p.total_revenue AS prev_month_revenue,
       m.total_revenue - p.total_revenue AS mom_change,
       CASE WHEN p.total_revenue <> 0 THEN m.total_revenue / p.total_revenue END AS mom_ratio,
       y.total_revenue AS prev_year_revenue,
       m.total_revenue - y.total_revenue AS yoy_change,
       CASE WHEN y.total_revenue <> 0 THEN m.total_revenue / y.total_revenue END AS yoy_ratio
FROM m LEFT JOIN m p ON p.idx = m.idx - 1 LEFT JOIN m y ON y.idx = m.idx - 12
ORDER BY m.year, m.month
"""

STORES_BY_CITY_COUNTRY_SQL = _with() + f"""
, s AS (SELECT d.store_country, d.store_city, f.price
        FROM fact_sales f LEFT JOIN dim_stores d ON f.store_id = d.store_id)
SELECT CASE WHEN GROUPING(store_country, store_city) = 0 THEN 'city'
            WHEN GROUPING(store_country, store_city) = 1 THEN 'country' ELSE 'all' END AS level,
       store_country, store_city, {money_sum_sql("price")} AS total_revenue, COUNT(*) AS orders_count,
       {money_mean_sql("price")} AS avg_check
FROM s GROUP BY ROLLUP (store_country, store_city)
"""

PRODUCT_REVIEW_TOTALS_SQL = _with() + """
SELECT f.product_id, d.product_name, d.product_category, SUM(f.review_id)::BIGINT AS reviews_total,
       MAX(f.review_id) AS reviews_max, COUNT(*) AS total_sales
FROM fact_sales f LEFT JOIN dim_products d ON f.product_id = d.product_id
GROUP BY f.product_id, d.product_name, d.product_category
ORDER BY reviews_total DESC NULLS LAST, total_sales DESC, f.product_id ASC NULLS FIRST LIMIT 10
"""

VENDOR_SALES_SQL = f"""
SELECT {key_sql(["supplier_name", "supplier_country"])} AS vendor_id, supplier_name, supplier_country,
       {money_sum_sql("product_price")} AS total_revenue, {money_mean_sql("product_price")} AS avg_price,
       COUNT(*) AS orders_count, COUNT(DISTINCT sale_product_id) AS products_count
FROM pet_sale_extract GROUP BY supplier_name, supplier_country ORDER BY total_revenue DESC NULLS LAST
"""

MONTHLY_TRENDS_ALL_FORMATS_SQL = _with() + f"""
, dated AS (SELECT {any_date_sql("order_date")} AS d, price FROM fact_sales)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       {money_sum_sql("price")} AS total_revenue, COUNT(*) AS orders_count
FROM dated GROUP BY 1, 2 ORDER BY year NULLS FIRST, month NULLS FIRST
"""

PRODUCT_REVENUE_BY_QUANTITY_SQL = """
SELECT CAST(sale_product_id AS BIGINT) AS product_id, SUM(sale_quantity)::BIGINT AS units_sold,
       CAST(SUM(CAST(sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS charged_revenue,
       CAST(SUM(CAST(product_price AS DECIMAL(38,10)) * CAST(sale_quantity AS DECIMAL(38,0))) AS DOUBLE)
         AS list_revenue,
       COUNT(*) AS sales_lines
FROM pet_sale_extract GROUP BY sale_product_id
"""

SEASONALITY_BY_MONTH_SQL = _with(_DATED) + f"""
SELECT CAST(month(d) AS INTEGER) AS month, {money_sum_sql("price")} AS total_revenue, COUNT(*) AS orders_count,
       CAST(COUNT(DISTINCT year(d)) AS INTEGER) AS years_present,
       {money_sum_sql("price")} / COUNT(DISTINCT year(d)) AS avg_monthly_revenue,
       {money_sum_sql("price")} / SUM({money_sum_sql("price")}) OVER () AS revenue_share
FROM dated WHERE d IS NOT NULL GROUP BY 1 ORDER BY 1
"""

RATING_SALES_CORRELATION_BY_CATEGORY_SQL = _with(_PRODUCT_ROWS) + """
SELECT product_category, COUNT(avg_rating) AS rated_products,
       CASE WHEN COUNT(avg_rating) >= 2
             AND stddev_samp(CASE WHEN avg_rating IS NOT NULL THEN total_sales END) > 0
             AND stddev_samp(avg_rating) > 0
            THEN corr(avg_rating, total_sales) END AS rating_sales_correlation
FROM product_rows GROUP BY product_category
"""
