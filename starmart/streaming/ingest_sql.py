"""DuckDB SQL restating what the streaming jobs hold once every staging row has arrived."""

from __future__ import annotations

from starmart.plans.reports_sql import MONTHLY_TRENDS_SQL
from starmart.plans.star_sql import FACT_SALES_SQL, iso_date_sql, money_sum_sql

STREAMING_FACT_INGEST_SQL = FACT_SALES_SQL

STREAMING_MONTHLY_REVENUE_SQL = MONTHLY_TRENDS_SQL

STREAMING_STORE_DAILY_REVENUE_SQL = f"""
WITH dated AS (SELECT store_name, {iso_date_sql("sale_date")} AS sale_day, product_price FROM pet_sale_extract)
SELECT store_name, sale_day, {money_sum_sql("product_price")} AS revenue, COUNT(*) AS sales
FROM dated WHERE store_name IS NOT NULL AND sale_day IS NOT NULL GROUP BY store_name, sale_day
"""
