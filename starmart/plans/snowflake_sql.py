"""DuckDB SQL restating the snowflake tables of :mod:`starmart.plans.snowflake`."""

from __future__ import annotations

from starmart.plans.snowflake import COUNTRY_COLUMNS
from starmart.plans.star_sql import STAR_CTES, key_sql

SNOWFLAKE_CATEGORIES_SQL = f"""
WITH {STAR_CTES}
SELECT {key_sql(["product_category"])} AS category_id, product_category
FROM (SELECT DISTINCT product_category FROM dim_products WHERE product_category IS NOT NULL)
"""

SNOWFLAKE_COUNTRIES_SQL = f"""
WITH uses AS ({" UNION ".join(f"SELECT {c} AS country, '{c}' AS used_in FROM pet_sale_extract WHERE {c} IS NOT NULL" for c in COUNTRY_COLUMNS)})
SELECT {key_sql(["country"])} AS country_id, country, CAST(COUNT(*) AS INTEGER) AS columns_used
FROM uses GROUP BY country
"""
