"""DuckDB SQL restating the wide-column and graph export layouts over ``pet_sale_extract``."""

from __future__ import annotations

from starmart.plans.marts_sql import MART_PRODUCTS_SQL
from starmart.plans.reports_sql import _SUPPLIER_ROWS, _with

EXPORT_WIDE_COLUMN_SQL = _with(_SUPPLIER_ROWS) + """
SELECT coalesce(seller_country, '') AS partition_key,
       CAST(row_number() OVER (PARTITION BY coalesce(seller_country, '')
            ORDER BY avg_price DESC NULLS LAST, orders_count DESC, supplier_name ASC NULLS FIRST,
                     supplier_id ASC NULLS FIRST) AS INTEGER) AS cluster_position,
       supplier_id, supplier_name, avg_price, orders_count, total_revenue
FROM supplier_rows
"""

EXPORT_GRAPH_SQL = f"""
WITH mart AS ({MART_PRODUCTS_SQL}), products AS (SELECT * FROM mart WHERE product_id IS NOT NULL)
SELECT 'node' AS element, 'Product' AS label, CAST(product_id AS VARCHAR) AS node_key,
       CAST(NULL AS VARCHAR) AS from_key, CAST(NULL AS VARCHAR) AS to_key, product_name AS name,
       CAST(NULL AS BIGINT) AS total_sales, CAST(NULL AS DOUBLE) AS total_revenue
FROM products
UNION ALL
SELECT DISTINCT 'node', 'Category', product_category, NULL, NULL, product_category, NULL, NULL
FROM products WHERE product_category IS NOT NULL
UNION ALL
SELECT 'edge', 'IN_CATEGORY', NULL, CAST(product_id AS VARCHAR), product_category, NULL, total_sales, total_revenue
FROM products WHERE product_category IS NOT NULL
"""
