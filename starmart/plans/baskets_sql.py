"""DuckDB SQL restating :mod:`starmart.plans.baskets` over ``pet_sale_extract``."""

from __future__ import annotations

from starmart.plans.analysis_sql import any_date_sql

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (
  SELECT DISTINCT CAST(sale_customer_id AS BIGINT) AS c, {any_date_sql("sale_date")} AS d, CAST(sale_product_id AS BIGINT) AS p
  FROM pet_sale_extract),
baskets AS (SELECT * FROM bought WHERE c IS NOT NULL AND d IS NOT NULL AND p IS NOT NULL),
each_one AS (SELECT p, COUNT(*) AS n FROM baskets GROUP BY p),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, COUNT(*) AS baskets_both
  FROM baskets a JOIN baskets b ON a.c = b.c AND a.d = b.d AND a.p < b.p GROUP BY ALL)
SELECT product_a, product_b, baskets_both, x.n AS baskets_a, y.n AS baskets_b,
       baskets_both * (SELECT COUNT(*) FROM (SELECT DISTINCT c, d FROM baskets))::DOUBLE / (x.n * y.n) AS lift
FROM pairs JOIN each_one x ON x.p = product_a JOIN each_one y ON y.p = product_b
"""
