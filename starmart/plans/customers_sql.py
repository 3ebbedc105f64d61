"""DuckDB SQL restating the RFM scores and the e-mail identity clusters over ``pet_sale_extract``."""

from __future__ import annotations

from starmart.plans.analysis_sql import any_date_sql
from starmart.plans.star_sql import iso_date_sql, money_sum_sql

CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH rows AS (
  SELECT CAST(sale_customer_id AS BIGINT) AS customer_id, {iso_date_sql("sale_date")} AS d, product_price
  FROM pet_sale_extract WHERE sale_customer_id IS NOT NULL),
per AS (
  SELECT customer_id, CAST(date_diff('day', max(d), DATE '2025-01-01') AS INTEGER) AS recency_days,
         COUNT(*) AS frequency, {money_sum_sql("product_price")} AS monetary
  FROM rows GROUP BY customer_id),
total AS (SELECT COUNT(*) AS n FROM per),
pos AS (
  SELECT *, row_number() OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS rp,
            row_number() OVER (ORDER BY frequency, customer_id) AS fp,
            row_number() OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS mp
  FROM per),
scored AS (
  SELECT customer_id, recency_days, frequency, monetary,
         CAST(1 + floor(5 * (rp - 1) / n) AS INTEGER) AS r_score,
         CAST(1 + floor(5 * (fp - 1) / n) AS INTEGER) AS f_score,
         CAST(1 + floor(5 * (mp - 1) / n) AS INTEGER) AS m_score
  FROM pos, total)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM scored
"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE rows AS (
  SELECT CAST(sale_customer_id AS BIGINT) AS id,
         lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS email
  FROM pet_sale_extract WHERE sale_customer_id IS NOT NULL),
ids AS (SELECT DISTINCT id FROM rows),
pairs AS (SELECT DISTINCT id, email FROM rows WHERE email IS NOT NULL AND email <> ''),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM pairs a JOIN pairs b ON a.email = b.email),
reach(a, b) AS (SELECT id, id FROM ids UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
comp AS (SELECT a AS customer_id, min(b) AS cluster_id FROM reach GROUP BY a)
SELECT customer_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""


def _latest_sql(column: str) -> str:
    value = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return f"first({value} ORDER BY day DESC NULLS LAST, {value}) FILTER (WHERE {value} <> '')"


CUSTOMER_MASTER_SQL = f"""
WITH clusters AS ({CUSTOMER_IDENTITY_CLUSTERS_SQL}),
sales AS (SELECT *, {any_date_sql("sale_date")} AS day FROM pet_sale_extract)
SELECT cluster_id AS master_id, list_sort(list(DISTINCT customer_id)) AS customer_ids,
       {_latest_sql("customer_first_name")} AS first_name, {_latest_sql("customer_last_name")} AS last_name,
       {_latest_sql("customer_email")} AS email, {_latest_sql("customer_country")} AS country,
       min(day) AS first_sale, max(day) AS last_sale, COUNT(*) AS orders_count, {money_sum_sql("product_price")} AS total_spent
FROM sales JOIN clusters ON customer_id = sale_customer_id GROUP BY cluster_id
"""
