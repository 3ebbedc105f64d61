"""DuckDB SQL restating a star refresh by the staged file with the greatest name."""

from __future__ import annotations

from starmart.schemas import SELLER_ATTRIBUTES, STORE_ATTRIBUTES


def _changed_sql(table: str, key: str, values: list[str]) -> str:
    """Rows before and after for a dimension whose smallest attribute tuple survives."""
    order = ", ".join(f"{v} ASC NULLS FIRST" for v in values)
    survivor = f"SELECT {key}, {', '.join(values)} FROM {{}} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"
    differs = " OR ".join(f"a.{v} IS DISTINCT FROM b.{v}" for v in values)
    return f"""
SELECT '{table}' AS table_name, COUNT(b.n) AS rows_before, COUNT(*) - COUNT(b.n) AS rows_added,
       COUNT(*) FILTER (WHERE b.n IS NOT NULL AND ({differs})) AS rows_changed, COUNT(*) AS rows_after
FROM ({survivor.format("pet_sale_extract")}) a
LEFT JOIN (SELECT *, 1 AS n FROM ({survivor.format("earlier")})) b ON a.{key} IS NOT DISTINCT FROM b.{key}"""


def _tuples_sql(table: str, attributes: list[str]) -> str:
    tuples = f"(SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(attributes)} FROM {{}}))"
    before, after = tuples.format("earlier"), tuples.format("pet_sale_extract")
    return f"SELECT '{table}', {before}, {after} - {before}, 0, {after}"


STAR_REFRESH_SQL = f"""
WITH earlier AS (SELECT * FROM pet_sale_extract WHERE extract_file < (SELECT max(extract_file) FROM pet_sale_extract))
{_changed_sql("dim_products", "sale_product_id", ["product_name", "product_category", "product_price"])}
UNION ALL {_changed_sql("dim_customers", "sale_customer_id", ["customer_first_name", "customer_last_name", "customer_country"])}
UNION ALL {_tuples_sql("dim_stores", STORE_ATTRIBUTES)}
UNION ALL {_tuples_sql("dim_suppliers", SELLER_ATTRIBUTES)}
UNION ALL SELECT 'fact_sales', (SELECT COUNT(*) FROM earlier), COUNT(*) - (SELECT COUNT(*) FROM earlier), 0, COUNT(*) FROM pet_sale_extract
"""
