"""DuckDB SQL restating the clean records of :mod:`starmart.plans.cleaning` over ``pet_sale_extract``."""

from __future__ import annotations

from starmart.plans.analysis_sql import any_date_sql
from starmart.plans.cleaning import EMAILS, TEXT_COLUMNS
from starmart.schemas import STAGING_COLUMN_NAMES


def _clean_sql(column: str) -> str:
    if column == "sale_date":
        return f"{any_date_sql('sale_date')} AS sale_date"
    if column not in TEXT_COLUMNS:
        return column
    text = f"regexp_replace(nfc_normalize({column}), '^\\s+|\\s+$', '', 'g')"
    if column in EMAILS:
        text = f"lower({text})"
    if column == "store_phone":
        text = f"replace({text}, ' ', '-')"
    return f"NULLIF({text}, '') AS {column}"


CLEAN_STAGING_SQL = f"""
SELECT {", ".join(_clean_sql(c) for c in STAGING_COLUMN_NAMES)}
FROM (SELECT DISTINCT ON (extract_file, id) * FROM pet_sale_extract)
WHERE sale_product_id IS NOT NULL AND sale_customer_id IS NOT NULL AND product_price IS NOT NULL
  AND {any_date_sql("sale_date")} IS NOT NULL
"""
