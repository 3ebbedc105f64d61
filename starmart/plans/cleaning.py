"""Clean the staging extract before analysis: one copy of each record, tidy text, real dates."""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_any_date, trim_space
from starmart.plans.quality import staging_dedup
from starmart.schemas import STAGING_COLUMN_NAMES, STAGING_COLUMNS

TEXT_COLUMNS = [name for name, kind in STAGING_COLUMNS if kind == "string" and name != "sale_date"]
EMAILS = ["customer_email", "seller_email", "store_email", "supplier_email"]


def quarantine_reasons() -> Column:
    """Why no report can use a record, as an array: all reasons that apply, none for a good record."""
    missing = ["sale_product_id", "sale_customer_id", "product_price"]
    reasons = [F.when(F.col(c).isNull(), f"{c} missing") for c in missing]
    no_date = F.when(parse_any_date(F.col("sale_date")).isNull(), "sale_date unreadable")
    return F.array_compact(F.array(*reasons, no_date))


def normal_form(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with ``columns`` in Unicode normal form C; each distinct value of a batch is looked at once."""

    def composed(column: pa.Array) -> pa.Array:
        coded = column.dictionary_encode()
        values = [normalize("NFC", value) for value in coded.dictionary.to_pylist()]
        return pa.array(values, column.type).take(coded.indices)

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, name in enumerate(batch.schema.names):
                if name in columns:
                    batch = batch.set_column(i, name, composed(batch.column(i)))
            yield batch

    return df.mapInArrow(normalise, df.schema)


def _tidy(name: str) -> Column:
    text = trim_space(F.col(name))
    if name in EMAILS:
        text = F.lower(text)
    if name == "store_phone":
        text = F.translate(text, " ", "-")
    return F.when(text != "", text)


def split_staging(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): each record of ``staging`` once, in one of the two.

    Clean records have tidy text and ``sale_date`` as a date. Text is in normal form C, without white
    space at its ends, and NULL if nothing is left. E-mails are in lower case, and store phones
    have dashes for spaces. Quarantined records are unchanged, with the ``reasons`` that apply.
    """
    records = staging_dedup(staging).withColumn("reasons", quarantine_reasons())
    good = normal_form(records.where(F.size("reasons") == 0).drop("reasons"), TEXT_COLUMNS)
    tidy = {name: _tidy(name) for name in TEXT_COLUMNS} | {"sale_date": parse_any_date(F.col("sale_date"))}
    clean = good.select(*[tidy[c].alias(c) if c in tidy else F.col(c) for c in STAGING_COLUMN_NAMES])
    return clean, records.where(F.size("reasons") > 0)
