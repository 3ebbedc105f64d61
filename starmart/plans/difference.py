"""Compare two versions of a table and list the records that differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import rows_with_keys

def _digest(columns: list[str]) -> Column:
    """A hash of a row in which a NULL differs from any value and from a NULL elsewhere."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def table_difference(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key whose record differs between ``before`` and ``after`` in values or copies.

    ``rows_before`` and ``rows_after`` count the record's copies. ``changed_columns`` names the columns
    whose values differ, if both tables have the record. Rows with equal keys are copies of one
    record; values are compared exactly, and NULL equals only NULL.

    Records are first compared by their number of copies and a hash, so that only keys and hashes of
    all rows are shuffled. Whole rows are shuffled for the records whose hashes differ.
    """
    columns = before.columns
    sides = [table.select(*columns, F.lit(i).alias("_side")) for i, table in enumerate((before, after))]
    old, new = F.col("_side") == 0, F.col("_side") == 1
    digests = [side.select(*keys, "_side", _digest(columns).alias("digest")) for side in sides]
    records = (
        digests[0]
        .unionByName(digests[1])
        .groupBy(*keys)
        .agg(
            F.count_if(old).alias("rows_before"),
            F.count_if(new).alias("rows_after"),
            F.min(F.when(old, F.col("digest"))).alias("old"),
            F.min(F.when(new, F.col("digest"))).alias("new"),
        )
        .where((F.col("rows_before") != F.col("rows_after")) | (F.col("old") != F.col("new")))
    )
    changed = records.where(F.col("old") != F.col("new")).select(F.xxhash64(*keys))
    rows = [
        rows_with_keys(side, F.xxhash64(*keys), changed).select(*keys, "_side", _digest(columns).alias("digest"), F.struct(*columns).alias("row"))
        for side in sides
    ]
    # Of copies that differ, the one with the smallest hash stands for the record, as above.
    values = rows[0].unionByName(rows[1]).groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(
        F.min_by(F.when(old, F.col("row")), F.when(old, F.col("digest"))).alias("row_before"),
        F.min_by(F.when(new, F.col("row")), F.when(new, F.col("digest"))).alias("row_after"),
    )
    names = F.array_compact(F.array(*[F.when(~F.col("row_before")[c].eqNullSafe(F.col("row_after")[c]), F.lit(c)) for c in columns]))
    named = values.where("row_before is not null and row_after is not null").withColumn("names", names).drop("row_before", "row_after")
    same_key = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    compared = records.join(named, same_key, "left").select(
        *keys, "rows_before", "rows_after", F.coalesce("names", F.array().cast("array<string>")).alias("changed_columns")
    )
    return compared.where((F.col("rows_before") != F.col("rows_after")) | (F.size("changed_columns") > 0))
