"""Keep one deterministic row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_values(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (NULL is a key of its own) carrying the smallest ``values`` tuple.

    Tuples compare column by column, NULL smallest, strings by code point. Rows are first reduced to
    distinct ones, which Spark does by hashing and before the shuffle; ``min`` over a struct sorts
    its input, so it only gets what is left.
    """
    packed = df.select(*keys, *values).distinct().groupBy(*keys).agg(F.min(F.struct(*values)).alias("_survivor"))
    return packed.select(*keys, *[F.col("_survivor")[v].alias(v) for v in values])
