"""Approximate reports for large data, each with a stated error bound.

They use mergeable sketches, built per partition and merged before the final step: HyperLogLog++
(``approx_count_distinct``) for distinct counts and Greenwald-Khanna quantile summaries
(``percentile_approx``) for percentiles. A sketch has a fixed size per group, so a hot group
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans import rollups
from starmart.plans.star import Star
from starmart.schemas import STAGING_COLUMN_NAMES

# Relative standard deviation asked of HyperLogLog++: 1%, so a 5% error is five deviations away.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / PERCENTILE_ACCURACY, here 0.1% of n.
PERCENTILE_ACCURACY = 1000


def approx_customers_by_country(star: Star) -> DataFrame:
    """Estimated distinct buying customers per country of the customer dimension."""
    rows = rollups.customer_rollup(star.fact, star.customers)
    return rows.groupBy("country").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers")
    )


def approx_store_check_percentiles(star: Star) -> DataFrame:
    """Approximate median and 90th-percentile sale price per store (stores with a price)."""
    sketch = star.fact.groupBy("store_id").agg(
        F.percentile_approx("price", [0.5, 0.9], PERCENTILE_ACCURACY).alias("q")
    )
    located = sketch.where(F.col("q").isNotNull()).join(
        star.stores.select("store_id", "store_name", "store_city", "store_state"), "store_id", "left"
    )
    return located.select(
        "store_id",
        "store_name",
        "store_city",
        "store_state",
        F.col("q")[0].alias("median_price"),
        F.col("q")[1].alias("p90_price"),
    )


def approx_top_products(staging: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all sale rows, with their row counts.

    One count per product over all rows, combined before the shuffle, gives both the counts and
    their total, so no sample is needed and the result is exact.
    """
    counts = staging.groupBy(F.col("sale_product_id").cast("bigint").alias("product_id")).count()
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("product_id").isNotNull() & (F.col("count") >= F.lit(share) * total)).select(
        "product_id", F.col("count").cast("double").alias("est_sales")
    )


def approx_source_profile(staging: DataFrame) -> DataFrame:
    """Exact row and NULL counts and estimated distinct values of every staging column.

    Values are unpivoted into (column, value text) pairs and each column gets one sketch, so the
    aggregation buffer holds one sketch per column group rather than one very wide row. Doubles
    are normalised so -0.0 and 0.0 count as one value.
    """
    cols = [c for c in STAGING_COLUMN_NAMES if c in staging.columns]
    types = dict(staging.dtypes)
    counts = staging.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in cols])
    nulls = counts.unpivot(["_rows"], cols, "column_name", "filled").select(
        "column_name", F.col("_rows").alias("row_count"), (F.col("_rows") - F.col("filled")).alias("null_count")
    )

    def as_text(c: str):
        col = F.col(c)
        if types[c] in ("double", "float"):
            col = col + F.lit(0.0)
        return col.cast("string").alias(c)

    pairs = staging.select(*[as_text(c) for c in cols]).unpivot([], cols, "column_name", "value")
    sketches = pairs.groupBy("column_name").agg(
        F.approx_count_distinct("value", DISTINCT_RSD).cast("double").alias("approx_distinct")
    )
    return nulls.join(sketches, "column_name", "left").select(
        "column_name", "row_count", "null_count", F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct")
    )
