"""Distinct buyers of any span of months, from small monthly summaries.

Distinct counts can't be added up, but sketches of who bought can be merged. One HyperLogLog sketch
per month is stored, about 16 KB however many customers bought, and every span is answered from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_any_date
from starmart.session import computed, path_exists

#: 2**14 registers give a relative standard error of 0.8%, so that 5% is six of them away.
LOG_REGISTERS = 14
SUMMARY = "buyers binary, month date"


def monthly_buyers(sales: DataFrame) -> DataFrame:
    """(month, buyers): a sketch of the customer ids with a dated sale in each month."""
    month = F.trunc(parse_any_date(F.col("sale_date")), "month")
    bought = sales.select(month.alias("month"), F.col("sale_customer_id").cast("bigint").alias("customer_id")).dropna()
    return bought.groupBy("month").agg(F.hll_sketch_agg("customer_id", LOG_REGISTERS).alias("buyers"))


def add_sales(sales: DataFrame, path: str) -> None:
    """Merge the buyers of ``sales`` into the summaries stored at ``path``.

    Only the months of these sales are written again. Sales that were added before change nothing.
    """
    spark = sales.sparkSession
    new = monthly_buyers(sales)
    if path_exists(spark, path):
        stored = read_summaries(spark, path).join(new.select("month"), "month", "left_semi")
        new = new.unionByName(stored).groupBy("month").agg(F.hll_union_agg("buyers").alias("buyers"))
    with computed(new) as merged:
        writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(path)


def buyers_any_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct buyers of every span from one month with sales to the same or a later one."""
    later = summaries.select(F.col("month").alias("last_month"), "buyers")
    spans = summaries.select(F.col("month").alias("first_month")).join(later, F.col("first_month") <= F.col("last_month"))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spans.select("first_month", "last_month", F.hll_union_agg("buyers").over(so_far).alias("buyers"))
    return merged.select("first_month", "last_month", F.hll_sketch_estimate("buyers").cast("double").alias("approx_buyers"))
