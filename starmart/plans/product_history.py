"""Product dimension with history: which name, category and price a product had on which days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_any_date
from starmart.operators.survivors import first_by_values

STATE = ["product_name", "product_category", "product_price"]


def dim_products_history(staging: DataFrame) -> DataFrame:
    """One row per product and version: a run of sale days on which the product looked the same.

    A day's state is its smallest attribute tuple, as in the product dimension. Each state holds
    until the day before the next version; a state that returns starts a new version. Sales without
    a product id or a readable date are left out. Sales shrink to one row per product and day before
    days are compared, so a best-seller's history is no longer than the calendar.
    """
    rows = staging.where(F.col("sale_product_id").isNotNull()).select(
        F.col("sale_product_id").cast("bigint").alias("product_id"),
        parse_any_date(F.col("sale_date")).alias("day"),
        "product_name",
        "product_category",
        F.col("product_price").cast("double").alias("product_price"),
    )
    days = first_by_values(rows.where(F.col("day").isNotNull()), ["product_id", "day"], STATE)
    by_day = Window.partitionBy("product_id").orderBy("day")
    state = F.struct(*STATE)
    # The first day has no day before it, and a struct never equals NULL.
    starts = days.withColumn("same", state.eqNullSafe(F.lag(state).over(by_day))).where(~F.col("same"))
    return starts.select(
        "product_id",
        F.row_number().over(by_day).alias("version"),
        *STATE,
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"),
    )
