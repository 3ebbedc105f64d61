"""Revenue forecasts from trend and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_any_date
from starmart.functions.measures import exact_sum, to_double
from starmart.plans.star import Star


def revenue_forecast(star: Star, horizon: int = 12) -> DataFrame:
    """Monthly revenue of each product category for the ``horizon`` months after the last sale.

    ``trend`` is the least-squares line through a category's monthly revenue, level after a single
    month; ``seasonal`` is how far the same calendar month lay from the line on average. Every month
    from the first to the last dated sale of any category counts, with 0 where a category sold
    nothing. Sales are summed by product and month before they meet the product dimension. What
    follows has one row per category and month.
    """
    day = parse_any_date(F.col("order_date"))
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month_index")
    sales = star.fact.select("product_id", month, "price").where(F.col("month_index").isNotNull())
    per_product = sales.groupBy("product_id", "month_index").agg(exact_sum("price").alias("revenue"))
    products = star.products.select("product_id", "product_category")
    monthly = per_product.join(products, "product_id", "left").groupBy("product_category", "month_index").agg(F.sum("revenue").alias("revenue"))

    first, last = monthly.agg(F.min("month_index")).scalar(), monthly.agg(F.max("month_index")).scalar()
    calendar = monthly.select("product_category").distinct().select(
        "product_category", F.explode(F.sequence(first, last + horizon)).alias("month_index"), F.lit(None).cast("decimal(38,10)").alias("revenue")
    )
    filled = monthly.unionByName(calendar).groupBy("product_category", "month_index").agg(F.sum("revenue").alias("revenue"))
    # Months to come have no revenue, which regression and means pass over.
    x = F.col("month_index") - first
    known = F.when(F.col("month_index") <= last, F.coalesce(to_double("revenue"), F.lit(0.0)))
    history = filled.select("product_category", "month_index", (F.col("month_index") > last).alias("ahead"), x.alias("x"), known.alias("y"))
    category = Window.partitionBy("product_category")
    line = F.coalesce(F.regr_slope("y", "x").over(category) * F.col("x") + F.regr_intercept("y", "x").over(category), F.avg("y").over(category))
    fitted = history.withColumn("line", line)
    same_month = Window.partitionBy("product_category", F.col("month_index") % 12)
    seasonal = F.coalesce(F.avg(F.col("y") - F.col("line")).over(same_month), F.lit(0.0))
    return (
        fitted.withColumn("season", seasonal)
        .where("ahead")
        .select(
            "product_category",
            F.floor(F.col("month_index") / 12).cast("int").alias("year"),
            (F.col("month_index") % 12 + 1).cast("int").alias("month"),
            F.round("line", 4).alias("trend"),
            F.round("season", 4).alias("seasonal"),
            F.round(F.col("line") + F.col("season"), 4).alias("forecast"),
        )
    )
