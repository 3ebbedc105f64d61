"""Market baskets: what customers buy on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_any_date

#: Products of a basket that one task pairs with the whole basket.
PART_PRODUCTS = 1000


def products_bought_together(staging: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Pairs of products that share a basket, with the baskets of both and of each, and ``lift``.

    A basket is everything that one customer id bought on one date; a product counts once in it.
    Lift is how many times more baskets hold both products than if they were bought independently.
    Sales without a customer id, product id or readable date are left out.

    The two sides of the join meet by basket and part. Only baskets of more than ``part_products``
    have several parts: one side is dealt to them and the other copied to each, so that tasks share
    the pairs of a wholesale buyer.
    """
    bought = staging.select(
        F.col("sale_customer_id").cast("bigint").alias("customer_id"),
        parse_any_date(F.col("sale_date")).alias("day"),
        F.col("sale_product_id").cast("bigint").alias("product"),
    )
    baskets = bought.dropna().distinct()
    size = F.count(F.lit(1)).over(Window.partitionBy("customer_id", "day"))
    sized = baskets.withColumn("size", size).where("size > 1").withColumn("parts", F.ceil(F.col("size") / F.lit(part_products)))
    dealt = sized.select("customer_id", "day", F.pmod(F.xxhash64("product"), "parts").alias("part"), F.col("product").alias("product_a"))
    copied = sized.select(
        "customer_id", "day", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), F.col("product").alias("product_b")
    )
    pairs = dealt.join(copied, ["customer_id", "day", "part"]).where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both"))
    each = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("baskets"))
    total = baskets.select("customer_id", "day").distinct().agg(F.count(F.lit(1))).scalar()
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        counted.join(each.select(F.col("product").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
        .join(each.select(F.col("product").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
        .select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", (F.col("baskets_both") * total / expected).alias("lift"))
    )
