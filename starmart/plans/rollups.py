"""The five rollups behind the eighteen reports.

Each report family first aggregates the fact on its narrow key (partial aggregation happens
map-side, so a hot key such as one best-selling product or the NULL store id shrinks to one row
per input partition), then left-joins its one dimension to the already-small rollup. The
rollup and the dimension are both hash-partitioned on the same key, so the join adds no shuffle.
Sums stay exact decimals here; reports convert them to doubles.

This equals join-then-aggregate because dimension keys are unique (checked before a star is
written) and a NULL fact key matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_iso_date
from starmart.functions.measures import exact_sum
from starmart.functions.names import full_name


def _money(fact: DataFrame, *keys) -> DataFrame:
    return fact.groupBy(*keys).agg(
        exact_sum("price").alias("revenue"),
        F.count("price").alias("priced"),
        F.count(F.lit(1)).alias("rows"),
    )


def product_rollup(fact: DataFrame, products: DataFrame) -> DataFrame:
    """product_id, product_name, product_category, revenue, priced, rows, rating_sum, rated, reviewed."""
    agg = fact.groupBy("product_id").agg(
        exact_sum("price").alias("revenue"),
        F.count("price").alias("priced"),
        F.count(F.lit(1)).alias("rows"),
        exact_sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
        F.count("review_id").alias("reviewed"),
    )
    dim = products.select("product_id", "product_name", "product_category")
    return agg.join(dim, "product_id", "left")


def customer_rollup(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """customer_id, customer_name, country, revenue, priced, rows."""
    dim = customers.select("customer_id", "first_name", "last_name", "country")
    joined = _money(fact, "customer_id").join(dim, "customer_id", "left")
    return joined.select(
        "customer_id",
        full_name("first_name", "last_name").alias("customer_name"),
        "country",
        "revenue",
        "priced",
        "rows",
    )


def month_rollup(fact: DataFrame) -> DataFrame:
    """year, month, revenue, priced, rows; unreadable dates form the NULL group."""
    day = parse_iso_date(F.col("order_date"))
    dated = fact.select(F.year(day).alias("year"), F.month(day).alias("month"), "price")
    return _money(dated, "year", "month")


def store_rollup(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """store_id, store_name, store_city, store_state, revenue, priced, rows."""
    dim = stores.select("store_id", "store_name", "store_city", "store_state")
    return _money(fact, "store_id").join(dim, "store_id", "left")


def supplier_rollup(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """supplier_id, supplier_name, seller_country, revenue, priced, rows."""
    dim = suppliers.select("supplier_id", "seller_first_name", "seller_last_name", "seller_country")
    joined = _money(fact, "supplier_id").join(dim, "supplier_id", "left")
    return joined.select(
        "supplier_id",
        full_name("seller_first_name", "seller_last_name").alias("supplier_name"),
        "seller_country",
        "revenue",
        "priced",
        "rows",
    )
