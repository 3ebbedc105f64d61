"""Sales by every combination of year, product category and countries, for dashboards to read directly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_any_date
from starmart.functions.measures import exact_sum, to_double
from starmart.plans.star import Star

DIMENSIONS = ["year", "product_category", "customer_country", "store_country"]
#: Every set of the dimensions that vary within a customer starts one of these orders; each order is one sort.
ORDERS = [
    ["year", "product_category", "store_country"],
    ["product_category", "store_country", "year"],
    ["store_country", "year", "product_category"],
]


def _prefixes(order: list[str]) -> list[list[str]]:
    return [order[:n] for n in range(len(order) + 1)]


def _first_name(columns: list[str]) -> str:
    """Column that marks a customer's first row for each combination of ``columns``; a customer has one country."""
    return "_".join(["first", *[c for c in DIMENSIONS if c in columns and c != "customer_country"]])


def _is_first(shared: list[str], order: list[str]) -> Column:
    rows = Window.partitionBy("customer_id", *shared).orderBy(*(order[len(shared) :] or order))
    return F.col("customer_id").isNotNull() & (F.row_number().over(rows) == 1)


def sales_cube(star: Star) -> DataFrame:
    """Revenue, sales and distinct customers of each level: each subset of ``DIMENSIONS``.

    ``level`` names the subset's columns; the others are NULL, and within a level NULL is a value of
    its own. ``star`` should have the fact with ids for stores that lack an attribute.

    Sales are first summed by dimensions and customer. A customer counts once for each combination
    of values: on the first of the rows that share it. So customers become sums too, and only sums by
    dimensions, which are no more than the combinations that occur, are copied to the levels.
    """
    sales = star.fact.select(F.year(parse_any_date(F.col("order_date"))).alias("year"), "product_id", "customer_id", "store_id", "price")
    described = (
        sales.join(star.products.select("product_id", "product_category"), "product_id", "left")
        .join(star.customers.select("customer_id", F.col("country").alias("customer_country")), "customer_id", "left")
        .join(star.stores.select("store_id", "store_country"), "store_id", "left")
    )
    summed = described.groupBy(*DIMENSIONS, "customer_id").agg(exact_sum("price").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    subsets = [[c for i, c in enumerate(DIMENSIONS) if level >> i & 1] for level in range(1 << len(DIMENSIONS))]
    firsts = {_first_name(shared): _is_first(shared, order) for order in ORDERS for shared in _prefixes(order)}
    marked = summed
    for name, is_first in firsts.items():
        marked = marked.withColumn(name, is_first)
    sums = marked.groupBy(*DIMENSIONS).agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), *[F.count_if(F.col(name)).alias(name) for name in firsts]
    )
    copies = [F.struct(F.lit(",".join(s)).alias("level"), F.col(_first_name(s)).alias("customers")) for s in subsets]
    levels = sums.select(*DIMENSIONS, "revenue", "orders", F.inline(F.array(*copies)))
    inside = {c: F.when(F.array_contains(F.split("level", ","), c), F.col(c)) for c in DIMENSIONS}
    totals = levels.withColumns(inside).groupBy("level", *DIMENSIONS).agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders_count"), F.sum("customers").alias("customers_count")
    )
    return totals.select("level", *DIMENSIONS, to_double("revenue").alias("total_revenue"), "orders_count", "customers_count")
