"""Flat staging rows to a star schema: four dimensions and one sales fact.

Dimensions keep no history; every build derives them from all staging rows, repeats included.

* ``dim_products`` / ``dim_customers``: one row per source id (NULL is an id of its own); when an
  id's rows disagree, the row with the smallest attribute tuple survives.
* ``dim_stores`` / ``dim_suppliers``: one row per distinct attribute tuple (NULLs equal), keyed
  by a content hash. "Suppliers" are the sellers who made the sales.
* ``fact_sales``: one row per staging row. Store and seller ids are the same content hash,
  computed on the sale row itself, so building the fact needs no join and no shuffle; a tuple
  with a NULL part gets a NULL id (it matches no dimension row), unless ``null_safe``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import strict_tuple_key, tuple_key
from starmart.operators.survivors import first_by_values
from starmart.schemas import SELLER_ATTRIBUTES, STORE_ATTRIBUTES

STAR_TABLES = ["dim_products", "dim_customers", "dim_stores", "dim_suppliers", "fact_sales"]


@dataclass(frozen=True)
class Star:
    fact: DataFrame
    products: DataFrame
    customers: DataFrame
    stores: DataFrame
    suppliers: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_products": self.products,
            "dim_customers": self.customers,
            "dim_stores": self.stores,
            "dim_suppliers": self.suppliers,
            "fact_sales": self.fact,
        }


def dim_products(staging: DataFrame) -> DataFrame:
    rows = staging.select(
        F.col("sale_product_id").cast("bigint").alias("product_id"),
        "product_name",
        "product_category",
        F.col("product_price").cast("double").alias("product_price"),
    )
    return first_by_values(rows, ["product_id"], ["product_name", "product_category", "product_price"])


def dim_customers(staging: DataFrame) -> DataFrame:
    rows = staging.select(
        F.col("sale_customer_id").cast("bigint").alias("customer_id"),
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        F.col("customer_country").alias("country"),
    )
    return first_by_values(rows, ["customer_id"], ["first_name", "last_name", "country"])


def _keyed_distinct(staging: DataFrame, attributes: list[str], key: str) -> DataFrame:
    return staging.select(*attributes).distinct().withColumn(key, tuple_key(*attributes))


def dim_stores(staging: DataFrame) -> DataFrame:
    return _keyed_distinct(staging, STORE_ATTRIBUTES, "store_id")


def dim_suppliers(staging: DataFrame) -> DataFrame:
    return _keyed_distinct(staging, SELLER_ATTRIBUTES, "supplier_id")


def fact_sales(staging: DataFrame, null_safe: bool = False) -> DataFrame:
    key = tuple_key if null_safe else strict_tuple_key
    return staging.select(
        F.col("sale_product_id").cast("bigint").alias("product_id"),
        F.col("sale_customer_id").cast("bigint").alias("customer_id"),
        key(*STORE_ATTRIBUTES).alias("store_id"),
        key(*SELLER_ATTRIBUTES).alias("supplier_id"),
        F.col("product_price").cast("double").alias("price"),
        F.col("product_rating").cast("double").alias("rating"),
        F.col("product_reviews").cast("int").alias("review_id"),
        F.col("sale_date").alias("order_date"),
    )


def build_star(staging: DataFrame) -> Star:
    return Star(
        fact=fact_sales(staging),
        products=dim_products(staging),
        customers=dim_customers(staging),
        stores=dim_stores(staging),
        suppliers=dim_suppliers(staging),
    )
