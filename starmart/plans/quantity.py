"""The second star model: a fact with real dates, units sold and charged amounts.

Products carry brand, rating and review count; customers their e-mail and age; stores are keyed
by name, city and country; suppliers are the real vendors. Rows without a source id are left out
of the id-keyed dimensions. Ids of stores and vendors are content hashes, as in the first model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_iso_date
from starmart.functions.keys import strict_tuple_key, tuple_key
from starmart.functions.names import full_name
from starmart.operators.survivors import first_by_values

STORE_KEY = ["store_name", "store_city", "store_country"]
VENDOR_KEY = ["supplier_name", "supplier_country"]


def quantity_dim_products(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("sale_product_id").isNotNull()).select(
        F.col("sale_product_id").cast("bigint").alias("product_id"),
        "product_name",
        "product_category",
        "product_brand",
        "product_price",
        "product_rating",
        "product_reviews",
    )
    values = ["product_name", "product_category", "product_brand", "product_price", "product_rating", "product_reviews"]
    s = first_by_values(rows, ["product_id"], values)
    return s.select(
        "product_id",
        F.col("product_name").alias("name"),
        F.col("product_category").alias("category"),
        F.col("product_brand").alias("brand"),
        F.col("product_price").cast("decimal(18,2)").alias("price"),
        F.col("product_rating").cast("decimal(18,2)").alias("rating"),
        F.col("product_reviews").cast("int").alias("reviews"),
    )


def quantity_dim_customers(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("sale_customer_id").isNotNull()).select(
        F.col("sale_customer_id").cast("bigint").alias("customer_id"),
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_country",
        "customer_age",
    )
    values = ["customer_first_name", "customer_last_name", "customer_email", "customer_country", "customer_age"]
    s = first_by_values(rows, ["customer_id"], values)
    return s.select(
        "customer_id",
        full_name("customer_first_name", "customer_last_name").alias("full_name"),
        F.col("customer_email").alias("email"),
        F.col("customer_country").alias("country"),
        F.col("customer_age").cast("int").alias("age"),
    )


def _complete(cols: list[str]):
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def quantity_dim_stores(staging: DataFrame) -> DataFrame:
    tuples = staging.where(_complete(STORE_KEY)).select(*STORE_KEY).distinct()
    return tuples.select(
        tuple_key(*STORE_KEY).alias("store_id"),
        F.col("store_name").alias("name"),
        F.col("store_city").alias("city"),
        F.col("store_country").alias("country"),
    )


def quantity_dim_suppliers(staging: DataFrame) -> DataFrame:
    tuples = staging.where(_complete(VENDOR_KEY)).select(*VENDOR_KEY).distinct()
    return tuples.select(
        tuple_key(*VENDOR_KEY).alias("supplier_id"),
        F.col("supplier_name").alias("name"),
        F.col("supplier_country").alias("country"),
    )


def quantity_fact_sales(staging: DataFrame) -> DataFrame:
    """One row per staging row; ``sale_id`` is unique per row and computed without a shuffle."""
    return staging.select(
        F.monotonically_increasing_id().alias("sale_id"),
        parse_iso_date(F.col("sale_date")).alias("sale_date"),
        F.col("sale_product_id").cast("bigint").alias("product_id"),
        F.col("sale_customer_id").cast("bigint").alias("customer_id"),
        strict_tuple_key(*STORE_KEY).alias("store_id"),
        strict_tuple_key(*VENDOR_KEY).alias("supplier_id"),
        F.col("sale_quantity").cast("int").alias("quantity"),
        F.col("sale_total_price").cast("decimal(18,2)").alias("total_price"),
    )
