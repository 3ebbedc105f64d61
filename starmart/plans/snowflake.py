"""Snowflaking: move repeated attribute text into keyed tables and refer to it by id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import tuple_key
from starmart.plans.star import Star
from starmart.sources.sinks import TableSink

COUNTRY_COLUMNS = ["customer_country", "seller_country", "store_country", "supplier_country"]


def text_id(c: str) -> Column:
    """Id of a text value in its snowflake table; NULL text has no id."""
    return F.when(F.col(c).isNotNull(), tuple_key(c))


def snowflake_categories(dim_products: DataFrame) -> DataFrame:
    """One keyed row per distinct non-NULL product category of the product dimension."""
    cats = dim_products.where(F.col("product_category").isNotNull()).select("product_category").distinct()
    return cats.select(tuple_key("product_category").alias("category_id"), "product_category")


def products_by_category_id(dim_products: DataFrame) -> DataFrame:
    """The product dimension with ``category_id`` in place of the category text."""
    return dim_products.select(
        "product_id", "product_name", text_id("product_category").alias("category_id"), "product_price"
    )


def snowflake_countries(staging: DataFrame) -> DataFrame:
    """One keyed row per distinct country text used by customers, sellers, stores or vendors."""
    uses = reduce(
        DataFrame.unionByName,
        [
            staging.select(F.col(c).alias("country"), F.lit(c).alias("used_in")).where(F.col("country").isNotNull())
            for c in COUNTRY_COLUMNS
        ],
    ).distinct()
    return uses.groupBy("country").agg(F.count(F.lit(1)).cast("int").alias("columns_used")).select(
        tuple_key("country").alias("country_id"), "country", "columns_used"
    )


def with_country_ids(df: DataFrame, country_col: str, id_col: str = "country_id") -> DataFrame:
    """Replace a country text column by its id in the country table (NULL stays NULL)."""
    cols = [text_id(country_col).alias(id_col) if c == country_col else F.col(c) for c in df.columns]
    return df.select(*cols)


#: Tables of the snowflake schema that refer to a lookup table, with the column that does.
REFERENCES = {"dim_products": "category_id", "dim_customers": "country_id", "dim_stores": "country_id", "dim_suppliers": "country_id"}


def build_snowflake(staging: DataFrame, star: Star) -> dict[str, DataFrame]:
    """The seven tables of the snowflake schema, lookup tables first and the fact last."""
    return {
        "categories": snowflake_categories(star.products),
        "countries": snowflake_countries(staging).drop("columns_used"),
        "dim_products": products_by_category_id(star.products),
        "dim_customers": with_country_ids(star.customers, "country"),
        "dim_stores": with_country_ids(star.stores, "store_country"),
        "dim_suppliers": with_country_ids(star.suppliers, "seller_country"),
        "fact_sales": star.fact,
    }


def write_snowflake(staging: DataFrame, star: Star, sink: TableSink) -> DataFrame:
    """Write the snowflake schema and count, for each table, its rows and those without a reference."""
    spark, counts = staging.sparkSession, []
    for name, rows in build_snowflake(staging, star).items():
        sink.replace(rows, name)
        missing = F.count_if(F.col(REFERENCES[name]).isNull()) if name in REFERENCES else F.lit(0)
        counts.append((name, *sink.read(spark, name).agg(F.count(F.lit(1)), missing).first()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint, rows_without_reference bigint")
