"""Column layouts of the staging extract, the star schema and the report tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 50 extract columns in CSV order, with their staging types.
STAGING_COLUMNS: list[tuple[str, str]] = [
    ("id", "int"),
    ("customer_first_name", "string"),
    ("customer_last_name", "string"),
    ("customer_age", "int"),
    ("customer_email", "string"),
    ("customer_country", "string"),
    ("customer_postal_code", "string"),
    ("customer_pet_type", "string"),
    ("customer_pet_name", "string"),
    ("customer_pet_breed", "string"),
    ("seller_first_name", "string"),
    ("seller_last_name", "string"),
    ("seller_email", "string"),
    ("seller_country", "string"),
    ("seller_postal_code", "string"),
    ("product_name", "string"),
    ("product_category", "string"),
    ("product_price", "double"),
    ("product_quantity", "int"),
    ("sale_date", "string"),
    ("sale_customer_id", "bigint"),
    ("sale_seller_id", "bigint"),
    ("sale_product_id", "bigint"),
    ("sale_quantity", "int"),
    ("sale_total_price", "double"),
    ("store_name", "string"),
    ("store_location", "string"),
    ("store_city", "string"),
    ("store_state", "string"),
    ("store_country", "string"),
    ("store_phone", "string"),
    ("store_email", "string"),
    ("pet_category", "string"),
    ("product_weight", "double"),
    ("product_color", "string"),
    ("product_size", "string"),
    ("product_brand", "string"),
    ("product_material", "string"),
    ("product_description", "string"),
    ("product_rating", "double"),
    ("product_reviews", "int"),
    ("product_release_date", "string"),
    ("product_expiry_date", "string"),
    ("supplier_name", "string"),
    ("supplier_contact", "string"),
    ("supplier_email", "string"),
    ("supplier_phone", "string"),
    ("supplier_address", "string"),
    ("supplier_city", "string"),
    ("supplier_country", "string"),
]

EXTRACT_COLUMN_NAMES = [name for name, _ in STAGING_COLUMNS]
STAGING_COLUMN_NAMES = EXTRACT_COLUMN_NAMES + ["extract_file"]

STORE_ATTRIBUTES = ["store_city", "store_name", "store_state", "store_country", "store_email", "store_phone"]
SELLER_ATTRIBUTES = ["seller_first_name", "seller_last_name", "seller_email", "seller_country"]

# Declared layouts of the star tables and reports, as DDL strings.
STAR_DDL = {
    "dim_products": "product_id bigint, product_name string, product_category string, product_price double",
    "dim_customers": "customer_id bigint, first_name string, last_name string, country string",
    "dim_stores": "store_city string, store_name string, store_state string, store_country string, "
    "store_email string, store_phone string, store_id bigint",
    "dim_suppliers": "seller_first_name string, seller_last_name string, seller_email string, "
    "seller_country string, supplier_id bigint",
    "fact_sales": "product_id bigint, customer_id bigint, store_id bigint, supplier_id bigint, "
    "price double, rating double, review_id int, order_date string",
}


def staging_ddl() -> str:
    return ", ".join(f"{n} {t}" for n, t in STAGING_COLUMNS) + ", extract_file string"


def staging_schema() -> T.StructType:
    return T.StructType.fromDDL(staging_ddl())


def schema_of(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Select and cast ``df`` to a declared layout, in declared column order."""
    if isinstance(schema, str):
        schema = schema_of(schema)
    cols: list[Column] = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)
