"""Load the star into tables that were declared beforehand, with their column order and types."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_iso_date
from starmart.operators.ranking import serial_ids
from starmart.plans.star import Star
from starmart.schemas import conform
from starmart.session import computed
from starmart.sources.sinks import CatalogSink

#: Declared columns of each table. The first one is its key.
DECLARED_STAR = {
    "dim_products": "product_id bigint, product_name string, product_category string, product_price double",
    "dim_customers": "customer_id bigint, first_name string, last_name string, country string",
    "dim_stores": "store_id bigint, store_name string, store_city string, store_state string, store_country string, "
    "store_phone string, store_email string",
    "dim_suppliers": "supplier_id bigint, seller_first_name string, seller_last_name string, seller_email string, "
    "seller_country string",
    "fact_sales": "id bigint, product_id bigint, customer_id bigint, store_id bigint, supplier_id bigint, price double, "
    "rating double, review_id int, order_date date",
}
REJECTED = {"rejected_rows": "table_name string, reason string, row string"}


def _split(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows with a key, the others as rejected rows)."""
    key = DECLARED_STAR[table].split(" ")[0]
    rejected = rows.where(F.col(key).isNull()).select(
        F.lit(table).alias("table_name"), F.lit(f"{key} missing").alias("reason"), F.to_json(F.struct("*")).alias("row")
    )
    return rows.where(F.col(key).isNotNull()), rejected


def load_declared_star(star: Star, sink: CatalogSink) -> DataFrame:
    """Declare the five tables where they are missing, empty them and fill them from ``star``.

    Columns are matched by name and cast to the declared types. Sales get serial ids and real dates.
    Dimension rows without a key are listed in ``rejected_rows``. All tables are computed before the
    first one is emptied; if storing one then fails, all get their earlier rows back. Returns every
    column as read back, with the rows of its table and those where it is filled.
    """
    spark = star.fact.sparkSession
    sink.prepare(spark, DECLARED_STAR | REJECTED)
    sales = serial_ids(star.fact, "id").withColumn("order_date", parse_iso_date(F.col("order_date")))
    kept, rejected = {}, []
    for table, rows in (star.tables() | {"fact_sales": sales}).items():
        kept[table], refused = _split(rows, table)
        rejected.append(refused)
    kept["rejected_rows"] = rejected[0]
    for refused in rejected[1:]:
        kept["rejected_rows"] = kept["rejected_rows"].unionByName(refused)

    with ExitStack() as folders:
        new = {t: folders.enter_context(computed(conform(rows, sink.declared(spark, t)))) for t, rows in kept.items()}
        earlier = {t: folders.enter_context(computed(sink.read(spark, t))) for t in new}
        try:
            for table, rows in new.items():
                sink.refill(rows, table, None)
        except Exception:
            for table, rows in earlier.items():
                sink.refill(rows, table, rows.schema)
            raise
    return filled_columns(spark, sink)


def filled_columns(spark: SparkSession, sink: CatalogSink) -> DataFrame:
    """Declared and filled columns of the loaded tables, one row per column."""
    found = []
    for table in DECLARED_STAR:
        rows = sink.read(spark, table)
        total, *filled = rows.agg(F.count(F.lit(1)), *[F.count(c) for c in rows.columns]).first()
        types = [field.dataType.simpleString() for field in rows.schema]
        found += [(table, *column, total) for column in zip(rows.columns, range(1, len(types) + 1), types, filled, strict=True)]
    schema = "table_name string, column_name string, position int, column_type string, filled_rows bigint, table_rows bigint"
    return spark.createDataFrame(found, schema).select("table_name", "column_name", "position", "column_type", "table_rows", "filled_rows")
