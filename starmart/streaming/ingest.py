"""Structured Streaming jobs: fact ingest, running month and store-day totals, landed-file ingest.

Every job reads its input as a file stream, keeps its progress in a checkpoint folder and writes
each micro-batch through ``foreachBatch`` into a folder named by the batch id. A batch that is
replayed after a stop overwrites its own folder, so output is exactly-once; a restart resumes
from the checkpoint and neither loses nor repeats input. Jobs run with
``trigger(availableNow=True)``: they process everything that has arrived, in batches, then stop;
scheduling them repeatedly (or using a processing-time trigger) keeps them current.

Running totals use streaming aggregation without a watermark, so late rows always update their
group. Each batch emits the new totals of the groups it touched (update mode); the current
report is the latest emitted row per group. For state that grows with the data (store-day
groups), configure the RocksDB state store provider on the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import parse_iso_date
from starmart.functions.keys import tuple_key
from starmart.functions.measures import exact_sum, to_double
from starmart.plans.star import fact_sales
from starmart.schemas import SELLER_ATTRIBUTES, STAGING_COLUMN_NAMES, STORE_ATTRIBUTES, staging_ddl
from starmart.session import path_exists
from starmart.sources import landing as landed

BATCH = "batch_id"


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table as a file stream; a folder is watched as is, a single file via its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Store one micro-batch's rows under ``root/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(_join(root, f"{BATCH}={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All stored batches of ``root`` with their ``batch_id``; empty if none was written."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema + f", {BATCH} bigint")
    return spark.read.parquet(root)


def latest_per_key(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row of the latest batch for every key (NULL is a key of its own)."""
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process everything that has arrived, batch by batch, then stop; raise if the query failed."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --- the sales fact ------------------------------------------------------------------------

STORE_DIM = ", ".join(f"{c} string" for c in STORE_ATTRIBUTES) + ", store_id bigint"
SELLER_DIM = ", ".join(f"{c} string" for c in SELLER_ATTRIBUTES) + ", supplier_id bigint"
#: Staging columns that the fact and the two dimensions are made of.
FACT_SOURCE = [
    "sale_product_id", "sale_customer_id", "product_price", "product_rating", "product_reviews", "sale_date",
    *STORE_ATTRIBUTES, *SELLER_ATTRIBUTES,
]
FACT_DDL = (
    "product_id bigint, customer_id bigint, store_id bigint, supplier_id bigint, price double, "
    "rating double, review_id int, order_date string"
)


def fact_ingest(staging_stream: DataFrame, out: str) -> None:
    """Append fact rows for every arriving batch and extend the store and seller dimensions.

    Ids are content hashes of the natural keys, so a tuple keeps its id forever and equal tuples
    always share one; extending a dimension adds the batch's tuples not stored by earlier
    batches and never renumbers a member. Each of the three outputs reads the batch's files anew, only
    and only the columns that they need, so that no batch has to be held whole.
    """
    spark = staging_stream.sparkSession
    fact_root, stores_root, sellers_root = _join(out, "fact_sales"), _join(out, "dim_stores"), _join(out, "dim_suppliers")

    def extend(batch: DataFrame, root: str, attrs: list[str], key: str, ddl: str, batch_id: int) -> None:
        seen = read_batches(spark, root, ddl).where(F.col(BATCH) < batch_id).select(key)
        fresh = batch.select(*attrs).distinct().withColumn(key, tuple_key(*attrs)).join(seen, key, "left_anti")
        write_batch(fresh, root, batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(fact_sales(batch), fact_root, batch_id)
        extend(batch, stores_root, STORE_ATTRIBUTES, "store_id", STORE_DIM, batch_id)
        extend(batch, sellers_root, SELLER_ATTRIBUTES, "supplier_id", SELLER_DIM, batch_id)

    run_to_end(staging_stream.select(*FACT_SOURCE), _join(out, "_checkpoint"), handle)


def fact_table(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, _join(out, "fact_sales"), FACT_DDL).drop(BATCH)


# --- running totals ------------------------------------------------------------------------


def _totals(stream: DataFrame, checkpoint: str, changes: str) -> None:
    run_to_end(stream, checkpoint, lambda df, bid: write_batch(df, changes, bid), output_mode="update")


def monthly_revenue(staging_stream: DataFrame, out: str) -> None:
    """Keep month revenue and sales current; late rows update their month, nothing is dropped."""
    day = parse_iso_date(F.col("sale_date"))
    totals = (
        staging_stream.select(F.year(day).alias("year"), F.month(day).alias("month"), "product_price")
        .groupBy("year", "month")
        .agg(exact_sum("product_price").alias("revenue"), F.count(F.lit(1)).alias("orders_count"))
    )
    _totals(totals, _join(out, "_checkpoint"), _join(out, "changes"))


def monthly_revenue_table(spark: SparkSession, out: str) -> DataFrame:
    changes = read_batches(spark, _join(out, "changes"), "year int, month int, revenue decimal(38,10), orders_count bigint")
    latest = latest_per_key(changes, ["year", "month"], ["revenue", "orders_count"])
    return latest.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        to_double("revenue").alias("total_revenue"),
        F.col("orders_count").cast("bigint").alias("orders_count"),
    )


def store_daily_revenue(staging_stream: DataFrame, out: str) -> None:
    """Keep revenue and sales per store name and calendar day current, in one-day windows."""
    day = parse_iso_date(F.col("sale_date"))
    dated = staging_stream.select("store_name", day.alias("day"), "product_price").where(
        F.col("day").isNotNull() & F.col("store_name").isNotNull()
    )
    totals = dated.groupBy("store_name", F.window(F.col("day").cast("timestamp_ntz"), "1 day").alias("w")).agg(
        exact_sum("product_price").alias("revenue"), F.count(F.lit(1)).alias("sales")
    )
    flat = totals.select("store_name", F.col("w.start").cast("date").alias("sale_day"), "revenue", "sales")
    _totals(flat, _join(out, "_checkpoint"), _join(out, "changes"))


def store_daily_revenue_table(spark: SparkSession, out: str) -> DataFrame:
    changes = read_batches(spark, _join(out, "changes"), "store_name string, sale_day date, revenue decimal(38,10), sales bigint")
    latest = latest_per_key(changes, ["store_name", "sale_day"], ["revenue", "sales"])
    return latest.select("store_name", "sale_day", to_double("revenue").alias("revenue"), F.col("sales").cast("bigint"))


# --- landed files --------------------------------------------------------------------------

DELIVERY_DDL = "file_name string, received_at timestamp_ntz"


def landing_ingest(landing_stream: DataFrame, out: str) -> None:
    """Parse arriving deliveries; store the rows of clean ones and list the rejected ones.

    Each delivery is parsed once per batch (the parsed records are persisted for the three
    outputs). Which delivery of a file counts is decided when the table is read: the clean
    delivery with the latest ``received_at``, so a corrected re-send replaces the file's rows
    and an identical one changes nothing.
    """
    root_rows, root_ok, root_bad = _join(out, "rows"), _join(out, "accepted"), _join(out, "rejected")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select(
            "file_name",
            "received_at",
            landed._let(
                landed.file_records(F.col("body")),
                lambda r: F.struct(r.alias("records"), (~F.exists(r, landed.record_is_bad)).alias("clean")),
            ).alias("p"),
        ).select("file_name", "received_at", "p.records", "p.clean").persist()
        try:
            write_batch(parsed.where("clean").select("file_name", "received_at"), root_ok, batch_id)
            bad = parsed.where(~F.col("clean")).select(
                "file_name",
                "received_at",
                F.size(F.filter("records", landed.record_is_bad)).cast("bigint").alias("bad_records"),
            )
            write_batch(bad, root_bad, batch_id)
            records = parsed.where("clean").select("file_name", "received_at", F.explode("records").alias("fields"))
            rows = landed.typed_rows(records, keep=("received_at",))
            write_batch(rows, root_rows, batch_id)
        finally:
            parsed.unpersist()

    run_to_end(landing_stream, _join(out, "_checkpoint"), handle)


def landed_staging(spark: SparkSession, staging: DataFrame, out: str) -> DataFrame:
    """Starting staging plus the rows of each landed file's latest clean delivery."""
    accepted = read_batches(spark, _join(out, "accepted"), DELIVERY_DDL)
    winners = accepted.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    rows = read_batches(spark, _join(out, "rows"), staging_ddl() + ", received_at timestamp_ntz")
    current = rows.join(
        winners.select(F.col("file_name").alias("extract_file"), "received_at"), ["extract_file", "received_at"], "left_semi"
    )
    return staging.select(*STAGING_COLUMN_NAMES).unionByName(current.select(*STAGING_COLUMN_NAMES))


def rejected_deliveries(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, _join(out, "rejected"), DELIVERY_DDL + ", bad_records bigint").drop(BATCH)
