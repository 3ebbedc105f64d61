"""Loading landed CSV files into the staging table.

A landed file is *due* while no staging row carries its name in ``extract_file``. Staging itself
is the record of what was loaded, so a rerun, or a restart after a stop at any point, finds
exactly the files that still need loading and never adds a file twice.

:func:`append_due_files` is the durable form: it appends the due clean files to a staging table
stored as a folder of Parquet files and logs each loaded file and delivery. The appended rows
are hash-partitioned on the file name before writing, so each landed file is written by exactly
one task; a task's output becomes visible as a whole when the job commits, which makes each
file one unit even if the job stops during its commit.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import STAGING_COLUMN_NAMES
from starmart.session import path_exists
from starmart.sources.landing import latest_deliveries, load_files

RUN_LIST = "file_name string, received_at timestamp_ntz, started_at timestamp_ntz"


def loaded_file_names(staging: DataFrame) -> DataFrame:
    return staging.select(F.col("extract_file").alias("file_name")).distinct()


def due_files(staging: DataFrame, landing: DataFrame) -> DataFrame:
    """Latest delivery of every landed file that staging does not yet hold."""
    return latest_deliveries(landing).join(loaded_file_names(staging), "file_name", "left_anti")


def with_due_files(staging: DataFrame, landing: DataFrame) -> DataFrame:
    """Staging after one load: every existing row plus the rows of each due clean file."""
    new_rows = load_files(due_files(staging, landing))
    return staging.select(*STAGING_COLUMN_NAMES).unionByName(new_rows)


def with_landed_files(staging: DataFrame, landing: DataFrame) -> DataFrame:
    """Every staging row plus the rows of each clean landed file (latest delivery)."""
    return staging.select(*STAGING_COLUMN_NAMES).unionByName(load_files(latest_deliveries(landing)))


def append_due_files(
    spark: SparkSession,
    staging_path: str,
    landing: DataFrame,
    log_path: str,
    partitions: int | None = None,
    loaded_before: DataFrame | None = None,
) -> dict[str, int]:
    """Append each due clean landed file to the Parquet staging table at ``staging_path``.

    Files with rows in ``loaded_before``, staging rows kept elsewhere, are not due either.

    Returns counts of the files appended, the rows appended and the due files skipped because
    they hold a bad record (those stay due). The run first stores its list of due deliveries in
    a folder of its own next to the log, then appends their rows, then appends one log row per
    loaded file (file, delivery, rows, run) to ``log_path``. Files found in staging without a
    log row, which a stop between the append and the log leaves behind, are logged first.
    """
    run_id = uuid.uuid4().hex
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    staging = spark.read.parquet(staging_path)
    _log_unlogged(spark, staging, log_path, run_id + "-recovered", now)

    # Stored rather than cached: appending to staging refreshes every cached plan that reads it.
    run_dir = log_path.rstrip("/") + "_runs/" + run_id
    files = staging.select("extract_file")
    if loaded_before is not None:
        files = files.unionByName(loaded_before.select("extract_file"))
    started = F.lit(now).cast("timestamp_ntz").alias("started_at")
    due_files(files, landing).select("file_name", F.col("received_at").cast("timestamp_ntz"), started).write.parquet(run_dir)
    due = spark.read.schema(RUN_LIST).parquet(run_dir).drop("started_at")

    deliveries = landing.join(due, ["file_name", "received_at"], "left_semi")
    new_rows = load_files(deliveries.select("file_name", "received_at", "body"))
    n = partitions or spark.sparkContext.defaultParallelism
    new_rows.repartition(n, "extract_file").write.mode("append").parquet(staging_path)

    appended = (
        spark.read.parquet(staging_path)
        .join(due.select(F.col("file_name").alias("extract_file"), "received_at"), "extract_file")
        .groupBy("extract_file", "received_at")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("extract_file").alias("file_name"),
            "received_at",
            "rows",
            F.lit(run_id).alias("run_id"),
            F.lit(now).cast("timestamp_ntz").alias("loaded_at"),
        )
    )
    appended.write.mode("append").parquet(log_path)
    logged = spark.read.parquet(log_path).where(F.col("run_id") == run_id)
    totals = logged.agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows")).first()
    files = int(totals["files"] or 0)
    return {"files_appended": files, "rows_appended": int(totals["rows"] or 0), "files_rejected": due.count() - files}


def _log_unlogged(spark: SparkSession, staging: DataFrame, log_path: str, run_id: str, now: datetime.datetime) -> None:
    """Log the files that a stopped run appended, with the delivery that it had listed for them.

    A loaded file is never due again, so the last run that lists it is the one that loaded it.
    """
    runs = log_path.rstrip("/") + "_runs"
    if not path_exists(spark, runs):
        return
    listed = (
        spark.read.schema(RUN_LIST)
        .parquet(runs + "/*")
        .groupBy("file_name")
        .agg(F.max_by("received_at", "started_at").alias("received_at"))
    )
    if path_exists(spark, log_path):
        listed = listed.join(spark.read.parquet(log_path).select("file_name"), "file_name", "left_anti")
    rows = staging.groupBy(F.col("extract_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
    recovered = listed.join(rows, "file_name").select(
        "file_name",
        "received_at",
        "rows",
        F.lit(run_id).alias("run_id"),
        F.lit(now).cast("timestamp_ntz").alias("loaded_at"),
    )
    recovered.write.mode("append").parquet(log_path)
