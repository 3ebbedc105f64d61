"""Reading the stored input tables of a source folder.

A source folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``. Reads are lazy,
so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGING = "pet_sale_extract"
LANDING = "landing_csv_files"
MANIFEST = "extract_manifest"


def table_path(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAGING)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MANIFEST)
