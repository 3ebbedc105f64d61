"""Reading CSV extract files in storage and tables of a JDBC database.

:func:`read_extract_files` loads extract files where they lie, with Spark's CSV reader: every
file matched by the paths or globs is split and parsed in parallel, and each row is tagged with
the name of its file. Like a database bulk copy, a record that does not fit the staging types
fails the whole read. Use :mod:`starmart.sources.landing` to judge each file on its own and keep
the clean ones.

:func:`read_jdbc_table` reads one database table. Given a numeric or date partition column and
its bounds, Spark issues ``num_partitions`` range queries in parallel instead of one query over
one connection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import EXTRACT_COLUMN_NAMES, STAGING_COLUMNS

# The CSV reader turns a field equal to ``nullValue`` into NULL, and by default that includes a
# quoted empty field. A NUL character never occurs in extract text, so with it as ``nullValue``
# only an unquoted empty field is NULL and a quoted empty field stays ''.
_NEVER_IN_TEXT = "\u0000"

STAGING_DDL = ", ".join(f"{name} {t}" for name, t in STAGING_COLUMNS)


def read_extract_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Typed staging rows of the headered CSV files at ``paths`` (files, folders or globs).

    Fields bind to the 50 staging columns by position, so header names are not checked.
    ``extract_file`` is the name of the row's file. A bad record raises an error when the
    result is computed. In a file whose records end in CR LF, the reader also turns CR LF line
    breaks inside quoted fields into LF.
    """
    reader = (
        spark.read.schema(STAGING_DDL)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NEVER_IN_TEXT)
        .option("mode", "FAILFAST")
    )
    rows = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return rows.select(*EXTRACT_COLUMN_NAMES, F.col("_metadata.file_name").alias("extract_file"))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` over JDBC; parallel range reads when a partition column is given.

    The bounds only decide how the column's range is cut into ``num_partitions`` strides; rows
    outside them are still read, by the first and last partitions.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
    return (
        spark.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )
