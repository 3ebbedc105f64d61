"""Table sinks: replace a named table's contents and read it back.

A sink maps table names to storage. Replacing a table first computes the new rows into a folder of
their own, so a failing computation leaves the old table as it was and isn't repeated. The table is
then overwritten (drop and recreate for catalog and JDBC tables). If storage fails there, the write
is retried once by emptying the table and inserting, which keeps the table's declared definition
(column types, keys, storage clauses). If that fails too, the error names the folder.

* :class:`PathSink`: one folder per table under a root, in a file format (Parquet by default).
* :class:`CatalogSink`: tables of the session catalog, in a database.
* :class:`JdbcSink`: tables of a JDBC database; the driver jar is supplied by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.session import computed


class TableSink:
    def replace(self, df: DataFrame, name: str) -> None:
        """Make ``df`` the contents of table ``name``."""
        with computed(df) as rows:
            declared = self.declared(df.sparkSession, name)
            try:
                self.overwrite(rows, name)
            except Exception:
                self.refill(rows, name, declared)

    def declared(self, spark: SparkSession, name: str) -> StructType | None:
        """The columns that storage declares for the table; None if it has no definition."""
        return None

    def overwrite(self, rows: DataFrame, name: str) -> None:
        raise NotImplementedError

    def refill(self, rows: DataFrame, name: str, declared: StructType | None) -> None:
        """Empty the table and insert ``rows``."""
        raise NotImplementedError

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        raise NotImplementedError

    def write_and_count(self, df: DataFrame, name: str) -> int:
        """Replace ``name`` with ``df`` and return the number of rows read back from storage."""
        self.replace(df, name)
        return self.read(df.sparkSession, name).count()


@dataclass(frozen=True)
class PathSink(TableSink):
    root: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.root.rstrip("/") + "/" + name

    def overwrite(self, rows: DataFrame, name: str) -> None:
        rows.write.format(self.fmt).options(**self.options).mode("overwrite").save(self.path(name))

    def refill(self, rows: DataFrame, name: str, declared: StructType | None) -> None:
        # A folder has no definition apart from its files, so this is a second overwrite.
        self.overwrite(rows, name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.format(self.fmt).options(**self.options).load(self.path(name))


@dataclass(frozen=True)
class CatalogSink(TableSink):
    database: str = "default"
    fmt: str = "parquet"

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def prepare(self, spark: SparkSession, layouts: dict[str, str], drop_existing: bool = False) -> None:
        """Create the database and an empty table per ``layouts`` entry (name to column DDL).

        With ``drop_existing`` every named table is dropped first, so stale contents and stale
        definitions go; otherwise tables that already exist are left as they are.
        """
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for name, columns in layouts.items():
            if drop_existing:
                spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns}) USING {self.fmt}")

    def declared(self, spark: SparkSession, name: str) -> StructType | None:
        return spark.table(self.qualified(name)).schema if spark.catalog.tableExists(self.qualified(name)) else None

    def overwrite(self, rows: DataFrame, name: str) -> None:
        rows.write.format(self.fmt).mode("overwrite").saveAsTable(self.qualified(name))

    def refill(self, rows: DataFrame, name: str, declared: StructType | None) -> None:
        spark = rows.sparkSession
        if not spark.catalog.tableExists(self.qualified(name)):
            # The failed overwrite had dropped the table already.
            empty = spark.createDataFrame([], declared or rows.schema)
            empty.write.format(self.fmt).saveAsTable(self.qualified(name))
        rows.write.insertInto(self.qualified(name), overwrite=True)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.qualified(name))


@dataclass(frozen=True)
class JdbcSink(TableSink):
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    create_table_options: str | None = None
    read_options: dict[str, str] = field(default_factory=dict)
    #: Per table the column, lowest value, highest value and number of its parallel reads.
    partitions: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)

    def overwrite(self, rows: DataFrame, name: str) -> None:
        self._write(rows, name, {"createTableOptions": self.create_table_options} if self.create_table_options else {})

    def refill(self, rows: DataFrame, name: str, declared: StructType | None) -> None:
        self._write(rows, name, {"truncate": "true"})

    def _write(self, rows: DataFrame, name: str, options: dict[str, str]) -> None:
        rows.write.mode("overwrite").options(**options).jdbc(self.url, name, properties=self.properties)

    def options_for(self, name: str) -> dict[str, str]:
        """Options of reading table ``name``; one with ``partitions`` is read over several connections."""
        names = ("partitionColumn", "lowerBound", "upperBound", "numPartitions")
        return self.read_options | dict(zip(names, map(str, self.partitions.get(name, ()))))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.options(**self.options_for(name)).jdbc(self.url, name, properties=self.properties)


def manifest(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """The written tables and their read-back row counts, in writing order."""
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
