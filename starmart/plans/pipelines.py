"""Multi-table jobs: build and write the star, publish the eighteen reports, refresh everything.

Each job writes through a :class:`starmart.sources.sinks.TableSink` and returns a manifest of the
tables it wrote with the row counts read back from storage. A failure raises, ending the job
with an error status; tables written before the failure stay written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import reports, rollups
from starmart.plans.star import STAR_TABLES, Star, build_star
from starmart.sources.sinks import TableSink, manifest

HASHED_DIMENSIONS = {"dim_stores": "store_id", "dim_suppliers": "supplier_id"}


class KeyCollisionError(RuntimeError):
    pass


def check_hashed_keys(written: DataFrame, table: str, key: str) -> None:
    """Distinct attribute tuples must have distinct hash ids; raise before the fact is written."""
    clashes = written.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if clashes:
        raise KeyCollisionError(f"{table}: two attribute tuples share one {key}")


def write_star(star: Star, sink: TableSink) -> list[tuple[str, int]]:
    """Write the four dimensions, check their hashed keys, then write the fact."""
    counts: list[tuple[str, int]] = []
    tables = star.tables()
    for name in STAR_TABLES:
        counts.append((name, sink.write_and_count(tables[name], name)))
        if name in HASHED_DIMENSIONS:
            check_hashed_keys(sink.read(star.fact.sparkSession, name), name, HASHED_DIMENSIONS[name])
    return counts


def read_star(spark: SparkSession, sink: TableSink) -> Star:
    t = {name: sink.read(spark, name) for name in STAR_TABLES}
    return Star(
        fact=t["fact_sales"],
        products=t["dim_products"],
        customers=t["dim_customers"],
        stores=t["dim_stores"],
        suppliers=t["dim_suppliers"],
    )


def _shared_rollups(star: Star) -> list[DataFrame]:
    """The five rollups all reports read, persisted so each report reuses them.

    Spark substitutes a persisted plan wherever the same plan recurs, so every report built from
    ``star`` afterwards reads these instead of rescanning the fact: five scans instead of 18.
    """
    shared = [
        rollups.product_rollup(star.fact, star.products),
        rollups.customer_rollup(star.fact, star.customers),
        rollups.month_rollup(star.fact),
        rollups.store_rollup(star.fact, star.stores),
        rollups.supplier_rollup(star.fact, star.suppliers),
    ]
    return [r.persist(StorageLevel.MEMORY_AND_DISK) for r in shared]


def write_reports(star: Star, sink: TableSink) -> list[tuple[str, int]]:
    """Compute and write the eighteen reports in publication order; stop at the first failure."""
    shared = _shared_rollups(star)
    try:
        return [(name, sink.write_and_count(build(star), name)) for name, build in reports.REPORTS.items()]
    finally:
        for r in shared:
            r.unpersist()


def build_star_job(staging: DataFrame, sink: TableSink) -> DataFrame:
    return manifest(staging.sparkSession, write_star(build_star(staging), sink))


def publish_reports_job(staging: DataFrame, sink: TableSink) -> DataFrame:
    return manifest(staging.sparkSession, write_reports(build_star(staging), sink))


def full_refresh_job(new_staging: DataFrame, sink: TableSink) -> DataFrame:
    """Replace staging, rebuild the star from it, then publish the reports from the written star.

    Each stage reads what the stage before wrote, so a stage's lineage starts at stored tables.
    """
    spark = new_staging.sparkSession
    counts = [("staging", sink.write_and_count(new_staging, "staging"))]
    counts += write_star(build_star(sink.read(spark, "staging")), sink)
    counts += write_reports(read_star(spark, sink), sink)
    return manifest(spark, counts)
