import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import pipelines, reports, star
from starmart.plans.star import STAR_TABLES
from starmart.schemas import STAGING_COLUMN_NAMES, STAR_DDL, schema_of
from starmart.sources import staging_load
from starmart.sources.sinks import CatalogSink, JdbcSink, PathSink
from starmart.sources.tables import read_landing, read_staging
from tests.conftest import sf_dir
from tests.test_landing import HEADER, _landing, _record


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_build_star_writes_dimensions_then_fact(spark, scratch_dir):
    folder = sf_dir("odd")
    out = os.path.join(scratch_dir, "star")
    m = jobs.build_star(spark, folder, out)
    assert [r.table_name for r in m.collect()] == STAR_TABLES
    counts = _counts(m)
    assert counts["fact_sales"] == read_staging(spark, folder).count()
    fact = spark.read.parquet(os.path.join(out, "fact_sales"))
    stores = spark.read.parquet(os.path.join(out, "dim_stores"))
    orphans = fact.where(F.col("store_id").isNotNull()).join(stores, "store_id", "left_anti").count()
    assert orphans == 0
    assert _counts(jobs.build_star(spark, folder, out)) == counts


def test_publish_reports_writes_eighteen_tables(spark, scratch_dir):
    folder = sf_dir("odd")
    out = os.path.join(scratch_dir, "reports")
    m = jobs.publish_reports(spark, folder, out)
    assert [r.table_name for r in m.collect()] == list(reports.REPORTS)
    for name, n in _counts(m).items():
        expected = getattr(jobs, name)(spark, folder)
        stored = spark.read.parquet(os.path.join(out, name))
        assert stored.columns == expected.columns
        assert n == expected.count()


def test_full_refresh_is_repeatable(spark, scratch_dir):
    folder = sf_dir("odd")
    out = os.path.join(scratch_dir, "refresh")
    first = _counts(jobs.full_refresh(spark, folder, out))
    assert list(first)[:6] == ["staging", *STAR_TABLES] and len(first) == 24
    assert first["staging"] == read_staging(spark, folder).count() + jobs.csv_load(spark, folder).count()
    assert _counts(jobs.full_refresh(spark, folder, out)) == first


def test_incremental_load_adds_each_file_once(spark, scratch_dir):
    folder = sf_dir("odd")
    out = os.path.join(scratch_dir, "incremental")
    base = read_staging(spark, folder).count()
    first = jobs.incremental_file_load(spark, folder, out)
    assert first.columns == STAGING_COLUMN_NAMES
    assert first.count() == base + jobs.csv_load(spark, folder).count()
    assert jobs.incremental_file_load(spark, folder, out).count() == first.count()


def test_append_due_files_skips_loaded_and_bad_files(spark, scratch_dir):
    # Made-up landed files: two clean ones and one with a bad record.
    staging_path = os.path.join(scratch_dir, "staging")
    log_path = os.path.join(scratch_dir, "log")
    read_staging(spark, sf_dir("odd")).write.parquet(staging_path)
    base = spark.read.parquet(staging_path).count()
    good = "\n".join([HEADER, _record(), _record({0: "2"})])
    land = _landing(spark, [("n1.csv", 0, good), ("n2.csv", 0, good), ("n3.csv", 0, HEADER + "\n" + _record({17: "free"}))])
    r1 = staging_load.append_due_files(spark, staging_path, land, log_path)
    assert r1 == {"files_appended": 2, "rows_appended": 4, "files_rejected": 1}
    r2 = staging_load.append_due_files(spark, staging_path, land, log_path)
    assert r2["files_appended"] == 0 and r2["rows_appended"] == 0
    staged = spark.read.parquet(staging_path)
    assert staged.count() == base + 4
    assert sorted(r.file_name for r in spark.read.parquet(log_path).collect()) == ["n1.csv", "n2.csv"]
    assert staging_load.with_due_files(staged, land).count() == staged.count()


def test_catalog_sink_prepares_typed_tables_and_replaces_them(spark):
    sink = CatalogSink("starmart_catalog_case")
    sink.prepare(spark, STAR_DDL, drop_existing=True)
    for name, ddl in STAR_DDL.items():
        table = spark.table(sink.qualified(name))
        assert table.count() == 0
        assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in schema_of(ddl)]

    staging = read_staging(spark, sf_dir("odd"))
    written = dict(pipelines.write_star(star.build_star(staging), sink))
    assert written["fact_sales"] == staging.count()
    sink.prepare(spark, STAR_DDL)
    assert spark.table(sink.qualified("fact_sales")).count() == staging.count()
    sink.prepare(spark, STAR_DDL, drop_existing=True)
    assert spark.table(sink.qualified("fact_sales")).count() == 0


class _FailingOnce:
    """Made up for the tests: loses the old table in the first write, as a storage fault could."""

    def overwrite(self, rows, name):
        lost = self.__dict__.setdefault("lost", [])
        if not lost:
            lost.append(name)
            if isinstance(self, CatalogSink):
                rows.sparkSession.sql(f"DROP TABLE {self.qualified(name)}")
            raise OSError("storage fault")
        super().overwrite(rows, name)


class _FailingFolder(_FailingOnce, PathSink):
    pass


class _FailingCatalog(_FailingOnce, CatalogSink):
    pass


def test_failed_computation_keeps_the_old_table(spark, scratch_dir):
    catalog = CatalogSink("starmart_failures")
    catalog.prepare(spark, {"kept": "n int"}, drop_existing=True)
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("made-up fault"))).cast("int").alias("n"))
    for sink in (PathSink(scratch_dir), catalog):
        sink.replace(spark.range(2).select(F.col("id").cast("int").alias("n")), "kept")
        with pytest.raises(Exception, match="made-up fault"):
            sink.replace(broken, "kept")
        assert sorted(r.n for r in sink.read(spark, "kept").collect()) == [0, 1]


def test_retry_after_a_storage_fault_keeps_declared_types(spark, scratch_dir):
    catalog = _FailingCatalog("starmart_failures")
    catalog.prepare(spark, {"retried": "n bigint"}, drop_existing=True)
    for sink, kind in ((_FailingFolder(scratch_dir), "int"), (catalog, "bigint")):
        sink.replace(spark.range(3).select(F.col("id").cast("int").alias("n")), "retried")
        stored = sink.read(spark, "retried")
        assert stored.dtypes == [("n", kind)] and sorted(r.n for r in stored.collect()) == [0, 1, 2]


def test_each_jdbc_table_has_its_own_partitions():
    sink = JdbcSink("jdbc:x", read_options={"fetchsize": "1000"}, partitions={"fact_sales": ("product_id", 1, 900, 8)})
    assert sink.options_for("dim_stores") == {"fetchsize": "1000"}
    assert sink.options_for("fact_sales") == {
        "fetchsize": "1000", "partitionColumn": "product_id", "lowerBound": "1", "upperBound": "900", "numPartitions": "8",
    }


def test_recovery_logs_the_delivery_that_was_loaded(spark, scratch_dir):
    # Made-up deliveries: the file is sent again after a run that stopped before it wrote its log.
    staging, log = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "log")
    read_staging(spark, sf_dir("odd")).limit(0).write.parquet(staging)
    body = "\n".join([HEADER, _record()])
    first = _landing(spark, [("n1.csv", 0, body)])
    staging_load.append_due_files(spark, staging, first, log)
    loaded = spark.read.parquet(log).first().received_at
    unlogged = os.path.join(scratch_dir, "stopped")
    os.rename(log + "_runs", unlogged + "_runs")
    again = _landing(spark, [("n1.csv", 0, body), ("n1.csv", 5, body)])
    staging_load.append_due_files(spark, staging, again, unlogged)
    assert [r.received_at for r in spark.read.parquet(unlogged).collect()] == [loaded]


def test_incremental_load_sees_staging_rows_added_later(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "out")
    staging = read_staging(spark, sf_dir("odd"))
    read_landing(spark, sf_dir("odd")).write.parquet(source + "/landing_csv_files.parquet")
    staging.write.parquet(source + "/pet_sale_extract.parquet")
    before = jobs.incremental_file_load(spark, source, out).count()
    staging.limit(7).write.mode("append").parquet(source + "/pet_sale_extract.parquet")
    assert jobs.incremental_file_load(spark, source, out).count() == before + 7


def test_side_tables_are_written(spark, scratch_dir):
    folder = sf_dir("odd")
    failed = jobs.staging_validation(spark, folder, scratch_dir)
    assert failed.count() == spark.read.parquet(scratch_dir + "/quarantine").count() > 0
    jobs.csv_load(spark, folder, scratch_dir)
    rejected = spark.read.parquet(scratch_dir + "/rejected_files")
    assert rejected.select("file_name").exceptAll(jobs.csv_bad_records(spark, folder).select("file_name").distinct()).isEmpty()
    categories = jobs.snowflake_categories(spark, folder, scratch_dir)
    products = spark.read.parquet(scratch_dir + "/dim_products").join(categories, "category_id", "left")
    assert products.select("product_id", "product_category").exceptAll(
        jobs.dim_products(spark, folder).select("product_id", "product_category")
    ).isEmpty()
    countries = jobs.snowflake_countries(spark, folder, scratch_dir)
    for name in ("dim_customers", "dim_stores", "dim_suppliers"):
        ids = spark.read.parquet(f"{scratch_dir}/{name}").where("country_id is not null")
        assert not ids.isEmpty() and ids.join(countries, "country_id", "left_anti").isEmpty()
