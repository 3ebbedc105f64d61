import datetime
import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.schemas import STAGING_COLUMN_NAMES
from starmart.sources import landing
from starmart.sources.tables import read_landing, read_staging
from starmart.streaming import ingest, ingest_sql
from tests.compare import assert_same
from tests.conftest import sf_dir
from tests.test_landing import HEADER, _record
from tests.test_sales_history import sales

CASES = {
    "streaming_fact_ingest": ingest_sql.STREAMING_FACT_INGEST_SQL,
    "streaming_monthly_revenue": ingest_sql.STREAMING_MONTHLY_REVENUE_SQL,
    "streaming_store_daily_revenue": ingest_sql.STREAMING_STORE_DAILY_REVENUE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stream_result_matches_sql(spark, name, sf, scratch_dir):
    folder = sf_dir(sf)
    first = getattr(jobs, name)(spark, folder, scratch_dir)
    assert_same(first, folder, CASES[name])
    # A second run finds nothing new and leaves the result unchanged.
    assert_same(getattr(jobs, name)(spark, folder, scratch_dir), folder, CASES[name])


def _split_staging(spark, folder, target, parts):
    staging = read_staging(spark, folder).withColumn("_part", F.abs(F.hash("extract_file", "id")) % parts)
    for p in range(parts):
        staging.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(target, f"part{p}"))


def test_streams_resume_across_batches_and_restarts(spark, scratch_dir):
    folder = sf_dir("odd")
    src = os.path.join(scratch_dir, "incoming")
    os.makedirs(src)
    pieces = os.path.join(scratch_dir, "pieces")
    _split_staging(spark, folder, pieces, 4)

    def deliver(p):
        for f in os.listdir(os.path.join(pieces, f"part{p}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(pieces, f"part{p}", f), os.path.join(src, f"part{p}-{f}"))

    schema = read_staging(spark, folder).schema
    out_fact, out_month, out_day = (os.path.join(scratch_dir, n) for n in ("fact", "month", "day"))
    for p in (0, 1):
        deliver(p)
    for _ in range(2):  # the second pass is a restart with everything already done
        ingest.fact_ingest(ingest.stream_table(spark, src, schema, 1), out_fact)
        ingest.monthly_revenue(ingest.stream_table(spark, src, schema, 1), out_month)
        ingest.store_daily_revenue(ingest.stream_table(spark, src, schema, 1), out_day)
    for p in (2, 3):
        deliver(p)
    ingest.fact_ingest(ingest.stream_table(spark, src, schema, 1), out_fact)
    ingest.monthly_revenue(ingest.stream_table(spark, src, schema, 1), out_month)
    ingest.store_daily_revenue(ingest.stream_table(spark, src, schema, 1), out_day)
    assert spark.read.parquet(out_fact + "/fact_sales").select("batch_id").distinct().count() == 4
    assert_same(ingest.fact_table(spark, out_fact), folder, ingest_sql.STREAMING_FACT_INGEST_SQL)
    assert_same(ingest.monthly_revenue_table(spark, out_month), folder, ingest_sql.STREAMING_MONTHLY_REVENUE_SQL)
    assert_same(ingest.store_daily_revenue_table(spark, out_day), folder, ingest_sql.STREAMING_STORE_DAILY_REVENUE_SQL)
    stores = spark.read.parquet(out_fact + "/dim_stores")
    assert stores.count() == stores.select("store_id").distinct().count() == jobs.dim_stores(spark, folder).count()


def test_landing_stream_keeps_latest_clean_delivery(spark, scratch_dir):
    # Made-up deliveries: a.csv clean, then a bad re-send, then a corrected one; b.csv only bad.
    t0 = datetime.datetime(2025, 2, 1)
    clean_v1 = "\n".join([HEADER, _record(), _record({0: "2"})])
    clean_v3 = "\n".join([HEADER, _record({0: "5"})])
    bad = "\n".join([HEADER, _record({17: "N/A"})])
    rows = [("a.csv", t0, clean_v1), ("a.csv", t0 + datetime.timedelta(hours=1), bad),
            ("b.csv", t0, bad)]
    src = os.path.join(scratch_dir, "landing")
    schema = "file_name string, received_at timestamp_ntz, body string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src + "/d1")
    out = os.path.join(scratch_dir, "out")
    base = read_staging(spark, sf_dir("odd"))
    land_schema = spark.read.parquet(src + "/d1").schema
    ingest.landing_ingest(ingest.stream_table(spark, src + "/d1", land_schema), out)
    loaded = ingest.landed_staging(spark, base, out).where(F.col("extract_file").isin("a.csv", "b.csv"))
    assert sorted(r.id for r in loaded.collect()) == [1, 2]
    spark.createDataFrame([("a.csv", t0 + datetime.timedelta(hours=2), clean_v3)], schema).write.mode("append").parquet(src + "/d1")
    ingest.landing_ingest(ingest.stream_table(spark, src + "/d1", land_schema), out)
    result = ingest.landed_staging(spark, base, out)
    assert result.columns == STAGING_COLUMN_NAMES
    assert sorted(r.id for r in result.where(F.col("extract_file").isin("a.csv", "b.csv")).collect()) == [5]
    assert result.count() == base.count() + 1
    assert sorted(r.file_name for r in ingest.rejected_deliveries(spark, out).collect()) == ["a.csv", "b.csv"]


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_landing_stream_on_landed_tables(spark, sf, scratch_dir):
    folder = sf_dir(sf)
    land = read_landing(spark, folder)
    got = jobs.streaming_landing_ingest(spark, folder, scratch_dir)
    clean = landing.records_of_files(land, clean=True)
    winners = clean.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    expected_new = clean.join(winners, ["file_name", "received_at"], "left_semi").count()
    assert got.count() == read_staging(spark, folder).count() + expected_new


def test_fact_batches_are_narrow_and_not_held(spark, scratch_dir, monkeypatch):
    batches, fact_sales = [], ingest.fact_sales

    def seen(batch):
        batches.append((set(batch.columns), batch.storageLevel.useMemory or batch.storageLevel.useDisk))
        return fact_sales(batch)

    monkeypatch.setattr(ingest, "fact_sales", seen)
    rows = [{"extract_file": "a", "id": i, "store_name": f"s{i % 2}"} for i in range(9)]
    sales(spark, *rows).coalesce(1).write.parquet(os.path.join(scratch_dir, "pet_sale_extract.parquet"))
    assert jobs.streaming_fact_ingest(spark, scratch_dir, os.path.join(scratch_dir, "out")).count() == 9
    assert batches == [(set(ingest.FACT_SOURCE), False)]
