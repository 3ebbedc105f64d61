"""Declared tables, table comparison and monthly buyer summaries on rows made up for each case."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.lookup import rows_with_keys
from starmart.plans import buyers, declared, difference
from starmart.plans.star import build_star
from starmart.sources.sinks import CatalogSink
from starmart.sources.tables import read_staging
from tests.compare import normalise
from tests.conftest import sf_dir
from tests.test_sales_history import sales


def test_declared_tables_keep_their_declaration_and_earlier_rows(spark, monkeypatch):
    sink = CatalogSink("declared_case")
    rows = [
        {"sale_product_id": 1, "store_name": "North", "product_reviews": 3, "sale_date": "2024-02-01 10:00"},
        {"sale_product_id": None, "store_name": "North", "sale_date": "1/2/2024", "product_price": 2.5},
    ]
    got = {(r[0], r[1]): tuple(r)[2:] for r in declared.load_declared_star(build_star(sales(spark, *rows)), sink).collect()}
    assert got["dim_products", "product_id"] == (1, "bigint", 1, 1)
    assert got["dim_stores", "store_phone"] == (6, "string", 1, 0)
    assert got["fact_sales", "id"] == (1, "bigint", 2, 2)
    assert got["fact_sales", "review_id"] == (8, "int", 2, 1)
    assert got["fact_sales", "order_date"] == (9, "date", 2, 1)
    assert len(got) == 29
    refused = {(r["table_name"], r["reason"]) for r in spark.table("declared_case.rejected_rows").collect()}
    assert refused == {("dim_products", "product_id missing"), ("dim_customers", "customer_id missing")}

    before = {t: normalise(spark.table(f"declared_case.{t}").collect()) for t in declared.DECLARED_STAR}
    layout = {t: spark.table(f"declared_case.{t}").schema for t in declared.DECLARED_STAR}
    refill = CatalogSink.refill

    def failing(self, new, name, columns):
        # The storage fails while new sales are written, after the dimensions have been replaced.
        if name == "fact_sales" and new.count() == 1:
            raise OSError("disk full")
        refill(self, new, name, columns)

    monkeypatch.setattr(CatalogSink, "refill", failing)
    with pytest.raises(OSError):
        declared.load_declared_star(build_star(sales(spark, {"sale_product_id": 9})), sink)
    assert {t: normalise(spark.table(f"declared_case.{t}").collect()) for t in before} == before
    assert {t: spark.table(f"declared_case.{t}").schema for t in layout} == layout


def test_every_difference_is_found(spark):
    columns = "k string, n int, a string, b string"
    before = spark.createDataFrame(
        [("x", 1, "same", None), ("x", 2, "é", "q"), ("x", 3, "gone", None), ("x", 4, "copy", None), ("x", 5, "v", None), (None, 6, "s", None)], columns
    )
    after = spark.createDataFrame(
        [("x", 1, "same", None), ("x", 2, "é", "Q"), ("y", 3, "new", None), ("x", 4, "copy", None), ("x", 4, "copy", None), ("x", 5, None, "v"), (None, 6, "s", None)],
        columns,
    )
    expected = {
        ("x", 2, 1, 1, ("a", "b")),
        ("x", 3, 1, 0, ()),
        ("y", 3, 0, 1, ()),
        ("x", 4, 1, 2, ()),
        ("x", 5, 1, 1, ("a", "b")),
    }

    def found(one, other):
        rows = difference.table_difference(one, other, ["k", "n"]).collect()
        return {(*tuple(r)[:4], tuple(r["changed_columns"])) for r in rows}

    assert found(before, after) == expected
    assert found(after, before) == {(k, n, y, x, c) for k, n, x, y, c in expected}
    assert found(before, before) == set()


def test_cleaning_changes_are_listed(spark):
    folder = sf_dir("odd")
    got = {(r["extract_file"], r["id"]): r for r in jobs.table_difference(spark, folder).collect()}
    was, now = {}, {}
    for rows, table in ((was, read_staging(spark, folder)), (now, jobs.clean_staging(spark, folder))):
        for r in table.drop("sale_date").collect():
            rows.setdefault((r["extract_file"], r["id"]), []).append(r)
    for key in was:
        old, new = was[key], now.get(key, [])
        changed = [c for c in old[0].asDict() if new and old[0][c] != new[0][c]]
        if changed or len(old) != len(new):
            r = got.pop(key)
            assert (r["rows_before"], r["rows_after"], r["changed_columns"]) == (len(old), len(new), changed)
    assert not got


def test_spans_are_answered_from_merged_summaries(spark, scratch_dir):
    path = os.path.join(scratch_dir, "monthly_buyers")

    def bought(month, *customers):
        return [{"sale_date": f"2024-{month:02}-15", "sale_customer_id": c} for c in customers]

    buyers.add_sales(sales(spark, *bought(1, 1, 2), *bought(3, 2, 2, 3)), path)
    kept = os.listdir(os.path.join(path, "month=2024-01-01"))
    late = sales(spark, *bought(3, 3, 4), *bought(4, 1), {"sale_customer_id": 8}, *bought(4, None))
    for _ in range(2):
        buyers.add_sales(late, path)
    assert os.listdir(os.path.join(path, "month=2024-01-01")) == kept
    got = {(r[0].month, r[1].month): round(r[2]) for r in buyers.buyers_any_period(buyers.read_summaries(spark, path)).collect()}
    assert got == {(1, 1): 2, (1, 3): 4, (1, 4): 4, (3, 3): 3, (3, 4): 4, (4, 4): 1}


def test_estimates_stay_within_five_per_cent(spark):
    rows = spark.range(200_000).selectExpr(
        "id % 60000 AS sale_customer_id", "date_format(add_months(DATE '2023-01-01', CAST(hash(id) % 6 + 6 AS INT)), 'yyyy-MM-dd') AS sale_date"
    )
    exact = {}
    for r in rows.selectExpr("sale_customer_id AS c", "CAST(sale_date AS DATE) AS d").distinct().toLocalIterator():
        exact.setdefault(r["d"], set()).add(r["c"])
    for first, last, estimate in buyers.buyers_any_period(buyers.monthly_buyers(rows)).collect():
        assert isinstance(first, datetime.date)
        count = len(set().union(*[c for d, c in exact.items() if first <= d <= last]))
        assert abs(estimate - count) <= 0.05 * count


def test_snowflake_puts_back_into_the_star(spark, scratch_dir):
    folder, out = sf_dir("odd"), os.path.join(scratch_dir, "snowflake")
    counts = {r[0]: tuple(r)[1:] for r in jobs.build_snowflake(spark, folder, out).collect()}
    tables = {name: spark.read.parquet(os.path.join(out, name)) for name in counts}
    star = build_star(read_staging(spark, folder)).tables()
    assert list(counts)[:2] == ["categories", "countries"] and list(counts)[-1] == "fact_sales" and len(counts) == 7
    lookups = [("dim_products", "product_category", "categories", "category_id"), ("dim_customers", "country", "countries", "country_id")]
    lookups += [("dim_stores", "store_country", "countries", "country_id"), ("dim_suppliers", "seller_country", "countries", "country_id")]
    for name, column, lookup, key in lookups:
        texts = tables[lookup].toDF(key, column)
        whole = tables[name].join(texts, key, "left").select(star[name].columns)
        assert normalise(whole.collect()) == normalise(star[name].collect())
        assert counts[name] == (star[name].count(), star[name].where(f"{column} is null").count())


def test_wanted_rows_are_found_where_they_are(spark):
    rows = spark.range(0, 20_000, 1, 4).select("id", F.xxhash64("id").alias("hash"), F.spark_partition_id().alias("part"))
    wanted = rows.where("id % 100 = 7").select("hash")
    found = rows_with_keys(rows, F.col("hash"), wanted)
    assert found.columns == rows.columns and found.where(F.col("part") != F.spark_partition_id()).isEmpty()
    ids = {r["id"] for r in found.collect()}
    assert set(range(7, 20_000, 100)) <= ids and len(ids) < 210


def test_whole_rows_are_shuffled_for_changed_records_only(spark, monkeypatch):
    fetched = []

    def fetch(rows, key, wanted):
        fetched.append(rows_with_keys(rows, key, wanted))
        return fetched[-1]

    monkeypatch.setattr(difference, "rows_with_keys", fetch)
    before = spark.range(1_000).select("id", F.lit("same").alias("v"))
    after = before.where("id > 0").withColumn("v", F.when(F.col("id") % 100 == 1, "new").otherwise(F.col("v")))
    got = {tuple(r)[:3]: r["changed_columns"] for r in difference.table_difference(before, after, ["id"]).collect()}
    assert got == {(0, 1, 0): []} | {(i, 1, 1): ["v"] for i in range(1, 1_000, 100)}
    assert len(fetched) == 2 and all(rows.count() < 15 for rows in fetched)
