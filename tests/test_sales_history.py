"""Star refresh, product history, customer master, baskets, forecasts and cleaning on sales made up for each case."""

import datetime
import os
from dataclasses import replace
from unicodedata import normalize

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import (
    baskets,
    baskets_sql,
    cleaning,
    cleaning_sql,
    cube,
    cube_sql,
    customers_sql,
    forecast,
    forecast_sql,
    product_history,
    product_history_sql,
    star_refresh,
    star_refresh_sql,
)
from starmart.plans.star import build_star, fact_sales
from starmart.schemas import staging_schema
from starmart.sources.tables import read_staging
from tests.compare import assert_same, normalise
from tests.conftest import sf_dir

SQL = {
    "incremental_star_refresh": star_refresh_sql.STAR_REFRESH_SQL,
    "dim_products_history": product_history_sql.DIM_PRODUCTS_HISTORY_SQL,
    "customer_master": customers_sql.CUSTOMER_MASTER_SQL,
    "products_bought_together": baskets_sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "revenue_forecast": forecast_sql.REVENUE_FORECAST_SQL,
    "sales_cube": cube_sql.SALES_CUBE_SQL,
    "clean_staging": cleaning_sql.CLEAN_STAGING_SQL,
}


def sales(spark, *rows):
    """Staging rows with the given columns; all others are NULL."""
    schema = staging_schema()
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def day(text):
    return datetime.date.fromisoformat(text)


@pytest.mark.parametrize("name", SQL)
def test_equals_sql_on_odd_rows(spark, name):
    assert_same(getattr(jobs, name)(spark, sf_dir("odd")), sf_dir("odd"), SQL[name])


def refreshed(spark, root):
    return {name: normalise(rows.collect()) for name, rows in star_refresh.read_refreshed_star(spark, root).tables().items()}


def test_refresh_after_a_stop_equals_a_rebuild(spark, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "star")
    first = {"extract_file": "a", "sale_product_id": 1, "product_name": "Ball", "store_name": "North", "product_price": 2.0}
    later = [
        {**first, "extract_file": "b", "product_name": "BALL"},
        {**first, "extract_file": "b", "sale_product_id": None, "store_name": "South"},
        {**first, "extract_file": "c", "sale_product_id": 3},
    ]
    star_refresh.take_in(sales(spark, first), root)
    staging = sales(spark, first, *later)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        # The process ends after all tables are written, before the files are recorded.
        patch.setattr(star_refresh, "check_hashed_keys", stop)
        with pytest.raises(RuntimeError):
            star_refresh.take_in(staging, root, ["b"])
    assert star_refresh.latest_version(spark, root) == 1
    assert len(refreshed(spark, root)["fact_sales"]) == 1
    changes = {r[0]: tuple(r)[1:] for r in star_refresh.take_in(staging, root, ["a", "b"]).collect()}
    assert changes == {
        "dim_products": (1, 1, 1, 2),
        "dim_customers": (1, 0, 0, 1),
        "dim_stores": (1, 1, 0, 2),
        "dim_suppliers": (1, 0, 0, 1),
        "fact_sales": (1, 2, 0, 3),
    }
    assert {tuple(r)[1:] for r in star_refresh.take_in(staging, root, ["b"]).collect()} == {(2, 0, 0, 2), (1, 0, 0, 1), (3, 0, 0, 3)}
    star_refresh.take_in(staging, root)
    assert refreshed(spark, root) == {name: normalise(rows.collect()) for name, rows in build_star(staging).tables().items()}


def test_refresh_keeps_ids_given_earlier(spark):
    columns = "store_name string, store_id bigint"
    stored = spark.createDataFrame([("North", 7), (None, 8)], columns)
    new = spark.createDataFrame([("North", 1), (None, 2), ("South", 3)], columns)
    merged = star_refresh.merge_dimension(stored, new, ["store_name"], keep=True)
    assert {tuple(r) for r in merged.collect()} == {("North", 7, "kept"), (None, 8, "kept"), ("South", 3, "added")}


def test_a_returning_product_state_is_a_new_version(spark):
    def sale(date, name, price=1.0, product=1):
        return {"sale_product_id": product, "sale_date": date, "product_name": name, "product_price": price}

    rows = [
        sale("2024-01-05", "Ball"),
        sale("1/9/2024", "Ball"),
        sale("2024-01-09", "Cage"),  # Ball is smaller, so the day stays Ball
        sale("2024-02-01", None),
        sale("2024-02-03", None),
        sale("2024-02-10", "Ball"),
        sale("never", "Lost"),
        sale("2024-02-10", "Ball", product=None),
        sale("2024-03-01", "Mat", None, 2),
    ]
    got = {tuple(r) for r in product_history.dim_products_history(sales(spark, *rows, *rows)).collect()}
    assert got == {
        (1, 1, "Ball", None, 1.0, day("2024-01-05"), day("2024-01-31")),
        (1, 2, None, None, 1.0, day("2024-02-01"), day("2024-02-09")),
        (1, 3, "Ball", None, 1.0, day("2024-02-10"), None),
        (2, 1, "Mat", None, None, day("2024-03-01"), None),
    }


def test_pairs_of_small_and_large_baskets(spark):
    def basket(customer, date, *products):
        return [{"sale_customer_id": customer, "sale_date": date, "sale_product_id": p} for p in products]

    rows = [
        *basket(1, "2024-01-01", 1, 2, 2, 3),
        *basket(1, "2024-01-02", 1),
        *basket(2, "1/1/2024", 2, 1),
        *basket(2, None, 1, 3),
        *basket(None, "2024-01-01", 1, 3),
    ]
    for part_products in (1000, 1):
        got = {tuple(r) for r in baskets.products_bought_together(sales(spark, *rows), part_products).collect()}
        assert got == {(1, 2, 2, 3, 2, 1.0), (1, 3, 1, 3, 1, 1.0), (2, 3, 1, 2, 1, 1.5)}


def test_forecast_continues_line_and_season(spark):
    def sale(date, price, category="Toys", product=1):
        return {"sale_date": date, "product_price": price, "product_category": category, "sale_product_id": product}

    # Nothing is sold in February, which counts as 0; another category sells in one month only.
    rows = [sale("2024-01-10", 1.0), sale("2024-03-01", 2.0), sale("2024-03-02", None), sale("2024-03-05", 6.0, None, 2), sale("", 9.0)]
    got = {tuple(r) for r in forecast.revenue_forecast(build_star(sales(spark, *rows)), 2).collect()}
    assert got == {
        ("Toys", 2024, 4, 2.0, 0.0, 2.0),
        ("Toys", 2024, 5, 2.5, 0.0, 2.5),
        (None, 2024, 4, 8.0, 0.0, 8.0),
        (None, 2024, 5, 11.0, 0.0, 11.0),
    }
    single = forecast.revenue_forecast(build_star(sales(spark, sale("2024-01-10", 3.0))), 12).orderBy("year", "month").collect()
    assert [tuple(r)[3:] for r in single] == [(3.0, 0.0, 3.0)] * 12
    assert forecast.revenue_forecast(build_star(sales(spark, sale("", 3.0))), 12).count() == 0


def test_cleaning_parts_records_without_loss(spark):
    good = {
        "extract_file": "a",
        "id": 1,
        "sale_product_id": 1,
        "sale_customer_id": 1,
        "product_price": 1.0,
        "sale_date": "1/2/2024",
        "customer_first_name": normalize("NFD", " José\t"),
        "customer_email": " JOSÉ@X.example",
        "store_phone": "+1 555 0100 ",
        "store_city": " \n",
    }
    bad = {**good, "id": 2, "product_price": None, "sale_date": "2021-02-30", "customer_first_name": " kept "}
    clean, quarantine = cleaning.split_staging(sales(spark, good, good, bad))
    (row,) = clean.collect()
    assert (row["customer_first_name"], row["customer_email"], row["store_phone"]) == ("José", "josé@x.example", "+1-555-0100")
    assert row["store_city"] is None and row["sale_date"] == day("2024-01-02")
    (row,) = quarantine.collect()
    assert row["customer_first_name"] == " kept " and row["reasons"] == ["product_price missing", "sale_date unreadable"]
    staging = read_staging(spark, sf_dir("odd"))
    clean, quarantine = cleaning.split_staging(staging)
    keys = clean.select("extract_file", "id").unionByName(quarantine.select("extract_file", "id"))
    assert keys.count() == keys.distinct().count() == staging.select("extract_file", "id").distinct().count()
    assert quarantine.where(F.size("reasons") == 0).count() == 0


def test_cube_copies_no_customers_to_its_levels(spark, capsys):
    rows = [
        {"sale_customer_id": c, "sale_product_id": p, "product_category": f"c{p}", "customer_country": "X", "store_country": s, "sale_date": f"{y}-01-02"}
        for c, p, s, y in [(1, 1, "A", 2023), (1, 2, "A", 2024), (1, 1, "B", 2024), (2, 1, "A", 2023), (None, 1, "A", 2023), (2, 1, None, 2023)]
    ]
    cubed = cube.sales_cube(replace(build_star(sales(spark, *rows)), fact=fact_sales(sales(spark, *rows), null_safe=True)))
    got = {(r["level"], r["year"], r["product_category"], r["store_country"]): (r["orders_count"], r["customers_count"]) for r in cubed.where("customer_country is null or customer_country = 'X'").collect() if "customer" not in r["level"]}
    assert got["", None, None, None] == (6, 2)
    assert got["year", 2023, None, None] == (4, 2) and got["year", 2024, None, None] == (2, 1)
    assert got["product_category", None, "c1", None] == (5, 2) and got["store_country", None, None, None] == (1, 1)
    assert got["year,store_country", 2024, None, "A"] == (1, 1) and got["product_category,store_country", None, "c1", "A"] == (3, 2)
    cubed.explain()
    copied = [line for line in capsys.readouterr().out.splitlines() if "Generate" in line]
    assert copied and not any("customer_id" in line for line in copied)


def test_cleaning_leaves_rows_where_they_are(spark):
    good = {"sale_product_id": 1, "sale_customer_id": 1, "product_price": 1.0, "sale_date": "2024-01-02"}
    staging = sales(spark, *[good | {"extract_file": f"f{i % 5}", "id": i} for i in range(40)]).repartition(4).checkpoint()
    placed = {r[0]: r[1] for r in staging.select("id", F.spark_partition_id()).collect()}
    clean, _ = cleaning.split_staging(staging)
    assert {r[0]: r[1] for r in clean.select("id", F.spark_partition_id()).collect()} == placed
