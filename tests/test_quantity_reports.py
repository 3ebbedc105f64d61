import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.quantity_reports import (
    age_band,
    cohort_retention,
    monthly_new_customers,
    product_expiry_exposure,
    repeat_purchase_gaps,
)
from starmart.plans.quantity_reports_sql import QUANTITY_REPORT_SQL
from starmart.schemas import staging_schema
from starmart.sources.tables import read_staging
from tests.compare import assert_same
from tests.conftest import sf_dir


@pytest.mark.parametrize("name", sorted(QUANTITY_REPORT_SQL))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantity_reports_match_sql(spark, name, sf):
    folder = sf_dir(sf)
    assert_same(getattr(jobs, name)(spark, folder), folder, QUANTITY_REPORT_SQL[name])


def test_brand_revenue_keeps_every_sale(spark):
    folder = sf_dir("odd")
    staging = read_staging(spark, folder)
    got = jobs.brand_revenue(spark, folder).agg(F.sum("sales"), F.sum("units")).first()
    want = staging.agg(F.count(F.lit(1)), F.sum("sale_quantity")).first()
    assert tuple(got) == tuple(want)


def test_age_bands_edges(spark):
    ages = [None, 0, 17, 18, 24, 25, 34, 35, 44, 45, 54, 55, 64, 65, 80]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r.b for r in df.select(age_band(F.col("age")).alias("b")).collect()]
    assert got == [
        "unknown", "unknown", "unknown", "18-24", "18-24", "25-34", "25-34", "35-44",
        "35-44", "45-54", "45-54", "55-64", "55-64", "65+", "65+",
    ]


def _staging_rows(spark, rows):
    """Hand-made sale rows widened to the full staging layout, other columns NULL."""
    given = "sale_customer_id long, sale_date string, sale_total_price double, sale_quantity int, " \
            "product_category string, product_expiry_date string"
    df = spark.createDataFrame(rows, given)
    cols = [
        F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in staging_schema().fields
    ]
    return df.select(*cols)


def test_monthly_new_customers_by_hand(spark):
    # Made-up sales: customer 1 buys in Jan and twice in Mar, customer 2 only in Mar,
    # one anonymous and one undated sale that cannot be placed.
    rows = [
        (1, "2020-01-05", 10.0, 1, "a", None),
        (1, "3/2/2020", 1.0, 1, "a", None),  # not ISO: the model leaves it undated
        (1, "2020-03-01", 5.0, 1, "a", None),
        (1, "2020-03-20 10:00:00", 2.5, 1, "a", None),
        (2, "2020-03-11", 7.0, 1, "a", None),
        (None, "2020-03-11", 100.0, 1, "a", None),
        (2, None, 100.0, 1, "a", None),
    ]
    got = [tuple(r) for r in monthly_new_customers(_staging_rows(spark, rows)).collect()]
    assert got == [(2020, 1, 1, 0, 10.0, None), (2020, 3, 1, 1, 7.0, 7.5)]


def test_product_expiry_exposure_by_hand(spark):
    # Made-up sales around an expiry on 2021-06-30, one per distance, plus unreadable dates.
    rows = [
        (1, "2021-06-30", 1.0, 1, "toys", "6/30/2021"),  # 0 days left
        (1, "2021-05-31", 1.0, 2, "toys", "6/30/2021"),  # 30 days
        (1, "2021-05-30", 1.0, 4, "toys", "6/30/2021"),  # 31 days
        (1, "01.01.2021", 1.0, 8, "toys", "6/30/2021"),  # 180 days, dotted sale date
        (1, "2020-06-30", 1.0, 16, "toys", "6/30/2021"),  # 365 days
        (1, "2021-07-01", 1.0, 32, "toys", "6/30/2021"),  # a day after expiry
        (1, "2021-02-30", 1.0, 64, "toys", "6/30/2021"),  # impossible sale date
        (1, "2021-06-01", 1.0, 128, "toys", None),
        (1, "2021-06-01", 1.0, None, "toys", "6/30/2021"),  # 29 days, no units
    ]
    r = product_expiry_exposure(_staging_rows(spark, rows)).first()
    assert r.category == "toys" and r.sales == 9
    assert r.dated_units == 1 + 2 + 4 + 8 + 16 + 32
    assert (r.units_within_30, r.units_within_90, r.units_within_365) == (3, 7, 31)
    assert r.units_after_expiry == 32
    assert (r.undated_sales, r.undated_units) == (2, 192)


def test_cohort_retention_by_hand(spark):
    # Made-up sales: customers 1 and 2 start in Jan 2020 and only 1 returns (in Mar); customer 3
    # starts in Mar and buys twice in Apr; customer 4 starts in Dec and returns across the year
    # end. Anonymous, undated and non-ISO sales cannot be placed.
    rows = [
        (1, "2020-01-05", 10.0, 1, "a", None),
        (2, "2020-01-20 08:00:00", 4.0, 1, "a", None),
        (1, "2020-03-01", 5.0, 1, "a", None),
        (3, "2020-03-09", 3.0, 1, "a", None),
        (3, "2020-04-01", 1.0, 1, "a", None),
        (3, "2020-04-30", 2.0, 1, "a", None),
        (4, "2020-12-31", 6.0, 1, "a", None),
        (4, "2021-01-02", 1.5, 1, "a", None),
        (2, "2/2/2020", 50.0, 1, "a", None),
        (None, "2020-02-11", 100.0, 1, "a", None),
        (1, None, 100.0, 1, "a", None),
    ]
    got = [tuple(r) for r in cohort_retention(_staging_rows(spark, rows)).collect()]
    assert got == [
        (2020, 1, 0, 2, 2, 1.0, 14.0),
        (2020, 1, 2, 2, 1, 0.5, 5.0),
        (2020, 3, 0, 1, 1, 1.0, 3.0),
        (2020, 3, 1, 1, 1, 1.0, 3.0),
        (2020, 12, 0, 1, 1, 1.0, 6.0),
        (2020, 12, 1, 1, 1, 1.0, 1.5),
    ]


def test_cohorts_add_up_to_new_customers(spark):
    folder = sf_dir("sf0.01")
    cohorts = jobs.cohort_retention(spark, folder).where("months_since_first = 0")
    firsts = jobs.monthly_new_customers(spark, folder)
    got = sorted((r.cohort_year, r.cohort_month, r.active_customers) for r in cohorts.collect())
    want = sorted((r.year, r.month, r.new_customers) for r in firsts.where("new_customers > 0").collect())
    assert got == want


def test_repeat_purchase_gaps_by_hand(spark):
    # Made-up sales: customer 1 buys on days 0, 0, 3 and 10 (two sales on the first day), so
    # gaps of 3 and 7; customer 2 buys once; both are in the same made-up country through the
    # customer dimension, which takes the country column from the rows below.
    given = "sale_customer_id long, sale_date string, customer_country string"
    rows = [
        (1, "2021-01-01", "NL"),
        (1, "2021-01-01 09:30:00", "NL"),
        (1, "2021-01-04", "NL"),
        (1, "2021-01-11", "NL"),
        (2, "2021-02-01", "NL"),
        (3, "5/5/2021", "BE"),  # not ISO: undated, so customer 3 has no placed sale
        (None, "2021-01-02", "NL"),
    ]
    df = spark.createDataFrame(rows, given)
    cols = [
        F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in staging_schema().fields
    ]
    got = [tuple(r) for r in repeat_purchase_gaps(df.select(*cols)).collect()]
    assert got == [("NL", 2, 1, 2, 5.0, 3, 7)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_cohort_rows_are_consistent(spark, sf):
    rows = jobs.cohort_retention(spark, sf_dir(sf)).collect()
    assert rows
    for r in rows:
        assert r.months_since_first >= 0
        assert 0 < r.active_customers <= r.cohort_customers
        assert 0 < r.retention <= 1
        if r.months_since_first == 0:
            assert r.retention == 1.0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_every_dated_buyer_is_counted_once(spark, sf):
    folder = sf_dir(sf)
    buyers = jobs.repeat_purchase_gaps(spark, folder).agg(F.sum("customers")).first()[0]
    first_timers = jobs.monthly_new_customers(spark, folder).agg(F.sum("new_customers")).first()[0]
    assert buyers == first_timers
