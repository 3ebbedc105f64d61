import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import analysis_sql, quality, quality_sql, quantity_sql, snowflake_sql
from starmart.schemas import EXTRACT_COLUMN_NAMES
from starmart.sources.tables import read_staging
from tests.compare import assert_same
from tests.conftest import sf_dir
from tests.test_sales_history import sales

CASES = {
    "period_comparison": analysis_sql.PERIOD_COMPARISON_SQL,
    "stores_by_city_country": analysis_sql.STORES_BY_CITY_COUNTRY_SQL,
    "product_review_totals": analysis_sql.PRODUCT_REVIEW_TOTALS_SQL,
    "vendor_sales": analysis_sql.VENDOR_SALES_SQL,
    "monthly_trends_all_formats": analysis_sql.MONTHLY_TRENDS_ALL_FORMATS_SQL,
    "product_revenue_by_quantity": analysis_sql.PRODUCT_REVENUE_BY_QUANTITY_SQL,
    "seasonality_by_month": analysis_sql.SEASONALITY_BY_MONTH_SQL,
    "rating_sales_correlation_by_category": analysis_sql.RATING_SALES_CORRELATION_BY_CATEGORY_SQL,
    "star_key_check": quality_sql.STAR_KEY_CHECK_SQL,
    "source_profile": quality_sql.SOURCE_PROFILE_SQL,
    "key_conflicts": quality_sql.KEY_CONFLICTS_SQL,
    "reconcile_layers": quality_sql.RECONCILE_LAYERS_SQL,
    "staging_validation": quality_sql.STAGING_VALIDATION_SQL,
    "date_parse_failures": quality_sql.DATE_PARSE_FAILURES_SQL,
    "staging_dedup": quality_sql.STAGING_DEDUP_SQL,
    "near_duplicate_sales": quality_sql.NEAR_DUPLICATE_SALES_SQL,
    "extract_completeness_check": quality_sql.EXTRACT_COMPLETENESS_CHECK_SQL,
    "quantity_dim_products": quantity_sql.QUANTITY_DIM_PRODUCTS_SQL,
    "quantity_dim_customers": quantity_sql.QUANTITY_DIM_CUSTOMERS_SQL,
    "quantity_dim_stores": quantity_sql.QUANTITY_DIM_STORES_SQL,
    "quantity_dim_suppliers": quantity_sql.QUANTITY_DIM_SUPPLIERS_SQL,
    "snowflake_categories": snowflake_sql.SNOWFLAKE_CATEGORIES_SQL,
    "snowflake_countries": snowflake_sql.SNOWFLAKE_COUNTRIES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sf):
    folder = sf_dir(sf)
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantity_fact_matches_sql_and_ids_are_unique(spark, sf):
    folder = sf_dir(sf)
    df = jobs.quantity_fact_sales(spark, folder)
    assert_same(df, folder, quantity_sql.QUANTITY_FACT_SALES_SQL, ignore=("sale_id",))
    assert df.select("sale_id").distinct().count() == df.count()


def test_near_duplicates_survive_hash_collisions(spark):
    staging = read_staging(spark, sf_dir("odd"))
    base = staging.where(F.col("id").isNotNull()).limit(1).withColumn("extract_file", F.lit("made_up.csv"))
    # Spark's hashes skip NULL columns, so moving a value into the NULL column beside it keeps
    # both hashes while changing the sale.
    left = base.withColumn("customer_first_name", F.lit("Ann")).withColumn("customer_last_name", F.lit(None).cast("string"))
    right = base.withColumn("customer_first_name", F.lit(None).cast("string")).withColumn("customer_last_name", F.lit("Ann"))
    rows = (
        left.withColumn("id", F.lit(1))
        .unionByName(left.withColumn("id", F.lit(2)))
        .unionByName(left.withColumn("id", F.lit(2)))
        .unionByName(right.withColumn("id", F.lit(3)))
    )
    hashes = rows.select(F.xxhash64(*[c for c in EXTRACT_COLUMN_NAMES if c != "id"]).alias("h")).distinct()
    assert hashes.count() == 1
    got = [tuple(r) for r in quality.near_duplicate_sales(rows).collect()]
    assert got == [("made_up.csv", 1, 2, 3)]


def test_rows_of_files_loaded_once_are_not_shuffled(spark):
    rows = [{"extract_file": f"f{i % 5}", "id": i} for i in range(40)] + [{"extract_file": "f1", "id": 1}, {"extract_file": None, "id": 1}]
    staging = sales(spark, *rows).repartition(4).checkpoint()
    placed = {(r[0], r[1]): r[2] for r in staging.select("extract_file", "id", F.spark_partition_id()).collect()}
    got = quality.staging_dedup(staging).select("extract_file", "id", F.spark_partition_id()).collect()
    assert len(got) == 41 and {(r[0], r[1]) for r in got} == set(placed)
    assert all(r[2] == placed[r[0], r[1]] for r in got if r[0] != "f1")


def test_only_suspected_sales_are_shuffled_whole(spark, capsys):
    rows = [{"extract_file": "a", "id": i, "product_name": f"p{i // 2 if i < 4 else i}"} for i in range(50)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = quality.near_duplicate_sales(sales(spark, *rows))
        assert sorted(tuple(r) for r in found.collect()) == [("a", 0, 2, 2), ("a", 2, 2, 2)]
        found.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out
