"""Entry points: each job takes a Spark session and a source folder and returns a DataFrame.

The source folder holds the stored tables (``pet_sale_extract``, ``landing_csv_files``,
``extract_manifest``) as Parquet. Jobs that write tables put them under the session's output
root (see :func:`starmart.session.output_root`) and return the manifest read back from storage.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ranking import serial_ids
from starmart.plans import (
    analysis,
    approximate,
    baskets,
    buyers,
    cleaning,
    cube,
    customers,
    declared,
    difference,
    exports,
    forecast,
    marts,
    pipelines,
    product_history,
    quality,
    quantity,
    quantity_reports,
    reports,
    rollups,
    snowflake,
    star,
    star_refresh,
)
from starmart.schemas import STAGING_COLUMN_NAMES
from starmart.session import output_root, path_exists, store
from starmart.sources import landing, staging_load
from starmart.sources.sinks import CatalogSink, PathSink
from starmart.sources.tables import LANDING, STAGING, read_landing, read_manifest, read_staging, table_path
from starmart.streaming import ingest


def _star(spark: SparkSession, source_dir: str) -> star.Star:
    return star.build_star(read_staging(spark, source_dir))


def output_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Where a writing job puts its tables for a given source folder, under the output root."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark).rstrip('/')}/{job}/{tag}"


# --- loading landed files and writing the star and reports ---------------------------------


def csv_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Records of the clean landed files; writes those with bad records to a ``rejected_files`` table."""
    files = read_landing(spark, source_dir)
    sink = PathSink(target_dir or output_dir(spark, "csv_load", source_dir))
    sink.replace(landing.rejected_files(landing.latest_deliveries(files)), "rejected_files")
    return landing.csv_load(files)


def csv_bad_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.csv_bad_records(read_landing(spark, source_dir))


def incremental_file_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Append due landed files to staging and return the whole of it.

    The sender's staging rows are read where they are, so rows added there later are seen.
    Landed files go to a table beside them; if the sender adds such a file to staging afterwards,
    staging's own rows count. Rerunning changes nothing.
    """
    target = target_dir or output_dir(spark, "incremental_file_load", source_dir)
    path, staging = target + "/appended", read_staging(spark, source_dir)
    if not path_exists(spark, path + "/_SUCCESS"):
        staging.select(*STAGING_COLUMN_NAMES).limit(0).write.mode("overwrite").parquet(path)
    staging_load.append_due_files(spark, path, read_landing(spark, source_dir), target + "/load_log", loaded_before=staging)
    appended = spark.read.parquet(path).join(staging.select("extract_file").distinct(), "extract_file", "left_anti")
    return staging.select(*STAGING_COLUMN_NAMES).unionByName(appended)


def build_star(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    sink = PathSink(target_dir or output_dir(spark, "build_star", source_dir))
    return pipelines.build_star_job(read_staging(spark, source_dir), sink)


def publish_reports(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    sink = PathSink(target_dir or output_dir(spark, "publish_reports", source_dir))
    return pipelines.publish_reports_job(read_staging(spark, source_dir), sink)


def full_refresh(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    sink = PathSink(target_dir or output_dir(spark, "full_refresh", source_dir))
    staging = read_staging(spark, source_dir)
    new_staging = staging_load.with_landed_files(staging, read_landing(spark, source_dir))
    return pipelines.full_refresh_job(new_staging, sink)


# --- star schema ---------------------------------------------------------------------------


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_products(read_staging(spark, source_dir))


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_customers(read_staging(spark, source_dir))


def dim_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_stores(read_staging(spark, source_dir))


def dim_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_suppliers(read_staging(spark, source_dir))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.fact_sales(read_staging(spark, source_dir))


def fact_sales_null_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.fact_sales(read_staging(spark, source_dir), null_safe=True)


# --- the eighteen reports ------------------------------------------------------------------


def report_products_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_products_top10(_star(spark, source_dir))


def report_products_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_products_revenue_by_category(_star(spark, source_dir))


def report_products_rating_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_products_rating_reviews(_star(spark, source_dir))


def report_customers_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_customers_top10(_star(spark, source_dir))


def report_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_customers_by_country(_star(spark, source_dir))


def report_customers_avg_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_customers_avg_check(_star(spark, source_dir))


def report_time_monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_time_monthly_trends(_star(spark, source_dir))


def report_time_yearly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_time_yearly_trends(_star(spark, source_dir))


def report_time_avg_order_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_time_avg_order_by_month(_star(spark, source_dir))


def report_stores_top5(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_stores_top5(_star(spark, source_dir))


def report_stores_by_city_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_stores_by_city_state(_star(spark, source_dir))


def report_stores_avg_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_stores_avg_check(_star(spark, source_dir))


def report_suppliers_top5(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_suppliers_top5(_star(spark, source_dir))


def report_suppliers_avg_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_suppliers_avg_price(_star(spark, source_dir))


def report_suppliers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_suppliers_by_country(_star(spark, source_dir))


def report_quality_best_worst_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_quality_best_worst_products(_star(spark, source_dir))


def report_quality_rating_sales_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_quality_rating_sales_correlation(_star(spark, source_dir))


def report_quality_most_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_quality_most_reviews(_star(spark, source_dir))


def fact_serial_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with its declared serial key: ids 1..n, fixed by row content."""
    fact = star.fact_sales(read_staging(spark, source_dir))
    return serial_ids(fact, "id")


def incremental_star_refresh(
    spark: SparkSession, source_dir: str, new_files: list[str] | None = None, target_dir: str | None = None
) -> DataFrame:
    """Add newly staged files to a stored star and report what changed in each table.

    The star first takes in all other files that it doesn't hold yet. ``new_files`` defaults to the
    file with the greatest name, ``target_dir`` to a star of this run's own.
    """
    staging = read_staging(spark, source_dir)
    if new_files is None:
        new_files = [name for (name,) in staging.agg(F.max("extract_file")).collect() if name is not None]
    root = target_dir or f"{output_dir(spark, 'star_refresh', source_dir)}/{uuid4().hex}"
    star_refresh.take_in(staging.where(~F.col("extract_file").isin(new_files)), root)
    return star_refresh.take_in(staging, root, new_files)


def load_declared_star(spark: SparkSession, source_dir: str, database: str = "declared_star") -> DataFrame:
    """Fill the star tables declared in a database of the session's catalog; lists their columns."""
    return declared.load_declared_star(_star(spark, source_dir), CatalogSink(database))


def dim_products_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_history.dim_products_history(read_staging(spark, source_dir))


# --- consolidated marts --------------------------------------------------------------------


def mart_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_products(_star(spark, source_dir))


def mart_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_customers(_star(spark, source_dir))


def mart_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_time(_star(spark, source_dir))


def mart_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_stores(_star(spark, source_dir))


def mart_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_suppliers(_star(spark, source_dir))


def mart_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_quality(_star(spark, source_dir))


# --- export layouts ----------------------------------------------------------------------


def export_wide_column(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Seller price report laid out by seller country, clustered by mean price; written and read back."""
    rows = reports.report_suppliers_avg_price(_star(spark, source_dir))
    cluster = [
        F.col("avg_price").desc_nulls_last(),
        F.col("orders_count").desc(),
        F.col("supplier_name").asc_nulls_first(),
        F.col("supplier_id").asc_nulls_first(),
    ]
    layout = exports.to_wide_column(rows, "seller_country", cluster)
    path = (target_dir or output_dir(spark, "export_wide_column", source_dir)) + "/suppliers_avg_price"
    exports.write_wide_column(layout, path)
    return spark.read.parquet(path)


def export_graph(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Products mart as product and category nodes and product-in-category edges."""
    products = marts.mart_products(_star(spark, source_dir))
    root = target_dir or output_dir(spark, "export_graph", source_dir)
    exports.write_graph(exports.to_graph_nodes(products), exports.to_graph_edges(products), root)
    nodes = spark.read.parquet(root + "/nodes")
    edges = spark.read.parquet(root + "/edges")
    return exports.graph_records(nodes, edges)


def export_documents(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Customer mean-check report as one JSON document per customer; written and read back."""
    report = reports.report_customers_avg_check(_star(spark, source_dir))
    path = (target_dir or output_dir(spark, "export_documents", source_dir)) + "/customers_avg_check"
    exports.write_documents(exports.to_documents(report, "customer_id"), path)
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", "$._id").cast("bigint").alias("_id"), F.col("value").alias("document"))


def export_key_value(
    spark: SparkSession, source_dir: str, prefix: str = "report_customers_avg_check"
) -> DataFrame:
    report = reports.report_customers_avg_check(_star(spark, source_dir))
    return exports.to_key_value(report, prefix, "customer_id")


# --- approximate reports -------------------------------------------------------------------


def approx_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_customers_by_country(_star(spark, source_dir))


def approx_store_check_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_store_check_percentiles(_star(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_top_products(read_staging(spark, source_dir))


def buyers_any_period(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Estimated buyers of every span of months; keeps a ``monthly_buyers`` table of small summaries."""
    path = f"{target_dir or output_dir(spark, 'buyers', source_dir)}/monthly_buyers"
    buyers.add_sales(read_staging(spark, source_dir), path)
    return buyers.buyers_any_period(buyers.read_summaries(spark, path))


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_source_profile(read_staging(spark, source_dir))


# --- customer segmentation ---------------------------------------------------------------


def customer_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_rfm_segments(read_staging(spark, source_dir))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_identity_clusters(read_staging(spark, source_dir))


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_master(read_staging(spark, source_dir))


def customer_kmeans_segments(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    s = _star(spark, source_dir)
    return customers.customer_kmeans_segments(customers.customer_features(rollups.customer_rollup(s.fact, s.customers)), k)


# --- streaming -----------------------------------------------------------------------------


def _stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None):
    path = table_path(source_dir, table)
    return ingest.stream_table(spark, path, spark.read.parquet(path).schema, max_files_per_trigger)


def streaming_fact_ingest(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream staging into the fact (and growing store and seller dimensions); return the fact so far."""
    out = target_dir or output_dir(spark, "streaming_fact_ingest", source_dir)
    ingest.fact_ingest(_stream(spark, source_dir, STAGING, max_files_per_trigger), out)
    return ingest.fact_table(spark, out)


def streaming_monthly_revenue(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    out = target_dir or output_dir(spark, "streaming_monthly_revenue", source_dir)
    ingest.monthly_revenue(_stream(spark, source_dir, STAGING, max_files_per_trigger), out)
    return ingest.monthly_revenue_table(spark, out)


def streaming_store_daily_revenue(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    out = target_dir or output_dir(spark, "streaming_store_daily_revenue", source_dir)
    ingest.store_daily_revenue(_stream(spark, source_dir, STAGING, max_files_per_trigger), out)
    return ingest.store_daily_revenue_table(spark, out)


def streaming_landing_ingest(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landed deliveries into staging; a clean re-send replaces the file's earlier rows."""
    out = target_dir or output_dir(spark, "streaming_landing_ingest", source_dir)
    ingest.landing_ingest(_stream(spark, source_dir, LANDING, max_files_per_trigger), out)
    return ingest.landed_staging(spark, read_staging(spark, source_dir), out)


# --- further analyses ----------------------------------------------------------------------


def period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.period_comparison(_star(spark, source_dir))


def stores_by_city_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.stores_by_city_country(_star(spark, source_dir))


def product_review_totals(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return analysis.product_review_totals(_star(spark, source_dir), k)


def vendor_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.vendor_sales(read_staging(spark, source_dir))


def monthly_trends_all_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.monthly_trends_all_formats(_star(spark, source_dir))


def product_revenue_by_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.product_revenue_by_quantity(read_staging(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.products_bought_together(read_staging(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = read_staging(spark, source_dir)
    return cube.sales_cube(replace(star.build_star(staging), fact=star.fact_sales(staging, null_safe=True)))


def revenue_forecast(spark: SparkSession, source_dir: str, horizon: int = 12) -> DataFrame:
    return forecast.revenue_forecast(_star(spark, source_dir), horizon)


def seasonality_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.seasonality_by_month(_star(spark, source_dir))


def rating_sales_correlation_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.rating_sales_correlation_by_category(_star(spark, source_dir))


# --- data quality --------------------------------------------------------------------------


def star_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.star_key_check(_star(spark, source_dir))


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_profile(read_staging(spark, source_dir))


def key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.key_conflicts(read_staging(spark, source_dir))


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = read_staging(spark, source_dir)
    s = star.build_star(staging)
    return quality.reconcile_layers(staging, s, reports.report_products_revenue_by_category(s))


def staging_validation(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the staging rows that break a rule to a ``quarantine`` table and return it."""
    sink = PathSink(target_dir or output_dir(spark, "staging_validation", source_dir))
    sink.replace(quality.staging_validation(read_staging(spark, source_dir)), "quarantine")
    return sink.read(spark, "quarantine")


def clean_staging(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Staging ready for analysis; writes records that no report can use to a ``quarantine`` table."""
    clean, quarantine = cleaning.split_staging(read_staging(spark, source_dir))
    PathSink(target_dir or output_dir(spark, "clean_staging", source_dir)).replace(quarantine, "quarantine")
    return clean


def table_difference(
    spark: SparkSession, source_dir: str, before: DataFrame | None = None, after: DataFrame | None = None, keys: tuple[str, ...] = ("extract_file", "id")
) -> DataFrame:
    """Records that differ between two tables, by default between staging before and after cleaning."""
    if before is None:
        before = read_staging(spark, source_dir).drop("sale_date")
    if after is None:
        after = store(clean_staging(spark, source_dir).drop("sale_date"))
    return difference.table_difference(before, after, list(keys))


def date_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.date_parse_failures(read_staging(spark, source_dir))


def staging_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.staging_dedup(read_staging(spark, source_dir))


def near_duplicate_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.near_duplicate_sales(read_staging(spark, source_dir))


def extract_completeness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.extract_completeness_check(
        read_manifest(spark, source_dir), read_staging(spark, source_dir), read_landing(spark, source_dir)
    )


# --- second star model and snowflaking -----------------------------------------------------


def quantity_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity.quantity_dim_products(read_staging(spark, source_dir))


def quantity_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity.quantity_dim_customers(read_staging(spark, source_dir))


def quantity_dim_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity.quantity_dim_stores(read_staging(spark, source_dir))


def quantity_dim_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity.quantity_dim_suppliers(read_staging(spark, source_dir))


def quantity_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity.quantity_fact_sales(read_staging(spark, source_dir))


def brand_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_reports.brand_revenue(read_staging(spark, source_dir))


def customer_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_reports.customer_age_bands(read_staging(spark, source_dir))


def store_seller_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_reports.store_seller_matrix(read_staging(spark, source_dir))


def product_expiry_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_reports.product_expiry_exposure(read_staging(spark, source_dir))


def monthly_new_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_reports.monthly_new_customers(read_staging(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_reports.cohort_retention(read_staging(spark, source_dir))


def repeat_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_reports.repeat_purchase_gaps(read_staging(spark, source_dir))


def build_snowflake(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the star with its categories and countries in tables of their own."""
    staging = read_staging(spark, source_dir)
    sink = PathSink(target_dir or output_dir(spark, "build_snowflake", source_dir))
    return snowflake.write_snowflake(staging, star.build_star(staging), sink)


def snowflake_categories(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Product categories with their ids; writes ``dim_products`` with the id in place of the text."""
    products = star.dim_products(read_staging(spark, source_dir))
    sink = PathSink(target_dir or output_dir(spark, "snowflake_categories", source_dir))
    sink.replace(snowflake.products_by_category_id(products), "dim_products")
    return snowflake.snowflake_categories(products)


def snowflake_countries(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Country texts with their ids; writes the dimensions with ids in place of those texts."""
    staging = read_staging(spark, source_dir)
    sink = PathSink(target_dir or output_dir(spark, "snowflake_countries", source_dir))
    for name, (dimension, column) in {
        "dim_customers": (star.dim_customers, "country"),
        "dim_stores": (star.dim_stores, "store_country"),
        "dim_suppliers": (star.dim_suppliers, "seller_country"),
    }.items():
        sink.replace(snowflake.with_country_ids(dimension(staging), column), name)
    return snowflake.snowflake_countries(staging)
