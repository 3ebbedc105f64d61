"""The eighteen published reports, in six marts.

Shorthand used below: revenue is the sum of unit prices (quantity is not read), a sale or order
is one fact row, a mean is the exact sum divided by the non-NULL count. Top lists order on the
documented keys and then on the entity id (NULL first) so ties resolve the same way every run.
Each report reads one of the rollups of :mod:`starmart.plans.rollups`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import mean_of, to_double
from starmart.operators.stats import pearson
from starmart.plans import rollups
from starmart.plans.star import Star

# --- products mart -------------------------------------------------------------------------


def product_rows(star: Star) -> DataFrame:
    """Per-product measures shared by the products and quality marts."""
    r = rollups.product_rollup(star.fact, star.products)
    return r.select(
        "product_id",
        "product_name",
        "product_category",
        to_double("revenue").alias("total_revenue"),
        F.col("rows").alias("total_sales"),
        mean_of("rating_sum", "rated").alias("avg_rating"),
        F.col("reviewed").alias("review_count"),
        "revenue",
    )


def report_products_top10(star: Star) -> DataFrame:
    rows = product_rows(star)
    return rows.orderBy(
        F.col("total_sales").desc(), F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_first()
    ).limit(10).select("product_id", "product_name", "product_category", "total_revenue", "total_sales")


def report_products_revenue_by_category(star: Star) -> DataFrame:
    rows = product_rows(star)
    return (
        rows.groupBy("product_category")
        .agg(F.sum("revenue").alias("revenue"), F.sum("total_sales").alias("total_sales"))
        .select("product_category", to_double("revenue").alias("total_revenue"), "total_sales")
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_category").asc_nulls_first())
    )


def report_products_rating_reviews(star: Star) -> DataFrame:
    rows = product_rows(star)
    return rows.select("product_id", "product_name", "product_category", "avg_rating", "review_count").orderBy(
        F.col("avg_rating").desc_nulls_last(), F.col("product_id").asc_nulls_first()
    )


# --- customers mart ------------------------------------------------------------------------


def customer_rows(star: Star) -> DataFrame:
    r = rollups.customer_rollup(star.fact, star.customers)
    return r.select(
        "customer_id",
        "customer_name",
        "country",
        to_double("revenue").alias("total_spent"),
        mean_of("revenue", "priced").alias("avg_check"),
        F.col("rows").alias("orders_count"),
    )


def report_customers_top10(star: Star) -> DataFrame:
    return customer_rows(star).orderBy(
        F.col("total_spent").desc_nulls_last(), F.col("orders_count").desc(), F.col("customer_id").asc_nulls_first()
    ).limit(10)


def report_customers_by_country(star: Star) -> DataFrame:
    # Rollup rows are distinct customer ids, so counting non-NULL ids is the distinct count.
    return (
        customer_rows(star)
        .groupBy("country")
        .agg(F.count("customer_id").alias("customers_count"))
        .orderBy(F.col("customers_count").desc(), F.col("country").asc_nulls_first())
    )


def report_customers_avg_check(star: Star) -> DataFrame:
    return (
        customer_rows(star)
        .select("customer_id", "customer_name", "country", "avg_check", "orders_count", "total_spent")
        .orderBy(F.col("avg_check").desc_nulls_last(), F.col("customer_id").asc_nulls_first())
    )


# --- time mart -----------------------------------------------------------------------------

def _chrono():
    return [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()]


def report_time_monthly_trends(star: Star) -> DataFrame:
    r = rollups.month_rollup(star.fact)
    return r.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        to_double("revenue").alias("total_revenue"),
        F.col("rows").alias("orders_count"),
    ).orderBy(*_chrono())


def report_time_yearly_trends(star: Star) -> DataFrame:
    r = rollups.month_rollup(star.fact)
    years = r.groupBy("year").agg(
        F.sum("revenue").alias("revenue"), F.sum("priced").alias("priced"), F.sum("rows").alias("rows")
    )
    return years.select(
        F.col("year").cast("int").alias("year"),
        to_double("revenue").alias("total_revenue"),
        F.col("rows").alias("orders_count"),
        mean_of("revenue", "priced").alias("avg_order_value"),
    ).orderBy(F.col("year").asc_nulls_first())


def report_time_avg_order_by_month(star: Star) -> DataFrame:
    r = rollups.month_rollup(star.fact)
    return r.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        mean_of("revenue", "priced").alias("avg_order_value"),
    ).orderBy(*_chrono())


# --- stores mart ---------------------------------------------------------------------------


def store_rows(star: Star) -> DataFrame:
    r = rollups.store_rollup(star.fact, star.stores)
    return r.select(
        "store_id",
        "store_name",
        "store_city",
        "store_state",
        to_double("revenue").alias("total_revenue"),
        mean_of("revenue", "priced").alias("avg_check"),
        F.col("rows").alias("orders_count"),
        "revenue",
    )


def store_rank_order():
    return [
        F.col("total_revenue").desc_nulls_last(),
        F.col("orders_count").desc(),
        F.col("store_name").asc_nulls_first(),
        F.col("store_city").asc_nulls_first(),
        F.col("store_state").asc_nulls_first(),
        F.col("store_id").asc_nulls_first(),
    ]


def report_stores_top5(star: Star) -> DataFrame:
    return (
        store_rows(star)
        .orderBy(*store_rank_order())
        .limit(5)
        .select("store_id", "store_name", "store_city", "store_state", "total_revenue", "avg_check", "orders_count")
    )


def report_stores_by_city_state(star: Star) -> DataFrame:
    return (
        store_rows(star)
        .groupBy("store_city", "store_state")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("orders_count").alias("orders_count"),
            F.avg("avg_check").alias("avg_check"),
        )
        .select("store_city", "store_state", to_double("revenue").alias("total_revenue"), "orders_count", "avg_check")
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )


def report_stores_avg_check(star: Star) -> DataFrame:
    return (
        store_rows(star)
        .select("store_id", "store_name", "store_city", "store_state", "avg_check", "orders_count", "total_revenue")
        .orderBy(F.col("avg_check").desc_nulls_last(), F.col("store_id").asc_nulls_first())
    )


# --- suppliers mart ------------------------------------------------------------------------


def supplier_rows(star: Star) -> DataFrame:
    r = rollups.supplier_rollup(star.fact, star.suppliers)
    return r.select(
        "supplier_id",
        "supplier_name",
        "seller_country",
        to_double("revenue").alias("total_revenue"),
        mean_of("revenue", "priced").alias("avg_price"),
        F.col("rows").alias("orders_count"),
        "revenue",
    )


def supplier_rank_order():
    return [
        F.col("total_revenue").desc_nulls_last(),
        F.col("orders_count").desc(),
        F.col("supplier_name").asc_nulls_first(),
        F.col("seller_country").asc_nulls_first(),
        F.col("supplier_id").asc_nulls_first(),
    ]


def report_suppliers_top5(star: Star) -> DataFrame:
    return (
        supplier_rows(star)
        .orderBy(*supplier_rank_order())
        .limit(5)
        .select("supplier_id", "supplier_name", "seller_country", "total_revenue", "avg_price", "orders_count")
    )


def report_suppliers_avg_price(star: Star) -> DataFrame:
    return (
        supplier_rows(star)
        .select("supplier_id", "supplier_name", "seller_country", "avg_price", "orders_count", "total_revenue")
        .orderBy(F.col("avg_price").desc_nulls_last(), F.col("supplier_id").asc_nulls_first())
    )


def report_suppliers_by_country(star: Star) -> DataFrame:
    # One rollup row per supplier id: counting non-NULL ids counts distinct sellers.
    return (
        supplier_rows(star)
        .groupBy("seller_country")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count("supplier_id").alias("suppliers_count"),
            F.sum("orders_count").alias("orders_count"),
        )
        .select("seller_country", to_double("revenue").alias("total_revenue"), "suppliers_count", "orders_count")
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )


# --- product quality mart ------------------------------------------------------------------

QUALITY_COLUMNS = ["product_id", "product_name", "product_category", "avg_rating", "total_sales", "review_count"]
def best_order():
    return [F.col("avg_rating").desc_nulls_last(), F.col("total_sales").desc(), F.col("product_id").asc_nulls_first()]


def worst_order():
    return [F.col("avg_rating").asc_nulls_first(), F.col("total_sales").desc(), F.col("product_id").asc_nulls_first()]


def report_quality_best_worst_products(star: Star) -> DataFrame:
    rows = product_rows(star).select(*QUALITY_COLUMNS)
    best = rows.orderBy(*best_order()).limit(10).withColumn("segment", F.lit("best"))
    worst = rows.orderBy(*worst_order()).limit(10).withColumn("segment", F.lit("worst"))
    return best.unionByName(worst)


def rating_sales_correlation(rows: DataFrame) -> DataFrame:
    return rows.agg(pearson("avg_rating", "total_sales").alias("rating_sales_correlation"))


def report_quality_rating_sales_correlation(star: Star) -> DataFrame:
    return rating_sales_correlation(product_rows(star))


def report_quality_most_reviews(star: Star) -> DataFrame:
    return (
        product_rows(star)
        .orderBy(F.col("review_count").desc(), F.col("total_sales").desc(), F.col("product_id").asc_nulls_first())
        .limit(10)
        .select(*QUALITY_COLUMNS)
    )


# Publication order: products, customers, time, stores, suppliers, quality.
REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "report_products_top10": report_products_top10,
    "report_products_revenue_by_category": report_products_revenue_by_category,
    "report_products_rating_reviews": report_products_rating_reviews,
    "report_customers_top10": report_customers_top10,
    "report_customers_by_country": report_customers_by_country,
    "report_customers_avg_check": report_customers_avg_check,
    "report_time_monthly_trends": report_time_monthly_trends,
    "report_time_yearly_trends": report_time_yearly_trends,
    "report_time_avg_order_by_month": report_time_avg_order_by_month,
    "report_stores_top5": report_stores_top5,
    "report_stores_by_city_state": report_stores_by_city_state,
    "report_stores_avg_check": report_stores_avg_check,
    "report_suppliers_top5": report_suppliers_top5,
    "report_suppliers_avg_price": report_suppliers_avg_price,
    "report_suppliers_by_country": report_suppliers_by_country,
    "report_quality_best_worst_products": report_quality_best_worst_products,
    "report_quality_rating_sales_correlation": report_quality_rating_sales_correlation,
    "report_quality_most_reviews": report_quality_most_reviews,
}
