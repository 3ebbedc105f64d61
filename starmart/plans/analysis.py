"""Reports beyond the eighteen: period comparison, geography with subtotals, review totals,
vendor measures, all-format dates, quantity-aware revenue, seasonality and per-category
correlation. They read the same star and rollups as the published reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_any_date
from starmart.functions.keys import tuple_key
from starmart.functions.measures import exact_sum, mean_of, safe_ratio, to_double
from starmart.operators.stats import pearson
from starmart.plans import rollups
from starmart.plans.reports import product_rows
from starmart.plans.star import Star


def period_comparison(star: Star) -> DataFrame:
    """Each dated month against the calendar month before and the same month a year earlier.

    The windows range over a month index, so a missing month gives NULL rather than bridging to an
    earlier one. The month table is bounded by the calendar span.
    """
    months = (
        rollups.month_rollup(star.fact)
        .where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            (F.col("year") * 12 + F.col("month") - 1).alias("idx"),
            to_double("revenue").alias("total_revenue"),
        )
    )
    by_month = Window.orderBy("idx")

    def months_ago(n: int):
        return F.first("total_revenue").over(by_month.rangeBetween(-n, -n))

    compared = months.withColumns({"prev_month_revenue": months_ago(1), "prev_year_revenue": months_ago(12)})
    cur = F.col("total_revenue")
    return compared.select(
        "year",
        "month",
        "total_revenue",
        "prev_month_revenue",
        (cur - F.col("prev_month_revenue")).alias("mom_change"),
        safe_ratio(cur, F.col("prev_month_revenue")).alias("mom_ratio"),
        "prev_year_revenue",
        (cur - F.col("prev_year_revenue")).alias("yoy_change"),
        safe_ratio(cur, F.col("prev_year_revenue")).alias("yoy_ratio"),
    ).orderBy("year", "month")


def stores_by_city_country(star: Star) -> DataFrame:
    """Sales by store country and city with country subtotals and a grand total.

    Rolls the exact per-store sums up with ``rollup``; the mean check is weighted by sales.
    """
    per_store = star.fact.groupBy("store_id").agg(
        exact_sum("price").alias("revenue"), F.count("price").alias("priced"), F.count(F.lit(1)).alias("rows")
    )
    located = per_store.join(star.stores.select("store_id", "store_country", "store_city"), "store_id", "left")
    rolled = located.rollup("store_country", "store_city").agg(
        F.grouping_id().alias("gid"),
        F.sum("revenue").alias("revenue"),
        F.sum("priced").alias("priced"),
        F.sum("rows").alias("rows"),
    )
    level = F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "country").otherwise("all")
    return rolled.select(
        level.alias("level"),
        "store_country",
        "store_city",
        to_double("revenue").alias("total_revenue"),
        F.col("rows").cast("bigint").alias("orders_count"),
        mean_of("revenue", "priced").alias("avg_check"),
    )


def product_review_totals(star: Star, k: int = 10) -> DataFrame:
    """Top k products by the summed review counts shown on their sales."""
    agg = star.fact.groupBy("product_id").agg(
        F.sum(F.col("review_id").cast("bigint")).alias("reviews_total"),
        F.max("review_id").alias("reviews_max"),
        F.count(F.lit(1)).alias("total_sales"),
    )
    rows = agg.join(star.products.select("product_id", "product_name", "product_category"), "product_id", "left")
    return (
        rows.orderBy(
            F.col("reviews_total").desc_nulls_last(), F.col("total_sales").desc(), F.col("product_id").asc_nulls_first()
        )
        .limit(k)
        .select("product_id", "product_name", "product_category", "reviews_total", "reviews_max", "total_sales")
    )


def vendor_sales(staging: DataFrame) -> DataFrame:
    """Supplier measures over the real vendor columns (name and country), not the sellers.

    Distinct products are counted by grouping (vendor, product) first, which keeps the plan to
    plain aggregates instead of expanding rows for a distinct count.
    """
    per_product = staging.groupBy("supplier_name", "supplier_country", "sale_product_id").agg(
        exact_sum("product_price").alias("revenue"),
        F.count("product_price").alias("priced"),
        F.count(F.lit(1)).alias("rows"),
    )
    per_vendor = per_product.groupBy("supplier_name", "supplier_country").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("priced").alias("priced"),
        F.sum("rows").alias("rows"),
        F.count("sale_product_id").alias("products_count"),
    )
    return per_vendor.select(
        tuple_key("supplier_name", "supplier_country").alias("vendor_id"),
        "supplier_name",
        "supplier_country",
        to_double("revenue").alias("total_revenue"),
        mean_of("revenue", "priced").alias("avg_price"),
        F.col("rows").alias("orders_count"),
        "products_count",
    ).orderBy(F.col("total_revenue").desc_nulls_last())


def monthly_trends_all_formats(star: Star) -> DataFrame:
    """Monthly revenue and sales reading ISO, ``M/d/yyyy`` and ``dd.MM.yyyy`` sale dates."""
    day = parse_any_date(F.col("order_date"))
    dated = star.fact.select(F.year(day).alias("year"), F.month(day).alias("month"), "price")
    agg = dated.groupBy("year", "month").agg(exact_sum("price").alias("revenue"), F.count(F.lit(1)).alias("rows"))
    return agg.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        to_double("revenue").alias("total_revenue"),
        F.col("rows").alias("orders_count"),
    ).orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def product_revenue_by_quantity(staging: DataFrame) -> DataFrame:
    """Units sold and amounts actually charged per product, beside the list value sold."""
    qty = F.col("sale_quantity")
    list_value = F.when(
        F.col("product_price").isNotNull() & qty.isNotNull(),
        F.col("product_price").cast("decimal(38,10)") * qty.cast("decimal(10,0)"),
    )
    agg = staging.groupBy(F.col("sale_product_id").cast("bigint").alias("product_id")).agg(
        F.sum(qty.cast("bigint")).alias("units_sold"),
        exact_sum("sale_total_price").alias("charged"),
        F.sum(list_value).alias("listed"),
        F.count(F.lit(1)).alias("sales_lines"),
    )
    return agg.select(
        "product_id",
        "units_sold",
        to_double("charged").alias("charged_revenue"),
        to_double("listed").alias("list_revenue"),
        "sales_lines",
    )


def seasonality_by_month(star: Star) -> DataFrame:
    """Revenue and sales per calendar month across years, with the month's share of revenue."""
    months = rollups.month_rollup(star.fact).where(F.col("year").isNotNull())
    per_month = months.groupBy("month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("rows").alias("rows"),
        F.count("year").alias("years_present"),
    )
    # At most twelve rows, so the grand total may come from a window over all of them.
    everything = Window.partitionBy()
    return per_month.select(
        F.col("month").cast("int").alias("month"),
        to_double("revenue").alias("total_revenue"),
        F.col("rows").alias("orders_count"),
        F.col("years_present").cast("int").alias("years_present"),
        safe_ratio(F.col("revenue"), F.col("years_present")).alias("avg_monthly_revenue"),
        safe_ratio(F.col("revenue"), F.sum("revenue").over(everything)).alias("revenue_share"),
    ).orderBy("month")


def rating_sales_correlation_by_category(star: Star) -> DataFrame:
    rows = product_rows(star)
    return rows.groupBy("product_category").agg(
        F.count("avg_rating").alias("rated_products"),
        pearson("avg_rating", "total_sales").alias("rating_sales_correlation"),
    )
