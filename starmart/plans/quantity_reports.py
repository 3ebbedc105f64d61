"""Reports over the second star model: brands, age bands, cross-border selling, expiry exposure
and new against returning customers.

Every report first aggregates the fact on its own key (units, charged amounts and sale counts
combine map-side, so the hot product or store collapses to one row per input partition), and only
then joins the one-row-per-key dimension. The joins therefore move one row per product or
customer, never one per sale. Charged amounts are summed exactly as decimals and published as
doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_any_date
from starmart.functions.measures import exact_sum, safe_ratio, to_double
from starmart.plans import quantity

# Customer age bands: lower bound and label, in order; ages below 18 or missing are 'unknown'.
AGE_BANDS = [(18, "18-24"), (25, "25-34"), (35, "35-44"), (45, "45-54"), (55, "55-64"), (65, "65+")]

# Windows before a product's expiry date, in days, reported as cumulative unit counts.
EXPIRY_WINDOWS = [30, 90, 365]


def _per_key(fact: DataFrame, key: str) -> DataFrame:
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").alias("units"),
        exact_sum("total_price").alias("amount"),
    )


def brand_revenue(staging: DataFrame) -> DataFrame:
    """Units, charged amount and sales per product brand and category.

    The fact is summed per product first, then joined to the product dimension (one row per
    product id) for the product's brand and category. Sales whose product id is missing fall in
    the NULL brand and category group, so the totals equal the fact's totals.
    """
    per_product = _per_key(quantity.quantity_fact_sales(staging), "product_id")
    products = quantity.quantity_dim_products(staging).select("product_id", "brand", "category")
    joined = per_product.join(products, "product_id", "left")
    return (
        joined.groupBy("brand", "category")
        .agg(
            F.count("product_id").alias("products"),
            F.sum("sales").alias("sales"),
            F.sum("units").alias("units"),
            to_double(F.sum("amount")).alias("charged_amount"),
        )
        .orderBy(F.desc_nulls_last("charged_amount"), F.asc_nulls_first("brand"), F.asc_nulls_first("category"))
    )


def age_band(age: F.Column) -> F.Column:
    band = F.when(age.isNull() | (age < AGE_BANDS[0][0]), F.lit("unknown"))
    for lower, label in reversed(AGE_BANDS):
        band = band.when(age >= lower, F.lit(label))
    return band


def customer_age_bands(staging: DataFrame) -> DataFrame:
    """Sales, charged amount and buying customers per customer age band and country.

    Age and country are the customer dimension's (one surviving row per customer id). Sales
    without a customer id count in the 'unknown' band with a NULL country and no customers.
    """
    per_customer = _per_key(quantity.quantity_fact_sales(staging), "customer_id")
    customers = quantity.quantity_dim_customers(staging).select("customer_id", "age", "country")
    joined = per_customer.join(customers, "customer_id", "left")
    return (
        joined.groupBy(age_band(F.col("age")).alias("age_band"), F.col("country"))
        .agg(
            F.count("customer_id").alias("customers"),
            F.sum("sales").alias("sales"),
            F.sum("units").alias("units"),
            to_double(F.sum("amount")).alias("charged_amount"),
        )
        .orderBy("age_band", F.asc_nulls_first("country"))
    )


def store_seller_matrix(staging: DataFrame) -> DataFrame:
    """Sales, units and revenue per (store country, seller country) pair, with a cross-border flag.

    Countries are taken as the extract spells them; a pair with a missing side is kept as NULL
    and is not called cross-border. One aggregate, combined map-side.
    """
    pairs = staging.groupBy("store_country", "seller_country").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.col("sale_quantity").cast("bigint")).alias("units"),
        to_double(exact_sum("sale_total_price")).alias("revenue"),
    )
    cross = F.col("store_country") != F.col("seller_country")
    return pairs.select(
        "store_country",
        "seller_country",
        F.coalesce(cross, F.lit(False)).alias("cross_border"),
        "sales",
        "units",
        "revenue",
    ).orderBy(F.asc_nulls_first("store_country"), F.asc_nulls_first("seller_country"))


def product_expiry_exposure(staging: DataFrame) -> DataFrame:
    """Units sold close to, and after, the product's expiry date, per product category.

    Both dates are read in every format the extract uses (``yyyy-MM-dd`` with or without a
    time, ``M/d/yyyy``, ``dd.MM.yyyy``). ``units_within_N`` counts units sold 0 to N days before
    expiry (so the windows nest); ``units_after_expiry`` those sold after it. Sales where either
    date does not parse are counted apart in ``undated_sales`` and ``undated_units``.
    """
    sale = parse_any_date(F.col("sale_date"))
    expiry = parse_any_date(F.col("product_expiry_date"))
    rows = staging.select(
        F.col("product_category").alias("category"),
        F.col("sale_quantity").cast("bigint").alias("units"),
        F.datediff(expiry, sale).alias("days_left"),
    )
    days = F.col("days_left")
    dated = days.isNotNull()

    def units_when(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("units"))), F.lit(0)).cast("bigint")

    windows = [units_when(dated & (days >= 0) & (days <= n)).alias(f"units_within_{n}") for n in EXPIRY_WINDOWS]
    return (
        rows.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            units_when(dated).alias("dated_units"),
            *windows,
            units_when(dated & (days < 0)).alias("units_after_expiry"),
            F.count(F.when(~dated, F.lit(1))).alias("undated_sales"),
            units_when(~dated).alias("undated_units"),
        )
        .orderBy(F.asc_nulls_first("category"))
    )


def _customer_months(staging: DataFrame) -> DataFrame:
    """One row per (customer, calendar month bought in), with the month's charged amount (exact)
    and ``first_idx``, the customer's first such month, as ``year * 12 + month - 1``.

    The fact is first reduced to one row per (customer, month), combined map-side, so the
    window that finds each customer's first month spans at most one row per calendar month even
    for the busiest customer. Sales without a customer id or a readable date are left out.
    """
    fact = quantity.quantity_fact_sales(staging).where(
        F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull()
    )
    per_month = fact.groupBy(
        "customer_id",
        (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias("idx"),
    ).agg(exact_sum("total_price").alias("amount"))
    return per_month.withColumn("first_idx", F.min("idx").over(Window.partitionBy("customer_id")))


def monthly_new_customers(staging: DataFrame) -> DataFrame:
    """Per month, customers buying for the first time against returning customers, with revenue.

    A customer is new in the month of their first dated sale and returning in every later month
    they buy in. Sales without a customer id or a readable date cannot be placed and are left out.
    """
    flagged = _customer_months(staging).withColumn("is_new", F.col("idx") == F.col("first_idx"))
    new = F.col("is_new")
    return (
        flagged.groupBy(
            F.floor(F.col("idx") / 12).cast("int").alias("year"),
            (F.col("idx") % 12 + 1).cast("int").alias("month"),
        )
        .agg(
            F.count(F.when(new, F.lit(1))).alias("new_customers"),
            F.count(F.when(~new, F.lit(1))).alias("returning_customers"),
            to_double(F.sum(F.when(new, F.col("amount")))).alias("new_revenue"),
            to_double(F.sum(F.when(~new, F.col("amount")))).alias("returning_revenue"),
        )
        .orderBy("year", "month")
    )


def cohort_retention(staging: DataFrame) -> DataFrame:
    """Monthly cohort retention: of the customers who first bought in a month, how many buy
    again N months later, and what they spend then.

    A cohort is the calendar month of a customer's first dated sale. Each row is a cohort and a
    month offset (0 is the cohort month itself) with at least one active customer: the customers
    of that cohort who bought in that month, their charged amount, the cohort's size and the
    active share of it. Customers are counted once per month however often they buy. Sales
    without a customer id or a readable date are left out, as in ``monthly_new_customers``.
    The cohort size comes from a window over one cohort's offsets, at most one row per month.
    """
    cells = (
        _customer_months(staging)
        .groupBy("first_idx", (F.col("idx") - F.col("first_idx")).alias("months_since_first"))
        .agg(F.count(F.lit(1)).alias("active_customers"), exact_sum("amount").alias("amount"))
    )
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("first_idx")
    )
    return (
        cells.withColumn("cohort_customers", size)
        .select(
            F.floor(F.col("first_idx") / 12).cast("int").alias("cohort_year"),
            (F.col("first_idx") % 12 + 1).cast("int").alias("cohort_month"),
            F.col("months_since_first").cast("int").alias("months_since_first"),
            "cohort_customers",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
            to_double(F.col("amount")).alias("charged_amount"),
        )
        .orderBy("cohort_year", "cohort_month", "months_since_first")
    )


def repeat_purchase_gaps(staging: DataFrame) -> DataFrame:
    """Days between a customer's consecutive purchase days, summarised per customer country.

    Sales are first reduced to one row per (customer, purchase day), combined map-side, so the
    window that pairs each purchase day with the one before it spans at most one row per
    calendar day even for the busiest customer. Gaps are then summed per customer, and only one
    row per customer meets the customer dimension for its country. ``customers`` counts buyers
    with a dated sale, ``repeat_customers`` those with two or more purchase days, and the gap
    columns describe every gap of every customer in the country. Sales without a customer id or
    a readable date are left out.
    """
    days = (
        quantity.quantity_fact_sales(staging)
        .where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .select("customer_id", "sale_date")
        .distinct()
    )
    previous = F.lag("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date"))
    gaps = days.select("customer_id", F.datediff("sale_date", previous).alias("gap"))
    per_customer = gaps.groupBy("customer_id").agg(
        F.count("gap").alias("gaps"),
        F.sum("gap").alias("gap_days"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
    )
    countries = quantity.quantity_dim_customers(staging).select("customer_id", "country")
    joined = per_customer.join(countries, "customer_id", "left")
    return (
        joined.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("gaps") > 0, F.lit(1))).alias("repeat_customers"),
            F.sum("gaps").alias("gaps"),
            safe_ratio(F.sum("gap_days"), F.sum("gaps")).alias("avg_gap_days"),
            F.min("min_gap").alias("min_gap_days"),
            F.max("max_gap").alias("max_gap_days"),
        )
        .orderBy(F.asc_nulls_first("country"))
    )
