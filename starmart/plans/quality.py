"""Data-quality checks over staging and the star: key violations, profiles, conflicts,
reconciliation, row validation, repeated loads and near-duplicate records.

Every check is an aggregate or anti-join plan over whole tables; none collects data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import classify_date, parse_iso_date
from starmart.functions.measures import exact_sum
from starmart.operators.lookup import rows_with_keys
from starmart.plans.star import Star
from starmart.schemas import EXTRACT_COLUMN_NAMES, SELLER_ATTRIBUTES, STAGING_COLUMN_NAMES, STORE_ATTRIBUTES

DIMENSION_KEYS = {
    "dim_products": "product_id",
    "dim_customers": "customer_id",
    "dim_stores": "store_id",
    "dim_suppliers": "supplier_id",
}


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that break a primary key: NULL, or held by more than one row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "occurrences"
    )


def star_key_check(star: Star) -> DataFrame:
    tables = star.tables()
    parts = [key_violations(tables[name], key, name) for name, key in DIMENSION_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def source_profile(staging: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every staging column.

    NULL counts come from one pass of plain counts. Distinct values come from unpivoting every
    column into (column, value text) pairs, deduplicating them (combined map-side, so hot values
    shrink before the shuffle) and counting per column. Doubles are normalised so -0.0 and 0.0
    count as one value.
    """
    cols = [c for c in STAGING_COLUMN_NAMES if c in staging.columns]
    types = dict(staging.dtypes)
    counts = staging.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in cols])
    stacked_counts = counts.unpivot(["_rows"], cols, "column_name", "filled")
    nulls = stacked_counts.select(
        "column_name", F.col("_rows").alias("row_count"), (F.col("_rows") - F.col("filled")).alias("null_count")
    )

    def as_text(c: str):
        col = F.col(c)
        if types[c] in ("double", "float"):
            col = col + F.lit(0.0)
        return col.cast("string").alias(c)

    texts = staging.select(*[as_text(c) for c in cols])
    pairs = texts.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull()).distinct()
    distinct = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return nulls.join(distinct, "column_name", "left").select(
        "column_name", "row_count", "null_count", F.coalesce("distinct_count", F.lit(0)).alias("distinct_count")
    )


def _conflicts(staging: DataFrame, entity: str, id_col: str, attrs: list[str]) -> DataFrame:
    variants = staging.where(F.col(id_col).isNotNull()).groupBy(id_col, *attrs).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy(id_col).agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
    return per_id.where(F.col("variants") > 1).select(
        F.lit(entity).alias("entity"), F.col(id_col).cast("bigint").alias("source_id"), "variants", "rows"
    )


def key_conflicts(staging: DataFrame) -> DataFrame:
    """Source ids whose sale rows disagree on the attributes the dimensions keep."""
    return _conflicts(
        staging, "product", "sale_product_id", ["product_name", "product_category", "product_price"]
    ).unionByName(
        _conflicts(
            staging, "customer", "sale_customer_id", ["customer_first_name", "customer_last_name", "customer_country"]
        )
    )


def _check(df: DataFrame, name: str, value) -> DataFrame:
    return _checks(df, [(name, value)])


def _checks(df: DataFrame, named_values: list[tuple[str, Column]]) -> DataFrame:
    """One ``check_name, value`` row per named aggregate, all computed in one pass over ``df``."""
    names = [name for name, _ in named_values]
    totals = df.agg(*[value.cast("double").alias(name) for name, value in named_values])
    return totals.unpivot([], names, "check_name", "value")


def _unresolved(fact: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    # Sales are counted by key first, so that a best-seller is one row in the join.
    sales = fact.groupBy(key).agg(F.count(F.lit(1)).alias("sales"))
    missing = sales.join(dim.select(key).distinct(), key, "left_anti")
    return _check(missing, name, F.coalesce(F.sum("sales"), F.lit(0)))


def reconcile_layers(staging: DataFrame, star: Star, revenue_by_category: DataFrame) -> DataFrame:
    """Rows and revenue compared across staging, fact and the category report; unresolved keys."""
    fact = star.fact
    parts = [
        _checks(staging, [("staging_rows", F.count(F.lit(1))), ("staging_revenue", exact_sum("product_price"))]),
        _checks(fact, [("fact_rows", F.count(F.lit(1))), ("fact_revenue", exact_sum("price"))]),
        _checks(
            revenue_by_category,
            [("report_revenue", exact_sum("total_revenue")), ("report_sales", F.sum("total_sales"))],
        ),
        _unresolved(fact, star.products, "product_id", "facts_without_product"),
        _unresolved(fact, star.customers, "customer_id", "facts_without_customer"),
        _unresolved(fact, star.stores, "store_id", "facts_without_store"),
        _unresolved(fact, star.suppliers, "supplier_id", "facts_without_supplier"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _any_null(cols: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def validation_rules():
    """Rule names with the condition under which a staging row breaks them, in report order."""
    return [
        ("no_product_id", F.col("sale_product_id").isNull()),
        ("no_customer_id", F.col("sale_customer_id").isNull()),
        ("no_price", F.col("product_price").isNull()),
        ("date_unreadable", parse_iso_date(F.col("sale_date")).isNull()),
        ("store_incomplete", _any_null(STORE_ATTRIBUTES)),
        ("seller_incomplete", _any_null(SELLER_ATTRIBUTES)),
    ]


def staging_validation(staging: DataFrame) -> DataFrame:
    """Every staging row that breaks a rule, with the names of the rules it breaks."""
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in validation_rules()]))
    return (
        staging.select("extract_file", "id", failed.alias("failed"))
        .where(F.size("failed") > 0)
    )


def date_parse_failures(staging: DataFrame) -> DataFrame:
    """Sale-date text by format class, and whether the time mart can read it."""
    classes = staging.groupBy(classify_date(F.col("sale_date")).alias("date_format")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # At most seven classes: the total may come from a window over all of them.
    return classes.select(
        "date_format",
        "rows",
        (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"),
        F.col("date_format").isin("iso", "iso_with_time").alias("read_by_time_mart"),
    )


def staging_dedup(staging: DataFrame) -> DataFrame:
    """One row per (extract_file, id): copies from files loaded twice are dropped.

    Rows that share the pair are identical, so which copy survives does not matter. Only the pairs
    of all rows are shuffled, to find the files that hold copies, and then the rows of those files.
    """
    key = ["extract_file", "id"]
    repeated = staging.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # One name for each file loaded twice.
    files = F.broadcast(repeated.select(F.col("extract_file").alias("_file")).distinct())
    in_files = F.col("extract_file").eqNullSafe(F.col("_file"))
    rows = staging.select(*STAGING_COLUMN_NAMES)
    return rows.join(files, in_files, "left_anti").unionByName(rows.join(files, in_files, "left_semi").dropDuplicates(key))


def near_duplicate_sales(staging: DataFrame) -> DataFrame:
    """Sales keyed more than once in one file: rows equal in every column but the record id.

    Grouping whole 50-column rows would shuffle every row at full width twice. Instead, the
    first pass groups narrow rows: the file, two independent hashes of the other 48 columns and
    the id. Only the hash groups that hold more than one id can hold a near-duplicate, since
    equal rows hash alike; only rows in them are shuffled whole, and grouped exactly on their real
    columns, so a hash collision can never merge different sales. Copies of one record collapse before each group
    counts distinct ids by counting rows.
    """
    values = [c for c in EXTRACT_COLUMN_NAMES if c != "id"]
    others = ["extract_file"] + values
    hashed = staging.select(
        "*", F.xxhash64(*values).alias("_h1"), F.hash(*values).alias("_h2")
    )
    fingerprint = ["extract_file", "_h1", "_h2"]
    suspects = (
        hashed.groupBy(*fingerprint, "id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*fingerprint)
        .agg(F.count(F.lit(1)).alias("_ids"))
        .where(F.col("_ids") > 1)
        .select(*fingerprint)
    )
    candidates = rows_with_keys(hashed, F.xxhash64(*fingerprint), suspects.select(F.xxhash64(*fingerprint)))
    records = candidates.groupBy(*others, "id").agg(F.count(F.lit(1)).alias("copies"))
    groups = records.groupBy(*others).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("ids"), F.sum("copies").alias("rows")
    )
    return groups.where(F.col("ids") > 1).select("extract_file", "first_id", "ids", "rows")


def extract_completeness_check(manifest: DataFrame, staging: DataFrame, landing: DataFrame) -> DataFrame:
    """Reconcile the sender's announcements with staged and landed files.

    Each input shrinks to one row per file name before the full outer joins, so the joins are
    over file counts, not rows.
    """
    announced = manifest.groupBy("file_name").agg(
        F.max_by("expected_rows", "sent_at").alias("expected_rows"), F.lit(True).alias("announced")
    )
    records = staging.groupBy(F.col("extract_file").alias("file_name"), "id").agg(F.count(F.lit(1)).alias("n"))
    staged = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("staged_records"), F.sum("n").alias("staged_rows")
    )
    landed = landing.select("file_name").distinct().withColumn("landed", F.lit(True))
    files = announced.join(staged, "file_name", "full").join(landed, "file_name", "full")
    staged_records = F.coalesce(F.col("staged_records"), F.lit(0)).cast("bigint")
    staged_rows = F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint")
    is_landed = F.coalesce(F.col("landed"), F.lit(False))
    status = (
        F.when(F.col("announced").isNull(), "unannounced")
        .when((staged_rows == 0) & ~is_landed, "missing")
        .when(is_landed & (staged_rows == 0), "pending")
        .when(F.col("expected_rows").isNotNull() & (F.col("expected_rows") != staged_records), "count_mismatch")
        .when(staged_rows > staged_records, "loaded_twice")
        .otherwise("ok")
    )
    return files.select(
        "file_name",
        F.col("expected_rows").cast("bigint").alias("expected_rows"),
        staged_records.alias("staged_records"),
        staged_rows.alias("staged_rows"),
        is_landed.alias("landed"),
        status.alias("status"),
    )
