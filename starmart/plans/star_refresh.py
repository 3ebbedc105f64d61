"""Bring a stored star up to date with newly staged files, without reading the old sales again.

A refreshed star is a folder with one subfolder per table. Each refresh adds a ``version`` to it:

* ``fact_sales/version=n`` holds the sales of the files that refresh n took in;
* ``dim_*/version=n`` holds the whole dimension afterwards, its rows split by ``state``: ``kept``,
  ``added`` or ``changed``;
* ``files/version=n`` names the files. It is written last, so a refresh that stopped earlier left no
  version, and the next one writes the same folders afresh. No file is added twice.

Earlier versions of the dimensions stay readable until the folder's owner removes them. One refresh
runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.pipelines import HASHED_DIMENSIONS, check_hashed_keys
from starmart.plans.star import Star, build_star
from starmart.schemas import SELLER_ATTRIBUTES, STAR_DDL, STORE_ATTRIBUTES, schema_of
from starmart.session import path_exists

#: Key of each dimension. What else a product or customer has can change; ids given once are kept.
KEYS = {
    "dim_products": ["product_id"],
    "dim_customers": ["customer_id"],
    "dim_stores": STORE_ATTRIBUTES,
    "dim_suppliers": SELLER_ATTRIBUTES,
}
FILES = "extract_file string"


def latest_version(spark: SparkSession, root: str) -> int:
    """Number of the last refresh that was completed, 0 if there is none."""
    version = 0
    while path_exists(spark, f"{root}/files/version={version + 1}/_SUCCESS"):
        version += 1
    return version


def read_refreshed_star(spark: SparkSession, root: str, version: int | None = None) -> Star:
    """The star after refresh ``version``, by default the latest."""
    version = latest_version(spark, root) if version is None else version

    def read(table: str) -> DataFrame:
        schema = schema_of(STAR_DDL[table])
        if not version:
            return spark.createDataFrame([], schema)
        if table in KEYS:
            return spark.read.schema(schema).parquet(f"{root}/{table}/version={version}").select(schema.names)
        batches = [f"{root}/{table}/version={n}" for n in range(1, version + 1)]
        return spark.read.schema(schema).parquet(*batches)

    return Star(*[read(t) for t in ("fact_sales", "dim_products", "dim_customers", "dim_stores", "dim_suppliers")])


def merge_dimension(stored: DataFrame, new: DataFrame, keys: list[str], keep: bool) -> DataFrame:
    """``stored`` with the rows of ``new``, one for each of ``keys``, and ``state``.

    With ``keep``, known keys keep their other columns. Otherwise a key's smallest row survives, as
    in a dimension built from all sales at once: the smallest of all rows is the smaller one of the
    smallest before and the smallest new one.
    """
    others = F.struct(*[c for c in stored.columns if c not in keys])
    rows = stored.select(*keys, others.alias("row"), F.lit(True).alias("known"))
    rows = rows.unionByName(new.select(*keys, others.alias("row"), F.lit(False).alias("known")))
    merged = rows.groupBy(*keys).agg(F.min(F.when(F.col("known"), F.col("row"))).alias("before"), F.min("row").alias("smallest"))
    after = F.coalesce("before", "smallest") if keep else F.col("smallest")
    state = F.when(F.col("before").isNull(), "added").when(F.col("before").eqNullSafe(after), "kept").otherwise("changed")
    return merged.select("*", after.alias("after"), state.alias("state")).select(
        *[F.col(c) if c in keys else F.col("after")[c].alias(c) for c in stored.columns], "state"
    )


def take_in(staging: DataFrame, root: str, files: list[str] | None = None) -> DataFrame:
    """Add the sales of ``files``, by default of all staged ones, to the star stored under ``root``.

    Files that the star holds already are passed over. Returns, for each table, ``rows_before``,
    ``rows_added``, ``rows_changed`` and ``rows_after``; all is as before if no file was new.
    """
    spark = staging.sparkSession
    version = latest_version(spark, root)
    if files is not None:
        staging = staging.where(F.col("extract_file").isin(files))
    if version:
        held = spark.read.schema(FILES).parquet(*[f"{root}/files/version={n}" for n in range(1, version + 1)])
        staging = staging.join(held, "extract_file", "left_anti")
        if staging.isEmpty():
            return _changes(spark, root, version, version)
    before, new = read_refreshed_star(spark, root, version).tables(), build_star(staging).tables()
    for table, keys in KEYS.items():
        merged = merge_dimension(before[table], new[table], keys, keep=table in HASHED_DIMENSIONS)
        merged.write.mode("overwrite").partitionBy("state").parquet(f"{root}/{table}/version={version + 1}")
    new["fact_sales"].write.mode("overwrite").parquet(f"{root}/fact_sales/version={version + 1}")
    after = read_refreshed_star(spark, root, version + 1)
    for table, key in HASHED_DIMENSIONS.items():
        check_hashed_keys(after.tables()[table], table, key)
    staging.select("extract_file").distinct().write.mode("overwrite").parquet(f"{root}/files/version={version + 1}")
    return _changes(spark, root, version, version + 1)


def _changes(spark: SparkSession, root: str, before: int, after: int) -> DataFrame:
    """What changed from version ``before`` to the next one, or nothing if both are the same."""
    old, new = (read_refreshed_star(spark, root, v).tables() for v in (before, after))
    rows = []
    for table in old:
        had = old[table].count()
        states = {}
        if after > before and table in KEYS:
            written = spark.read.schema(STAR_DDL[table] + ", state string").parquet(f"{root}/{table}/version={after}")
            states = dict(map(tuple, written.groupBy("state").count().collect()))
        has = new[table].count()
        rows.append((table, had, states.get("added", 0) if table in KEYS else has - had, states.get("changed", 0), has))
    columns = "table_name string, rows_before bigint, rows_added bigint, rows_changed bigint, rows_after bigint"
    return spark.createDataFrame(rows, columns)
