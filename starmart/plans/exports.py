"""Export layouts of reports for other kinds of stores.

* Wide-column: rows grouped by a partition key and numbered in clustering order within it.
* Graph: node records and edge records.
* Documents: one JSON object per report row, keyed by ``_id``.
* Key-value: one ``(record_key, field, value)`` record per non-NULL report value.

Each layout is a DataFrame function; each ``write_*`` function stores a layout as files in the
shape its store loads from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import attach_positions


def to_wide_column(df: DataFrame, partition: str, cluster: Sequence[Column]) -> DataFrame:
    """``partition_key`` (NULL becomes ``''``), ``cluster_position`` within it, then ``df``'s columns.

    Positions come from :func:`attach_positions` grouped by the key, which range-partitions
    the rows, so a partition key holding a large share of rows is spread over several tasks.
    """
    keyed = df.withColumn("partition_key", F.coalesce(F.col(partition).cast("string"), F.lit("")))
    ranked = attach_positions(keyed, cluster, "cluster_position", partition_by=["partition_key"])
    others = [c for c in df.columns if c != partition]
    return ranked.select("partition_key", "cluster_position", *others)


def write_wide_column(layout: DataFrame, path: str) -> None:
    """Store rows grouped by partition key and in clustering order within it.

    Range partitioning on (key, position) gives each output file a contiguous run of one or a
    few keys, sorted; a large key spans several files rather than one oversized task.
    """
    order = ["partition_key", "cluster_position"]
    layout.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def to_graph_nodes(products: DataFrame) -> DataFrame:
    """Product nodes and category nodes of a products mart."""
    rows = products.where(F.col("product_id").isNotNull())
    product_nodes = rows.select(
        F.lit("Product").alias("label"),
        F.col("product_id").cast("string").alias("node_key"),
        F.col("product_name").alias("name"),
    )
    category_nodes = (
        rows.where(F.col("product_category").isNotNull())
        .select("product_category")
        .distinct()
        .select(F.lit("Category").alias("label"), F.col("product_category").alias("node_key"), F.col("product_category").alias("name"))
    )
    return product_nodes.unionByName(category_nodes)


def to_graph_edges(products: DataFrame) -> DataFrame:
    """Product-in-category edges, carrying the product's sales and revenue."""
    rows = products.where(F.col("product_id").isNotNull() & F.col("product_category").isNotNull())
    return rows.select(
        F.lit("IN_CATEGORY").alias("label"),
        F.col("product_id").cast("string").alias("from_key"),
        F.col("product_category").alias("to_key"),
        "total_sales",
        "total_revenue",
    )


GRAPH_COLUMNS = ["element", "label", "node_key", "from_key", "to_key", "name", "total_sales", "total_revenue"]


def graph_records(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes and edges as one table of records, fields not named for a record being NULL."""
    n = nodes.withColumn("element", F.lit("node"))
    e = edges.withColumn("element", F.lit("edge"))
    return n.unionByName(e, allowMissingColumns=True).select(
        *[F.col(c) for c in GRAPH_COLUMNS[:6]],
        F.col("total_sales").cast("bigint"),
        F.col("total_revenue").cast("double"),
    )


def write_graph(nodes: DataFrame, edges: DataFrame, path: str) -> None:
    """Node records and edge records as two outputs, ``nodes`` and ``edges``."""
    nodes.write.mode("overwrite").parquet(path.rstrip("/") + "/nodes")
    edges.write.mode("overwrite").parquet(path.rstrip("/") + "/edges")


def to_documents(df: DataFrame, key: str) -> DataFrame:
    """``_id`` (the key) and ``document``: a JSON object of ``_id`` and every non-NULL other column.

    ``to_json`` leaves NULL members out; ``_id`` is written by hand so a NULL key stays present
    as ``null``.
    """
    others = [c for c in df.columns if c != key]
    with_body = df.withColumn("_body", F.to_json(F.struct(*others)))
    body = F.col("_body")
    id_text = F.coalesce(F.col(key).cast("string"), F.lit("null"))
    # The other members follow "_id" inside the same braces.
    rest = F.when(body == "{}", F.lit("}")).otherwise(F.concat(F.lit(","), F.substr(body, F.lit(2))))
    return with_body.select(
        F.col(key).cast("bigint").alias("_id"),
        F.concat(F.lit('{"_id":'), id_text, rest).alias("document"),
    )


def write_documents(docs: DataFrame, path: str) -> None:
    """One document per line, as one collection of text files."""
    docs.select("document").write.mode("overwrite").text(path)


def number_text(c: Column, type_name: str) -> Column:
    """A number as plain decimal text (no exponent) that reads back to the same value."""
    if type_name in ("double", "float"):
        exact = c.try_cast("decimal(38,18)").cast("string")
        trimmed = F.regexp_replace(F.regexp_replace(exact, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
        return F.coalesce(trimmed, c.cast("string"))
    return c.cast("string")


def to_key_value(df: DataFrame, prefix: str, key: str) -> DataFrame:
    """``record_key`` = prefix:key (``null`` for a NULL key), ``field``, ``value`` per non-NULL value."""
    types = dict(df.dtypes)
    others = [c for c in df.columns if c != key]
    texts = df.select(
        F.concat(F.lit(prefix + ":"), F.coalesce(F.col(key).cast("string"), F.lit("null"))).alias("record_key"),
        *[
            (F.col(c) if types[c] == "string" else number_text(F.col(c), types[c])).alias(c)
            for c in others
        ],
    )
    stacked = texts.unpivot(["record_key"], others, "field", "value")
    return stacked.where(F.col("value").isNotNull())
