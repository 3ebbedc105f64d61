"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import store


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "m"))).first())


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For rows (u, v): link every v, and u itself, to the smallest id among u and its v's.

    The minima are stored before they are joined, so that both join sides are plain shuffles and
    adaptive execution can split the rows of a node with very many neighbours.
    """
    smallest = store(pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return pairs.join(smallest, "u").select("u", "v", "m")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component) for every id on an edge; the component is its smallest id.

    Alternating star contractions: each round links larger neighbours, then smaller neighbours,
    to the smallest id known around a node. The number of rounds grows with the logarithm of the
    longest chain. Edges with a NULL end and loops are ignored.
    """
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("v"), F.least(a, b).alias("m"))
    now = store(links.distinct())
    before, state = None, _state(now)
    while state != before:
        both = now.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            now.select(F.col("m").alias("u"), "v")
        )
        larger = _to_smallest(both).where("v > u").select("v", "m").where("v > m").distinct()
        down = store(larger.select(F.col("v").alias("u"), F.col("m").alias("v")))
        linked = _to_smallest(down)
        both = linked.select("v", "m").unionByName(linked.select(F.col("u").alias("v"), "m"))
        now = store(both.where("v > m").distinct())
        before, state = state, _state(now)
    members = now.select(F.col("v").alias("id"), F.col("m").alias("component"))
    return members.unionByName(now.select(F.col("m").alias("id"), F.col("m").alias("component")).distinct())
