"""Mine hard negatives: vectors of another label that score close to an anchor's best of its own label.

Scores are exact integer inner products, summed from tables instead of multiplied out. For each
group of eight dimensions, a table holds the sums of every subset of an anchor's components. The
candidates' components are cut into bit planes; the eight bits of a group in one plane form a byte,
which picks the subset to add, shifted by the plane's place. The highest plane holds the sign.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import store

#: Anchors and candidates that meet in one task, and how many of each are scored at a time.
ANCHORS, CANDIDATES = 4096, 8192
ANCHORS_AT_ONCE, CANDIDATES_AT_ONCE = 256, 1024
LARGEST = (1 << 31) - 1


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(plane, group, row): the bits of integer rows ``values``, packed by eight dimensions."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    planes = max(int(values.max(initial=0)), ~int(values.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((values >> k) & 1, axis=1, bitorder="little").T for k in range(planes)])


def subset_sums(values: np.ndarray) -> np.ndarray:
    """(group, subset, row): sums of ``values`` over every subset of each group of eight dimensions."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    groups = values.T.reshape(-1, 8, len(values))
    sums = np.zeros((len(groups), 256, len(values)), values.dtype)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + groups[:, k, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(candidate, anchor): inner products of the rows behind :func:`subset_sums` and :func:`bit_planes`."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    part = np.empty_like(total)
    for group in range(len(sums)):
        for plane in range(len(planes)):
            shifted = sums[group] << plane
            np.take(shifted, planes[plane, group], axis=0, out=part, mode="clip")
            if plane == len(planes) - 1:
                total -= part
            else:
                total += part
    return total


def _vectors(table: pa.Table, scale: int) -> np.ndarray:
    """Scaled and floored vectors as integer rows; shorter ones end in zeros."""
    column = table["vector"].combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    place = np.arange(values.shape[1]) < lengths[:, None]
    flat = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
    values[place] = np.clip(flat, -LARGEST, LARGEST).astype(np.int64)
    return values


def _scored(anchors: np.ndarray, candidates: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(anchor, candidate, scores): blocks of all scores, with the numbers of their first rows."""
    width = max(anchors.shape[1], candidates.shape[1])
    anchors, candidates = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (anchors, candidates))
    # A partial sum can be as large as the highest plane times the sum of all components.
    limit = np.abs(anchors).sum(1).max(initial=0) * float(np.abs(candidates).max(initial=0) + 1) * 4
    anchors = anchors.astype(np.int32 if limit < LARGEST else np.int64)
    planes = bit_planes(candidates)
    for a in range(0, len(anchors), ANCHORS_AT_ONCE):
        sums = subset_sums(anchors[a : a + ANCHORS_AT_ONCE])
        for c in range(0, len(candidates), CANDIDATES_AT_ONCE):
            yield a, c, scores(sums, planes[:, :, c : c + CANDIDATES_AT_ONCE])


def _best(score: np.ndarray, id_: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` highest scores, the smaller id first among equal ones."""
    if len(score) > count:
        bar = np.partition(score, len(score) - count)[len(score) - count]
        kept = np.flatnonzero(score >= bar)
        return kept[np.lexsort((id_[kept], -score[kept]))][:count]
    return np.lexsort((id_, -score))


def _meet(anchors: DataFrame, rows: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``find(anchors, rows)`` for every block of ``anchors`` with every block of ``rows``."""
    across = max(1, -(-anchors.count() // ANCHORS))
    down = max(1, -(-rows.count() // CANDIDATES))

    def deal(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        dealt = table.select("*", mine.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))
        return dealt.repartition(across * down, "across", "down").groupBy("across", "down")

    left = deal(anchors, "across", across, "down", down)
    return left.cogroup(deal(rows, "down", down, "across", across)).applyInArrow(find, schema)


def _ranked(found: DataFrame, by: list[str], score: str, id_: str, count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), F.col(id_))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has (vec_id, embedding, label). A score is the inner product of two vectors whose
    components were multiplied by ``scale`` and rounded down. An anchor's positives are the
    ``positives`` highest-scoring other rows of its label. The negatives of each are the first
    ``negatives`` rows of other labels that score from ``lowest`` to ``highest`` per cent of it. The
    smaller id comes first among equal scores, and there are fewer rows where fewer exist.

    Every anchor meets every row, block by block, so that no task holds more than a block of each.
    Rows with a NULL id, label, vector or component, or with a component that isn't finite, take no
    part. Components beyond 31 bits are cut to that. An id on several rows is one anchor, by its
    smallest label and vector, while each of the rows can be found.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    id_, kind = F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("kind")
    rows = rows.select(id_, kind, F.col("embedding").alias("vector"), is_anchor.alias("anchor"))
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("kind", "vector")).alias("row"))
    anchors = store(anchors.select("id", "row.*"))
    rows = rows.drop("anchor")

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        kind, other_kind = left["kind"].to_numpy(), right["kind"].to_numpy()
        mine_, theirs = _vectors(left, scale), _vectors(right, scale)
        found = []
        for label in np.intersect1d(kind, other_kind):
            a, c = np.flatnonzero(kind == label), np.flatnonzero(other_kind == label)
            for first_a, first_c, block in _scored(mine_[a], theirs[c]):
                near = others[c[first_c : first_c + len(block)]]
                for anchor, score in zip(ids[a[first_a : first_a + block.shape[1]]], block.T, strict=True):
                    other = np.flatnonzero(near != anchor)
                    best = other[_best(score[other], near[other], positives)]
                    found.append((np.full(len(best), anchor), near[best], score[best].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["anchor_id", "positive_id", "positive_score"])

    near = _meet(anchors, rows, find_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = _ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    wanted = near.groupBy("anchor_id").agg(F.collect_set(F.struct("positive_score", "positive_id")).alias("positives"))
    wanted = store(anchors.join(wanted, F.col("id") == F.col("anchor_id")).drop("anchor_id"))

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        kind, other_kind = left["kind"].to_numpy(), right["kind"].to_numpy()
        goals = left["positives"].to_pylist()
        found = []
        for first_a, first_c, block in _scored(_vectors(left, scale), _vectors(right, scale)):
            near, labels = others[first_c : first_c + len(block)], other_kind[first_c : first_c + len(block)]
            for a, score in enumerate(np.ascontiguousarray(block.T), first_a):
                goal = [(g["positive_id"], g["positive_score"]) for g in goals[a]]
                least = -(-min(s for _, s in goal) * lowest // 100)
                close = np.flatnonzero((score >= least) & (labels != kind[a]))
                close = close[np.lexsort((near[close], -score[close].astype(np.int64)))]
                falling = -score[close].astype(np.int64)
                for positive, s in goal:
                    start = np.searchsorted(falling, -(s * highest // 100))
                    stop = np.searchsorted(falling, s * -lowest // 100, "right")
                    best = close[start : min(stop, start + negatives)]
                    found += [(ids[a], positive, s, near[c], score[c]) for c in best]
        columns = np.array(found, np.int64).reshape(-1, 5).T
        return pa.table([pa.array(c) for c in columns], names)

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _meet(wanted, rows, find_negatives, ", ".join(f"{name} bigint" for name in names))
    hard = _ranked(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
