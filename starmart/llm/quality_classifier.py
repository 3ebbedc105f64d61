"""Score documents for quality with a linear model over n-gram indicators.

The features of a text are the runs of three bytes that it has, plus marks for word pairs that
repeat one word, by their share among the text's words. They count once, however often they occur. Each is scaled by
the logarithm of how much more frequent it is among good texts than among bad ones (naive Bayes),
and a linear model with hinge loss is fitted on the scaled features by dual coordinate descent.
A logistic curve turns the model's value into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.word_hashes import runs, word_hashes
from starmart.sources.tables import read_table

#: Features are hashed to two to the power of this many buckets.
FEATURE_BITS = 15
#: The linear model is fitted on about this many labelled texts. Feature counts cover all of them.
FIT_ROWS = 6000
EPOCHS = 12
PENALTY = 1.0
GOOD_FROM = 0.3

#: A text has one mark for each of these shares of word pairs of one word that it exceeds.
REPEATED_SHARES = (0.0, 0.05, 0.1, 0.2, 0.3, 0.45)


class Model(NamedTuple):
    """Log-count ratios, weights with the constant at the end, and the logistic curve."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float


def indicators(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(features, starts): the distinct features of each text, and where each text's begin."""
    texts = len(ends) - 1
    owner = np.repeat(np.arange(texts, dtype=np.uint32), np.diff(ends))
    d = data.astype(np.uint32)
    code = ((d[:-2] << 16 | d[1:-1] << 8 | d[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
    inside = owner[:-2] == owner[2:]
    keys = [(owner[:-2] << FEATURE_BITS | np.maximum(code, len(REPEATED_SHARES)))[inside]]
    hashes, n = word_hashes(data, ends)
    of_word = np.repeat(np.arange(texts), n)
    again = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    share = np.bincount(of_word[1:][again], minlength=texts) / np.maximum(n, 1)
    for mark, least in enumerate(REPEATED_SHARES):
        keys.append(np.flatnonzero(share > least).astype(np.uint32) << FEATURE_BITS | np.uint32(mark))
    distinct = np.sort(np.concatenate(keys))
    if len(distinct):
        distinct = distinct[np.concatenate(([True], distinct[1:] != distinct[:-1]))]
    starts = np.searchsorted(distinct >> FEATURE_BITS, np.arange(texts + 1))
    return (distinct & ((1 << FEATURE_BITS) - 1)).astype(np.int64), starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in batches:
        good = batch.column("good").to_numpy(zero_copy_only=False).astype(bool)
        for first, data, ends in runs(batch.column("text")):
            features, starts = indicators(data, ends)
            side = np.repeat(good[first : first + len(starts) - 1], np.diff(starts))
            for label in (0, 1):
                total[label] += np.bincount(features[side == bool(label)], minlength=1 << FEATURE_BITS)
    seen = np.flatnonzero(total.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0][seen]), pa.array(total[1][seen])], ["feature", "bad", "good"])


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """How much more frequent each feature is among good texts, over all of ``labelled`` (text, good)."""
    counted = labelled.mapInArrow(_count, "feature bigint, bad bigint, good bigint").groupBy("feature")
    counts = np.ones((2, 1 << FEATURE_BITS))
    for feature, bad, good in counted.agg(F.sum("bad"), F.sum("good")).collect():
        counts[:, feature] += bad, good
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def _values(features: np.ndarray, starts: np.ndarray, ratios: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The linear model's value for each text; scaled features have length one in all."""
    scaled = np.append(ratios[features], 0.0)
    empty = np.diff(starts) == 0
    sums = np.add.reduceat(scaled * np.append(weights[features], 0.0), starts[:-1])
    lengths = np.sqrt(np.add.reduceat(scaled * scaled, starts[:-1]))
    return np.where(empty, 0.0, sums / np.maximum(lengths, 1e-12)) + weights[-1]


def descend(features: np.ndarray, starts: np.ndarray, good: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of the hinge-loss model, by coordinate descent on the dual; classes weigh alike."""
    weights, draw = np.zeros(len(ratios) + 1), np.random.RandomState(5)
    sign, dual = np.where(good, 1.0, -1.0), np.zeros(len(good))
    most = PENALTY * np.where(good, len(good) / max(2 * good.sum(), 1), len(good) / max(2 * (~good).sum(), 1))
    rows = []
    for i in range(len(good)):
        at = features[starts[i] : starts[i + 1]]
        rows.append((at, ratios[at] / max(np.linalg.norm(ratios[at]), 1e-12)))
    for _ in range(EPOCHS):
        for i in draw.permutation(len(good)):
            at, x = rows[i]
            gradient = sign[i] * (weights[at] @ x + weights[-1]) - 1
            new = min(max(dual[i] - gradient / (2.0 if len(at) else 1.0), 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[at] += step * x
                weights[-1] += step
                dual[i] = new
    return weights


def logistic_curve(values: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """(slope, offset) of the logistic curve that fits ``good`` best, with smoothed targets."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, fit = np.stack([values, np.ones(len(values))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-3
        step = np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * fit)
        fit += np.clip(step, -2, 2)
    return float(fit[0]), float(fit[1])


def _fit(ratios: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, sizes, good = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for batch in batches:
            good.append(batch.column("good").to_numpy(zero_copy_only=False).astype(bool))
            for _, data, ends in runs(batch.column("text")):
                features, starts = indicators(data, ends)
                parts.append(features)
                sizes.append(np.diff(starts))
        features, labels = np.concatenate(parts), np.concatenate(good)
        starts = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int64)
        # A fifth of the texts sets the curve, for values of texts that the weights don't know.
        cut = len(labels) * 4 // 5
        known, new = labels[:cut], labels[cut:]
        if min(known.sum(), (~known).sum(), new.sum(), (~new).sum()):
            weights = descend(features, starts[: cut + 1], known, ratios)
            slope, offset = logistic_curve(_values(features[starts[cut] :], starts[cut:] - starts[cut], ratios, weights), new)
        else:
            share = (labels.sum() + 1) / (len(labels) + 2)
            weights, slope, offset = np.zeros(len(ratios) + 1), 0.0, float(np.log(share / (1 - share)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights.tobytes()], pa.binary()), pa.array([slope]), pa.array([offset])], ["weights", "slope", "offset"]
        )

    return fit


def train(labelled: DataFrame, texts: Callable[[DataFrame], DataFrame]) -> Model:
    """Fit a model to ``labelled`` (doc_id, good); ``texts`` adds the ``text`` to such rows.

    Feature counts come from all rows. The weights come from about ``FIT_ROWS`` of them, chosen
    by a hash of the id. Where a class is missing, all scores are the share of good rows.
    """
    share = FIT_ROWS / max(labelled.count(), 1)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 20)) < int(share * (1 << 20)))
    ratios = log_count_ratios(texts(labelled).select("text", "good"))
    ordered = texts(chosen).repartition(1).sortWithinPartitions(F.xxhash64("doc_id")).select("text", "good")
    fitted = ordered.mapInArrow(_fit(ratios), "weights binary, slope double, offset double").first()
    if fitted is None:
        # Without a labelled row, no task runs the fit: all scores are 0.5.
        return Model(ratios, np.zeros(len(ratios) + 1), 0.0, 0.0)
    return Model(ratios, np.frombuffer(bytes(fitted["weights"])), fitted["slope"], fitted["offset"])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; texts without features, NULL or short, get the same score."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, data, ends in runs(batch.column("text")):
                value = _values(*indicators(data, ends), model.ratios, model.weights)
                scores.append(1 / (1 + np.exp(-np.clip(model.slope * value + model.offset, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(apply, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by their checksum, whose labels are kept for measuring; never a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every stored document, learnt from the labels that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where("doc_id is not null and quality is not null")
    learnt = labels.where(~held_out(F.col("doc_id"))).select("doc_id", (F.col("quality") == 1).alias("good"))

    def texts(rows: DataFrame) -> DataFrame:
        # Labels grow with the documents, so they are never broadcast.
        return docs.where(~held_out(F.col("doc_id"))).join(rows.hint("merge"), "doc_id")

    scored = score(docs, train(learnt, texts))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
