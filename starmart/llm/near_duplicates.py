"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A text is the weighted set of its shingles of five words. Improved consistent weighted sampling
draws 40 samples from it, such that two texts agree in one with a probability equal to their
weighted Jaccard similarity. Ten bands of four samples each put similar texts into common
buckets. Texts that share a bucket are then compared by their real weighted Jaccard similarity,
and linked from 0.8 up. Classes are the connected components of those links.

A bucket doesn't emit all of its pairs. Its texts are first compared with one of them, which links
a group of near copies at once. Where a bucket still holds texts of different classes, most of them
share too few shingles with any other class to be similar to one of its texts, and are done. The
others are compared with the text that shares most, then with more and more, at last all, of those
of other classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.word_hashes import mix, runs, word_hashes
from starmart.operators.components import connected_components
from starmart.session import ensure_checkpoint_dir, store, store_result
from starmart.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 10, 4
#: Document frequencies are counted in so many buckets of shingles, however large the corpus.
FREQUENCY_BUCKETS = 1 << 14
#: The rarest shingles weigh this much more than one that every document has.
IDF_WEIGHT = 0.25
#: So many texts at most are compared with one copy of the text they share a bucket with.
COMPARED_TOGETHER = 256

_TABLE_BITS = 16
_ORDER = np.array([pow(0x9E3779B97F4A7C15, 2 * k + 3, 1 << 64) for k in range(SHINGLE)], np.uint64)


def shingle_sets(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingles, counts, starts): each text's distinct shingles, sorted, and where they start.

    A text of fewer than five words is one shingle, one without words has none. Shingles are
    54-bit hashes.
    """
    hashes, n = word_hashes(data, ends)
    texts, first = len(n), np.cumsum(n) - n
    sizes = np.where(n > 0, np.maximum(n - SHINGLE + 1, 1), 0)
    padded = np.concatenate((hashes, np.zeros(SHINGLE, np.uint64)))
    values = sum(padded[k : k + len(hashes)] * _ORDER[k] for k in range(SHINGLE))
    for k in range(1, SHINGLE):
        for t in np.flatnonzero(n == k):
            values[first[t]] = (padded[first[t] : first[t] + k] * _ORDER[:k]).sum(dtype=np.uint64)
    owner = np.repeat(np.arange(texts), n)
    whole = np.arange(len(hashes)) - first[owner] < sizes[owner]
    keyed = np.sort((owner[whole].astype(np.uint64) << np.uint64(54)) | (mix(values[whole]) >> np.uint64(10)))
    new = np.flatnonzero(np.concatenate(([True], keyed[1:] != keyed[:-1]))) if len(keyed) else np.zeros(0, np.int64)
    counts = np.diff(np.append(new, len(keyed)))
    starts = np.searchsorted(keyed[new] >> np.uint64(54), np.arange(texts + 1, dtype=np.uint64))
    return keyed[new] & np.uint64((1 << 54) - 1), counts, starts


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FREQUENCY_BUCKETS, np.int64)
    for batch in batches:
        for _, data, ends in runs(batch.column(0)):
            total += np.bincount(_bucket(shingle_sets(data, ends)[0]), minlength=FREQUENCY_BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])


def bucket_weights(docs: DataFrame) -> np.ndarray:
    """The IDF factor of each bucket of shingles, 1 to 1.25, from counts over all of ``docs``.

    Rare shingles fill all buckets alike; what a bucket holds beyond the median one is taken for
    the document frequency of a common shingle in it.
    """
    counts = docs.select("text").mapInArrow(_count_shingles, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(FREQUENCY_BUCKETS)
    for bucket, n in counts.collect():
        total[bucket] = n
    documents = max(docs.count(), 1)
    common = np.clip(total - np.median(total) * 1.5, 0, documents)
    return 1 + IDF_WEIGHT * np.log((documents + 1) / (common + 1)) / np.log(documents + 1)


def _sampling_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draws of Gamma(2, 1), of the logarithm of such, and of the uniform distribution."""
    draw = np.random.RandomState(7)
    n = 1 << _TABLE_BITS
    return (
        draw.gamma(2, 1, n).astype(np.float32),
        np.log(draw.gamma(2, 1, n)).astype(np.float32),
        draw.uniform(0, 1, n).astype(np.float32),
    )


def samples(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(texts, 40) consistent samples; equal ones name the same shingle at the same weight level."""
    gamma, log_gamma, uniform = _sampling_tables()
    filled = np.flatnonzero(np.diff(starts))
    out = np.zeros((len(starts) - 1, BANDS * ROWS), np.uint32)
    if not len(filled):
        return out
    log_weight = np.log(weights).astype(np.float32)
    low = np.uint64((1 << _TABLE_BITS) - 1)
    for k in range(BANDS * ROWS):
        z = (shingles + np.uint64(k + 1)) * np.uint64(pow(0xD6E8FEB86659FD93, 2 * k + 1, 1 << 64))
        r = gamma[(z >> np.uint64(48)).view(np.int64)]
        beta = uniform[((z >> np.uint64(32)) & low).view(np.int64)]
        level = np.floor(log_weight / r + beta)
        value = log_gamma[((z >> np.uint64(20)) & low).view(np.int64)] - r * (level - beta + np.float32(1))
        out[filled, k] = np.minimum.reduceat(value, starts[filled]).view(np.uint32)
    return out


def _sign(factors: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, ends in runs(batch.column("text")):
                shingles, counts, starts = shingle_sets(data, ends)
                drawn = samples(shingles, counts * factors[_bucket(shingles)], starts).astype(np.uint64)
                bands = np.zeros((len(drawn), BANDS), np.uint64)
                for row in range(ROWS):
                    bands = mix(bands * np.uint64(31) + drawn[:, row::ROWS] + np.uint64(1))
                here = batch.slice(first, len(drawn))
                sizes = np.where(np.diff(starts) > 0, BANDS, 0)
                flat = bands[sizes > 0].reshape(-1).view(np.int64)
                offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [here.column("doc_id"), here.column("node"), pa.ListArray.from_arrays(offsets, pa.array(flat))],
                    ["doc_id", "node", "bands"],
                )

    return sign


def _compare(factors: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare each text with the last ``head`` before it, and give the pairs that are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, head_shingles, head_weights = None, np.zeros(0), np.zeros(0)
        for batch in batches:
            a, b = [], []
            heads, nodes = batch.column("head").to_pylist(), batch.column("node").to_pylist()
            for first, data, ends in runs(batch.column("text")):
                shingles, counts, starts = shingle_sets(data, ends)
                weights = counts * factors[_bucket(shingles)]
                for i in range(len(starts) - 1):
                    own, mass = shingles[starts[i] : starts[i + 1]], weights[starts[i] : starts[i + 1]]
                    if heads[first + i] == nodes[first + i]:
                        head, head_shingles, head_weights = nodes[first + i], own, mass
                    elif heads[first + i] == head and len(own) and len(head_shingles):
                        at = np.minimum(np.searchsorted(head_shingles, own), len(head_shingles) - 1)
                        same = head_shingles[at] == own
                        shared = np.minimum(head_weights[at[same]], mass[same]).sum()
                        if shared >= SIMILARITY * (head_weights.sum() + mass.sum() - shared) - 1e-9:
                            a.append(head)
                            b.append(nodes[first + i])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return compare


def _similar(pairs: DataFrame, with_text: Callable[[DataFrame], DataFrame], factors: np.ndarray) -> DataFrame:
    """Those of ``pairs`` (head, node) whose texts are similar, as (a, b).

    Rows are sorted so that a head's text comes just before those it is compared with. Copies of
    the head's text go to several tasks if there are many to compare.
    """
    parts = F.ceil(F.col("n") / COMPARED_TOGETHER).cast("int")
    heads = store(pairs.groupBy("head").agg(F.count(F.lit(1)).alias("n")).select("head", parts.alias("parts")))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    wanted = store(
        pairs.join(heads, "head")
        .select("head", "node", part.cast("int").alias("part"), F.lit(1).alias("turn"))
        .unionByName(
            heads.select(
                "head",
                F.col("head").alias("node"),
                F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                F.lit(0).alias("turn"),
            )
        )
    )
    ordered = (
        with_text(wanted)
        .select("head", "part", "turn", "node", "text")
        .repartition("head", "part")
        .sortWithinPartitions("head", "part", "turn")
        .select("head", "node", "text")
    )
    return store(ordered.mapInArrow(_compare(factors), "a bigint, b bigint"))


def _weigh(factors: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each shingle of each text."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, ends in runs(batch.column("text")):
                shingles, counts, starts = shingle_sets(data, ends)
                owner = pa.array(np.repeat(np.arange(first, first + len(starts) - 1), np.diff(starts)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("node").take(owner),
                        batch.column("class").take(owner),
                        pa.array(shingles.view(np.int64)),
                        pa.array(counts * factors[_bucket(shingles)]),
                    ],
                    ["node", "class", "shingle", "weight"],
                )

    return weigh


def _undecided(rows: DataFrame, texts: DataFrame, factors: np.ndarray) -> DataFrame:
    """Those of ``rows`` (key, node, class, ...) whose text may be similar to one of another class in its bucket.

    ``center`` is the text of the bucket that shares most of its weight with other classes. What a
    text has in common with another class is at most the weight of its shingles that stand in two
    classes or more, and its partner weighs no less than that or than the lightest text of the bucket.
    """
    weighed = rows.select("node", "class").distinct().join(texts, "node").select("node", "class", "text")
    shingles = store(weighed.mapInArrow(_weigh(factors), "node bigint, class bigint, shingle bigint, weight double"))
    common = shingles.groupBy("shingle").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).where("lo != hi")
    weight = F.when(F.col("lo").isNotNull(), F.col("weight")).otherwise(0.0)
    masses = shingles.join(common, "shingle", "left").groupBy("node").agg(F.sum("weight").alias("mass"), F.sum(weight).alias("shared"))
    known = store(rows.join(masses, "node"))
    partner = F.greatest("shared", "lightest")
    able = F.col("shared") >= SIMILARITY * (F.col("mass") + partner - F.col("shared")) - 1e-6
    left = store(known.join(known.groupBy("key").agg(F.min("mass").alias("lightest")), "key").where(able))
    mixed = left.groupBy("key").agg(
        F.min("class").alias("lo"), F.max("class").alias("hi"), F.max_by("node", F.struct(F.col("shared") / F.col("mass"), "node")).alias("center")
    )
    return store(left.select(*rows.columns).join(mixed.where("lo != hi").select("key", "center"), "key"))


def _link(buckets: DataFrame, with_text: Callable[[DataFrame], DataFrame], factors: np.ndarray) -> DataFrame:
    """(id, component) of the texts that have a similar one. ``buckets``: (key, node)."""
    shared = store(buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("head")).where("n > 1"))
    members = store(buckets.join(shared, "key"))
    links = _similar(members.where("node != head").select("head", "node").distinct(), with_text, factors)
    classes = store(connected_components(links, "a", "b"))

    def labelled(rows: DataFrame) -> DataFrame:
        """``rows`` of the buckets that hold several classes, with the ``class`` of each text."""
        named = rows.join(classes, F.col("node") == F.col("id"), "left").withColumn("class", F.coalesce("component", "node")).drop("id", "component")
        mixed = named.groupBy("key").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).where("lo != hi").select("key")
        return store(named.join(mixed, "key"))

    rows = labelled(members.where("n > 2").select("key", "node", "n"))
    keys = rows.groupBy("node").agg(F.collect_set("key").alias("keys"))
    rows = store(rows.join(keys, "node"))
    texts = store(with_text(rows.select("node").distinct()).select("node", "text"))
    done, share = 0, 0
    while not rows.isEmpty():
        rows = _undecided(rows, texts, factors)
        if share:
            # Nodes are hashes, so their order is a random one. A pair is compared in one of its buckets.
            place = (F.col("node") / F.lit(2.0**64) + 0.5) * F.col("n")
            heads = rows.where((place >= done) & (place < share)).select(
                "key", F.col("node").alias("head"), F.col("class").alias("other"), F.col("keys").alias("head_keys")
            )
            once = (F.col("node") > F.col("head")) & (F.array_min(F.array_intersect("keys", "head_keys")) == F.col("key"))
            pairs = rows.join(heads, "key").where((F.col("class") != F.col("other")) & once).select("head", "node")
        else:
            pairs = rows.where("node != center").select(F.col("center").alias("head"), "node").distinct()
        links = links.unionByName(_similar(store(pairs), lambda wanted: wanted.join(texts, "node"), factors))
        classes = store(connected_components(links, "a", "b"))
        done, share = share, max(8, share * 16)
        rows = labelled(rows.where(F.col("n") > done).select("key", "node", "n", "keys"))
    return classes


def classes(docs: DataFrame) -> DataFrame:
    """(doc_id, node, class_id, class_size, is_first) for every row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id of the class, ``node`` a 64-bit hash of the text. Rows
    with equal texts are one class. Texts without words, NULL or not, are never duplicates: each
    is a class of its own. ``is_first`` marks the row that gives the class its id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("node"), "text")
    factors = bucket_weights(docs)
    signed = store(keyed.mapInArrow(_sign(factors), "doc_id bigint, node bigint, bands array<bigint>"))
    nodes = store(
        signed.where(F.size("bands") > 0)
        .groupBy("node")
        .agg(F.first("bands").alias("bands"), F.min("doc_id").alias("doc_id"))
    )
    buckets = nodes.select("node", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("key"), "node"
    )

    def with_text(wanted: DataFrame) -> DataFrame:
        """Add the text of each ``node``, read from one of the rows that have it."""
        one = wanted.join(nodes.select("node", F.col("doc_id").alias("of")), "node")
        texts = keyed.withColumnRenamed("node", "text_node")
        return one.join(texts, (F.col("node") == F.col("text_node")) & F.col("of").eqNullSafe(F.col("doc_id")))

    linked = store_result(lambda: _link(buckets, with_text, factors))
    named = signed.join(linked, F.col("node") == F.col("id"), "left").select(
        "doc_id", "node", F.when(F.size("bands") > 0, F.coalesce("component", "node")).alias("class")
    ).checkpoint()
    sizes = named.where("class is not null").groupBy("class").agg(
        F.min(F.struct("doc_id", "node")).alias("head"), F.count(F.lit(1)).alias("class_size")
    )
    alone = F.col("class").isNull()
    first = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("node") == F.col("head.node"))
    return named.join(sizes.checkpoint(), "class", "left").select(
        "doc_id",
        "node",
        F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("bigint").alias("class_size"),
        (alone | first).alias("is_first"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The row of each class of near duplicates that has the smallest doc_id, with all its columns.

    Of rows equal in doc_id and text one stays.
    """
    first = classes(docs.select("doc_id", "text")).where("is_first").select("doc_id", "node").distinct()
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    row = F.col("row")
    same = row["doc_id"].eqNullSafe(F.col("doc_id")) & (F.xxhash64(row["text"]) == F.col("node"))
    return packed.join(first, same).dropDuplicates(["doc_id", "node"]).select("row.*")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every stored document."""
    return classes(read_table(spark, folder, "documents")).drop("node", "is_first")
