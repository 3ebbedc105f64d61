"""Find passages of benchmark items in documents by a prefix-filtered set join.

A benchmark item is cut into windows of ten words, or one shorter window for a shorter item. A
window is the set of its shingles of up to four words with their places. A document holds the
window only if it holds all of them, so one shingle is prefix enough: the one that the fewest
document places have. The steps:

1. One pass over the texts keeps the places whose shingle may belong to a benchmark window (a
   Bloom filter tells), with the ten words that start there.
2. An equi-join with the benchmark's shingles leaves true matches, which give each shingle's rarity.
3. Places of each window's rarest shingle are joined with the windows. The window must fit between
   the start and the end of the document.
4. The words at the place where the window would start are compared with it, word by word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.expressions import ascii_lower, let
from starmart.session import ensure_checkpoint_dir
from starmart.sources.tables import read_table

WINDOW = 10
SHINGLE = 4
#: Everything in ASCII but letters and digits parts words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and all other characters beyond ASCII."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BREAKS), "")


def item_windows(items: DataFrame) -> DataFrame:
    """(window, item_id) without repeats; ``window`` is an array of words."""

    def cut(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - WINDOW + 1, F.lit(1)))
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.slice(w, i, F.lit(WINDOW))))

    return items.select("item_id", F.explode(let(benchmark_words(F.col("text")), cut)).alias("window")).distinct()


def _shingles(hashes: Column, n: int) -> Column:
    """Hash of ``n`` words from each place on; the last places see fewer words."""
    return F.transform(
        hashes, lambda h, i: F.xxhash64(F.lit(n), h, *[F.get(hashes, i + k) for k in range(1, n)])
    )


def _window_shingles(hashes: Column, n: int) -> Column:
    """Array of (offset, shingle) for the shingles that lie in a window as a whole."""
    whole = F.slice(_shingles(hashes, n), F.lit(1), F.size(hashes) - n + 1)
    return F.transform(whole, lambda s, i: F.struct(i.alias("offset"), s.alias("shingle")))


def _bloom(shingles: DataFrame, bits: int) -> Column:
    """Two bits for each hash, in one array of longs; ``bits`` is a power of two."""
    probes = F.array(*[_probe(F.col("shingle"), k, bits) for k in (0, 1)])
    spots = shingles.select(F.explode(probes).alias("bit")).distinct()
    longs = spots.groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("set")
    )
    all_longs = shingles.sparkSession.range(bits // 64).withColumnRenamed("id", "at").join(longs, "at", "left")
    packed = all_longs.agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("set", F.lit(0)).alias("set")))).alias("a"))
    return packed.select("a.set").scalar()


def _probe(shingle: Column, k: int, bits: int) -> Column:
    return F.shiftrightunsigned(shingle, 24 * k).bitwiseAND(F.lit(bits - 1)).cast("int")


def _may_have(bloom: Column, shingle: Column, k: int, bits: int) -> Column:
    bit = _probe(shingle, k, bits)
    return F.getbit(F.get(bloom, F.shiftright(bit, 6)), bit.bitwiseAND(F.lit(63))) == 1


def _places(w: Column, bloom: Column, sizes: list[int], bits: int) -> Column:
    """Array of (i, shingle, ahead) for the places of ``w`` that may start a benchmark shingle."""

    def of_size(hashes: Column, n: int) -> Column:
        def found(shingles: Column) -> Column:
            first = F.transform(shingles, lambda s, i: F.when(_may_have(bloom, s, 0, bits), i))
            both = F.filter(F.array_compact(first), lambda i: _may_have(bloom, F.get(shingles, i), 1, bits))
            return F.transform(
                both,
                lambda i: F.struct(
                    i.alias("i"), F.get(shingles, i).alias("shingle"), F.slice(w, i + 1, F.lit(WINDOW)).alias("ahead")
                ),
            )

        return let(_shingles(hashes, n), found)

    return let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.concat(*[of_size(h, n) for n in sizes]))


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the words inside any occurrence of any window, ``n_items`` the items that
    own such windows; ``items_sha256`` digests their ids, sorted as text and joined by commas.
    NULL and empty texts have no words and can't hit or be hit. Repeated rows of ``docs`` each
    get their own row; repeated items count once, and an item without an id has no part in
    ``n_items``.
    """
    found = _with_hits(docs.select("doc_id", "text"), items)
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated"))


def _with_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    owners = item_windows(items).checkpoint()
    windows = owners.select("window").distinct().withColumn("length", F.size("window"))
    sizes = sorted(r[0] for r in windows.select(F.least("length", F.lit(SHINGLE)).alias("n")).distinct().collect())
    hashed = windows.withColumn("h", F.transform("window", lambda x: F.xxhash64(x)))
    code = F.coalesce(
        *[F.when(F.least("length", F.lit(SHINGLE)) == n, _window_shingles(F.col("h"), n)) for n in sizes or [SHINGLE]]
    )
    shingles = hashed.select("window", "length", F.inline(code)).checkpoint()
    distinct = shingles.select("shingle").distinct()
    # Two bytes for each shingle, at least 1 kB.
    bits = 1 << max(13, math.ceil(math.log2(16 * distinct.count() + 1)))

    def scan(w: Column) -> Column:
        places = _places(w, F.col("bloom"), sizes or [SHINGLE], bits)
        return F.struct(F.size(w).cast("bigint").alias("n_words"), places.alias("places"))

    scanned = (
        docs.select("doc_id", "text", _bloom(distinct, bits).alias("bloom"))
        .select("doc_id", let(benchmark_words(F.col("text")), scan).alias("s"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "s.n_words", "s.places")
        .checkpoint()
    )
    matches = scanned.select("row", "n_words", F.inline("places")).join(distinct, "shingle").checkpoint()
    rarity = matches.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    prefixes = (
        shingles.join(rarity, "shingle", "left")
        .groupBy("window", "length")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"))
        .where("rarest.n > 0")
        .select("window", "length", "rarest.offset", "rarest.shingle")
        .checkpoint()
    )
    start = F.col("i") - F.col("offset")
    candidates = (
        matches.select("row", "n_words", "i", "shingle")
        .join(prefixes, "shingle")
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .select("row", start.alias("i"), "window", "length")
    )
    heads = matches.select("row", "i", "ahead").distinct()
    occurrences = (
        candidates.join(heads, ["row", "i"])
        .where(F.slice("ahead", F.lit(1), F.col("length")) == F.col("window"))
        .select("row", "i", "window", "length")
        .checkpoint()
    )
    end = F.col("i") + F.col("length")
    earlier = Window.partitionBy("row").orderBy("i", "length").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), end - F.greatest(F.col("i"), F.coalesce(F.max(end).over(earlier), F.lit(0))))
    hit = occurrences.withColumn("new", new).groupBy("row").agg(F.sum("new").alias("n_hit"))
    ids = (
        occurrences.select("row", "window")
        .distinct()
        .join(owners.where("item_id is not null"), "window")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("ids"))
    )
    ids_or_none = F.coalesce("ids", F.array().cast("array<string>"))
    return (
        scanned.drop("places")
        .join(hit, "row", "left")
        .join(ids, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.size(ids_or_none).cast("bigint").alias("n_items"),
            F.sha2(F.array_join(ids_or_none, ","), 256).alias("items_sha256"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    key = F.xxhash64("row.doc_id", "row.text")
    hit = find_passages(packed.select(key.alias("doc_id"), "row.text"), items).where("contaminated")
    return packed.join(hit.select(F.col("doc_id").alias("key")).distinct(), key == F.col("key"), "left_anti").select("row.*")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every stored document."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
