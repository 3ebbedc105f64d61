"""Mix sources of documents to target weights, cut at an exact number of words for each source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.expressions import let, words
from starmart.session import ensure_checkpoint_dir, store
from starmart.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
#: A word with the white space before it.
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"


def targets(sources: DataFrame, weights: tuple[float, ...], budget: float, epochs: float) -> DataFrame:
    """(source, source_size) plus ``target``: the words to take from each source.

    Sources in code-point order, NULL last, take ``weights`` in turn and share ``budget`` times
    all words by weight. A target stops at ``epochs`` times its source's size, and the rest is
    shared again until none is above. A source stops when the common share per weight reaches
    its own limit, so one pass over the sources in the order of those limits finds the share.
    The table has one row for each source, never one for each document.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")).alias("w"),
    ).withColumn("stop", F.lit(float(epochs)) * F.col("source_size"))
    limits = Window.orderBy(F.col("stop") / F.col("w"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("stop").over(limits.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("w").over(limits.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    share = (F.lit(float(budget)) * F.sum("source_size").over(everything) - stopped) / left
    shares = weighed.withColumn("share", share)
    # The first source whose limit isn't reached has the largest share of those left, and sets it for all.
    open_share = F.max(F.when(F.col("share") * F.col("w") < F.col("stop"), F.col("share"))).over(everything)
    return shares.select(
        "source",
        "source_size",
        F.coalesce(F.least("stop", open_share * F.col("w")), F.col("stop")).alias("target"),
    )


def _readings(docs: DataFrame, others: list[str], weights: tuple[float, ...], budget: float, epochs: float) -> DataFrame:
    """(doc_id, source, size, source_size, target, whole, part) and ``others`` for every row of ``docs``.

    Each document gets a random place in its source from a hash of its id. Places are dealt to
    about sqrt(n) ranges for a source of n documents; words are summed up inside each range and
    over the ranges before it, so no task holds a large source. The source is then read from the
    start until its target is met, again from the start if the target exceeds it. A document is
    read ``whole`` times in full, and its first ``part`` words once more. A NULL text has no
    words, and a NULL source is a source. Reruns give the same rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id",
        "source",
        *others,
        F.xxhash64("text").alias("content"),
        F.size(words(F.col("text"))).cast("bigint").alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11).alias("place"),
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    wanted = targets(sources.select("source", "source_size"), weights, budget, epochs)
    ranges = F.ceil(F.sqrt(F.col("rows").cast("double")))
    plan = (
        wanted.withColumnRenamed("source", "s")
        .join(sources.select("source", ranges.alias("ranges")), F.col("s").eqNullSafe(F.col("source")))
        .select("s", "source_size", "target", "ranges")
        .checkpoint()
    )
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "part", F.floor(F.col("place") / F.lit(float(1 << 53)) * F.col("ranges"))
    )
    before_part = Window.partitionBy("s").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("s", "part")
        .agg(F.sum("size").alias("n"))
        .select(F.col("s").alias("s2"), F.col("part").alias("part2"), F.coalesce(F.sum("n").over(before_part), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("s", "part").orderBy("place", "doc_id", "size", "content").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    summed = placed.join(parts, F.col("s").eqNullSafe(F.col("s2")) & (F.col("part") == F.col("part2"))).withColumn("start", start)
    # Whole readings of the source, then the words of the last, broken one.
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.floor(F.col("target")) - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return summed.select(
        "doc_id", "source", *others, "size", "source_size", "target", whole.cast("bigint").alias("whole"), part.cast("bigint").alias("part")
    )


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = 1.5, epochs: float = 2.0
) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every row of ``docs``.

    ``taken`` counts the words that :func:`mixed_texts` takes from a document in all its readings.
    """
    taken = F.col("whole") * F.col("size") + F.col("part")
    return _readings(docs, [], weights, budget, epochs).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def _first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word, with its white space."""
    return let(F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0)), lambda w: F.array_join(F.slice(w, F.lit(1), n.cast("int")), ""))


def mixed_texts(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = 1.5, epochs: float = 2.0
) -> DataFrame:
    """The mix itself: a row of ``docs`` for each reading of a document, plus ``reading``, from 1.

    The document at the cut of its source has only its first words in the last reading. Documents
    that give no words are left out, and a column of ``docs`` called ``reading`` is replaced. ``docs``
    is stored once, so that its rows can be told apart.
    """
    packed = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    stored = store(docs.select(F.monotonically_increasing_id().alias("row_id"), packed))
    numbered = stored.select("row_id", "row.doc_id", "row.source", "row.text")
    plan = _readings(numbered, ["row_id"], weights, budget, epochs).where("size > 0 and whole + part > 0")
    last = F.col("whole") + F.when(F.col("part") > 0, 1).otherwise(0)
    readings = plan.select("row_id", "size", "whole", "part", F.explode(F.sequence(F.lit(1).cast("bigint"), last)).alias("reading"))
    row, cut = F.col("row"), (F.col("reading") > F.col("whole")) & (F.col("part") < F.col("size"))
    text = F.when(cut, _first_words(row["text"], F.col("part"))).otherwise(row["text"])
    return stored.join(readings, "row_id").select(*[text.alias(c) if c == "text" else row[c].alias(c) for c in docs.columns if c != "reading"], "reading")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every stored document for a mix of one and a half times the corpus."""
    return mix(read_table(spark, folder, "documents"))
