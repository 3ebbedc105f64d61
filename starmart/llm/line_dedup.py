"""Remove lines that repeat an earlier line of any document, by an exact set-similarity join.

A line is the set of its shingles of five words; a line of one to four words is a single shingle,
so that only lines of the same words match it. Two lines match if the Jaccard similarity of
their sets is 0.8 or more; the later one, in the order of doc_id and line number, is removed.

Sets that similar share an element among the first fifth of each set, in any common order. That
is used twice:

1. In the order of hashes, which needs no counts, it finds the lines that may have a partner at
   all. Equal lines count as one line here. Only the hashes of other lines are shuffled or stored.
2. For those lines shingles are counted, and sets are put in order of rarity. Lines that share one
   of their rarest shingles, at places and with lengths that allow 0.8, are compared.

Lines that share a shingle are not all paired. Each is compared with the earliest such line first,
and only lines without a match go on to the next ones.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.expressions import let, words
from starmart.operators.lookup import rows_with_keys
from starmart.session import ensure_checkpoint_dir, new_table_path, store, store_result
from starmart.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: Tokens are counted in so many buckets, in which common ones stand out.
COUNT_BUCKETS = 1 << 16
#: Keeps rounding errors from excluding sets of exactly the needed similarity.
_SLACK = 1e-9


def with_shingles(lines: DataFrame) -> DataFrame:
    """``lines`` with ``tokens`` in place of ``line``: hashes of its distinct runs of five words.

    Words are parted by any white space. One to four words make one token, none have none.
    """
    others = [c for c in lines.columns if c != "line"]
    hashes = F.transform(words(F.col("line")), lambda w: F.xxhash64(w))

    def tokens(w: Column) -> Column:
        short = F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(w) < SHINGLE, short).otherwise(F.array_distinct(_runs_of_five(w)))

    return lines.select(*others, let(hashes, tokens).alias("tokens"))


def _runs_of_five(w: Column) -> Column:
    """Hashes of the runs of five elements of ``w``, built from those of two and of four."""

    def joined(a: Column, b: Column, first: int) -> Column:
        return F.zip_with(a, F.slice(b, F.lit(first), F.size(w)), lambda x, y: F.xxhash64(x, y))

    twos = joined(w, w, 2)
    fives = let(twos, lambda two: joined(joined(two, two, 3), w, 5))
    return F.slice(fives, F.lit(1), F.greatest(F.size(w) - SHINGLE + 1, F.lit(0)))


def _prefix_size(size: Column) -> Column:
    """So many first elements of a set hold one that each similar set has in its own prefix."""
    return (size - F.ceil(size * SIMILARITY - _SLACK) + 1).cast("int")


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, doc, line_no, line); ``doc`` is equal for rows of equal id and text."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    # The texts end here, so that no line carries that of its document along.
    split = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), lines.alias("lines"))
    return split.select("doc_id", "doc", F.posexplode("lines").alias("line_no", "line"))


def _enough(shared: Column, a: Column, b: Column) -> Column:
    return shared * (1 + SIMILARITY) >= (a + b) * SIMILARITY - _SLACK


def _counts(sets: DataFrame) -> Column:
    """Array of the number of tokens of ``sets`` in each bucket."""
    counted = sets.select(F.explode("tokens").alias("token")).groupBy(_bucket(F.col("token")).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    every = sets.sparkSession.range(COUNT_BUCKETS).join(counted, "id", "left")
    return every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("n", F.lit(0)).alias("n")))).alias("a")).select("a.n").scalar()


def _bucket(token: Column) -> Column:
    return F.pmod(token, F.lit(COUNT_BUCKETS))


def _by_rarity(sets: DataFrame) -> DataFrame:
    """``sets`` (key, place, tokens) with the rarest tokens first, and ``size``."""
    ranked = F.transform("tokens", lambda t: F.struct(F.get(F.col("counts"), _bucket(t).cast("int")), t.alias("token")))
    ordered = sets.withColumn("counts", _counts(sets)).select("key", "place", F.sort_array(ranked).alias("t"))
    return ordered.select("key", "place", F.col("t.token").alias("tokens"), F.size("t").alias("size"))


def later_matches(sets: DataFrame) -> DataFrame:
    """(key) of each set with a similar one of a smaller ``place``; ``sets``: key, place, tokens.

    ``sets`` is read several times, so it should be stored. Sets of equal keys are equal.
    """
    prefix = F.slice("tokens", F.lit(1), _prefix_size(F.col("size")))
    ordered = store(_by_rarity(sets).select("key", "place", "size", prefix.alias("prefix")))
    group = Window.partitionBy("token")
    by_place = group.orderBy("place", "key")
    rows = store(
        ordered.select("key", "place", "size", F.posexplode("prefix").alias("at", "token"))
        .withColumn("rank", F.row_number().over(by_place))
        .withColumn("head", F.first(F.struct("key", "size", "at")).over(by_place))
        .withColumn("n", F.count(F.lit(1)).over(group))
        .where("n > 1")
        .select("token", "key", "size", "at", "rank", *[F.col(f"head.{c}").alias(f"head_{c}") for c in ("key", "size", "at")])
    )
    found = _similar(rows.where((F.col("key") != F.col("head_key")) & _in_reach()).select("key", "head_key"), sets)
    # A removed line still removes later ones, so it stays where it may be a head.
    unmatched = rows.where("rank > 2").join(found, "key", "left_anti").select("token").distinct()
    prefixes = ordered.select("key", "prefix").dropDuplicates(["key"])
    rows = store(rows.select("token", "key", "size", "at", "rank").join(unmatched, "token", "left_semi").join(prefixes, "key"))
    first, last = 2, 32
    similar = found
    while True:
        rows = store(
            rows.join(similar.withColumn("done", F.lit(True)), "key", "left")
            .where(F.col("done").isNull() | (F.col("rank") >= first))
            .drop("done")
        )
        if rows.where(F.col("rank") > first).isEmpty():
            return found
        heads = rows.where(F.col("rank").between(first, last)).select(
            "token", *[F.col(c).alias(f"head_{c}") for c in ("key", "size", "prefix", "at", "rank")]
        )
        similar = _similar(rows.join(heads, "token").where(_possible()).select("key", "head_key"), sets)
        found = found.unionByName(similar)
        first, last = last + 1, last * 32


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(key) of the sets that are similar to one they are paired with; ``pairs``: key, head_key."""
    own = sets.select("key", "tokens").dropDuplicates(["key"])
    heads = own.select(F.col("key").alias("head_key"), F.col("tokens").alias("head_tokens"))
    shared = F.size(F.array_intersect("tokens", "head_tokens"))
    both = pairs.distinct().join(own, "key").join(heads, "head_key")
    return store(both.where(_enough(shared, F.size("tokens"), F.size("head_tokens"))).select("key").distinct())


def _in_reach() -> Column:
    """Whether the places of a shared token allow a row and its head to be similar.

    What both sets share lies after the token they are joined on, or before it in both prefixes.
    """
    left = F.least(F.col("size") - F.col("at"), F.col("head_size") - F.col("head_at"))
    return _enough(left + F.least(F.col("at"), F.col("head_at")), F.col("size"), F.col("head_size"))


def _possible() -> Column:
    """Whether a row and the earlier one it is joined with may be similar, by their prefixes.

    Of all tokens that two prefixes share, only the rarest gives the pair.
    Of the tokens beyond the prefixes, they share at most as many as the larger rest has.
    """
    both = F.array_intersect("prefix", "head_prefix")
    beyond = F.greatest(F.col("size") - F.size("prefix"), F.col("head_size") - F.size("head_prefix"))
    return (
        (F.col("rank") > F.col("head_rank"))
        & (F.col("key") != F.col("head_key"))
        & (F.get(both, F.lit(0)) == F.col("token"))
        & _in_reach()
        & _enough(F.size(both) + beyond, F.col("size"), F.col("head_size"))
    )


def _suspects(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """(key) of the lines that share one of their first tokens with another line."""
    group = Window.partitionBy("token")
    return (
        with_shingles(_first_lines(docs, firsts).select("key", "line"))
        .select("key", F.sort_array("tokens").alias("tokens"))
        .select("key", F.explode(F.slice("tokens", F.lit(1), _prefix_size(F.size("tokens")))).alias("token"))
        .withColumn("others", F.min("key").over(group) != F.max("key").over(group))
        .where("others")
        .select("key")
        .distinct()
    )


def _first_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """The lines of ``docs`` at the places of ``firsts``, and a few others, with their ``key``."""
    lines = _lines(docs).select("doc", "line_no", F.xxhash64("line").alias("key"), "line")
    return rows_with_keys(lines, F.xxhash64("doc", "line_no"), firsts.select(F.xxhash64("doc", "line_no")))


def _store_by_key(docs: DataFrame, suspects: DataFrame) -> str:
    """The name of a table with (key, place, tokens) of ``suspects``, bucketed by ``key``, so that joins on it don't shuffle all sets."""
    spark = docs.sparkSession
    parts, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"line_sets_{uuid4().hex}"
    path = new_table_path(spark, name)
    at = suspects.select("key", F.struct("doc_id", "doc", "line_no").alias("place")).repartition(parts, "key")
    lines = _first_lines(docs, suspects).repartition(parts, "key").join(at, "key")
    exact = lines.where((F.col("doc") == F.col("place.doc")) & (F.col("line_no") == F.col("place.line_no")))
    stored = with_shingles(exact.select("key", "place", "line")).write.bucketBy(parts, "key").option("path", path)
    stored.saveAsTable(name)
    return name


def judge_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, doc, removed) for each distinct row of ``docs`` (doc_id, text).

    ``removed`` has a boolean for each line, those parted by line feeds. A line without
    words is never removed. A NULL text is one empty line. Rows of equal doc_id and text are
    one document, so repeated rows don't remove each other's lines; a NULL doc_id comes first.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    has_words = F.col("line").rlike(r"[^\x20\x09-\x0D]")
    firsts = store(
        _lines(docs)
        .where(has_words)
        .groupBy(F.xxhash64("line").alias("key"))
        .agg(F.min(F.struct("doc_id", "doc", "line_no")).alias("place"))
        .select("key", "place.*")
    )
    tables = []

    def repeated() -> DataFrame:
        tables.append(_store_by_key(docs, store(firsts.join(_suspects(docs, firsts), "key"))))
        return later_matches(docs.sparkSession.table(tables[0]))

    matched = store_result(repeated)
    docs.sparkSession.sql(f"DROP TABLE {tables[0]}")
    kept = firsts.join(matched, "key", "left_anti").groupBy("doc").agg(F.collect_set("line_no").alias("kept"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    worded = F.transform(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    every = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), worded.alias("worded")).distinct()
    stays = F.coalesce("kept", F.array().cast("array<int>"))
    removed = F.transform("worded", lambda w, i: w & ~F.array_contains(stays, i))
    return every.join(kept, "doc", "left").select("doc_id", "doc", removed.alias("removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines cut out of ``text``; all rows and columns stay."""
    flags = judge_lines(docs.select("doc_id", "text")).where(F.array_contains("removed", True))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    row = F.col("row")
    joined = packed.join(
        flags.select("doc", "removed"), F.xxhash64(row["doc_id"], row["text"]) == F.col("doc"), "left"
    )
    kept = F.filter(F.split(row["text"], "\n"), lambda _, i: ~F.get(F.col("removed"), i))
    text = F.when(F.col("removed").isNull(), row["text"]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else row[c].alias(c) for c in docs.columns])


def judge_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every stored document, and the numbers, from 0, of those that repeat an earlier one."""
    judged = judge_lines(read_table(spark, folder, "documents"))
    numbers = F.array_compact(F.transform("removed", lambda r, i: F.when(r, i)))
    return judged.select(
        "doc_id", F.size("removed").alias("n_lines"), F.size(numbers).alias("n_removed"), numbers.alias("removed_lines")
    )
