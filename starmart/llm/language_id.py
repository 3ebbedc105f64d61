"""Identify the language of web pages by fusing several kinds of evidence.

Evidence for each language of a page, multiplied as in Bayes' rule:

* the likelihood of its text, from frequencies of three-byte runs in documents of that language;
* the language that its markup declares, by how often pages in each language declare it;
* the suffix of its address, by how often pages in each language have it;
* the prior of its host: shares of languages among the host's other pages, smoothed towards those
  of the registered domain, and these towards those of all pages.

The last three come from grouped counts over all pages, which take the text's most likely
language for the page's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.expressions import ascii_lower, host_of
from starmart.llm.url_reputation import domain_of, suffix_of
from starmart.llm.word_hashes import runs
from starmart.session import ensure_checkpoint_dir
from starmart.sources.tables import read_table

#: Runs of three bytes are hashed to two to the power of this many buckets.
RUN_BITS = 14
#: Runs overlap and neighbours depend on each other, so each counts as this part of a full observation.
RUN_WEIGHT = 0.2
#: A host's shares weigh as much as its number of pages, those of its domain as this many.
SMOOTHING = 5.0
#: What stands for no text: scripts, styles, comments, tags and entities.
MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&#?[a-z0-9]+;"


def _runs_of_three(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, owners) of the runs of three bytes in each text, ASCII letters in lower case."""
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    d = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    code = ((d[:-2] << 16 | d[1:-1] << 8 | d[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - RUN_BITS)
    inside = owner[:-2] == owner[2:]
    return code[inside].astype(np.int64), owner[:-2][inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, run, n) for the languages of some texts at a time, so that no task holds all languages."""
    for batch in batches:
        for first, data, ends in runs(batch.column("text")):
            coded = batch.column("lang").slice(first, len(ends) - 1).dictionary_encode()
            buckets, owner = _runs_of_three(data, ends)
            total = np.bincount((coded.indices.to_numpy().astype(np.int64)[owner] << RUN_BITS) | buckets)
            seen = np.flatnonzero(total)
            lang = coded.dictionary.take(pa.array(seen >> RUN_BITS))
            run = pa.array(seen & ((1 << RUN_BITS) - 1))
            yield pa.RecordBatch.from_arrays([lang, run, pa.array(total[seen])], ["lang", "run", "n"])


def text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, in code-point order, and the log-likelihood of each run in each of them.

    ``docs`` (text, lang) are documents of known languages; counts cover all of them, and one
    document is enough for a language. The model takes 128 KB for each language.
    """
    known = docs.where("lang is not null")
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    if not languages:
        return [], np.zeros((0, 1 << RUN_BITS))
    counted = known.select("text", "lang").mapInArrow(_count, "lang string, run bigint, n bigint")
    table = counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), 1 << RUN_BITS), 0.5)
    row = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    counts[row, table["run"].to_numpy()] += table["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _read(model: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.replace_substring_regex(pc.fill_null(batch.column("html"), ""), MARKUP, " ")
            found = [np.zeros((0, len(model)))]
            for _, data, ends in runs(texts):
                buckets, owner = _runs_of_three(data, ends)
                sums = [np.bincount(owner, weights=row[buckets], minlength=len(ends) - 1) for row in model]
                found.append(np.stack(sums, axis=1) * RUN_WEIGHT)
            flat = np.concatenate(found)
            evidence = pa.FixedSizeListArray.from_arrays(pa.array(flat.reshape(-1)), len(model)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), batch.column("declared"), evidence],
                ["page_id", "host", "declared", "evidence"],
            )

    return read


def _most_likely(evidence: Column) -> Column:
    """Place, from 0, of the largest entry; the first of equal ones."""
    return F.array_position(evidence, F.array_max(evidence)).cast("int") - 1


def _votes(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.get("votes", F.lit(i))) for i in range(n)]).alias("votes"))


def _total(votes: Column) -> Column:
    return F.aggregate(votes, F.lit(0.0), lambda t, x: t + x)


def _shares(votes: Column, towards: Column) -> Column:
    """Shares of ``votes``, smoothed as if ``SMOOTHING`` more had fallen as ``towards`` says."""
    return F.zip_with(votes, towards, lambda v, p: (v + SMOOTHING * p) / (_total(votes) + SMOOTHING))


def _likelihood(groups: DataFrame, everything: Column) -> Column:
    """Log of the part of each language's pages that a row of ``groups`` (votes) has."""
    return F.zip_with("votes", everything, lambda v, n: F.log((v + 0.5) / (n + 1.0)))


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """(page_id, host, declared, language, probability) for every row of ``pages`` (page_id, url, html).

    ``docs`` (text, lang) are documents of known languages. NULL and empty pages are judged by
    their address and host alone. ``declared`` is the first part of the markup's language tag,
    NULL without one. Without any documents of a known language, ``language`` is NULL.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    languages, model = text_model(docs)
    declared = ascii_lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    narrow = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), host_of(F.col("url")).alias("host"), F.nullif(declared, F.lit("")).alias("declared"), "html"
    )
    if not languages:
        return narrow.select("page_id", "host", "declared", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    n = len(languages)
    best = _most_likely(F.col("evidence"))
    read = (
        narrow.mapInArrow(_read(model), "page_id bigint, host string, declared string, evidence array<double>")
        .withColumn("says", F.when(F.col("declared").isin(languages), F.col("declared")).when(F.col("declared").isNotNull(), F.lit("other")))
        .withColumn("votes", F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.when(i == best, 1.0).otherwise(0.0)))
        .checkpoint()
    )
    hosts = _votes(read, ["host"], n).select("host", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"), "votes").checkpoint()
    everything = F.array(*[F.lit(v or 0.0) for v in _votes(hosts, [], n).first()["votes"]])
    flat = F.array(*[F.lit(1.0 / n)] * n)
    domains = _votes(hosts, ["domain"], n).select("domain", _shares(F.col("votes"), _shares(everything, flat)).alias("domain_shares"))
    suffixes = _votes(hosts, ["suffix"], n).withColumn("by_suffix", _likelihood(hosts, everything)).drop("votes")
    known = hosts.withColumnRenamed("votes", "host_votes").join(domains, "domain").join(suffixes, "suffix").select(
        "host", "host_votes", "domain_shares", "by_suffix"
    )
    tags = _votes(read.where("says is not null"), ["says"], n).withColumn("by_tag", _likelihood(read, everything)).drop("votes")
    others = F.zip_with("host_votes", "votes", lambda a, b: a - b)
    prior = F.transform(_shares(others, F.col("domain_shares")), lambda p: F.log(p))
    nothing = F.array(*[F.lit(0.0)] * n)
    parts = [F.col("evidence"), prior, F.col("by_suffix"), F.coalesce("by_tag", nothing)]
    fused = parts[0]
    for part in parts[1:]:
        fused = F.zip_with(fused, part, lambda a, b: a + b)
    judged = read.join(known, "host").join(F.broadcast(tags), "says", "left").select("page_id", "host", "declared", fused.alias("fused"))
    top = F.array_max("fused")
    return judged.select(
        "page_id",
        "host",
        "declared",
        F.get(F.array(*map(F.lit, languages)), _most_likely(F.col("fused"))).alias("language"),
        (1 / _total(F.transform("fused", lambda x: F.exp(x - top)))).alias("probability"),
    )


def identify_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored page."""
    return identify(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))
