"""Find secrets in documents, with a random forest that removes false positives.

Every run of sixteen or more characters of keys and tokens with a digit in it is a candidate,
also where several stand in one word, as in minified JSON. The forest judges it by its length, its
changes between letters and digits, how much of it dictionary words cover, the path of its document,
and the text before it. It is trained on labelled findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import ascii_lower, let, words
from starmart.session import store

#: A word falls into runs of the characters of keys and tokens, and runs of others.
PIECES = r"[A-Za-z0-9_+/=.\-]+|[^A-Za-z0-9_+/=.\-]+"
#: A name assigned to at the start of a run. Without a digit it can't be a key itself.
NAME = r"^[^0-9=]*=+(?=[^=])"
#: Of each word or piece before a candidate, so many last characters are kept.
CONTEXT = 40
#: Words that names, addresses and placeholders are made of, but random keys aren't.
DICTIONARY = (
    "access", "account", "admin", "api", "change", "client", "com", "config", "data", "default", "example", "file", "http",
    "insert", "key", "mail", "name", "org", "password", "placeholder", "replace", "sample", "secret", "server", "test",
    "token", "user", "value", "version", "www", "your",
)
#: Words before a secret, before other long strings, and in the paths of files with made-up values.
CREDENTIAL_WORDS = "(?:access|api|private)[ _-]?key|auth(?!ors?(?![a-z]))|bearer|credential|passphrase|passw|pwd|secret|token"
HARMLESS_WORDS = "checksum|commit|digest|dummy|etag|example|hash|md5|revision|sample|sha|uuid"
MADE_UP_PATHS = "doc|example|fixture|mock|sample|spec|test"
FEATURES = (
    "length", "changes", "digits", "capitals", "distinct", "dictionary", "made_up_path", "assigned", "quoted", "credential", "harmless",
)
#: The forest is fitted on about this many labelled findings.
FIT_ROWS = 20_000
TREES, DEPTH, SECRET_FROM = 20, 6, 0.5


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, path, word_no, place, before, candidate) for each candidate in ``docs`` (doc_id, text, path).

    ``place`` numbers the candidates of a word from 0. ``before`` is the text that leads up to the
    candidate: three pieces of its own word and, if these reach the word's start, the three words
    before. The name in ``name=value`` counts to it. NULL and empty texts have no candidates.
    """

    def long(x: Column) -> Column:
        return (F.octet_length(x) >= 16) & x.rlike("[0-9]")

    def ends(parts: Column, i: Column) -> Column:
        """The ends of the three of ``parts`` before place ``i``."""
        return F.transform(F.slice(parts, F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))), lambda x: F.right(x, F.lit(CONTEXT)))

    def long_words(w: Column) -> Column:
        return F.transform(
            F.array_compact(F.transform(w, lambda x, i: F.when(long(x), i))),
            lambda i: F.struct(
                i.alias("word_no"),
                F.array_join(F.concat(ends(w, i), F.array(F.lit(""))), " ").alias("words_before"),
                F.get(w, i).alias("word"),
            ),
        )

    def long_pieces(p: Column) -> Column:
        return F.transform(
            F.array_compact(F.transform(p, lambda x, i: F.when(long(x), i))),
            lambda i: F.struct(
                F.when(i <= 3, F.col("words_before")).otherwise("").alias("words_before"),
                F.array_join(ends(p, i), "").alias("pieces_before"),
                F.get(p, i).alias("run"),
            ),
        )

    rows = docs.select("doc_id", "path", F.inline(let(words(F.col("text")), long_words)))
    runs = rows.select("doc_id", "path", "word_no", F.posexplode(let(F.regexp_extract_all("word", F.lit(PIECES), F.lit(0)), long_pieces)).alias("place", "r"))
    run = F.col("r.run")
    return runs.select(
        "doc_id",
        "path",
        "word_no",
        "place",
        F.concat("r.words_before", "r.pieces_before", F.regexp_extract(run, NAME, 0)).alias("before"),
        F.regexp_replace(run, NAME, "").alias("candidate"),
    )


def _with_features(findings: DataFrame) -> DataFrame:
    """``findings`` (path, before, candidate) with the vector of their features."""
    text, before = F.col("candidate"), ascii_lower(F.coalesce("before", F.lit("")))
    length, around = F.length(text), F.concat(before, ascii_lower(text))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    rest = F.regexp_replace(ascii_lower(text), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    columns = {
        "length": length,
        "changes": count("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])") / length,
        "digits": count("[0-9]") / length,
        "capitals": count("[A-Z]") / length,
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / length,
        "dictionary": 1 - F.length(rest) / length,
        "made_up_path": ascii_lower(F.coalesce("path", F.lit(""))).rlike(MADE_UP_PATHS),
        "assigned": before.rlike("[=:][ \"'`\\\\]*$"),
        "quoted": before.rlike("[\"'`]$"),
        "credential": around.rlike(CREDENTIAL_WORDS),
        "harmless": around.rlike(HARMLESS_WORDS),
    }
    numbers = findings.select("*", *[c.cast("double").alias(f"feature_{name}") for name, c in columns.items()])
    assembler = VectorAssembler(inputCols=[f"feature_{name}" for name in FEATURES], outputCol="features")
    return assembler.transform(numbers).drop(*assembler.getInputCols())


def train(findings: DataFrame) -> RandomForestClassificationModel | None:
    """A forest from labelled ``findings`` (path, before, candidate, is_secret).

    About ``FIT_ROWS`` of them are used, chosen by a hash of their content. Rows with a NULL
    candidate or label don't count. None if there are no rows.
    """
    known = findings.where("candidate != '' and is_secret is not null")
    share = FIT_ROWS / max(known.count(), 1)
    place = F.pmod(F.xxhash64("path", "before", "candidate"), F.lit(1 << 20))
    rows = _with_features(known.where(place < int(share * (1 << 20)) + 1))
    chosen = store(rows.select("features", F.col("is_secret").cast("double").alias("label")))
    if chosen.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11, featureSubsetStrategy="sqrt")
    return forest.fit(chosen)


def judge(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """(doc_id, word_no, place, masked, probability, is_secret) for each of the candidates ``found``.

    ``word_no`` is the place, from 0, of its word in the text, ``place`` its own among the word's
    candidates, and ``masked`` its first four characters and its length. Without a forest every candidate is taken for a secret.
    """
    masked = F.concat(F.substring("candidate", 1, 4), F.lit("..."), F.length("candidate"))
    if forest is None:
        judged = found.withColumn("probability", F.lit(1.0))
    else:
        # With a single class in the labels, the forest knows only that class.
        at = F.get(vector_to_array("probability"), F.lit(1))
        judged = forest.transform(_with_features(found)).withColumn("probability", F.coalesce(at, F.lit(0.0)))
    return judged.select("doc_id", "word_no", "place", masked.alias("masked"), "probability", (F.col("probability") >= SECRET_FROM).alias("is_secret"))


def scan(docs: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """The candidates in ``docs`` (doc_id, text, path), judged as by :func:`judge`."""
    return judge(candidates(docs), forest)
