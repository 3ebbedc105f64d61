"""Reject documents whose characters and common words are distributed unlike any language's.

A document is described by two histograms: its characters by class (capitals, digits, symbols,
other characters) and its words by the language whose function words they are, if any. Each is
compared with the references of every language by Jensen-Shannon distance. Two plain rules come
first: too few words, or too many words in passages that the text repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.expressions import let, words
from starmart.session import ensure_checkpoint_dir, store
from starmart.sources.tables import read_table

#: Frequent function words of English, French, German and Spanish. Each stands once, in the first list that has it.
COMMON_WORDS = (
    "the of and to in is that it for was with as be by are this at from on a".split(),
    "de la le et les des en un du une que est pour par avec qui dans pas sur au".split(),
    "der die und den von zu das sich mit auf für ist im dem nicht ein eine als er".split(),
    "el y los se las del por con no para su es al lo una como más pero sus o".split(),
)
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Documents of fewer words are too short for their histograms to tell anything.
MIN_WORDS_TO_COMPARE = 40
MAX_CHARACTER_DISTANCE = 0.3
#: A text may be so many interquartile ranges further from its language's words than the median text, or this far.
MAX_WORD_RANGES = 4
MIN_WORD_MARGIN = 0.15


def _window_hashes(hashes: Column, *ahead: int) -> Column:
    """For each entry, a hash of it and those ``ahead`` of it, as far as there are any."""
    return F.slice(
        F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in ahead])),
        F.lit(1),
        F.greatest(F.size(hashes) - max(ahead), F.lit(0)),
    )


def _covered(hashes: Column) -> Column:
    """Number of words inside windows whose hash occurs more than once in ``hashes``."""
    by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = let(
        by_hash,
        lambda s: F.sort_array(
            F.transform(
                F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])),
                lambda x: x["i"],
            )
        ),
    )
    return let(
        repeated,
        lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
            F.lit(0),
            lambda total, n: total + n,
        ),
    )


def repeated_words(hashes: Column) -> Column:
    """Words inside 8-word windows that occur at least twice in a text, all occurrences counted.

    ``hashes`` has one hash for each word. Only texts that repeat four words in a row are looked
    at in windows of eight.
    """

    def in_fours(fours: Column) -> Column:
        in_eights = let(
            _window_hashes(fours, 4),
            lambda eights: F.when(F.size(F.array_distinct(eights)) < F.size(eights), _covered(eights)).otherwise(0),
        )
        return F.when(F.size(F.array_distinct(fours)) < F.size(fours), in_eights).otherwise(0)

    return let(_window_hashes(hashes, 1, 2, 3), in_fours)


def _is_one_of(listed: list[str]) -> Callable[[Column], Column]:
    return lambda word: word.isin(listed)


def measure(text: Column) -> Column:
    """Struct of a text's counts and histograms; a NULL text counts as an empty one."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count(pattern: str) -> Column:
        return F.regexp_count(whole, F.lit(pattern)).cast("bigint")

    def over(tokens: Column) -> Column:
        def counted(short: Column) -> Column:
            return F.array(*[F.size(F.filter(short, _is_one_of(own))) for own in COMMON_WORDS])

        return F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"),
            count(SYMBOLS).alias("n_symbols"),
            count("[A-Z]").alias("capitals"),
            count("[0-9]").alias("digits"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            let(F.transform(tokens, lambda w: F.xxhash64(w)), repeated_words).cast("bigint").alias("n_repeat_words"),
            let(F.filter(tokens, lambda w: F.octet_length(w) <= 5), counted).alias("common"),
        )

    def histograms(m: Column) -> Column:
        seen = m["capitals"] + m["digits"] + m["n_symbols"]
        other = m["n_words"] - F.aggregate(m["common"], F.lit(0), lambda t, n: t + n)
        return F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            F.array(m["capitals"], m["digits"], m["n_symbols"], m["word_chars"] - seen).alias("characters"),
            F.concat(m["common"].cast("array<bigint>"), F.array(other)).alias("common"),
        )

    return let(let(words(text), over), histograms)


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (
        F.lit(100) * m["n_repeat_words"] > F.lit(MAX_REPEATED_PERCENT) * m["n_words"]
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda t, x: t + x)
    return let(total, lambda t: F.transform(counts, lambda x: x / F.greatest(t, F.lit(1e-9))))


def _comparable(measured: DataFrame) -> DataFrame:
    m = F.col("m")
    return measured.where(F.col("lang").isNotNull() & ~base_failed(m) & (m["n_words"] >= MIN_WORDS_TO_COMPARE))


def references(measured: DataFrame) -> Column:
    """The languages' histograms and word limits as one array, from two grouped aggregations over all texts.

    ``measured`` has ``lang`` and ``m``, a :func:`measure`. Each bin holds the median of its
    share among the texts of a ``lang``, which junk texts can't shift unless they are the
    majority. ``limit`` is how far a text's words may be from the reference, by the spread of the
    language's own texts. Texts that fail the plain rules or are too short to compare don't count,
    nor do those with a NULL language.
    """

    def medians(name: str, n: int) -> Column:
        return F.array(*[F.percentile_approx(F.get(F.col(name), F.lit(i)), 0.5, 1000) for i in range(n)]).alias(name)

    m, texts = F.col("m"), _comparable(measured)
    shares = texts.select("lang", _shares(m["characters"]).alias("characters"), _shares(m["common"]).alias("common"))
    langs = shares.groupBy("lang").agg(medians("characters", 4), medians("common", len(COMMON_WORDS) + 1))
    found = langs.agg(F.collect_list(F.struct("lang", "characters", "common"))).scalar()
    own = F.get(F.filter(F.col("refs"), lambda r: r["lang"] == F.col("lang")), F.lit(0))
    far = texts.select("lang", "m", found.alias("refs")).select("lang", own.alias("own"), _distance(m["common"], own["common"]).alias("far"))
    quarters = far.groupBy("lang").agg(F.first("own").alias("own"), F.percentile_approx("far", [0.25, 0.5, 0.75], 1000).alias("q"))
    q = F.col("q")
    limit = q[1] + F.greatest(F.lit(MIN_WORD_MARGIN), MAX_WORD_RANGES * (q[2] - q[0]))
    return quarters.agg(F.collect_list(F.struct("own.characters", "own.common", limit.alias("limit")))).scalar()


def _distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two histograms given as arrays of counts."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(F.lit(2.0) * x / (x + y))).otherwise(0.0)

    both = F.zip_with(_shares(a), _shares(b), lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(both, F.lit(0.0), lambda t, x: t + x) / 2))


def distances(m: Column, refs: Column) -> Column:
    """Struct of a text's distances from the nearest language, by ``characters`` and by ``common`` words.

    ``foreign`` tells whether its words are beyond the limit of every language. All are NULL where
    there is no reference.
    """

    def compared(reference: Column) -> Column:
        common = _distance(m["common"], reference["common"])
        characters = _distance(m["characters"], reference["characters"])
        return F.struct(characters.alias("characters"), common.alias("common"), (common - reference["limit"]).alias("beyond"))

    def nearest(found: Column) -> Column:
        characters, common, beyond = (F.array_min(found[name]) for name in ("characters", "common", "beyond"))
        return F.struct(characters.alias("characters"), common.alias("common"), (beyond > 0).alias("foreign"))

    return let(F.transform(refs, compared), nearest)


def kept(m: Column, far: Column) -> Column:
    near = (far["characters"] <= MAX_CHARACTER_DISTANCE) & ~far["foreign"]
    return ~base_failed(m) & ((m["n_words"] < MIN_WORDS_TO_COMPARE) | F.coalesce(near, F.lit(True)))


def _compared(measured: DataFrame) -> DataFrame:
    """``measured`` (lang, m and others) plus ``far``, its :func:`distances`."""
    with_refs = measured.withColumn("refs", references(measured))
    return with_refs.withColumn("far", distances(F.col("m"), F.col("refs"))).drop("refs")


def judge(docs: DataFrame) -> DataFrame:
    """Counts, distance and verdict for every row of ``docs`` (doc_id, text, lang).

    Texts are read once; their narrow measures are stored in the checkpoint folder, from which
    both the references and the verdicts come. NULL and empty texts have no words and fail.
    Repeated rows are judged alike, each on its own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    compared = _compared(docs.select("doc_id", "lang", measure(F.col("text")).alias("m")).checkpoint())
    m = F.col("m")
    return compared.select(
        "doc_id",
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(m).alias("base_failed"),
        kept(m, F.col("far")).alias("kept"),
        F.col("far.characters").alias("character_distance"),
        F.col("far.common").alias("word_distance"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns.

    Rows are stored beside their measures, so that no text is measured twice or shuffled.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    measured = store(docs.select(row, F.col("lang"), measure(F.col("text")).alias("m")))
    return _compared(measured).where(kept(F.col("m"), F.col("far"))).select("row.*")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every stored document."""
    return judge(read_table(spark, folder, "documents"))
