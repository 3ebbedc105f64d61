"""What the distribution rules and the classifier decide, on stored and on made-up texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import decontamination, language_id, mixing, quality_classifier, quality_rules, secrets, url_reputation
from starmart.sources.tables import read_table


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_junk_is_rejected_and_good_texts_of_every_language_stay(spark, folder):
    draw = np.random.RandomState(6)
    # Made-up junk: words of random letters, and lists of keywords.
    letters = list("etaoinshrdlu")
    gibberish = [" ".join("".join(draw.choice(letters, draw.randint(2, 9))) for _ in range(120)) for _ in range(20)]
    goods = ["collar", "leash", "kitten", "shipping", "discount", "aquarium", "feeder", "harness", "puppy", "organic"]
    keywords = [" ".join(f"{draw.choice(goods)}{k}{draw.choice(goods)}" if k % 9 == 0 else draw.choice(goods) + "s" * draw.randint(3) for k in range(90)) for _ in range(20)]
    junk = spark.createDataFrame([(-1 - i, t, ["en", "de", None][i % 3]) for i, t in enumerate(gibberish + keywords)], "doc_id bigint, text string, lang string")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").unionByName(junk)
    judged = quality_rules.judge(docs).join(docs.select("doc_id", "lang"), "doc_id")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    rows = judged.join(labels, "doc_id", "left").where("not base_failed").collect()
    assert not [r["doc_id"] for r in rows if r["doc_id"] < 0 and r["kept"]]
    good = [r for r in rows if r["quality"] == 1]
    assert {r["lang"] for r in good} >= {"en", "de", "fr", "es"} and sum(r["kept"] for r in good) >= 0.99 * len(good)
    bad = [r["kept"] for r in rows if r["quality"] == 0 and r["n_words"] >= quality_rules.MIN_WORDS_TO_COMPARE]
    assert sum(bad) < len(bad) / 2
    kept = quality_rules.keep_good(docs.withColumn("m", F.lit(1)))
    assert kept.columns == [*docs.columns, "m"]
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == {r["doc_id"] for r in judged.where("kept").collect()}


def test_without_labels_all_scores_are_one_half(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, good boolean")
    model = quality_classifier.train(labels, lambda chosen: docs.join(chosen, "doc_id"))
    assert {r["doc_id"]: r["score"] for r in quality_classifier.score(docs, model).collect()} == {1: 0.5, 2: 0.5}
    assert quality_classifier.score(docs.limit(0), model).count() == 0


def test_mixed_texts_replace_a_column_called_reading(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", "old")], "doc_id bigint, text string, source string, reading string")
    mixed = mixing.mixed_texts(docs)
    assert mixed.columns == ["doc_id", "text", "source", "reading"]
    assert [r["reading"] for r in mixed.orderBy("reading").collect()] == [1, 2]


def test_empty_tables(spark, folder):
    docs, pages, items, labels = (read_table(spark, folder, t).limit(0) for t in ("documents", "pages", "benchmark", "labels"))
    assert url_reputation.judge(pages, url_reputation.page_outcomes(pages, labels)).count() == 0
    assert decontamination.find_passages(docs, items).count() == 0
    assert language_id.identify(pages, docs).count() == 0
    assert secrets.scan(docs.withColumnRenamed("source", "path"), None).count() == 0
