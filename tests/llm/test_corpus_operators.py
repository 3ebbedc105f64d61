"""Corpus operators on small tables that the tests make up, odd rows included."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination,
    language_id,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secrets,
    url_reputation,
)

DOCS = "doc_id bigint, text string, lang string, source string, node string"


def words(n, seed):
    """``n`` made-up words."""
    draw = np.random.RandomState(seed)
    return ["".join(draw.choice(list("abcdefghij"), 5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base, other = words(120, 1), words(60, 2)
    changed = [*base[:60], "other", *base[61:]]
    rows = [
        (1, " ".join(base), "en", "a", "x"),
        (2, " ".join(changed), "en", "a", None),
        (3, " ".join(other) + "\nshort line", "en", None, "x"),
        (4, "", "en", "b", "x"),
        (5, None, None, "b", "x"),
        (None, "short line\n" + " ".join(other), "en", "b", "x"),
        (6, "long " * 30_000, "de", "a", "x"),
        (6, "long " * 30_000, "de", "a", "x"),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_lines_match_brute_force(spark):
    draw = np.random.RandomState(3)
    lines = [words(40, k % 12) for k in range(60)]
    for line in lines:
        if draw.rand() < 0.6:
            line[draw.randint(40)] = "changed"
    texts = ["\n".join(" ".join(line) for line in lines[k : k + 4]) for k in range(0, 60, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["removed"] for r in line_dedup.judge_lines(docs).collect()}
    seen, expected = [], defaultdict(list)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            w = line.split(" ")
            own = {tuple(w[k : k + 5]) for k in range(len(w) - 4)}
            expected[i].append(any(len(own & s) / len(own | s) >= 0.8 for s in seen))
            seen.append(own)
    assert got == expected


def test_repeated_lines_are_cut_and_columns_stay(docs):
    cut = line_dedup.drop_repeated_lines(docs)
    assert cut.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert cut.count() == docs.count()
    # Both lines of 3 stand in the row without an id, which comes first.
    assert texts[3] == "" and texts[None].startswith("short line\n")
    assert texts[5] is None and texts[4] == ""


def test_short_and_unspaced_lines_are_removed_as_copies(spark):
    tabs = "\t".join(words(8, 5))
    lines = ["Yes.", "one two three four", "four three two one", "", tabs, "这是一个没有空格的句子"]
    texts = ["\n".join(lines), "\n".join([*lines[::-1], "Yes", tabs.replace("\t", " ")])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["removed"] for r in line_dedup.judge_lines(docs).collect()}
    assert got == {0: [False] * 6, 1: [True, True, False, True, True, True, False, True]}


def test_lines_without_a_partner_are_not_stored_whole(spark):
    lines = [" ".join(f"word{n}" for n in range(60 * k, 60 * k + 60)) for k in range(4000)]
    texts = ["\n".join(lines[k : k + 4]) for k in range(0, 4000, 4)]
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).parent

    def stored():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = stored()
    judged = line_dedup.judge_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert judged.where(F.array_contains("removed", True)).isEmpty()
    assert stored() - before < sum(map(len, texts)) / 4


def test_one_near_duplicate_stays(docs):
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    # The text of 3 is that of the row without an id, with its lines in another order.
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6]


def _variants(n, changed):
    """``n`` made-up copies of one text with up to ``changed`` words replaced."""
    draw, base, texts = np.random.RandomState(8), words(150, 9), []
    for k in range(n):
        text = list(base)
        for i in draw.choice(150, 1 + k % changed, replace=False):
            text[i] = f"{text[i]}{k}"
        texts.append(" ".join(text))
    return texts


def _shingles(text):
    w = text.split()
    return {tuple(w[k : k + 5]) for k in range(len(w) - 4)}


def test_classes_join_nearly_all_similar_texts(spark):
    texts = _variants(200, 12)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(docs).collect()}
    sets = [_shingles(t) for t in texts]
    # The margin is for rare shingles, which weigh more.
    similar = [(a, b) for a in range(200) for b in range(a) if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.82]
    assert len(similar) > 200
    assert sum(got[a] == got[b] for a, b in similar) >= 0.9 * len(similar)


def test_texts_that_share_too_little_are_not_compared_in_pairs(spark, monkeypatch):
    # No two are similar, but most share a bucket.
    texts = [t for k, t in enumerate(_variants(1000, 10)) if k % 10 == 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    compared, similar = [], near_duplicates._similar

    def counted(pairs, *others):
        compared.append(pairs.count())
        return similar(pairs, *others)

    monkeypatch.setattr(near_duplicates, "_similar", counted)
    assert near_duplicates.classes(docs).select("class_id").distinct().count() == len(texts)
    assert sum(compared) < 5 * len(texts)


@pytest.mark.parametrize("operator", [line_dedup.judge_lines, near_duplicates.classes])
def test_working_tables_are_removed(spark, operator):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    docs = spark.createDataFrame(list(enumerate(_variants(50, 12))), "doc_id bigint, text string")
    before, tables = set(folder.iterdir()), spark.catalog.listTables()
    judged = operator(docs)
    stored = [p for p in set(folder.iterdir()) - before if not p.name.startswith("rdd-")]
    assert len(stored) <= 3 and spark.catalog.listTables() == tables
    assert judged.count() == 50


def test_passages_are_found_whole(spark, docs):
    item = " ".join(words(120, 1)[20:35]).upper()
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id bigint, text string")
    found = {r["doc_id"]: r for r in decontamination.find_passages(docs, items).collect()}
    assert [found[i]["n_hit"] for i in (1, 2, 3, 4, 5)] == [15, 15, 0, 0, 0]
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in clean.collect()) == [0, 3, 4, 5, 6, 6]


def test_quality_rules_count_and_reject(spark):
    text = "the cat and the dog\n" * 3 + "# one two"
    rows = {r["doc_id"]: r for r in quality_rules.judge(
        spark.createDataFrame([(1, text, "en"), (2, None, None), (3, " ".join(words(30, 4)), "en")], "doc_id bigint, text string, lang string")
    ).collect()}
    assert (rows[1]["n_words"], rows[1]["n_symbols"], rows[1]["n_dup_lines"]) == (18, 1, 2)
    assert rows[1]["n_repeat_words"] == 15
    assert rows[1]["base_failed"] and rows[2]["base_failed"] and rows[3]["kept"]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7), "ab"[i % 3 == 0]) for i in range(300)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    sums = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(sums) == 2 and all(abs(r["taken"] - r["target"]) <= 1 for r in sums)
    assert mixed.where("taken > 2 * size").isEmpty()


def test_mixed_texts_have_the_words_of_the_plan(spark):
    rows = [(i // 2, "\n".join(words(i % 7, i)), "ab"[i % 3 == 0]) for i in range(300)] + [(1, None, "a"), (2, "same  row", None), (2, "same  row", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    texts = mixing.mixed_texts(docs)
    assert texts.columns == [*docs.columns, "reading"]
    got, whole, cut = defaultdict(int), {r[1] for r in rows}, []
    for r in texts.collect():
        assert r["text"].split()
        got[r["doc_id"], r["source"]] += len(r["text"].split())
        if r["text"] not in whole:
            cut.append(r)
    expected = defaultdict(int)
    for r in mixing.mix(docs).where("taken > 0").collect():
        expected[r["doc_id"], r["source"]] += r["taken"]
    assert got == expected and len(cut) <= 3
    assert all(any(t and t.startswith(r["text"]) for i, t, _ in rows if i == r["doc_id"]) for r in cut)


def test_rules_decide_before_reputation(spark):
    urls = ["http://a.net/x", "http://b.EXAMPLE.net/en/1", "http://bad.com/1", "http://good.com/1", "nothing", None, "http://a.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    outcomes = spark.createDataFrame([("http://bad.com/2", False)] * 40 + [("http://good.com/2", True)] * 40, "url string, good boolean")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_reputation.judge(pages, outcomes).collect()}
    assert got[0] == ("a.net", "net/", "block") and got[1] == ("b.example.net", "example.net/en/", "allow")
    assert got[2][1:] == (None, "block") and got[3][1:] == (None, "allow")
    assert got[4][0] == "" and got[5][0] == "" and got[6][1] is None


def test_licenses_in_any_layout(spark, docs):
    grant = dict(licenses.TEMPLATES[2:3])["MIT"]
    texts = [(1, "x y z " * 50 + grant.replace(". ", ".\n\n") + " more"), (2, "Released under the mit license"), (3, "under the sea")]
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["license"] for r in found.collect()} == {1: "MIT", 2: "MIT", 3: None}
    assert licenses.find_licenses(docs).where("license is not null").isEmpty()


def test_shortened_notices_before_similar_text(spark):
    apache, mit = (next(t for name, t in licenses.TEMPLATES if name == n and len(t) > 100) for n in ("Apache-2.0", "MIT"))
    texts = [
        (1, apache[: apache.index(" is distributed on")] + ". See the License for the specific language governing permissions and limitations under the License."),
        (2, mit[: mit.index(", subject to")] + ". THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
            "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
            "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, ARISING FROM THE SOFTWARE OR THE USE OF THE SOFTWARE."),
    ]
    long = tuple(t for t in licenses.TEMPLATES if t[1] in (apache, mit))
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id bigint, text string"), long)
    assert {r["doc_id"]: r["license"] for r in found.collect()} == {1: "Apache-2.0", 2: "MIT"}


def test_each_notice_gives_its_own_licence(spark):
    texts = [*enumerate(t for _, t in licenses.TEMPLATES), (-1, "\n".join(t for n, t in licenses.TEMPLATES if n in ("GPL-2.0", "AGPL-3.0")))]
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    names = {r["doc_id"]: sorted(x["license"] for x in r["licenses"]) for r in found}
    assert names == {-1: ["AGPL-3.0", "GPL-2.0"]} | {i: [n] for i, (n, _) in enumerate(licenses.TEMPLATES)}
    assert {"GPL-2.0", "LGPL-3.0", "AGPL-3.0", "Unlicense", "CC0-1.0", "CC-BY-SA-4.0", "Zlib", "BSL-1.0"} <= {n for n, _ in licenses.TEMPLATES}


def test_language_evidence_is_fused(spark):
    known = [("the man and the house of the king", "en"), ("der mann und das haus des herrn", "de")] * 20
    html = '<html lang="{}"><script>der die das</script><p>{}</p></html>'
    pages = [(1, "http://a.org/1", html.format("en", "the king and the house")), (2, "http://b.de/1", html.format("de", "das haus und der mann")), (3, None, None)]
    got = language_id.identify(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"), spark.createDataFrame(known, "text string, lang string")
    )
    languages = {r["page_id"]: r["language"] for r in got.collect()}
    assert languages[1] == "en" and languages[2] == "de" and languages[3] in ("de", "en")


def test_one_document_is_enough_for_a_language(spark):
    known = [("the man and the house of the king", "en")] * 2_000 + [("muž a dům krále jsou staré", "cs")]
    pages = [(1, "http://a.org/1", '<html lang="cs">dům krále a muž'), (2, "http://b.org/1", '<html lang="en">the house of the man')]
    got = language_id.identify(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"), spark.createDataFrame(known, "text string, lang string")
    )
    assert {r["page_id"]: r["language"] for r in got.collect()} == {1: "cs", 2: "en"}


def test_forest_tells_secrets_from_checksums(spark):
    # Made-up values: no credential of any service.
    values = ["".join(np.random.RandomState(i).choice(list("0123456789abcdef"), 40)) for i in range(40)]
    texts = [(i, f"set token = {v} now" if i % 2 else f"see commit sha {v} now", "src") for i, v in enumerate(values)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, path string")
    labelled = secrets.candidates(docs).withColumn("is_secret", F.col("doc_id") % 2 == 1)
    judged = secrets.scan(docs, secrets.train(labelled.where("doc_id < 30"))).where("doc_id >= 30").collect()
    assert len(judged) == 10 and all(r["is_secret"] == (r["doc_id"] % 2 == 1) for r in judged)


def test_every_secret_in_a_word_is_a_candidate(spark):
    # Made-up values: no credential of any service.
    a, b = "k3y" * 8, "v4l" * 9
    texts = [
        (1, f"see https://accounts.example.com/login?token={a}"),
        (2, f'{{"name":"a_long_name_without_digits","api_key":"{a}","secret":"{b}"}}'),
        (3, f"set password = {b}=="),
        (4, None),
    ]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("path", F.lit("src"))
    got = {(r["doc_id"], r["word_no"], r["place"]): (r["before"], r["candidate"]) for r in secrets.candidates(docs).collect()}
    assert {k: v[1] for k, v in got.items()} == {(1, 1, 0): a, (2, 0, 0): a, (2, 0, 1): b, (3, 3, 0): b + "=="}
    assert got[1, 1, 0][0].endswith("?token=") and got[2, 0, 1][0] == '","secret":"' and got[3, 3, 0][0] == "set password = "


def test_classifier_on_unseen_texts(spark):
    rows = [(i, " ".join(words(30, i)) if i % 3 else " ".join(w + "%%%" for w in words(30, i)), i % 3 != 0) for i in range(300)]
    docs = spark.createDataFrame([*[r[:2] for r in rows], (None, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:200]], "doc_id bigint, good boolean")
    model = quality_classifier.train(labels, lambda chosen: docs.join(chosen, "doc_id"))
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 != 0) for i in range(200, 300)) and 0 <= scores[None] <= 1


@pytest.mark.parametrize("operator", [
    line_dedup.judge_lines, near_duplicates.classes, quality_rules.judge, mixing.mix, licenses.find_licenses,
])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).isEmpty()
