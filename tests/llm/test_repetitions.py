"""Runs of repeated words in made-up texts against a search by every period."""

import numpy as np

from starmart.llm.repetitions import collapse_runs, find_runs


def plain_runs(codes, min_words, min_periods):
    found = {}
    for period in range(1, len(codes) // min_periods + 1):
        place = 0
        while place + period < len(codes):
            start = place
            while place + period < len(codes) and codes[place] == codes[place + period]:
                place += 1
            length = place - start + period
            if length >= max(min_words, min_periods * period):
                found.setdefault((start, length), period)
            place += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_equal_to_search_by_every_period():
    draw = np.random.RandomState(0)
    for _ in range(400):
        kinds = draw.randint(1, 4)
        stretches = [np.tile(draw.randint(0, kinds, draw.randint(1, 12)), draw.randint(1, 7)) for _ in range(4)]
        codes = np.concatenate(stretches)
        for limits in ((2, 2), (6, 3), (24, 3)):
            assert [tuple(r) for r in find_runs(np.append(codes, 99), *limits)] == plain_runs(codes.tolist(), *limits)


def test_texts_are_collapsed_to_one_period(spark):
    other = [f"w{i}" for i in range(40)]
    texts = {
        1: " ".join(other),
        2: " ".join([*other[:5], *(["a", "b\t", "c"] * 10), "a", *other[5:9]]) + "\n",
        3: "x " * 40_000,
        4: "",
        5: None,
        6: " \n",
        7: "x " * 23,
        8: " ".join(other[:20] * 3),
    }
    rows = [(i, t, "clash") for i, t in [*texts.items(), (None, texts[7]), (2, texts[2])]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").coalesce(1)
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    found = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in got}
    assert found[1] == ([], texts[1])
    assert found[2] == ([(5, 31, 3)], " ".join([*other[:5], "a", "b", "c", *other[5:9]]))
    assert found[3] == ([(0, 40_000, 1)], "x")
    assert found[4] == found[6] == ([], "")
    assert found[5] == ([], None)
    assert found[7] == found[None] == ([], ("x " * 23).strip())
    assert found[8] == ([(0, 60, 20)], " ".join(other[:20]))
    assert collapse_runs(docs.limit(0)).count() == 0
