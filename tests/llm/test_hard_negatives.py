"""Hard negatives of made-up vectors against a plain search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.RandomState(4)
    rows = [(i, [float(np.float32(x)) for x in draw.randint(-3, 9, 13) / 16], int(draw.randint(3)), "clash") for i in range(400)]
    rows[17] = (17, rows[16][1], rows[16][2], None)
    return rows


def expected(rows, positives=5, negatives=3):
    scaled = {i: np.floor(np.array(v) * 256).astype(int) for i, v, _, _ in rows}
    label = {i: k for i, _, k, _ in rows}
    out = set()
    for a in (i for i in scaled if i % 50 == 0):
        score = {i: int(scaled[a] @ v) for i, v in scaled.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:positives]:
            hard = [i for i in order if label[i] != label[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard[:negatives], 1)}
    return out


def test_equals_plain_search_over_several_blocks(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 150)
    odd = [
        (400, None, 1, None),
        (450, [1.0] * 13, None, None),
        (401, [1.0] * 12 + [None], 1, None),
        (402, [float("nan")] * 13, 1, None),
        (403, [float("inf")] * 13, 2, None),
        (None, [1.0] * 13, 1, None),
    ]
    got = hard_negatives.mine(spark.createDataFrame(vectors + odd, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert len(got) > 80 and {tuple(r) for r in got} == expected(vectors) and len(got) == len(expected(vectors))


def test_no_rows_and_no_partners(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, F.col("vec_id") % 50 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, None), (0, [1.0], 1, None), (1, [], 2, None), (2, [3e38], 1, None)], SCHEMA)
    assert hard_negatives.mine(alone, F.col("vec_id") == 0).count() == 0


def test_scores_are_exact():
    draw = np.random.RandomState(5)
    for width, most in ((3, 2), (64, 200), (9, 1 << 25)):
        anchors, others = draw.randint(-most, most, (5, width)), draw.randint(-most, most, (7, width))
        (_, _, got), *rest = hard_negatives._scored(anchors, others)
        assert not rest and (got == others @ anchors.T).all()
