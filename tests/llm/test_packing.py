"""Packing of made-up texts, odd ones included, against whole tokenization and simple bounds."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import packing

CAPACITY = 64


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def texts():
    draw = np.random.RandomState(1)
    odd = ["", None, "<|endoftext|> in a text", "  two  spaces\n\n", "a" * 50_000, "naïve 中国 😀 it's"]
    return odd + [" ".join(["word", "Ding", "x1"][k % 3] for k in range(draw.randint(1, 150))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 7 else i, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, offset string")


def test_pieces_hold_every_token_once(docs, texts, ranks_file):
    tokenizer = Tokenizer.from_file(ranks_file.replace(".tiktoken", ".json"))
    found = {}
    for r in packing.cut_texts(docs, ranks_file, CAPACITY).orderBy("piece").collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= CAPACITY
        assert r["start"] == len(found.setdefault(r["doc_id"], []))
        assert r["piece"] == 0 or len(ids) == CAPACITY
        found[r["doc_id"]] += ids
    for i, text in enumerate(texts):
        assert found[None if i == 7 else i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_sequences_are_gapless_and_few(docs, ranks_file):
    sequences = packing.pack_texts(docs, ranks_file, CAPACITY).collect()
    pieces = packing.cut_texts(docs, ranks_file, CAPACITY)
    total, count = pieces.agg(F.sum("length"), F.count("*")).first()
    assert sum(r["length"] for r in sequences) == total
    assert sum(len(r["doc_ids"]) for r in sequences) == count
    assert all(len(r["ids"]) == 4 * r["length"] <= 4 * CAPACITY for r in sequences)
    assert len(sequences) <= 1.03 * total / CAPACITY + 1


def test_each_piece_goes_where_the_sum_of_squares_is_smallest(monkeypatch):
    monkeypatch.setattr(packing, "RESERVE", 0)
    lengths = np.random.RandomState(2).randint(1, 13, 400)
    got = packing.pack_lengths(lengths, 12)
    gaps = []
    for length, sequence, offset in zip(lengths, *got, strict=True):

        def total(gap):
            after = [*gaps, 12] if gap == 12 else list(gaps)
            after[after.index(gap)] -= length
            return sum(after.count(g) ** 2 for g in range(1, 12))

        best = min(total(gap) for gap in {12, *gaps} if gap >= length)
        assert total(12 - offset) == best
        if sequence == len(gaps):
            gaps.append(12)
        assert gaps[sequence] == 12 - offset
        gaps[sequence] -= length


def test_empty_table(docs, ranks_file):
    assert packing.pack_texts(docs.limit(0), ranks_file).count() == 0
    assert packing.place(docs.limit(0).select("doc_id", F.lit(1).alias("length"))).count() == 0


def test_repeated_rows_and_other_columns_are_kept(spark):
    rows = spark.createDataFrame([(None, 5, "a")] * 7 + [(1, 8, None)], "row_id bigint, length bigint, deal string")
    placed = packing.place(rows, 10).collect()
    assert len(placed) == 8 and sorted(r["deal"] or "" for r in placed) == ["", *"aaaaaaa"]
    assert len({(r["sequence_id"], r["offset"]) for r in placed}) == 8
    assert len({r["sequence_id"] for r in placed}) == 5
