"""Hashes of the words of many texts at once, with numpy, for use inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 20
RUN_TEXTS = 1 << 10

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"][:n], _powers["down"][:n]


def runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first, bytes, ends): runs of texts as UTF-8; NULL as an empty text."""
    texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "").cast(pa.large_string())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + RUN_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + RUN_TEXTS, len(texts))
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, counts): a hash for each word, ASCII case ignored, and each text's number of words."""
    texts = len(ends) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(texts, np.int64)
    word = ~_SPACE[data]
    before = np.concatenate(([False], word[:-1]))
    edges = ends[1:-1][ends[1:-1] < len(data)]
    before[edges] = False
    starts = np.flatnonzero(word & ~before)
    after = np.concatenate((word[1:], [False]))
    after[edges[edges > 0] - 1] = False
    stops = np.flatnonzero(word & ~after) + 1
    up, down = _power(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUE[data] * up[:-1], dtype=np.uint64)))
    hashes = mix((sums[stops] - sums[starts]) * down[starts])
    return hashes, np.diff(np.searchsorted(starts, ends))
