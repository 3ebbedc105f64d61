"""Find stretches of a text in which a sequence of words repeats over and over, and collapse them.

A run is a stretch of words with a smallest period q (words q apart are the same) that no
neighbouring word extends, at least three periods and 24 words long. All runs are found from the
sorted suffixes of a text's words. Two suffixes that share exactly their first q words and start q
apart begin a square, a sequence of q words that stands twice; shifting it to the left as long as it
stays one gives the run. Such pairs are looked for between neighbouring groups of suffixes: only the
smaller group is gone through, and the inverse of the sorted order tells whether the partner is in
the other one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

WHITE_SPACE = r"[ \t\n\x0B\f\r]+"
MIN_WORDS = 24
MIN_PERIODS = 3
#: Texts are searched together up to about this many characters; a longer text is searched alone.
TOGETHER = 1 << 20


def _sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(order, rank, levels): ``levels[k]`` numbers the sequences of 2**k values that start at each place.

    ``codes`` must end with a value that stands nowhere else.
    """
    order = np.argsort(codes, kind="stable")
    heads = np.concatenate(([True], np.diff(codes[order]) != 0))
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(len(codes)), 0))
    levels, length = [rank], 1
    while True:
        # Places in the order whose group still holds several suffixes.
        mixed = np.flatnonzero(~(heads & np.append(heads[1:], True)))
        if not len(mixed):
            return order, rank, levels
        suffixes = order[mixed]
        group, later = rank[suffixes], rank[suffixes + length]
        by_later = np.lexsort((later, group))
        suffixes, group, later = suffixes[by_later], group[by_later], later[by_later]
        order[mixed] = suffixes
        heads[mixed[1:]] |= np.diff(later) != 0
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(np.where(heads[mixed], mixed, 0))
        levels.append(rank)
        length *= 2


def _shared_lengths(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray], step: int) -> np.ndarray:
    """How many values are the same from places ``a`` and ``b`` on (``step`` 1) or before them (-1).

    Each level is tried once, the longest first: no two places share the last level's sequence.
    """
    a, b = a.copy(), b.copy()
    shared = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        size, level = 1 << k, levels[k]
        back = size if step < 0 else 0
        same = (np.minimum(a, b) >= back) & (np.maximum(a, b) - back < len(level))
        same[same] = level[a[same] - back] == level[b[same] - back]
        a[same] += step * size
        b[same] += step * size
        shared[same] += size
    return shared


def _groups(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, end) for each place p: the suffixes around the border p that share ``common[p]`` values.

    The group before p starts at ``first[p]`` and the one from p on ends before ``end[p]``. Among
    equal borders the leftmost parts first, so that each pair of suffixes is parted by one border.
    """
    values = common.tolist()
    first, end, open_ = [0] * len(values), [len(values)] * len(values), [0]
    for p in range(1, len(values)):
        value = values[p]
        while len(open_) > 1 and values[open_[-1]] > value:
            end[open_.pop()] = p
        first[p] = open_[-1]
        open_.append(p)
    return np.array(first), np.array(end)


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``codes``, by start and period.

    Values that stand once only, such as one after each text, keep runs from crossing them. The last
    value must be such a one.
    """
    none = np.zeros((0, 3), np.int64)
    order, rank, levels = _sorted_suffixes(codes)
    common = np.zeros(len(codes), np.int64)
    common[1:] = _shared_lengths(order[:-1], order[1:], levels, 1)
    # A run of period q makes two suffixes share all but q of its words.
    if common.max(initial=0) < min(max(min_words - q, (min_periods - 1) * q) for q in range(1, min_words + 1)):
        return none
    first, end = _groups(common)
    borders = np.flatnonzero(common)
    first, end, depth = first[borders], end[borders], common[borders]
    left = borders - first <= end - borders
    low, high = np.where(left, first, borders), np.where(left, borders, end)
    other_low, other_high = np.where(left, borders, first), np.where(left, end, borders)
    squares = []
    size = high - low
    # The pairs to test are gone through in blocks, as there can be many more than words.
    blocks = np.searchsorted(np.cumsum(size), np.arange(0, size.sum(), 1 << 20), "left")
    for block in np.split(np.arange(len(borders)), blocks[1:]):
        which = np.repeat(block, size[block])
        inside = np.arange(len(which)) - np.repeat(np.cumsum(size[block]) - size[block], size[block])
        suffix = order[low[which] + inside]
        for sign in (1, -1):
            partner = suffix + sign * depth[which]
            valid = (partner >= 0) & (partner < len(codes))
            place = rank[partner[valid]]
            pair = which[valid]
            hit = (place >= other_low[pair]) & (place < other_high[pair])
            squares.append(np.stack((np.minimum(suffix, partner)[valid][hit], depth[pair[hit]]), 1))
    start, period = np.concatenate(squares).T
    # The words after a square end its run; those before it may belong to it.
    rotated = _shared_lengths(start, start + period, levels, -1)
    runs = np.stack((start - rotated, 2 * period + rotated, period), 1)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_periods * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a run's period make squares with the same extent.
    smallest = np.concatenate(([True], (np.diff(runs[:, :2], axis=0) != 0).any(1)))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """(runs, collapsed) of ``texts``, searched together."""
    split = pc.split_pattern_regex(pc.fill_null(texts, ""), WHITE_SPACE)
    words, ends = split.values, split.offsets.to_numpy().astype(np.int64)
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    words = words.filter(pa.array(filled))
    ends = np.concatenate(([0], np.cumsum(filled)))[ends]
    counts = np.diff(ends)
    text = np.repeat(np.arange(len(texts)), counts)
    # One value after each text, and none in common between texts.
    distinct = words.dictionary_encode()
    size = len(distinct.dictionary) + 1
    codes = np.empty(len(words) + len(texts), np.int64)
    codes[np.arange(len(words)) + text] = text * size + distinct.indices.to_numpy()
    codes[ends[1:] + np.arange(len(texts))] = np.arange(len(texts)) * size + size - 1
    runs = find_runs(codes)
    first = ends[:-1] + np.arange(len(texts))
    owner = np.searchsorted(first, runs[:, 0], "right") - 1
    # Whatever follows the first period of a run only repeats it.
    repeated = np.zeros(len(words) + 1, np.int64)
    start = runs[:, 0] - owner
    np.add.at(repeated, start + runs[:, 2], 1)
    np.add.at(repeated, start + runs[:, 1], -1)
    keep = np.cumsum(repeated)[:-1] == 0
    kept = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(keep)))[ends].astype(np.int32), words.filter(pa.array(keep)))
    collapsed = pc.binary_join(kept, " ")
    columns = [pa.array(c) for c in (runs[:, 0] - first[owner], runs[:, 1], runs[:, 2])]
    found = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, found), pc.if_else(pc.is_valid(texts), collapsed, None)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed): the runs in every whole text, and the text with one period of each.

    ``runs`` are structs of ``start`` (a word number from 0), ``length`` and ``period`` in words, by
    start and period. ``collapsed`` holds the words that repeat no earlier period, joined by single
    spaces. A NULL text has no runs and stays NULL; rows are independent, so repeated ones give the
    same result again.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < len(texts):
                before = total[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(total, before + TOGETHER, "right")))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_search(part.column("text"))], ["doc_id", "runs", "collapsed"])
                first = last

    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start:bigint,length:bigint,period:bigint>>"
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, runs {runs}, collapsed string")
