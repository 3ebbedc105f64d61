"""Pack tokenized texts into as few training sequences of a fixed length as possible."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import store
from starmart.sources.tables import read_table

CAPACITY = 2048
#: What byte-level BPE looks at one at a time: endings, words, numbers, signs and white space.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Id that closes each text.
CLOSING_ID = 0
#: Pieces packed in one task, about 20 microseconds each.
GROUP_PIECES = 100_000
#: Sequences' worth of short pieces that are kept back to fill the last gaps.
RESERVE = 200

PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"


def _encoder(ranks: str):
    import tiktoken

    tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=PRETOKENS, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)})


def cut_texts(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids): every text as pieces of at most ``capacity`` tokens.

    ``ids`` are unsigned little-endian 32-bit numbers by the byte-level BPE whose tokens and ranks
    ``ranks_file`` lists, as tiktoken writes them; the driver reads the file. Each text ends with id
    0. Longer texts are cut from their end, so that only their first piece can be shorter. A NULL
    text counts as an empty one, and repeated rows are texts of their own. Without ``keep_ids``, only
    the checksum of the ids leaves the tasks, and ``ids`` is NULL.
    """
    ranks = Path(ranks_file).read_text()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            rows, pieces, starts, lengths, checksums, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                tokens = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all")
                tokens = np.append(tokens, CLOSING_ID).astype("<u4")
                edges = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    part = tokens[start:end].tobytes()
                    checksums.append(crc32(part))
                    ids.append(part if keep_ids else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(checksums, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, {PIECES}")


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) for pieces of these ``lengths``, by sum-of-squares packing.

    Open sequences are counted by the gap they have left. Each piece goes where the sum of the
    squares of these counts becomes smallest, be it an open sequence or a new one, so that no gap
    piles up. Pieces come in the order given, but the shortest, enough for ``RESERVE`` sequences,
    come last, longest first.
    """
    shortest = np.argsort(lengths, kind="stable")
    reserve = shortest[: np.searchsorted(np.cumsum(lengths[shortest]), RESERVE * capacity, "right")]
    first = np.ones(len(lengths), bool)
    first[reserve] = False
    order = np.concatenate((np.flatnonzero(first), reserve[::-1]))

    counts = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sequences = 0
    for place in order.tolist():
        length = int(lengths[place])
        # By the gap that would be left: from gap g to g - length the sum changes by 2 * change + 2.
        before = counts[length:]
        change = np.where(before > 0, counts[: capacity + 1 - length] - before, capacity * len(lengths)).astype(float)
        if before[0]:
            change[0] = -before[0] - 0.5  # a full sequence is no longer open
        left = int(change.argmin())
        new = counts[capacity - length] - 0.5 if length < capacity else -1.0
        if change[left] <= new:
            gap = left + length
            counts[gap] -= 1
            chosen = waiting[gap].pop()
        else:
            left, gap = capacity - length, capacity
            chosen, sequences = sequences, sequences + 1
        sequence[place], offset[place] = chosen, capacity - gap
        if left:
            counts[left] += 1
            waiting[left].append(chosen)
    return sequence, offset


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``: where each row of 1 to ``capacity`` ``length`` goes.

    Rows are dealt at random to groups of about ``GROUP_PIECES``, each packed in one task whatever
    the values in the rows. They are stored first, so that a repeated task sees the same rows.
    """
    stored = store(pieces)
    groups = max(1, -(-stored.count() // GROUP_PIECES))
    columns = [f"c{i}" for i in range(len(pieces.columns))]
    length = columns[pieces.columns.index("length")]
    numbered = stored.toDF(*columns).withColumn("row_id", F.monotonically_increasing_id())
    dealt = numbered.withColumn("deal", F.pmod(F.xxhash64("row_id"), F.lit(groups)))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("row_id")
        group = group.take(pa.array(np.random.RandomState(0).permutation(len(group))))
        sequence, offset = pack_lengths(group[length].to_numpy(), capacity)
        sequence += group["deal"].to_numpy() << 32
        return group.select(columns).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    fields = ", ".join(f"{c} {f.dataType.simpleString()}" for c, f in zip(columns, pieces.schema, strict=True))
    packed = dealt.groupBy("deal").applyInArrow(pack, f"{fields}, sequence_id bigint, offset bigint")
    return packed.toDF(*pieces.columns, "sequence_id", "offset")


def pack_texts(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """(sequence_id, length, doc_ids, ids): the packed sequences, each with the texts it holds, in order.

    An empty table gives no sequences; see :func:`cut_texts` for other odd rows.
    """
    pieces = store(cut_texts(docs, ranks_file, capacity).withColumn("row_id", F.monotonically_increasing_id()))
    placed = place(pieces.select("row_id", "length"), capacity).drop("length")
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.join(placed, "row_id").groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda before, part: F.concat(before, part["ids"]))
    return sequences.select("sequence_id", "length", F.col("parts.doc_id").alias("doc_ids"), ids.alias("ids"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every stored document goes, with a checksum of its ids.

    The tokens come from ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return place(cut_texts(read_table(spark, folder, "documents"), ranks_file, keep_ids=False).drop("ids"))
