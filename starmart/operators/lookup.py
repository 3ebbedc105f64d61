"""Fetch the rows of a wide table that have certain keys, without shuffling the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map of wanted keys, and of each of its pages: 16 MB in all, however many keys there are.
BITS = 1 << 27
PAGE = 1 << 15


def rows_with_keys(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``wanted``, and a few others; ``wanted`` has one column.

    Keys are 64-bit hashes. Each wanted one sets a bit in a map that every task gets, so rows are chosen
    where they are read. Rows of other keys pass if they share a bit, so the caller compares them exactly.
    """

    def bit(k: Column) -> Column:
        return F.pmod(k, F.lit(BITS))

    bits = wanted.select(bit(F.col(wanted.columns[0])).alias("bit"))
    page = F.floor(F.col("bit") / PAGE).alias("_page")
    pages = bits.groupBy(page).agg(F.bitmap_construct_agg(F.col("bit") % PAGE).alias("_bits"))
    at = bit(key) % PAGE
    byte = F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (at % 8).cast("int")) == 1
    found = rows.join(F.broadcast(pages), F.floor(bit(key) / PAGE) == F.col("_page")).where(is_set)
    return found.select(*[F.col(f"`{c}`") for c in rows.columns])
