"""Content-hash surrogate keys.

A dimension row's id is derived from its natural key alone, so the fact can compute the same id
per sale row without joining the dimension, ids never depend on partitioning, and a streaming
dimension that grows never renumbers old members. Each part is encoded as ``~`` when NULL, else
as its length, ``:`` and its text (so part boundaries are unambiguous); the encodings are
concatenated and hashed with MD5, and the first 16 hex digits are read as a signed 64-bit
integer. Collisions are checked by the key checks before a star is written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_part(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def tuple_key(*cols: Column | str) -> Column:
    """64-bit id of a tuple of values; NULL parts are encoded, so equal tuples get equal ids."""
    digest = F.md5(F.concat(*[encode_part(c) for c in cols]))
    return F.conv(F.substring(digest, 1, 16), 16, -10).cast("bigint")


def strict_tuple_key(*cols: Column | str) -> Column:
    """As :func:`tuple_key`, but NULL when any part is NULL (such a tuple matches nothing)."""
    cols_ = [F.col(c) if isinstance(c, str) else c for c in cols]
    complete = cols_[0].isNotNull()
    for c in cols_[1:]:
        complete = complete & c.isNotNull()
    return F.when(complete, tuple_key(*cols_))
