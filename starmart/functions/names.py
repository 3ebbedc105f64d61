"""Display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, a NULL part skipped; '' when both are NULL."""
    return F.concat_ws(" ", first, last)
