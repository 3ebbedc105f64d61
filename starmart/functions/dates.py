"""Sale-date text to dates.

The time reports read only ISO-shaped text: ``yyyy-MM-dd`` (one- or two-digit month and day),
optionally followed by a space or ``T`` and anything, naming a real calendar date. Other shapes
the extract carries (``M/d/yyyy``, ``dd.MM.yyyy``) are read only by the opt-in all-formats parser.
Everything here is a built-in expression, so it stays inside whole-stage code generation and
never throws under ANSI mode (invalid dates become NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns over trimmed text; (?s) lets the trailing part of an ISO timestamp span line breaks.
ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
ISO_WITH_TIME = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T].*$"
ISO_PREFIX = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T].*)?$"
MONTH_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
DAY_DOTTED = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def _from_pattern(t: Column, pattern: str, y: int, m: int, d: int) -> Column:
    return F.when(
        t.rlike(pattern),
        _ymd(F.regexp_extract(t, pattern, y), F.regexp_extract(t, pattern, m), F.regexp_extract(t, pattern, d)),
    )


def parse_iso_date(c: Column) -> Column:
    """The time-mart reading of sale-date text; NULL for anything not ISO-shaped or not real."""
    return _from_pattern(trim_space(c), ISO_PREFIX, 1, 2, 3)


def parse_any_date(c: Column) -> Column:
    """ISO text as :func:`parse_iso_date`, else ``M/d/yyyy``, else ``dd.MM.yyyy``."""
    t = trim_space(c)
    return F.coalesce(
        _from_pattern(t, ISO_PREFIX, 1, 2, 3),
        _from_pattern(t, MONTH_FIRST, 3, 1, 2),
        _from_pattern(t, DAY_DOTTED, 3, 2, 1),
    )


def classify_date(c: Column) -> Column:
    """Format class of sale-date text: null, empty, iso, iso_with_time, month_first, day_dotted, invalid."""
    t = trim_space(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(_from_pattern(t, ISO_DATE, 1, 2, 3).isNotNull(), F.lit("iso"))
        .when(_from_pattern(t, ISO_WITH_TIME, 1, 2, 3).isNotNull(), F.lit("iso_with_time"))
        .when(_from_pattern(t, MONTH_FIRST, 3, 1, 2).isNotNull(), F.lit("month_first"))
        .when(_from_pattern(t, DAY_DOTTED, 3, 2, 1).isNotNull(), F.lit("day_dotted"))
        .otherwise(F.lit("invalid"))
    )
