"""Column expressions: dates, exact money arithmetic, names and content-hash keys."""

from starmart.functions.dates import classify_date, parse_any_date, parse_iso_date, trim_space
from starmart.functions.keys import tuple_key
from starmart.functions.measures import exact_sum, mean_of, safe_ratio, to_double
from starmart.functions.names import full_name

__all__ = [
    "classify_date",
    "exact_sum",
    "full_name",
    "mean_of",
    "parse_any_date",
    "parse_iso_date",
    "safe_ratio",
    "to_double",
    "trim_space",
    "tuple_key",
]
