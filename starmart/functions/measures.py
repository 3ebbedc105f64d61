"""Order-independent sums and means.

Summing doubles gives results that depend on row order, hence on partitioning. Money and
ratings are therefore summed as decimals (exact, associative) and turned into doubles only when
a report is published; a mean divides that exact sum by the non-NULL count. Rollups keep the
decimal sums so that regrouping them (sums of sums) stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal used to accumulate prices and ratings: 28 integer digits, 10 decimal places.
SUM_TYPE = T.DecimalType(38, 10)


def exact_sum(c: Column | str) -> Column:
    """Exact sum of the non-NULL values as a decimal; NULL when there are none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(SUM_TYPE))


def to_double(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def mean_of(sum_col: Column | str, count_col: Column | str) -> Column:
    """Mean from an exact sum and its non-NULL count."""
    s = F.col(sum_col) if isinstance(sum_col, str) else sum_col
    n = F.col(count_col) if isinstance(count_col, str) else count_col
    return safe_ratio(s, n)
