"""Numeric expressions. Throughout the library a missing number is NULL, never NaN or infinity."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or scientific notation, optionally space-padded. A plain cast also accepts "NaN" and "1d".
NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def finite(value: Column) -> Column:
    """Return the value, or NULL if it is NaN or infinite. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double; return NULL for anything else."""
    number = F.when(is_number(text), text).try_cast("double")
    # The condition uses the number twice, so subexpression elimination parses it only once.
    return F.when(number.between(-sys.float_info.max, sys.float_info.max), number)


def parse_whole_number(text: Column) -> Column:
    """Parse an integer-valued string ("12", "1.2e1") as a bigint; return NULL for anything else."""
    number = text.try_cast("double")
    from_double = F.when(number == F.rint(number), number.try_cast("bigint"))
    return F.when(is_number(text), F.coalesce(text.try_cast("bigint"), from_double))


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or NULL if ``previous`` is 0."""
    return finite(F.try_divide(value - previous, previous) * 100)


def compare(value: Column, other: Column, above: str, below: str, equal: str) -> Column:
    """Label ``value`` as above, below or equal to ``other``; return NULL if either is NULL."""
    return (
        F.when(value > other, above)
        .when(value < other, below)
        .when(value == other, equal)
    )


def sorted_quantile(values: Column, quantile: float, min_count: int = 1) -> Column:
    """Linearly interpolate a quantile of a sorted array; NULL below ``min_count`` values."""
    position = _last_index(values, min_count) * float(quantile)
    index = position.cast("int")
    low = F.get(values, index)
    high = F.get(values, F.ceil(position).cast("int"))
    return low + (high - low) * (position - index)


def sorted_median(values: Column, min_count: int = 1) -> Column:
    """Return the median of a sorted array, averaging the middle two values if its size is even."""
    last_index = _last_index(values, min_count)
    lower_index = F.shiftright(last_index, 1)
    return (F.get(values, lower_index) + F.get(values, last_index - lower_index)) * 0.5


def _last_index(values: Column, min_count: int) -> Column:
    size = F.array_size(values)
    return F.when(size >= min_count, size - 1)
