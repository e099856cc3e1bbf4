"""Numeric expressions that return null instead of raising when the result is undefined."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, log1p, rint, try_divide, when

from tapstand.functions.columns import ColumnOrName, column


def finite(value: ColumnOrName) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    number = column(value).cast("double")
    # Spark orders NaN above every number, so one comparison excludes both NaN and infinity.
    return when(F.abs(number) <= sys.float_info.max, number)


def null_outside(value: ColumnOrName, lower: float = 0, upper: float = 100) -> Column:
    """Replace values outside the inclusive range ``[lower, upper]`` with null."""
    value = column(value)
    return when(value.between(lower, upper), value)


def cut(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence | None = None
) -> Column:
    """Return the label of the value's bin ``(edges[i], edges[i + 1]]``, or null if out of range.

    If ``labels`` is omitted, bins are numbered from 1.
    """
    if len(edges) < 2 or list(edges) != sorted(set(edges)):
        raise ValueError("edges must be at least two increasing numbers")
    labels = range(1, len(edges)) if labels is None else labels
    value = column(value)
    bin_label = when(value <= edges[0], None)
    for upper, label in zip(edges[1:], labels, strict=True):
        bin_label = bin_label.when(value <= upper, label)
    return bin_label


def log_scale(value: ColumnOrName) -> Column:
    """Apply ``ln(1 + value)`` to reduce skew while preserving 0. Values <= -1 become null."""
    return log1p(column(value))


def percent(
    part: ColumnOrName, total: ColumnOrName, decimals: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, with optional half-even rounding."""
    pct = try_divide(column(part), column(total)) * 100
    return pct if decimals is None else rint(pct * 10**decimals) / 10**decimals


def floor_divide(value: ColumnOrName, divisor: int) -> Column:
    """Floor-divide an integer by a positive divisor. Exact over the full 64-bit range."""
    if divisor < 1:
        raise ValueError("divisor must be positive")
    value = column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )
