"""Ratios, means and rounding that behave the same on every partitioning.

Sums of money stay DECIMAL and are exact; a mean or ratio is formed once, at the end,
as one double division of exact totals, so results do not depend on the order in
which partial aggregates were combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_MONEY = "decimal(22,2)"


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def money_sum(c: Column | str) -> Column:
    """Exact total of a DECIMAL(12,2) column, typed DECIMAL(22,2)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(SUM_MONEY)


def round_share_half_up(part: Column, whole: Column, unit: int = 1) -> Column:
    """``part / whole`` rounded to two places, halves away from zero, computed exactly.

    ``part`` and ``whole`` must be non-negative multiples of ``1 / unit`` (``unit=100`` for
    money in cents, 1 for counts). The quotient is formed in integers as
    ``(200 a + b) div (2 b)`` hundredths, so no intermediate rounding can push a value
    such as 0.124999999 over the half. NULL when ``whole`` is 0.
    """
    a = (part * unit).cast("decimal(38,0)")
    b = (whole * unit).cast("decimal(38,0)")
    numerator = a * 200 + b
    denominator = b * 2
    # Exact integer quotient: subtract the remainder first, so the division has no fraction to round.
    hundredths = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(b != 0, (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)"))


def ordered_double_sum(values: Column) -> Column:
    """Sum of a small array of doubles in ascending order, so the result is reproducible."""
    return F.aggregate(F.array_sort(values), F.lit(0.0), lambda acc, x: acc + x)
