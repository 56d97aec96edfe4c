"""Calendar and duration expressions over zone-less timestamps.

All of these are native column expressions, so they stay inside whole-stage code
generation. None of them depends on the session time zone: period starts are built
from the calendar date, never from ``date_trunc``, which goes through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Full English weekday names, indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

GRAINS = ("month", "week", "day", "hour")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(ts: Column | str, grain: str) -> Column:
    """First instant of the calendar month, Monday-based week, day or hour holding ``ts``."""
    ts = _col(ts)
    day = F.to_date(ts)
    if grain == "month":
        return F.trunc(day, "month").cast("timestamp_ntz")
    if grain == "week":
        return F.trunc(day, "week").cast("timestamp_ntz")
    if grain == "day":
        return day.cast("timestamp_ntz")
    if grain == "hour":
        return F.timestamp_add("HOUR", F.hour(ts), day.cast("timestamp_ntz"))
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def month_start(ts: Column | str) -> Column:
    return period_start(ts, "month")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, truncated toward zero; NULL if either is NULL."""
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("long")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds between two zone-less times; subtracting them involves no session zone."""
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Fractional elapsed hours from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return elapsed_micros(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Fractional elapsed days (seconds / 86400) from ``start`` to ``end``."""
    return elapsed_micros(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def weekday_number(ts: Column | str) -> Column:
    """Weekday with Sunday as 0 and Saturday as 6."""
    return F.dayofweek(_col(ts)) - 1


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, independent of locale and session zone."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(_col(ts)))


def is_weekend(ts: Column | str) -> Column:
    return F.dayofweek(_col(ts)).isin(1, 7)


def age_hours(start: Column | str, end: Column | str) -> Column:
    """Calendar age from ``start`` to ``end`` in hours, valuing a month at 30 days and a year at 365.25.

    With ``lo``/``hi`` the earlier and later instant, the age is ``m`` whole months plus a
    remainder ``r``: ``m`` counts month boundaries, and when ``hi`` sits earlier in its month
    than ``lo`` does in its own, one month is given back and ``r`` gains the length of
    ``lo``'s month. Hours are ``(m div 12) * 8766 + (m mod 12) * 720 + r``, negated when
    ``end`` precedes ``start``. NULL when either input is NULL.
    """
    start, end = _col(start), _col(end)
    lo = F.least(start, end)
    hi = F.greatest(start, end)
    months = (F.year(hi) - F.year(lo)) * 12 + F.month(hi) - F.month(lo)
    offset_hi = elapsed_micros(month_start(hi), hi)
    offset_lo = elapsed_micros(month_start(lo), lo)
    rest = offset_hi - offset_lo
    lo_month_micros = F.dayofmonth(F.last_day(F.to_date(lo))).cast("long") * F.lit(MICROS_PER_DAY)
    borrow = rest < 0
    months = F.when(borrow, months - 1).otherwise(months)
    rest = F.when(borrow, rest + lo_month_micros).otherwise(rest)
    total_micros = (
        F.floor(months / 12).cast("long") * F.lit(8766 * MICROS_PER_HOUR)
        + F.pmod(months, F.lit(12)).cast("long") * F.lit(720 * MICROS_PER_HOUR)
        + rest
    )
    hours = total_micros.cast("double") / F.lit(float(MICROS_PER_HOUR))
    signed = F.when(end < start, -hours).otherwise(hours)
    return F.when(start.isNull() | end.isNull(), F.lit(None).cast("double")).otherwise(signed)
