"""Zone-free time arithmetic and calendar keys on ``timestamp_ntz`` columns.

Lifecycle times are wall-clock readings without a zone.  Spark's
``timestamp_diff`` converts through the session zone, so a daylight-saving
jump can change an elapsed hour count.  ``unix_timestamp`` of a
``timestamp_ntz`` value reads the wall clock as UTC, which makes every
difference below independent of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def truncating_div(num: Column, den: int) -> Column:
    """``num / den`` for a positive integer ``den``, truncated toward zero.

    ``%`` keeps the sign of the dividend, so ``num - num % den`` is the
    multiple of ``den`` nearest zero and the division is exact.
    """
    n = num.cast("long")
    return ((n - n % F.lit(den)) / F.lit(den)).cast("long")


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed hours, truncated toward zero (10:50 -> 12:10 is 1, the reverse -1)."""
    return truncating_div(elapsed_seconds(start, end), SECONDS_PER_HOUR)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed days, truncated toward zero (Jan 1 23:00 -> Jan 3 01:00 is 1)."""
    return truncating_div(elapsed_seconds(start, end), SECONDS_PER_DAY)


def day_key(ts: Column | str) -> Column:
    """``yyyymmdd`` of a timestamp as a ``bigint``; NULL stays NULL."""
    t = _col(ts)
    return F.year(t).cast("long") * 10000 + F.month(t) * 100 + F.dayofmonth(t)


def month_key(ts: Column | str) -> Column:
    """``yyyymm`` of a timestamp as a ``bigint``."""
    t = _col(ts)
    return F.year(t).cast("long") * 100 + F.month(t)


def month_start_text(ts: Column | str) -> Column:
    """The text ``'YYYY-MM-01'`` of the month holding ``ts``."""
    return F.date_format(_col(ts), "yyyy-MM-01")


def months_between_month_starts(first: Column | str, later: Column | str) -> Column:
    """Whole calendar months from one ``'YYYY-MM-01'`` text to another."""
    a, b = F.to_date(_col(first)), F.to_date(_col(later))
    return ((F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))).cast("long")
