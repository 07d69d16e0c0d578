"""Exact decimal rounding of integer ratios.

Reported means and shares are defined as the exact ratio rounded half away
from zero.  Floating point (and Spark's ``avg`` of a long, which is a
double) can land on the wrong side of a tie, so ratios of integer sums are
rounded with integer arithmetic and only then turned into decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div_round_half_away(num: Column, den: Column) -> Column:
    """``round(num / den)`` to an integer, halves away from zero; ``den`` > 0."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    mag = F.abs(n) * 2 + d
    q = (mag - mag % (d * 2)) / (d * 2)
    return F.when(n < 0, -q).otherwise(q).cast("decimal(38,0)")


def ratio_half_away(num: Column | str, den: Column | str, scale: int, precision: int = 10,
                    multiplier: int = 1) -> Column:
    """``multiplier * num / den`` rounded to ``scale`` decimals, halves away from zero.

    ``num`` and ``den`` are integer-valued; NULL when ``den`` is NULL or 0.
    """
    n, d = _col(num), _col(den)
    units = _div_round_half_away(n * F.lit(multiplier * 10 ** scale), d)
    exact = units.cast(f"decimal(38,{scale})") / F.lit(10 ** scale).cast("decimal(38,0)")
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(exact).cast(f"decimal({precision},{scale})")
