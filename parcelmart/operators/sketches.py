"""Bounded-memory approximate aggregates.

Percentiles, distinct counts and heavy hitters use Spark's mergeable sketches (``percentile_approx``,
HyperLogLog++ in ``approx_count_distinct``, frequent items in ``approx_top_k``), which aggregate partially on
the map side, so a shuffle carries sketches rather than values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILE_ACCURACY = 10000


def approx_percentiles(df: DataFrame, group_cols: Sequence[str], value: str, percents: Sequence[int],
                       prefix: str = "p", accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """``percentile_approx`` per group: rank error at most n / ``accuracy``."""
    fractions = [p / 100 for p in percents]
    pct = F.percentile_approx(value, fractions, accuracy).alias("_pct")
    agg = df.groupBy(*group_cols).agg(F.count(value).alias("_n"), pct) if group_cols else df.agg(
        F.count(value).alias("_n"), pct)
    return agg.select(*group_cols, "_n", *[F.col("_pct")[i].alias(f"{prefix}{p}") for i, p in enumerate(percents)])


def heavy_hitters(df: DataFrame, column: str, support: float, slack: float) -> DataFrame:
    """Items holding at least ``support`` of all rows, found in one pass with bounded memory.

    Every item at or above ``support`` is reported; none below ``support - slack`` is; estimates lie within
    ``slack`` of the true count. NULL counts as an item. Returns (item, estimate).
    """
    most = math.ceil(1 / (support - slack))  # no more items than this can be reported
    # The sketch is off by at most 3.5 / (items it tracks) of the rows; this keeps it to half the slack.
    tracked = math.ceil(7 / slack)
    found = df.agg(F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("found"), F.count(F.lit(1)).alias("rows"))
    return (found.select(F.explode("found").alias("top"), "rows").where(F.col("top.count") >= (support - slack / 2) * F.col("rows"))
            .select(F.col("top.item").cast("string").alias("item"), F.col("top.count").alias("estimate")))
