"""Column profiles of the raw layer, used to decide where staging needs guards.

Each profile is one distributed aggregate per table (all columns at once),
stacked into long form, and the per-table results are unioned into a single
plan; the whole-layer profile reduces every column to a value histogram.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import blind
from ..sources.raw import RAW_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack(agg: DataFrame, table: str, columns, fields: Mapping[str, str]) -> DataFrame:
    """Turn one aggregate row with ``{column}__{field}`` entries into one row per column."""
    entries = [F.struct(F.lit(c).alias("column_name"),
                        *[F.col(f"`{c}__{f}`").cast(t).alias(f) for f, t in fields.items()])
               for c in columns]
    return agg.select(F.explode(F.array(*entries)).alias("r")).select(
        F.lit(table).alias("table_name"), "r.column_name", *[f"r.{f}" for f in fields])


def profile_row_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) including repeated rows and rows with NULLs."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count") for t, df in tables.items()])


def profile_key_uniqueness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Total rows against distinct non-NULL values of each table's first column."""
    frames = []
    for t, df in tables.items():
        key = df.columns[0]
        frames.append(df.agg(F.count(F.lit(1)).alias("total_rows"),
                             F.count_distinct(key).alias("distinct_keys")).select(
            F.lit(t).alias("table_name"), F.lit(key).alias("key_column"), "total_rows", "distinct_keys",
            (F.col("total_rows") - F.col("distinct_keys")).alias("duplicate_count")))
    return _union(frames)


def profile_null_or_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL and exactly-empty counts per raw column, separately and together."""
    frames = []
    for t, df in tables.items():
        aggs = []
        for c in df.columns:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null_count"),
                     F.count_if(F.col(c) == F.lit("")).alias(f"{c}__empty_count")]
        stacked = _stack(df.agg(*aggs), t, df.columns, {"null_count": "long", "empty_count": "long"})
        frames.append(stacked.withColumn("null_or_empty", F.col("null_count") + F.col("empty_count")))
    return _union(frames)


def profile_value_frequency(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Histogram of a text column grouped ignoring case and accents, most frequent first.

    Leading and trailing spaces still distinguish values; NULL is its own
    group.  Each group is labelled with its smallest spelling.
    """
    return (df.groupBy(blind(column).alias("_group"))
            .agg(F.min(column).alias(column), F.count(F.lit(1)).alias(count_name))
            .select(column, count_name)
            .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_first()))


def profile_length_distribution(df: DataFrame, column: str, length_name: str) -> DataFrame:
    """Rows per character length (Unicode characters, spaces included), NULL first."""
    return (df.groupBy(F.char_length(column).cast("int").alias(length_name))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col(length_name).asc_nulls_first()))


def profile_casing_variants(df: DataFrame, column: str, lower_name: str) -> DataFrame:
    """Values whose lower-case form has more than one exact spelling.

    Spellings are de-duplicated before grouping, so each group collects only
    its distinct spellings (a handful), never its rows.
    """
    spellings = (df.where(F.col(column).isNotNull())
                 .select(F.lower(column).alias(lower_name), F.col(column).alias("_spelling"))
                 .distinct())
    return (spellings.groupBy(lower_name)
            .agg(F.count(F.lit(1)).alias("casing_variants"),
                 F.array_join(F.sort_array(F.collect_list("_spelling")), " | ").alias("variants"))
            .where(F.col("casing_variants") > 1)
            .orderBy(lower_name))


# Values longer than this are keyed by their SHA-256 digest (64 characters, so it can
# never equal a shorter value) when counting distinct values.
_DIGEST_ABOVE = 32


def profile_raw_layer(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw column: rows, NULLs, empties, blanks, distinct values and length range.

    Every value of every table is exploded into (table, column, value) and
    counted once per distinct value, partially aggregated map-side; each
    column's statistics then come from its value histogram.  Two shuffles
    profile the whole layer, however many tables and columns it has.  Long
    text (review messages) travels as a digest with its length and
    blankness, so the shuffle never carries the text itself.
    """
    cells = []
    for t, df in tables.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in df.columns])
        cells.append(df.select(F.lit(t).alias("table_name"), F.explode(pairs).alias("cell")))
    v = F.col("cell.value")
    length = F.char_length(v)
    keyed = _union(cells).select(
        "table_name", "cell.column_name",
        F.when(length > _DIGEST_ABOVE, F.sha2(v, 256)).otherwise(v).alias("value_key"),
        length.alias("length"), (v == F.lit("")).alias("is_empty"), (F.trim(v) == F.lit("")).alias("is_blank"))
    histogram = (keyed.groupBy("table_name", "column_name", "value_key", "length", "is_empty", "is_blank")
                 .agg(F.count(F.lit(1)).alias("n")))
    k, n = F.col("value_key"), F.col("n")
    return histogram.groupBy("table_name", "column_name").agg(
        F.sum(n).alias("row_count"),
        F.coalesce(F.sum(F.when(k.isNull(), n)), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("is_empty"), n)), F.lit(0)).alias("empty_count"),
        F.coalesce(F.sum(F.when(F.col("is_blank"), n)), F.lit(0)).alias("blank_count"),
        F.count(k).alias("distinct_count"),
        F.min("length").cast("int").alias("min_length"),
        F.max("length").cast("int").alias("max_length"),
    ).select("table_name", "column_name", F.col("row_count").cast("long"), F.col("null_count").cast("long"),
             F.col("empty_count").cast("long"), F.col("blank_count").cast("long"),
             F.col("distinct_count").cast("long"), "min_length", "max_length")


def raw_tables(raw) -> dict[str, DataFrame]:
    """All nine raw tables by name."""
    return {t: raw[t] for t in RAW_COLUMNS}
