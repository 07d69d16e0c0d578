"""Mixing sources to target weights by repeating whole documents.

A source's repetition rate is its target over its size. Each document is taken floor(rate) times, plus once
more with probability equal to the fraction, decided by a hash of the document and a seed. Of ``SEEDS``
seeds each source uses the one that brings it nearest to its target, which matters where a few long
documents hold much of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmart.llm.storage import broadcast_if_small, packed, read_table, row_key, stored

#: Weights dealt to the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MAX_REPEATS = 3
SEEDS = 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _document() -> Column:
    """Hash that a document's draws depend on; it doesn't depend on the order or place of rows."""
    return F.xxhash64("doc_id", row_key())


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from ``sizes(source, source_size)``, one row per source.

    Targets share the total by weight. One that would exceed ``max_repeats`` times its source stops
    there, and the excess is shared among the others by weight until none is above. So all others get
    one level times their weight, found by taking sources in the order in which they would stop. The
    windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    stop = F.lit(max_repeats) * F.col("source_size")
    stops = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = stops.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = stops.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = stops.rowsBetween(Window.unboundedPreceding, -1)
    shared = F.sum("source_size").over(everything) - F.coalesce(F.sum("stop").over(before), F.lit(0))
    level = shared / F.sum("weight").over(rest)
    return (sizes.withColumn("weight", weight).withColumn("stop", stop).withColumn("level", level)
            .withColumn("open", F.col("stop") / F.col("weight") >= F.col("level"))
            .withColumn("shared_level", F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(everything))
            .select("source", "source_size", F.when(F.col("open"), F.least(F.col("shared_level") * F.col("weight"), "stop"))
                    .otherwise(F.col("stop")).cast("double").alias("target")))


def _copies(document: Column, rate: Column, seed: Column) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(document, seed), 11) / F.lit(float(1 << 53))
    return F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source, source_size, target, rate (0 to ``max_repeats``) and seed."""
    sizes = stored(docs.select("source", _document().alias("document"), word_count().alias("size")))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    rate = F.least(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0),
                   F.lit(float(max_repeats)))
    rates = stored(targets.withColumn("rate", rate))
    named = broadcast_if_small(rates.withColumnRenamed("source", "name"))
    drawn = sizes.join(named, F.col("source").eqNullSafe(F.col("name")))
    taken = drawn.groupBy("name").agg(
        *(F.sum(F.col("size") * _copies(F.col("document"), F.col("rate"), F.lit(k))).alias(f"taken_{k}")
          for k in range(SEEDS)))
    miss = F.array(*(F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("miss"), F.lit(k).alias("seed"))
                     for k in range(SEEDS)))
    return stored(rates.join(taken, F.col("source").eqNullSafe(F.col("name")))
                  .select("source", "source_size", "target", "rate", F.array_min(miss)["seed"].alias("seed")))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` beside a struct ``mix`` of size, source_size, target and copies, the times that each is taken."""
    named = broadcast_if_small(plan.withColumnRenamed("source", "name"))
    rows = packed(docs, F.col("source").alias("own"), _document().alias("document"), word_count().alias("size"),
                  replaced="mix")
    copies = _copies(F.col("document"), F.col("rate"), F.col("seed")).cast("int")
    return (rows.join(named, F.col("own").eqNullSafe(F.col("name")))
            .select("row.*", F.struct("size", "source_size", "target", copies.alias("copies")).alias("mix")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with each document repeated, or left out, so that sources reach their targets.

    Sizes are words; NULL and empty texts have none and follow their source's rate. NULL is a source of
    its own, dealt last. Equal rows are drawn alike. An empty table gives an empty mix.
    """
    counted = with_copies(docs, mixing_plan(docs, weights, max_repeats))
    return (counted.withColumn("mix", F.explode(F.array_repeat(F.lit(True), F.col("mix.copies"))))
            .drop("mix"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source target and taken words of every document in the mix."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return with_copies(docs, mixing_plan(docs)).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "source", "mix.copies")
