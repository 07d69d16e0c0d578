"""Sharding documents by extendible hashing.

A document's hash bits lead to its shard. The directory is indexed by a prefix of those bits, as many as
the total size asks for; a bucket that exceeds the byte limit is split on one more bit, and only such a
bucket, until every shard fits. A shard is named by the bits that lead to it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmart.llm.storage import broadcast_if_small, packed, read_table, row_key, stored

SHARD_BYTES = 64 << 20
#: Bits by which one pass over the sizes can split a bucket further.
BITS_A_PASS = 6
HASH_BITS = 60
#: Equal rows that are numbered together fill about this many shards.
SHARDS_A_GROUP = 8


def _bits(key: Column, n: int) -> Column:
    """The first ``n`` of the hash's bits."""
    return F.shiftrightunsigned(key, 64 - n) if n else F.lit(0).cast("long")


def _name(prefix: Column, n: Column) -> Column:
    return F.when(n == 0, "").otherwise(F.lpad(F.bin(prefix), n, "0"))


def split_buckets(sizes: DataFrame, start: int, max_bytes: int) -> DataFrame:
    """Directory entries of ``start + BITS_A_PASS`` bits: prefix, shard and shard_bytes, NULL if still too large.

    Each entry belongs to the shortest prefix, from ``start`` bits on, whose documents fit the limit.
    """
    end = start + BITS_A_PASS
    entries = sizes.groupBy(_bits(F.col("key"), end).alias("prefix")).agg(F.sum("bytes").alias("own"))
    choice = F.lit(None).cast("struct<shard:string,shard_bytes:bigint>")
    for depth in range(end, start - 1, -1):
        parent = F.shiftrightunsigned("prefix", end - depth)
        total = F.sum("own").over(Window.partitionBy(parent))  # at most 2 ** BITS_A_PASS entries each
        entries = entries.withColumn(f"total_{depth}", total)
        fits = F.struct(_name(parent, F.lit(depth)).alias("shard"), F.col(f"total_{depth}").alias("shard_bytes"))
        choice = F.when(F.col(f"total_{depth}") <= max_bytes, fits).otherwise(choice)
    return entries.select("prefix", choice.alias("place")).select("prefix", "place.shard", "place.shard_bytes")


def _numbered_copies(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Equal rows with a ``sum`` of bytes too large for a shard: as many to each as fit.

    They are dealt at random to groups of a few shards first, so no task has to number them all.
    """
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.ceil(F.col("sum") / (SHARDS_A_GROUP * max_bytes)))
    numbered = rows.withColumn("group", group).withColumn(
        "number", F.row_number().over(Window.partitionBy("key", "group").orderBy("bytes")) - 1)
    shard = F.concat_ws("-", _name(F.col("key"), F.lit(64)), "group", F.floor(F.col("number") / F.floor(max_bytes / F.col("bytes"))))
    named = numbered.withColumn("shard", shard)
    held = F.sum("bytes").over(Window.partitionBy("key", "shard"))
    return named.withColumn("place", F.struct("shard", held.alias("shard_bytes"))).select("row", "key", "bytes", "place")


def with_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` beside a struct ``place`` of bytes, shard and shard_bytes.

    No shard holds more than ``max_bytes`` bytes of UTF-8 text, except that a longer document gets a shard
    of its own. NULL and empty texts have no bytes. Equal rows share all their hash bits; where they exceed
    a shard together, they are numbered and fill one shard after another. ``shard_bytes`` is what the shard
    holds. An empty table gives an empty result.
    """
    key = F.xxhash64("doc_id", row_key())
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sizes = stored(docs.select(key.alias("key"), size.alias("bytes")).where(size <= max_bytes))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    start = max(0, math.floor(math.log2(max(total / max_bytes, 1))) - 1)
    nowhere = F.lit(None).cast("struct<shard:string,shard_bytes:bigint>")
    found = packed(docs, key.alias("key"), size.alias("bytes"), nowhere.alias("place"), replaced="place")
    while True:
        end = start + BITS_A_PASS
        entries = stored(split_buckets(sizes, start, max_bytes))
        level = broadcast_if_small(entries.where("shard is not null").select(
            "prefix", F.struct("shard", "shard_bytes").alias("found")))
        found = (found.join(level, _bits(F.col("key"), end) == F.col("prefix"), "left")
                 .withColumn("place", F.coalesce("place", "found")).drop("prefix", "found"))
        oversized = entries.where("shard is null").select("prefix")
        if oversized.isEmpty():
            break
        sizes = stored(sizes.join(broadcast_if_small(oversized), _bits(F.col("key"), end) == F.col("prefix"), "left_semi"))
        if end >= HASH_BITS:  # only equal rows are left together
            copies = broadcast_if_small(stored(sizes.groupBy(F.col("key").alias("prefix")).agg(F.sum("bytes").alias("sum"))))
            found = found.join(copies, F.col("key") == F.col("prefix"), "left").drop("prefix")
            dealt = _numbered_copies(found.where("sum is not null"), max_bytes)
            found = found.where("sum is null").drop("sum").unionByName(dealt)
            break
        start = end
    alone = F.struct(F.concat(_name(F.col("key"), F.lit(64)), F.lit("-"), F.monotonically_increasing_id().cast("string"))
                     .alias("shard"), F.col("bytes").alias("shard_bytes"))
    place = F.when(F.col("bytes") > max_bytes, alone).otherwise(F.col("place"))
    return found.select("row.*", F.struct("bytes", place["shard"].alias("shard"),
                                          place["shard_bytes"].alias("shard_bytes")).alias("place"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document: doc_id, n_bytes, shard (the hash bits that lead to it) and shard_bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_shards(docs).select("doc_id", F.col("place.bytes").alias("n_bytes"), "place.shard", "place.shard_bytes")
