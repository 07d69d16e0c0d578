"""A training corpus from raw documents: quality rules, near-duplicates, benchmark leaks, source mix, shards.

Each stage takes all documents that its predecessor kept. Between stages the documents are written to the
session's shared folder as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.llm import decontamination, mixing, quality, sharding, simhash
from parcelmart.llm.storage import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and trees, which are fitted on the folder's labels."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any item of the folder's benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mix(docs)


def shard_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents beside ``place``, which names each one's shard."""
    return sharding.with_shards(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", shard_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        docs = stored(docs) if k < len(STAGES) else docs
    return docs
