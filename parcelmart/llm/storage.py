"""Reading corpus tables and cutting lineage in the folder all executors share."""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a fresh local one where a local session names none."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that driver and executors share")
        path = tempfile.mkdtemp(prefix="corpus-")
    return path.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, so a lost executor costs no recomputation."""
    path = f"{shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(text: str = "text") -> Column:
    """Content hash that tells rows with the same ``doc_id`` apart; equal rows share it."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def packed(docs: DataFrame, *columns: Column, replaced: str = "") -> DataFrame:
    """``docs`` as one struct ``row`` beside ``columns``, so that no name in it can clash with theirs.

    ``replaced`` names a column of the result that takes the place of one in ``docs``.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() != replaced]
    return docs.select(F.struct(*own).alias("row"), *columns)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df``, a stored table of a few numbers a row, marked for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
