"""Session settings the jobs rely on, and a builder for local runs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job needs regardless of who built the session: strict
# casts, and a fixed zone so dates derived from timestamps never shift.
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`REQUIRED_CONF` to a session passed in by a caller."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set on this session")
    return path.rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder; a local session that names none gets a fresh temporary one."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that driver and executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="parcelmart-"))
    return checkpoint_dir(spark)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "parcelmart",
                  scratch: str | None = None) -> SparkSession:
    """A local session for development and tests (UI off, AQE on, UTC, ANSI).

    ``scratch`` (a fresh folder) receives the warehouse, checkpoints and the
    event log when given.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("PARCELMART_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    if scratch:
        builder = (builder.config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
                   .config("spark.checkpoint.dir", f"{scratch}/checkpoints"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if scratch and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    return spark
