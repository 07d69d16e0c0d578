"""Warehouse storage: three layers of Parquet tables, replaced as a whole on every write.

A table lives at ``{root}/{layer}/{name}``.  A write adds a complete new version and then makes it current
(:mod:`parcelmart.sources.versions`), so a rebuild that fails part-way leaves the old table, and a repeated
one never appends.  Each layer is also a catalog namespace and each written table an external table in it,
so users can ``spark.table("marts.fact_orders")``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .versions import VersionedTable

LAYERS = ("raw", "staging", "marts")


def default_root(spark: SparkSession) -> str:
    """The session's warehouse folder (``spark.sql.warehouse.dir``), shared storage on a cluster."""
    root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise ValueError("spark.sql.warehouse.dir is not set; pass a warehouse root explicitly")
    return root.rstrip("/") + "/parcelmart"


class WarehouseStore:
    """Reads and replaces the layered Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def create_layers(self) -> None:
        """Create the raw, staging and marts namespaces if they are absent."""
        if not self.register:
            return
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")

    def table(self, layer: str, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(layer, name))

    def write(self, df: DataFrame, layer: str, name: str,
              check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Replace ``layer.name`` with ``df`` and return the table as stored.

        ``check`` sees the stored rows before they become current and may raise to keep the old table.
        """
        table = self.table(layer, name)
        stored = table.commit(df, check)
        if self.register:
            self.create_layers()
            self.spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
            self.spark.sql(f"CREATE TABLE {layer}.{name} USING parquet LOCATION '{table.path}/{table.folders()['all']}'")
        return stored

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()
