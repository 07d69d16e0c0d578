"""Upsert a later extract into a staged table by key.

One full outer join on the key (a single shuffle of both sides) decides, per
key, whether the incoming row is new, changed or identical.  New and changed
rows take the incoming values and the merge's build time; identical and
untouched rows keep theirs, so replaying an extract changes nothing.  Rows
are never deleted.

Parquet has no in-place MERGE.  Small tables (aggregate sinks) are written anew as a whole; large ones are
partitioned (:class:`PartitionedTable`) and a merge rewrites only the partitions that hold or receive its keys.
Both switch to their new version in one step, so a merge that stops part-way changes nothing and can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.versions import VersionedTable
from .staging import LOADED_AT


def latest_rows(df: DataFrame, key: str | Sequence[str], arrival: str | None = None) -> DataFrame:
    """One row per key: the one with the greatest ``arrival``, a column that is left out of the result.

    Without ``arrival``, and where it ties, the greatest row by its columns in order stays, so reruns agree.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in df.columns if c != arrival]
    row = F.struct(*columns)
    order = F.struct(arrival, row) if arrival else row
    return df.groupBy(*[F.col(k).alias(f"key_{k}") for k in keys]).agg(F.max_by(row, order).alias("row")).select("row.*")


def merge_by_key(target: DataFrame, incoming: DataFrame, key: str | Sequence[str],
                 loaded_at: Column | None = None) -> DataFrame:
    """The target after upserting ``incoming`` (the target's columns) by ``key``.

    Key columns must be non-NULL.  Without ``loaded_at`` the tables carry no
    build-time column and incoming rows simply replace matching ones.
    """
    keys = [key] if isinstance(key, str) else list(key)
    stamped = loaded_at is not None
    data_cols = [c for c in target.columns if not (stamped and c == LOADED_AT)]
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns])
    u = incoming.select(*[F.col(c).alias(f"u_{c}") for c in data_cols])
    cond = None
    for k in keys:
        eq = t[f"t_{k}"] == u[f"u_{k}"]
        cond = eq if cond is None else cond & eq
    joined = t.join(u, cond, "full_outer")
    arrived = F.col(f"u_{keys[0]}").isNotNull()
    existed = F.col(f"t_{keys[0]}").isNotNull()
    same = F.lit(True)
    for c in data_cols:
        same = same & F.col(f"t_{c}").eqNullSafe(F.col(f"u_{c}"))
    rewrite = arrived & (~existed | ~same)
    cols = [F.when(arrived, F.col(f"u_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in data_cols]
    if not stamped:
        return joined.select(*cols)
    stamp = F.when(rewrite, loaded_at).otherwise(F.col(f"t_{LOADED_AT}")).alias(LOADED_AT)
    return joined.select(*cols, stamp)


def upsert(table: VersionedTable, incoming: DataFrame, key: str | Sequence[str],
           loaded_at: Column | None = None) -> DataFrame:
    """Merge ``incoming`` into ``table`` by ``key`` and commit the result as the new version."""
    if not table.exists():
        return table.commit(incoming)
    rows = incoming.drop(LOADED_AT) if loaded_at is not None else incoming
    return table.commit(merge_by_key(table.read(), rows, key, loaded_at))


class PartitionedTable(VersionedTable):
    """A Parquet table partitioned by a value derived from each row, merged partition by partition.

    ``partition_of`` gives a row's partition as text that can stand in a folder name; NULL is a partition too.
    There must be few enough partitions to list them, such as months.  A merge looks up which partitions hold
    the incoming keys, reading only the columns this takes, because a changed row may move to another one.
    """

    def __init__(self, spark: SparkSession, path: str, partition_column: str, partition_of: Callable[[DataFrame], Column]):
        super().__init__(spark, path)
        self.partition_column = partition_column
        self.partition_of = partition_of

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_column, F.coalesce(self.partition_of(df), F.lit("none")))

    def merge(self, incoming: DataFrame, key: str | Sequence[str], loaded_at: Column | None = None) -> DataFrame:
        """Upsert ``incoming`` (the table's columns) by ``key``; returns the whole table.

        Of incoming rows that share a key, :func:`latest_rows` picks one.
        """
        keys = [key] if isinstance(key, str) else list(key)
        rows = latest_rows(incoming, keys)
        if not self.exists():
            return self._replace(rows, set())
        held = self._placed(self.read()).join(incoming.select(*keys), keys, "left_semi")
        touched = {r[0] for r in held.select(self.partition_column).union(
            self._placed(incoming).select(self.partition_column)).distinct().collect()}
        data = rows.drop(LOADED_AT) if loaded_at is not None else rows
        return self._replace(merge_by_key(self.read(touched), data, keys, loaded_at), touched)

    def _replace(self, df: DataFrame, touched: set[str]) -> DataFrame:
        """Store ``df`` in place of the ``touched`` partitions; the others keep their folders."""
        folder = f"data-{uuid.uuid4().hex}"
        self._placed(df).write.partitionBy(self.partition_column).parquet(f"{self.path}/{folder}")
        prefix = f"{self.partition_column}="
        fresh = {name.removeprefix(prefix): f"{folder}/{name}" for name in self._listed(folder) if name.startswith(prefix)}
        self._switch({part: kept for part, kept in self.folders().items() if part not in touched} | fresh, df.schema)
        return self.read()


def staged_orders_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The staged orders as a table partitioned by purchase month."""
    return PartitionedTable(spark, path, "purchase_month",
                            lambda df: F.date_format(df["order_purchase_timestamp"], "yyyy-MM"))
