"""Bringing a built warehouse up to date from later extracts, without renumbering it.

A full build numbers each mart from 1, so one new customer moves the keys of all that follow, and keys kept in
other systems point at the wrong rows. A refresh recomputes every mart too, but looks its rows up in the stored
mart by natural key: rows found there keep their surrogate key, new ones get keys above the highest stored one.
Marts go in lineage order, so facts pick up the keys that their dimensions kept.

Each mart switches to its new version in one step. A refresh that stops part-way can be repeated: marts that are
done are found unchanged, and the result is the same.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.keys import with_dense_key
from ..session import shared_folder
from ..sources.raw import RawTables
from ..sources.store import WarehouseStore
from .staging import LOADED_AT
from .warehouse import MART_KEYS, MART_MODELS, PublishedWarehouse

#: What identifies a mart's row from one extract to the next.
NATURAL_KEYS = {"dim_customer": ("customer_unique_id",), "dim_seller": ("seller_id",), "dim_product": ("product_id",),
                "dim_date": ("date_sk",), "fact_orders": ("order_id",), "fact_order_items": ("order_id", "order_item_id")}
#: Numbers without a meaning of their own; date keys aren't among them.
SURROGATE_KEYS = tuple(MART_KEYS[name] for name in MART_MODELS if name != "dim_date")


def _same_row(name: str) -> Column:
    """A row and the struct ``old`` have the same natural key."""
    return reduce(Column.__and__, [F.col(k) == F.col(f"old.{k}") for k in NATURAL_KEYS[name]])


def _same_content(columns: Sequence[str]) -> Column:
    """They agree in all but surrogate keys and build time."""
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"old.{c}")) for c in columns if c not in (*SURROGATE_KEYS, LOADED_AT)])


class RefreshedWarehouse(PublishedWarehouse):
    """A published warehouse whose rows keep the keys, and if unchanged the build times, that the store has."""

    def _assign_key(self, df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
        return df.select(F.lit(None).cast("long").alias(key), *df.columns)  # _keep fills it in

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        stored, key = self.store.read("marts", name), MART_KEYS[name]
        old = stored.select(F.struct("*").alias("old"))
        loaded_at = F.when(_same_content(df.columns), F.col(f"old.{LOADED_AT}")).otherwise(F.col(LOADED_AT))
        taken = {key: F.coalesce(f"old.{key}", key), LOADED_AT: loaded_at}
        found = F.col("old").isNotNull().alias("_found")
        # Stored, as known and new rows are read apart and the mart's own joins should run once.
        path = f"{shared_folder(df.sparkSession)}/refreshed-{uuid.uuid4().hex}"
        df.join(old, _same_row(name), "left").select(*[taken.get(c, F.col(c)).alias(c) for c in df.columns], found).write.parquet(path)
        rows = df.sparkSession.read.parquet(path)
        known, fresh = rows.where("_found").drop("_found"), rows.where("not _found").drop("_found")
        if key in SURROGATE_KEYS:
            highest = F.coalesce(stored.agg(F.max(key)).scalar(), F.lit(0))
            fresh = with_dense_key(fresh.drop(key), key, NATURAL_KEYS[name]).withColumn(key, F.col(key) + highest)
        return known.unionByName(fresh)


def mart_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many of a mart's rows came, changed, went and stayed between two versions."""
    both = after.withColumn("here", F.lit(True)).join(before.select(F.struct("*").alias("old")), _same_row(name), "full")
    existed, exists, same = F.col("old").isNotNull(), F.col("here").isNotNull(), _same_content(after.columns)
    return both.agg(F.count_if(existed).alias("rows_before"), F.count_if(~existed).alias("inserted"),
                    F.count_if(existed & exists & ~same).alias("updated"), F.count_if(~exists).alias("deleted"),
                    F.count_if(existed & exists & same).alias("unchanged")).select(F.lit(name).alias("model"), "*")


def refresh_warehouse(raw: RawTables, store: WarehouseStore, loaded_at=None) -> DataFrame:
    """Refresh the stored staging tables and marts from ``raw``; returns :func:`mart_changes` of the six marts.

    Rows that the extracts no longer hold are deleted. Apart from surrogate keys and build times, each mart then
    equals a full build. Refreshing from the same extracts again changes nothing. All marts must have been built.
    """
    before = {name: store.read("marts", name) for name in MART_MODELS}
    after = RefreshedWarehouse(raw, store, loaded_at or _dt.datetime.now()).publish_all()
    return reduce(DataFrame.unionByName, [mart_changes(name, before[name], after[name]) for name in MART_MODELS])
