"""The warehouse as a set of lazily built models, in lineage order.

``Warehouse`` wires raw tables through staging into the star schema.  Each
model is a lazy DataFrame built once per instance; nothing runs until an
action.  :meth:`Warehouse.publish` enforces a staged model's contract and
writes it; :func:`build_warehouse` writes all twelve models with one shared
build timestamp.
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.contracts import TableContract, enforce
from ..operators.keys import with_dense_key
from ..sources.raw import RawTables
from ..sources.store import WarehouseStore
from . import marts, staging

STAGING_MODELS = ("stg_customers", "stg_sellers", "stg_orders", "stg_order_items", "stg_products",
                  "stg_product_category_translation")
MART_MODELS = ("dim_customer", "dim_seller", "dim_product", "dim_date", "fact_orders", "fact_order_items")
# Primary key of each mart, verified on the stored table after it is written.
MART_KEYS = {"dim_customer": "customer_sk", "dim_seller": "seller_sk", "dim_product": "product_sk",
             "dim_date": "date_sk", "fact_orders": "order_sk", "fact_order_items": "order_item_sk"}
# Marts each mart is built from (staging tables aside).
MART_DEPENDENCIES = {"dim_customer": (), "dim_seller": (), "dim_product": (), "dim_date": (),
                     "fact_orders": ("dim_customer",), "fact_order_items": ("fact_orders", "dim_seller", "dim_product")}
BUILD_WAVES = (STAGING_MODELS, ("dim_customer", "dim_seller", "dim_product", "dim_date"), ("fact_orders",),
               ("fact_order_items",))


def build_stamp(loaded_at: _dt.datetime | str | None = None) -> Column:
    """One build timestamp as a ``timestamp_ntz`` literal shared by every model.

    Built from text so the value never passes through a time zone.
    """
    if loaded_at is None:
        loaded_at = _dt.datetime.now()
    text = loaded_at if isinstance(loaded_at, str) else loaded_at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


class Warehouse:
    """Lazily built staging and mart models over a set of raw tables."""

    def __init__(self, raw: RawTables, loaded_at: _dt.datetime | str | None = None):
        self.raw = raw
        self.spark: SparkSession = raw.spark
        self.loaded_at = build_stamp(loaded_at)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str, loaded_at=None) -> "Warehouse":
        return cls(RawTables.from_parquet(spark, data_dir), loaded_at)

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw["customers"], self.loaded_at)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stage_sellers(self.raw["sellers"], self.loaded_at)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw["order_headers"], self.loaded_at)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stage_order_items(self.raw["order_items"], self.loaded_at)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self.raw["products"], self.loaded_at)

    @cached_property
    def stg_product_category_translation(self) -> DataFrame:
        return staging.stage_category_translation(self.raw["category_names"], self.loaded_at)

    # marts
    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._keep("dim_customer", marts.dim_customer(self.stg_customers, self.stg_orders, self.loaded_at, self._assign_key))

    @cached_property
    def dim_seller(self) -> DataFrame:
        return self._keep("dim_seller", marts.dim_seller(self.stg_sellers, self.loaded_at, self._assign_key))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._keep("dim_product", marts.dim_product(self.stg_products, self.stg_product_category_translation, self.loaded_at, self._assign_key))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._keep("dim_date", marts.dim_date(self.stg_orders, self.stg_order_items, self.loaded_at))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._keep("fact_orders", marts.fact_orders(self.stg_orders, self.stg_customers, self.dim_customer, self.loaded_at, self._assign_key))

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._keep("fact_order_items", marts.fact_order_items(
            self.stg_order_items, self.fact_orders, self.dim_seller, self.dim_product, self.loaded_at, self._assign_key))

    def _assign_key(self, df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
        """Hook for subclasses that have surrogate keys already."""
        return with_dense_key(df, key, order_by)

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Hook for subclasses that store a mart once it is built; here marts stay lazy."""
        return df

    def model(self, name: str) -> DataFrame:
        if name not in STAGING_MODELS + MART_MODELS:
            raise KeyError(name)
        return getattr(self, name)

    def checked(self, name: str) -> DataFrame:
        """A staging model after its key, NOT NULL and length contract passed."""
        return enforce(self.model(name), staging.CONTRACTS[name])


class MaterializedWarehouse(Warehouse):
    """A warehouse whose marts are written once and read back: keyed ones where their keys were assigned,
    the calendar in ``folder``.

    Reports that share it read each mart from storage instead of recomputing
    its joins and keys, and the stored marts cut the lineage, so a lost
    executor re-reads files rather than replaying the build.  ``folder``
    should be shared storage, such as a folder under the session's
    checkpoint directory.
    """

    def __init__(self, raw: RawTables, folder: str, loaded_at=None):
        super().__init__(raw, loaded_at)
        self.folder = folder.rstrip("/")

        self._built: set[str] = set()
        self._lock = threading.Lock()

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if name != "dim_date":
            return df  # assigning its key has stored it already
        path = f"{self.folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def build(self, names=MART_MODELS, parallel: int = 4) -> "MaterializedWarehouse":
        """Store the named marts and the marts they depend on, once each.

        Marts of one lineage wave are built concurrently.
        """
        wanted = set()
        todo = list(names)
        while todo:
            name = todo.pop()
            if name not in wanted:
                wanted.add(name)
                todo.extend(MART_DEPENDENCIES[name])
        with self._lock:
            with ThreadPoolExecutor(max_workers=parallel) as pool:
                for wave in BUILD_WAVES[1:]:
                    list(pool.map(self.model, [n for n in wave if n in wanted and n not in self._built]))
            self._built |= wanted
        return self


class PublishedWarehouse(Warehouse):
    """A warehouse whose models are read back from a store as they are written.

    Publishing a model replaces the lazy plan with the stored table, so
    downstream models read the written data instead of recomputing it: each
    mart is built once, and the lineage stays short.
    """

    def __init__(self, raw: RawTables, store: WarehouseStore, loaded_at=None):
        super().__init__(raw, loaded_at)
        self.store = store

    def publish(self, name: str) -> DataFrame:
        layer = "staging" if name in STAGING_MODELS else "marts"
        df = self.checked(name) if layer == "staging" else self.model(name)
        if name == "dim_product":
            _require_no_nulls(df, "product_category")
        check = None
        if name in MART_KEYS:
            # Dense keys are unique by construction; this guards the stored rows before they replace the old ones.
            check = lambda rows: enforce(rows.select(MART_KEYS[name]), TableContract(name, (MART_KEYS[name],)))
        stored = self.store.write(df, layer, name, check)
        self.__dict__[name] = stored
        return stored

    def publish_all(self, names=STAGING_MODELS + MART_MODELS, parallel: int = 4) -> dict[str, DataFrame]:
        """Publish ``names`` in lineage waves; models of one wave are built concurrently.

        Staging tables are independent, and so are the four dimensions once
        staging is written; the order fact precedes the line fact.  Spark runs
        the concurrent jobs side by side, which keeps the cluster busy while
        small models are written.
        """
        stored: dict[str, DataFrame] = {}
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            for wave in BUILD_WAVES:
                todo = [n for n in wave if n in names]
                for name, df in zip(todo, pool.map(self.publish, todo)):
                    stored[name] = df
        return stored


def _require_no_nulls(df: DataFrame, column: str) -> None:
    from ..operators.contracts import ContractViolation

    nulls = df.where(F.col(column).isNull()).limit(1).count()
    if nulls:
        raise ContractViolation(f"{column} must not be NULL")


def build_warehouse(raw: RawTables, store: WarehouseStore, loaded_at=None) -> DataFrame:
    """Stage six tables and build four dimensions and two facts, writing each in lineage order.

    Returns (layer, model, row_count) for the twelve written models.  Every
    write replaces the previous table, so a rerun, also after a failure
    part-way, rebuilds the same rows.
    """
    wh = PublishedWarehouse(raw, store, loaded_at or _dt.datetime.now())
    stored = wh.publish_all()
    rows = []
    for name in STAGING_MODELS + MART_MODELS:
        layer = "staging" if name in STAGING_MODELS else "marts"
        rows.append((layer, name, stored[name].count()))
    return raw.spark.createDataFrame(rows, "layer string, model string, row_count bigint")
