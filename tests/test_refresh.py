"""A refresh from later extracts: the marts equal a full build, and rows that existed keep their keys."""

import tempfile

from pyspark.sql import functions as F

from parcelmart.plans.refresh import NATURAL_KEYS, SURROGATE_KEYS, RefreshedWarehouse, refresh_warehouse
from parcelmart.plans.warehouse import MART_KEYS, MART_MODELS, Warehouse, build_warehouse
from parcelmart.sources.raw import RawTables
from parcelmart.sources.store import WarehouseStore


def test_refreshed_marts_equal_a_full_build_and_keep_their_keys(spark, data_dir):
    raw = RawTables.from_parquet(spark, f"{data_dir}/sf0.001")
    headers = raw["order_headers"]
    # The earlier extract lacks the later half of the orders and has one order and seller that vanish afterwards.
    early = headers.where("order_purchase_timestamp < '2018-02-01'")
    gone = early.limit(1).withColumn("order_id", F.lit("gone"))
    sellers = raw["sellers"]
    seller = sellers.limit(1).withColumn("seller_id", F.lit("0-gone"))
    tables = {name: raw[name] for name in ("order_items", "customers", "products", "category_names")}
    first = RawTables(spark, tables | {"order_headers": early.unionByName(gone), "sellers": sellers.unionByName(seller)})
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), register=False)
    build_warehouse(first, store)
    before = {name: store.read("marts", name) for name in MART_MODELS}

    report = {r.model: r for r in refresh_warehouse(raw, store).collect()}
    full = Warehouse(raw)
    for name in MART_MODELS:
        after, built, row = store.read("marts", name), full.model(name), report[name]
        content = [c for c in built.columns if c not in (*SURROGATE_KEYS, "dwh_loaded_at")]
        assert after.columns == built.columns and after.count() == built.count() == after.select(MART_KEYS[name]).distinct().count()
        assert after.select(content).exceptAll(built.select(content)).count() == 0
        assert row.rows_before == before[name].count() == row.updated + row.deleted + row.unchanged
        keys = [*NATURAL_KEYS[name], MART_KEYS[name]]
        kept = before[name].select(*dict.fromkeys(keys)).join(after.select(*dict.fromkeys(keys)), list(dict.fromkeys(keys)), "left_semi")
        assert kept.count() == row.rows_before - row.deleted
    assert report["fact_orders"].inserted > 0 and report["fact_orders"].deleted == report["dim_seller"].deleted == 1
    orders, people = store.read("marts", "fact_orders"), store.read("marts", "dim_customer")
    owners = orders.join(people, "customer_sk").join(full.stg_customers.select("customer_id", F.col("customer_unique_id").alias("owner")), "customer_id")
    assert owners.where("owner = customer_unique_id").count() == orders.count()

    stored = {name: store.read("marts", name) for name in MART_MODELS}
    again = refresh_warehouse(raw, store).collect()
    assert all(r.inserted == r.updated == r.deleted == 0 for r in again)
    assert all(store.read("marts", name).exceptAll(stored[name]).count() == 0 for name in MART_MODELS)
    # A mart's joins ran once, before its known and new rows were told apart.
    assert "Join" not in RefreshedWarehouse(raw, store).fact_orders._jdf.queryExecution().optimizedPlan().toString()
