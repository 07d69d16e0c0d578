"""Plan checks: reports stay in the JVM, and no fact-sized input is windowed in one partition."""

import re

import pytest

from parcelmart import jobs
from parcelmart.plans import marts
from parcelmart.plans.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
REPORTS = ["seller_lead_time_vs_market", "cohort_retention_wide", "rolling_delivery_trends", "check_fact_orders",
           "check_fact_order_items", "delivery_by_route", "seller_delivery_scorecard", "payment_reconciliation",
           "profile_raw_layer", "enforce_primary_key", "approx_cohort_retention", "top_sellers_by_category"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_fact_keys_are_not_numbered_in_one_partition(spark, data_dir):
    wh = Warehouse.from_parquet(spark, f"{data_dir}/sf0.001", "2020-01-01 00:00:00")
    plan = wh.fact_order_items._jdf.queryExecution().optimizedPlan().toString()
    # Rows are numbered as they are stored, so the joins ran once and reading needs no window at all.
    assert "Window [" not in plan and "Join" not in plan and "_key_place" in plan


def test_facts_are_narrow_when_they_are_shuffled(spark, data_dir):
    wh = Warehouse.from_parquet(spark, f"{data_dir}/sf0.001", "2020-01-01 00:00:00")
    seen = {}

    def assign_key(df, key, order_by):
        seen[key] = df
        return df.selectExpr(f"0L AS {key}", "*")

    marts.fact_orders(wh.stg_orders, wh.stg_customers, wh.dim_customer, wh.loaded_at, assign_key)
    marts.fact_order_items(wh.stg_order_items, wh.fact_orders, wh.dim_seller, wh.dim_product, wh.loaded_at, assign_key)
    last_join = {key: re.search(r"Join Inner, \((\w+)#", df._jdf.queryExecution().optimizedPlan().toString())[1] for key, df in seen.items()}
    assert last_join == {"order_sk": "customer_id", "order_item_sk": "order_id"}
    assert not [c for df in seen.values() for c in df.columns if "date_sk" in c or c == "dwh_loaded_at"]
