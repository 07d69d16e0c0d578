"""A healthy warehouse gives all-zero checks, which a broken check would too; so every
contract and check is also run against a deliberately planted defect.

The defects are made up for the tests: rows duplicated, removed or nulled on purpose."""

import pytest
from pyspark.sql import functions as F

from parcelmart import jobs
from parcelmart.operators.contracts import ContractViolation, enforce
from parcelmart.plans import checks
from parcelmart.plans.staging import CONTRACTS
from parcelmart.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse.from_parquet(spark, f"{data_dir}/sf0.001", "2020-01-01 00:00:00")


def _one(df):
    return df.first().asDict()


def test_healthy_staging_passes(wh):
    for name in CONTRACTS:
        enforce(wh.model(name), CONTRACTS[name])


@pytest.mark.parametrize("name,mutate,message", [
    ("stg_customers", lambda df: df.unionByName(df.limit(1)), "repeated"),
    ("stg_customers", lambda df: df.withColumn("customer_id", F.lit(None).cast("string")), "NULL"),
    ("stg_orders", lambda df: df.withColumn("order_status", F.when(F.col("order_id") == F.lit(
        df.first().order_id), None).otherwise(F.col("order_status"))), "null:order_status"),
    ("stg_sellers", lambda df: df.withColumn("seller_state", F.lit("SPX")), "length>2:seller_state"),
    ("stg_product_category_translation",
     lambda df: df.unionByName(df.limit(1).withColumn("product_category_name", F.upper("product_category_name"))),
     "repeated"),
])
def test_contract_catches_defect(wh, name, mutate, message):
    with pytest.raises(ContractViolation, match=message):
        enforce(mutate(wh.model(name)), CONTRACTS[name])


def test_duplicated_mart_rows_break_grain(wh):
    dup = wh.dim_customer.unionByName(wh.dim_customer.limit(1))
    r = _one(checks.check_dim_customer(dup, wh.stg_customers))
    assert r["distinct_sk"] < r["row_count"]
    dup = wh.fact_order_items.unionByName(wh.fact_order_items.limit(1))
    r = _one(checks.check_fact_order_items(dup, wh.stg_order_items, wh.fact_orders, wh.dim_seller,
                                           wh.dim_product, wh.dim_date))
    assert r["distinct_sk"] < r["row_count"] and r["composite_count"] < r["row_count"]
    assert r["orphan_order_sk"] == 0


def test_removed_dimension_rows_make_orphans(wh):
    first_seller = wh.dim_seller.orderBy("seller_sk").first().seller_sk
    r = _one(checks.check_dim_seller(wh.dim_seller.where(F.col("seller_sk") != first_seller), wh.stg_sellers))
    assert r["diff"] == 1
    short_customers = wh.dim_customer.where(F.col("customer_sk") > 1)
    r = _one(checks.check_fact_orders(wh.fact_orders, wh.stg_orders, short_customers, wh.dim_date))
    assert r["orphan_count"] >= 1
    r = _one(checks.check_fact_order_items(wh.fact_order_items, wh.stg_order_items, wh.fact_orders,
                                           wh.dim_seller.where(F.col("seller_sk") != first_seller),
                                           wh.dim_product, wh.dim_date))
    assert r["orphan_seller_sk"] >= 1


def test_relabelled_product_is_unexplained(wh):
    first = wh.dim_product.where(F.col("product_category") != "unclassified").first().product_sk
    broken = wh.dim_product.withColumn(
        "product_category", F.when(F.col("product_sk") == first, F.lit("unclassified"))
        .otherwise(F.col("product_category")))
    r = _one(checks.check_dim_product(broken, wh.stg_products, wh.stg_product_category_translation))
    assert r["unexplained_unclassified"] == 1


def test_nulled_columns_and_keys_are_counted(wh):
    broken = wh.fact_orders.withColumn("approved_date_sk", F.lit(None).cast("long"))
    r = _one(checks.check_fact_orders(broken, wh.stg_orders, wh.dim_customer, wh.dim_date))
    assert r["null_approved_sk"] > r["null_approved_ts"]
    broken = wh.fact_order_items.withColumn("price", F.lit(None).cast("decimal(10,2)"))
    r = _one(checks.check_fact_order_items(broken, wh.stg_order_items, wh.fact_orders, wh.dim_seller,
                                           wh.dim_product, wh.dim_date))
    assert r["null_price"] == r["row_count"]


def test_short_calendar_leaves_orphans(wh):
    last = wh.dim_date.agg(F.max("date_sk")).first()[0]
    short = wh.dim_date.where(F.col("date_sk") < last - 400)
    r = _one(checks.check_fact_orders(wh.fact_orders, wh.stg_orders, wh.dim_customer, short))
    assert r["orphan_estimated_date"] > 0
    assert checks.check_item_orphan_rows(wh.fact_order_items, short).count() > 0


def test_negative_price_shows_in_measures(wh):
    broken = wh.fact_order_items.withColumn("price", -F.col("price"))
    assert _one(checks.check_item_measures(broken))["min_price"] < 0


def test_validation_report_passes_on_healthy_build(wh):
    report = jobs.validate_checks(wh).collect()
    assert len(report) > 50 and [r for r in report if not r.passed] == []
    assert {r.check: r.observed for r in report}["dropped_customers"] > 0  # people who never ordered are no fault


def test_validation_report_fails_on_planted_faults(wh):
    lost_key = wh.fact_orders.withColumn("approved_date_sk", F.when(F.col("order_sk") > 1, F.col("approved_date_sk")))
    report = checks.check_report("fact_orders", checks.check_fact_orders(lost_key, wh.stg_orders, wh.dim_customer, wh.dim_date))
    assert {r.check for r in report.where("not passed").collect()} == {"null_approved_sk", "null_approved_ts"}
    fewer = wh.dim_customer.where("customer_sk > 1")
    expected = {"dropped_customers": checks.people_without_orders(wh.stg_customers, wh.stg_orders).scalar()}
    report = checks.check_report("dim_customer", checks.check_dim_customer(fewer, wh.stg_customers), expected)
    assert [r.check for r in report.where("not passed").collect()] == ["dropped_customers"]
