"""Staged tables and marts from a few rows made up for the tests, with answers worked out by hand."""

import pytest

from parcelmart.operators.contracts import TableContract, contract_summary, key_violations
from parcelmart.plans import analysis
from parcelmart.plans.warehouse import Warehouse
from parcelmart.sources.store import WarehouseStore

from .conftest import make_raw


def _id(letter, n):
    return f"{letter}{n:031x}"


@pytest.fixture(scope="module")
def shop(spark):
    """Two people, one with two addresses; three orders; four lines, one of an unknown product."""
    order = lambda n, customer, bought, delivered="", status="delivered": (
        _id("o", n), _id("c", customer), status, bought, "", "", delivered, "2018-03-01 00:00:00")
    return Warehouse(make_raw(
        spark,
        customers=[(_id("c", 1), _id("u", 1), "01000", "old town", "SP"), (_id("c", 2), _id("u", 1), "02000", "new town", "RJ"),
                   (_id("c", 3), _id("u", 2), "03000", "elsewhere", "MG"), (_id("c", 4), _id("u", 3), "04000", "never ordered", "MG")],
        order_headers=[order(1, 2, "2018-02-03 10:00:00"), order(2, 1, "2018-01-05 09:00:00", "2018-01-09 08:00:00"),
                       order(3, 3, "2018-01-05 09:00:00"), order(4, 99, "2018-01-01 00:00:00")],
        order_items=[(_id("o", 2), "2", _id("p", 1), _id("s", 1), "2018-01-07 00:00:00", "10.50", "1.00"),
                     (_id("o", 2), "1", _id("p", 2), _id("s", 2), "2018-01-07 00:00:00", "3.00", "0.00"),
                     (_id("o", 1), "1", _id("p", 1), _id("s", 1), "2018-02-05 00:00:00", "10.50", "1.00"),
                     (_id("o", 3), "1", _id("p", 9), _id("s", 1), "2018-01-08 00:00:00", "5.00", "1.00")],
        sellers=[(_id("s", 2), "01000", "a", "SP"), (_id("s", 1), "01000", "b", "SP")],
        products=[(_id("p", 1), "Brinquedos", *[""] * 3, "100", "1", "2", "3"), (_id("p", 2), " ", *[""] * 3, "", "", "", "")],
        category_names=[(" brinquedos", "toys")]), "2020-01-01 00:00:00")


def test_a_person_has_the_address_of_the_latest_order(shop):
    rows = shop.dim_customer.orderBy("customer_sk").select("customer_sk", "customer_unique_id", "customer_city", "customer_state")
    assert [tuple(r) for r in rows.collect()] == [(1, _id("u", 1), "new town", "RJ"), (2, _id("u", 2), "elsewhere", "MG")]


def test_products_get_the_english_category(shop):
    rows = shop.dim_product.orderBy("product_sk").select("product_sk", "product_id", "product_category").collect()
    assert [tuple(r) for r in rows] == [(1, _id("p", 1), "toys"), (2, _id("p", 2), "unclassified")]


def test_orders_are_numbered_by_purchase_and_keep_missing_stages_null(shop):
    rows = shop.fact_orders.orderBy("order_sk").select(
        "order_sk", "order_id", "customer_sk", "purchase_date_sk", "delivered_customer_date_sk").collect()
    assert [tuple(r) for r in rows] == [(1, _id("o", 2), 1, 20180105, 20180109), (2, _id("o", 3), 2, 20180105, None),
                                        (3, _id("o", 1), 1, 20180203, None)]


def test_lines_resolve_their_parents_or_drop(shop):
    rows = shop.fact_order_items.orderBy("order_item_sk").select("order_item_sk", "order_sk", "seller_sk", "product_sk", "price")
    assert [(*r[:4], float(r[4])) for r in rows.collect()] == [(1, 3, 1, 1, 10.5), (2, 1, 2, 2, 3.0), (3, 1, 1, 1, 10.5)]


def test_composite_keys_that_read_alike_are_different(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), ("x", "y"), ("x", "y"), ("x", None)], "p string, q string")
    assert contract_summary(df, TableContract("t", ("p", "q"))).first().bad_keys == 2
    assert {(r.key_value, r.occurrences) for r in key_violations(df, ("p", "q"), "t").collect()} == {("x-y", 2), (None, 1)}


def test_a_failed_rebuild_leaves_the_old_table(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path), register=False)
    store.write(spark.range(3), "staging", "stg_orders")
    with pytest.raises(Exception):
        store.write(spark.range(3).selectExpr("id", "raise_error('bad row') AS failed"), "staging", "stg_orders")
    assert store.read("staging", "stg_orders").count() == 3


def test_states_beside_their_typical_seller(spark):
    sellers = spark.createDataFrame([(1, " sp"), (2, "SP"), (3, "RJ"), (4, "MG")], "seller_sk long, seller_state string")
    hours = {1: [1, 2, 3, 4], 2: [10, 20, 30], 3: [7]}
    seen = spark.createDataFrame([(n, s, h) for s, found in hours.items() for n, h in enumerate(found)],
                                 "order_sk long, seller_sk long, lead_time_hours long")
    rows = {r.seller_state: tuple(r)[1:] for r in analysis.seller_state_lead_times(seen, sellers, min_shipments=3).collect()}
    # SP has 1 2 3 4 10 20 30; its sellers' medians by rank are 3 and 20.
    assert rows.pop("SP") == (2, 7, 4, 20, 30, 30, 11.5)
    assert set(rows) == {"RJ"} and rows["RJ"][:2] == (1, 1) and rows["RJ"][-1] is None


@pytest.fixture(scope="module")
def facts(spark):
    """Orders of three people over three months and lines of two sellers, made up for the test."""
    orders = [  # order, person, purchase, hand-off, delivery, status
        (1, 1, "2017-01-02 10:00:00", "2017-01-03 10:30:00", "2017-01-06 09:00:00", "delivered"),
        (2, 2, "2017-01-02 12:00:00", "2017-01-02 11:00:00", "2017-01-07 13:00:00", "delivered"),
        (3, 1, "2017-02-10 00:00:00", None, None, "shipped"), (4, 1, "2017-02-11 00:00:00", None, None, "shipped"),
        (5, 2, "2017-02-11 00:00:00", None, None, "canceled"),
        (6, 3, "2017-03-01 00:00:00", "2017-03-04 00:00:00", "2017-03-03 00:00:00", "delivered")]
    times = ["order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date"]
    table = spark.createDataFrame(orders, f"order_sk long, customer_sk long, {', '.join(t + ' string' for t in times)}, order_status string")
    lines = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1), (3, 1)], "order_sk long, seller_sk long")
    return table.withColumns({t: table[t].cast("timestamp_ntz") for t in times}), lines


def test_one_lead_time_per_order_and_seller(facts):
    orders, lines = facts
    rows = analysis.seller_lead_times(lines, orders).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 24), (1, 2, 24), (2, 1, -1)]


def test_first_purchases_and_active_months_skip_canceled_orders(facts):
    orders, _ = facts
    first = {r[0]: str(r[1])[:7] for r in analysis.customer_first_purchase(orders).collect()}
    months = sorted((r[0], str(r[1])[:7]) for r in analysis.customer_order_months(orders).collect())
    assert first == {1: "2017-01", 2: "2017-01", 3: "2017-03"}
    assert months == [(1, "2017-01"), (1, "2017-02"), (2, "2017-01"), (3, "2017-03")]


def test_daily_metrics_count_delivered_orders(facts):
    rows = analysis.daily_delivery_metrics(facts[0]).collect()
    assert [(str(r[0])[:10], r[1], float(r[2])) for r in sorted(rows)] == [("2017-01-02", 2, 4.0), ("2017-03-01", 1, 2.0)]
