"""Address history, delays and dropped rows on a few rows made up for the tests, with answers worked out by hand."""

import datetime as dt

import pytest

from parcelmart.plans import delays, history, quarantine
from parcelmart.plans.warehouse import Warehouse

from .conftest import make_raw


def _order(n, customer, bought, delivered="", status="delivered", approved="", carrier="", estimate="2018-02-01 00:00:00"):
    return (f"o{n}", customer, status, bought, approved, carrier, delivered, estimate)


def test_a_return_to_an_old_address_starts_a_new_version(spark):
    zips = ["01000", "1000", "02000", "01000", "01000"]  # a lost leading zero is no move
    wh = Warehouse(make_raw(
        spark, customers=[(f"c{k}", "ann", z, f"town {k}", "SP") for k, z in enumerate(zips)] + [("c9", "bob", "05000", "x", "RJ"), ("c8", "eve", "1", "", "")],
        order_headers=[_order(k, f"c{k}", f"2018-01-0{min(k, 3) + 1} 10:00:00") for k in range(5)] + [_order(9, "c9", "2018-01-01 00:00:00")]))
    rows = history.dim_customer_history(wh.stg_customers, wh.stg_orders).orderBy("customer_unique_id", "version").collect()
    day = lambda n: dt.datetime(2018, 1, n, 10)
    assert [tuple(r) for r in rows[:3]] == [
        ("ann", 1, "town 1", "SP", "1000", day(1), day(3), False, 2), ("ann", 2, "town 2", "SP", "02000", day(3), day(4), False, 1),
        ("ann", 3, "town 4", "SP", "01000", day(4), None, True, 2)]
    assert [r.customer_unique_id for r in rows[3:]] == ["bob"]
    current = {(r.customer_unique_id, r.customer_city, r.customer_zip_code_prefix) for r in rows if r.is_current}
    assert current == {(r.customer_unique_id, r.customer_city, r.customer_zip_code_prefix) for r in wh.dim_customer.collect()}


def test_orders_under_way_keep_recent_months_honest(spark):
    people = [(f"c{k}", f"p{k}", "01000", "x", "SP") for k in range(8)]
    orders = [_order(0, "c0", "2018-01-01 00:00:00", "2018-01-03 00:00:00"), _order(1, "c1", "2018-01-01 00:00:00", "2018-01-05 12:00:00"),
              _order(2, "c2", "2018-01-08 00:00:00", status="shipped"),  # waits for 2 days when the last parcel arrives
              _order(3, "c3", "2018-01-07 00:00:00", status="shipped"),  # waits for 3
              _order(4, "c4", "2018-01-01 00:00:00", status="CANCELED "), _order(5, "c5", "2017-12-01 00:00:00", "2017-12-02 00:00:00"),
              _order(6, "c6", "2018-01-01 00:00:00", "2018-01-10 00:00:00", status="canceled")]
    curve = delays.delivery_completion_curve(Warehouse(make_raw(spark, customers=people, order_headers=orders)).fact_orders)
    rows = curve.orderBy("purchase_month", "days").collect()
    # After 2 days 1 of 5 has arrived; 2 and 3 drop out; 1 of the remaining 2 arrives after 4, the last after 9.
    assert [tuple(r)[:4] for r in rows] == [("2017-12-01", 1, 1, 1), ("2018-01-01", 2, 5, 1), ("2018-01-01", 4, 2, 1), ("2018-01-01", 9, 1, 1)]
    assert [r.delivered_share for r in rows] == pytest.approx([1, 0.2, 0.6, 1])


@pytest.fixture(scope="module")
def shop(spark):
    """Two sellers, of whom the second always takes a day longer; one line each of an unknown order, seller and product."""
    hour = lambda h: str(dt.datetime(2018, 1, 1) + dt.timedelta(hours=h))
    orders = [_order(k, f"c{k}", hour(0), hour(100), approved=hour(1), carrier=hour(11 + 24 * (k % 2)), estimate=hour(90 + 20 * (k < 2)))
              for k in range(4)] + [_order(7, "nobody", hour(0)), _order(8, "c8", hour(0))]
    lines = [(f"o{k}", "1", "p1", f"s{k % 2}", hour(30), "1.00", "1.00") for k in range(4)] + [
        ("o0", "2", "p1", "s0", hour(5), "1.00", "1.00"), ("o7", "1", "p9", "s0", hour(5), "1.00", "1.00"),
        ("o8", "1", "p1", "s9", hour(5), "1.00", "1.00"), ("o9", "1", "p1", "s0", hour(5), "1.00", "1.00")]
    return Warehouse(make_raw(
        spark, order_headers=orders, order_items=lines, customers=[(f"c{k}", f"u{k}", "01000", "x", " sp") for k in (0, 1, 2, 3, 8)],
        sellers=[("s0", "01000", "x", "SP"), ("s1", "01000", "x", "SP")], products=[("p1", "", *[""] * 7)]))


def test_sources_of_delay(shop):
    found = {(r.stage, r.factor): tuple(r)[2:] for r in delays.delay_sources(
        shop.fact_order_items, shop.fact_orders, shop.dim_seller, shop.dim_product, shop.stg_customers).collect()}
    assert len(found) == 16
    assert found["handoff", "seller"] == (4, 2, 1.0, 1.0) and found["handoff", "route"] == (4, 1, 0.0, 0.0)
    assert found["total", "seller"] == (4, 2, None, None)  # every delivery took 100 hours


def test_missed_handoffs_and_late_deliveries(shop):
    rows = delays.seller_handoff_compliance(shop.fact_order_items, shop.fact_orders, shop.dim_seller).orderBy("seller_id").collect()
    # The first seller's two-line shipment is due after 5 hours, by its earlier limit, and leaves after 11.
    assert [(*r[:4], float(r[4]), *r[5:]) for r in rows] == [("s0", 2, 2, 1, 50.0, 1, 0), ("s1", 2, 2, 2, 100.0, 1, 1)]


def test_every_missing_parent_is_named(shop):
    rows = quarantine.quarantine_dropped_rows(shop.stg_orders, shop.stg_order_items, shop.fact_orders, shop.dim_seller, shop.dim_product)
    assert {tuple(r) for r in rows.collect()} == {
        ("fact_orders", "o7", None, "customer", "nobody"), ("fact_order_items", "o7", 1, "order", "o7"),
        ("fact_order_items", "o7", 1, "product", "p9"), ("fact_order_items", "o8", 1, "seller", "s9"), ("fact_order_items", "o9", 1, "order", "o9")}
