"""Streams over made-up order files: late rows merge sessions, and restarts neither lose nor repeat rows."""

import datetime as dt
import random
import tempfile

from parcelmart.plans import analysis
from parcelmart.plans.merge import staged_orders_table
from parcelmart.plans.warehouse import Warehouse
from parcelmart.sources.raw import raw_schema
from parcelmart.sources.versions import VersionedTable
from parcelmart.streaming import orders as streams

from .conftest import make_raw


def _order(i, person_customer, purchase, delivered="", estimate="2018-02-01 00:00:00"):
    return (f"o{i:031d}", person_customer, "delivered", purchase, "", "", delivered, estimate)


def _land(spark, rows, source, table="order_headers"):
    """Add one Parquet file of ``rows`` to the stream's source folder."""
    spark.createDataFrame(rows, raw_schema(table)).coalesce(1).write.mode("append").parquet(source)


def test_late_purchase_merges_two_sessions_after_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up purchases of one person: two days apart, then a late row in between.
    first = [_order(1, "c1", "2018-01-01 10:00:00"), _order(2, "c2", "2018-01-03 10:00:00")]
    late = [_order(3, "c3", "2018-01-02 10:00:00")]
    customers = make_raw(spark, customers=[(f"c{i}", "person-a", "01000", "x", "SP") for i in (1, 2, 3)])
    stg_customers = Warehouse(customers).stg_customers
    sink = streams.purchase_sessions_table(spark, f"{root}/sessions")
    source, checkpoint = f"{root}/source", f"{root}/checkpoint"

    _land(spark, first, source)
    streams.purchase_sessions_stream(spark, source, stg_customers, sink, checkpoint).awaitTermination()
    assert streams.purchase_sessions_result(sink).count() == 2

    _land(spark, late, source)
    streams.purchase_sessions_stream(spark, source, stg_customers, sink, checkpoint).awaitTermination()
    rows = [tuple(r) for r in streams.purchase_sessions_result(sink).collect()]
    assert rows == [("person-a", dt.datetime(2018, 1, 1, 10), dt.datetime(2018, 1, 3, 10), 3)]


def test_daily_metrics_and_upsert_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up delivered orders; the second wave holds a row weeks late for an early day.
    wave1 = [_order(i, f"c{i}", f"2018-01-0{1 + i % 3} 08:00:00", delivered=f"2018-01-1{i % 3} 09:00:00")
             for i in range(1, 7)]
    wave2 = [_order(7, "c7", "2018-01-01 23:00:00", delivered="2018-01-03 01:00:00"),
             _order(8, "c8", "2018-02-10 08:00:00", delivered="2018-02-20 08:00:00")]
    source, sink = f"{root}/source", VersionedTable(spark, f"{root}/daily")
    target = staged_orders_table(spark, f"{root}/stg_orders")
    for wave in (wave1, wave2):
        _land(spark, wave, source)
        streams.daily_delivery_metrics_stream(spark, source, sink, f"{root}/cp_daily").awaitTermination()
        streams.orders_upsert_stream(spark, source, target, f"{root}/cp_upsert").awaitTermination()
    customers = make_raw(spark, order_headers=wave1 + wave2,
                         customers=[(f"c{i}", f"u{i}", "01000", "x", "SP") for i in range(1, 9)])
    wh = Warehouse(customers)
    batch = analysis.daily_delivery_metrics(wh.fact_orders)
    streamed = streams.daily_delivery_metrics_result(sink)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    staged = wh.stg_orders.drop("dwh_loaded_at")
    upserted = target.read().drop("dwh_loaded_at")
    assert upserted.count() == 8 and upserted.exceptAll(staged).count() == 0


def test_a_gap_of_exactly_a_day_continues_a_session(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up purchases: 24h after the first (same session), then 24h and one second later (new one).
    rows = [_order(1, "c1", "2018-03-01 10:00:00"), _order(2, "c2", "2018-03-02 10:00:00"),
            _order(3, "c3", "2018-03-03 10:00:01")]
    customers = make_raw(spark, customers=[(f"c{i}", "person-b", "01000", "x", "SP") for i in (1, 2, 3)])
    sink = streams.purchase_sessions_table(spark, f"{root}/sessions")
    _land(spark, rows, f"{root}/source")
    streams.purchase_sessions_stream(spark, f"{root}/source", Warehouse(customers).stg_customers, sink,
                                     f"{root}/checkpoint").awaitTermination()
    got = sorted((r.session_start, r.session_end, r.orders) for r in streams.purchase_sessions_result(sink).collect())
    assert got == [(dt.datetime(2018, 3, 1, 10), dt.datetime(2018, 3, 2, 10), 2),
                   (dt.datetime(2018, 3, 3, 10, 0, 1), dt.datetime(2018, 3, 3, 10, 0, 1), 1)]


def test_a_batch_rewrites_only_the_months_of_its_people(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up purchases: two people in January, then one of them again in March and late in January.
    waves = [[_order(1, "c1", "2018-01-01 10:00:00"), _order(2, "c2", "2018-01-20 10:00:00"), _order(3, "c2", "2018-02-20 10:00:00")],
             [_order(4, "c1", "2018-03-05 10:00:00")], [_order(5, "c1", "2018-01-02 09:00:00"), _order(6, "c9", "2018-02-02 09:00:00")]]
    customers = Warehouse(make_raw(spark, customers=[(f"c{i}", f"person-{i}", "01000", "x", "SP") for i in (1, 2)])).stg_customers
    sink = streams.purchase_sessions_table(spark, f"{root}/sessions")
    folders = []
    for wave in waves:
        _land(spark, wave, f"{root}/source")
        streams.purchase_sessions_stream(spark, f"{root}/source", customers, sink, f"{root}/checkpoint").awaitTermination()
        folders.append(sink.folders())
    changed = [{m for m in after if before.get(m) != after[m]} for before, after in zip([{}, *folders], folders)]
    assert changed == [{"2018-01", "2018-02"}, {"2018-03"}, {"2018-01"}]
    assert sorted((r.customer_unique_id, r.session_start.month, r.orders) for r in streams.purchase_sessions_result(sink).collect()) == [
        ("person-1", 1, 2), ("person-1", 3, 1), ("person-2", 1, 1), ("person-2", 2, 1)]


def test_sessions_of_many_waves_are_fitted_by_spark_itself(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up purchases of five people at random hours, in random order.
    pick = random.Random(3)
    bought = [(k, pick.randrange(5), dt.datetime(2018, 1, 1) + dt.timedelta(hours=pick.randrange(600))) for k in range(60)]
    customers = Warehouse(make_raw(spark, customers=[(f"c{k}", f"person-{p}", "01000", "x", "SP") for k, p, _ in bought])).stg_customers
    sink = streams.purchase_sessions_table(spark, f"{root}/sessions")
    for wave in (bought[:30], bought[30:50], bought[50:]):
        _land(spark, [_order(k, f"c{k}", str(at)) for k, _, at in wave], f"{root}/source")
        query = streams.purchase_sessions_stream(spark, f"{root}/source", customers, sink, f"{root}/checkpoint")
        query.awaitTermination()
        assert [state["operatorName"] for state in query.lastProgress["stateOperators"]] == ["stateStoreSave"]
    expected = []
    for _, person, at in sorted(bought, key=lambda row: row[1:]):
        if expected and expected[-1][0] == f"person-{person}" and at - expected[-1][2] <= dt.timedelta(days=1):
            expected[-1] = (*expected[-1][:2], at, expected[-1][3] + 1)
        else:
            expected.append((f"person-{person}", at, at, 1))
    assert sorted(map(tuple, streams.purchase_sessions_result(sink).collect())) == expected


def test_weekly_handoffs_count_an_order_once_and_add_up_over_batches(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up orders handed over on the 3rd, 3rd and 5th, one not handed over; order 1 has lines in both waves.
    handed = {1: "2018-01-03 08:00:00", 2: "2018-01-03 23:59:59", 3: "2018-01-05 00:00:00", 4: ""}
    orders = Warehouse(make_raw(spark, order_headers=[
        (f"o{i}", f"c{i}", "shipped", "2018-01-01 00:00:00", "", at, "", "2018-02-01 00:00:00") for i, at in handed.items()])).stg_orders
    line = lambda order, n, seller: (f"o{order}", str(n), "p", seller, "2018-01-09 00:00:00", "1.00", "1.00")
    written = []
    for wave in ([line(1, 1, "a"), line(1, 2, "a"), line(4, 1, "a")], [line(1, 3, "a"), line(2, 1, "a"), line(3, 1, "a"), line(3, 2, "b")]):
        _land(spark, wave, f"{root}/source", "order_items")
        streams.seller_weekly_handoffs_stream(spark, f"{root}/source", orders, f"{root}/handoffs", f"{root}/checkpoint").awaitTermination()
        written.append(sum(r.handoffs for r in spark.read.parquet(f"{root}/handoffs").collect()))
    assert written == [1, 4]  # the second wave added its own three and rewrote nothing
    rows = streams.seller_weekly_handoffs_result(spark, f"{root}/handoffs").collect()
    assert all(r.window_end - r.window_start == dt.timedelta(days=7) for r in rows)
    day = lambda d: dt.datetime(2017, 12, 31) + dt.timedelta(days=d)
    expected = {("a", day(d)): 2 * (d <= 3) + (d >= -1) for d in range(-3, 6)} | {("b", day(d)): 1 for d in range(-1, 6)}
    assert {(r.seller_id, r.window_start): r.handoffs for r in rows} == expected
