"""Overdue alerts over messages made up for the test: silence, late news, repeats and a restart."""

import datetime as dt
import tempfile

from parcelmart.plans.warehouse import Warehouse
from parcelmart.streaming import overdue

from .conftest import make_raw


def test_alerts_are_raised_once_and_settled_when_the_news_arrives(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    time = lambda d, h=0: f"2018-01-{d:02d} {h:02d}:00:00"
    order = lambda key: (key, "c", "shipped", time(1), "", "", "", time(20))
    line = lambda key, limit: (key, "1", "p", "s", limit, "1.00", "1.00")
    wh = Warehouse(make_raw(spark, order_headers=[order(k) for k in ("silent", "late", "news", "fine")], order_items=[
        line("silent", time(5)), line("silent", time(9)), line("late", time(5)), line("news", time(5)), line("fine", time(5))]))
    promises = overdue.promises_table(spark, f"{root}/promises")

    def run(messages):
        spark.createDataFrame(messages, overdue.MESSAGES).coalesce(1).write.mode("append").parquet(f"{root}/source")
        overdue.overdue_orders_stream(spark, f"{root}/source", wh.stg_orders, wh.stg_order_items, promises, f"{root}/alerts",
                                      f"{root}/checkpoint").awaitTermination()
        return {(r.order_id, r.promise): (r.settled_at and r.settled_at.day, r.false_alarm) for r in overdue.overdue_orders(promises).collect()}

    alerts = lambda: sorted((r.batch, r.order_id, r.promise) for r in spark.read.schema(overdue.ALERTS).parquet(f"{root}/alerts").collect())
    created = [(k, "created", time(1), time(1)) for k in ("silent", "late", "news", "fine", "unknown")]
    assert run(created) == {} and alerts() == []
    # A message about one order moves the clock for all.
    assert run([("fine", "handed_over", time(4), time(6))]) == {(k, "handoff"): (None, False) for k in ("silent", "late", "news")} | {
        ("fine", "handoff"): (6, True)}
    first = alerts()
    assert len(first) == 4
    late = ("late", "handed_over", time(7), time(8))
    assert run([late, late, ("news", "handed_over", time(3), time(8)), ("fine", "delivered", time(8), time(8))]) == {
        ("silent", "handoff"): (None, False), ("late", "handoff"): (8, False), ("news", "handoff"): (8, True), ("fine", "handoff"): (6, True)}
    assert alerts() == first
    run([("unknown", "created", time(1), time(25))])
    assert [a[1:] for a in alerts() if a not in first] == [(k, "delivery") for k in ("late", "news", "silent")]


def test_a_batch_finds_its_due_times_once(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up order with one message.
    wh = Warehouse(make_raw(spark, order_headers=[("a", "c", "shipped", "2018-01-01 00:00:00", "", "", "", "2018-01-20 00:00:00")],
                            order_items=[("a", "1", "p", "s", "2018-01-05 00:00:00", "1.00", "1.00")]))
    promises, plans = overdue.promises_table(spark, f"{root}/promises"), []
    merge = promises.merge

    def watched(rows, keys):
        plans.append(rows._jdf.queryExecution().withCachedData().toString())
        return merge(rows, keys)

    monkeypatch.setattr(promises, "merge", watched)
    spark.createDataFrame([("a", "created", "2018-01-01 00:00:00", "2018-01-06 00:00:00")], overdue.MESSAGES).write.parquet(f"{root}/source")
    overdue.overdue_orders_stream(spark, f"{root}/source", wh.stg_orders, wh.stg_order_items, promises, f"{root}/alerts",
                                  f"{root}/checkpoint").awaitTermination()
    assert plans and all(plan.startswith("InMemoryRelation") and "SortMergeJoin" in plan for plan in plans)
    assert [tuple(r)[:2] for r in overdue.overdue_orders(promises).collect()] == [("a", "handoff")]
