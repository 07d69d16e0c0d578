"""Orders waiting in each fulfilment stage, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .analysis import counting_orders


def stage_backlog(fact_orders: DataFrame) -> DataFrame:
    """Orders in approval, hand-off and transit at the end of every day, and how many are past their estimate.

    An order waits from its purchase to its delivery, in the last stage that it has reached; a stage that it
    skipped or passed out of turn holds it no day. Orders that were called off and never delivered are left out.

    Each order adds one at the day that it enters a stage and takes one off at the day that it leaves, so an
    order gives a few rows however long it waits. These are summed per day first; only then do running totals
    go over the calendar.
    """
    delivered = fact_orders.where("order_delivered_customer_date is not null")
    orders = delivered.unionByName(counting_orders(fact_orders).where("order_delivered_customer_date is null")).select(
        *[F.to_date(c).alias(name) for name, c in (
            ("bought", "order_purchase_timestamp"), ("approved", "order_approved_at"), ("sent", "order_delivered_carrier_date"),
            ("arrived", "order_delivered_customer_date"), ("promised", "order_estimated_delivery_date"))])
    never = F.lit("9999-12-31").cast("date")
    approved, sent, arrived = (F.greatest("bought", F.coalesce(c, never)) for c in ("approved", "sent", "arrived"))
    # A day's end counts as later than all of its times, so whole days are enough.
    stays = F.array(*[F.struct(F.lit(stage).alias("stage"), start.alias("start"), end.alias("end")) for stage, start, end in (
        ("approval", F.col("bought"), F.least(approved, sent, arrived)), ("handoff", approved, F.least(sent, arrived)),
        ("transit", sent, arrived))])
    stay = orders.select(F.explode(stays).alias("s"), F.coalesce("promised", never).alias("promised")).select("s.*", "promised").where("start < end")
    due = F.greatest("start", "promised")
    steps = F.array(*[F.struct(day.alias("day"), F.lit(waiting).alias("waiting"), overdue.alias("overdue")) for day, waiting, overdue in (
        (F.col("start"), 1, F.lit(0)), (F.col("end"), -1, F.lit(0)),
        (due, 0, (due < F.col("end")).cast("int")), (F.col("end"), 0, -(due < F.col("end")).cast("int")))])
    changes = stay.select("stage", F.explode(steps).alias("c")).groupBy("stage", "c.day").agg(
        F.sum("c.waiting").alias("waiting"), F.sum("c.overdue").alias("overdue"))
    days = orders.agg(F.min("bought").alias("first"), F.greatest(*map(F.max, ("bought", "approved", "sent", "arrived"))).alias("last"))
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.explode(F.array(*map(F.lit, ("approval", "handoff", "transit")))).alias("stage"))
    so_far = Window.partitionBy("stage").orderBy("day")  # one row per day, whatever the number of orders
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c)
    return calendar.join(changes, ["day", "stage"], "left").select("day", "stage", total("waiting"), total("overdue"))
