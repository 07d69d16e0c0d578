"""Alerts for orders that miss their hand-off limit or promised date, from a stream of order messages.

Messages come late, repeated and out of order, so the stream keeps no more than earliest and latest times per
order, which none of this changes. An order that falls silent must raise an alert too: the clock is the latest
arrival of any message, and every batch looks for promises that have run out by then.

Two things are written. The promises table always shows the present state, with a late settlement filled in when
its news arrives. The alerts folder gets each promise once, in the batch that found it overdue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.parse import timestamp_or_fail
from ..plans.merge import PartitionedTable

MESSAGES = "order_id string, update_type string, happened_at string, arrived_at string"
ALERTS = "order_id string, promise string, due_at timestamp_ntz, raised_at timestamp_ntz, batch long"
#: Messages after which nothing is left to chase.
SETTLING = {"handoff": ("handed_over", "delivered", "canceled", "unavailable"), "delivery": ("delivered", "canceled", "unavailable")}


def promises_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Promises by the month they are due in; read the overdue ones with :func:`overdue_orders`."""
    return PartitionedTable(spark, path, "due_month", lambda df: F.date_format(df["due_at"], "yyyy-MM"))


def _is_overdue(now: Column) -> Column:
    return (F.col("due_at") < now) & (F.col("settled_at").isNull() | (F.col("settled_at") > F.col("due_at")))


def _latest_arrival(promises: DataFrame) -> Column:
    return promises.agg(F.max("last_arrived_at")).scalar()


def overdue_orders_stream(spark: SparkSession, source_dir: str, stg_orders: DataFrame, stg_items: DataFrame,
                          promises: PartitionedTable, alerts_dir: str, checkpoint: str, files_per_batch: int = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Keep ``promises`` current and write newly overdue ones to ``alerts_dir/batch=<id>``.

    A batch replayed after a restart writes the same promises and replaces its own alerts. It leaves out what
    earlier batches raised, so no alert is lost or repeated. An alert stays in the folder even if a message
    that arrived in time is delivered to the stream only afterwards; the promises table then drops it.
    """
    messages = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir).select(
        "order_id", F.lower(F.trim("update_type")).alias("type"), timestamp_or_fail("happened_at", "happened_at").alias("happened_at"),
        timestamp_or_fail("arrived_at", "arrived_at").alias("arrived_at"))
    first = lambda time, promise: F.min(F.when(F.col("type").isin(*SETTLING[promise]), F.col(time))).alias(f"{promise}_{time}")
    orders = messages.groupBy("order_id").agg(F.max("arrived_at").alias("last_arrived_at"),
                                              *[first(time, promise) for promise in SETTLING for time in ("arrived_at", "happened_at")])
    dues = stg_items.select("order_id", F.lit("handoff").alias("promise"), F.col("shipping_limit_date").alias("due_at")).unionByName(
        stg_orders.select("order_id", F.lit("delivery").alias("promise"), F.col("order_estimated_delivery_date").alias("due_at")))

    def changed_promises(batch: DataFrame) -> DataFrame:
        both = F.array(*[F.struct(F.lit(p).alias("promise"), F.col(f"{p}_arrived_at").alias("settled_at"),
                                  F.col(f"{p}_happened_at").alias("happened_at")) for p in SETTLING])
        due = dues.join(batch.select("order_id"), "order_id", "left_semi").groupBy("order_id", "promise").agg(F.min("due_at").alias("due_at"))
        # Due times are as many as the batch has orders, so they aren't gathered for a broadcast.
        return (batch.select("order_id", "last_arrived_at", F.explode(both).alias("p")).select("order_id", "p.*", "last_arrived_at")
                .join(due.hint("merge"), ["order_id", "promise"], "left"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        changed = changed_promises(batch).persist()  # the merge and the alerts read its rows several times
        promises.merge(changed, ["order_id", "promise"])
        raised = session.read.schema(ALERTS).parquet(alerts_dir).where(F.col("batch") < batch_id) if batch_id else session.createDataFrame([], ALERTS)
        # Whatever was due before the last alert has been looked at then, unless this batch changed it.
        since = raised.agg(F.date_format(F.max("raised_at"), "yyyy-MM")).first()[0] or ""
        recent = promises.read({month for month in promises.folders() if month >= since})
        now = _latest_arrival(promises.read())
        overdue = recent.unionByName(changed).where(_is_overdue(now)).select("order_id", "promise", "due_at").distinct()
        fresh = overdue.join(raised.hint("merge"), ["order_id", "promise"], "left_anti").withColumn("raised_at", now)
        fresh.write.mode("overwrite").parquet(f"{alerts_dir}/batch={batch_id}")
        changed.unpersist()
        batch.unpersist()

    writer = orders.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def overdue_orders(promises: PartitionedTable) -> DataFrame:
    """Promises overdue by now: order_id, promise, due_at, settled_at and false_alarm.

    ``settled_at`` is when the first settling message arrived, NULL if none has. ``false_alarm`` tells that
    the order was in time after all and only the news was late.
    """
    rows = promises.read()
    return rows.where(_is_overdue(_latest_arrival(rows))).select(
        "order_id", "promise", "due_at", "settled_at", F.coalesce(F.col("happened_at") <= F.col("due_at"), F.lit(False)).alias("false_alarm"))
