"""Structured Streaming jobs over order headers and order lines arriving as files.

Sources are folders of Parquet files with the raw all-text schema, read in
arrival order, ``files_per_batch`` files per micro-batch.  Rows can arrive
weeks late and none may be dropped for lateness, so aggregations keep their
state without a watermark; their keys (days, hours, sellers by day) grow
with the calendar, not with the number of orders.

Every sink is written from ``foreachBatch`` in an idempotent way, so a batch
replayed after a restart leaves the same rows:

* aggregations run in update mode and upsert the absolute aggregate values
  of the changed keys into a versioned table;
* alerts and hand-off counts are written to one folder per batch id, replaced on replay;
* the order upsert merges by ``order_id`` into a month-partitioned table,
  rewriting only the months a batch touches; identical rows keep their
  build time;
* purchase sessions are fitted to each person's purchases in state, and a batch writes only the sessions it changed.

Source progress and state live in ``checkpoint``, a folder in shared storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.numeric import ratio_half_away
from ..functions.time import whole_days, whole_hours
from ..plans.analysis import TREND_START
from ..plans.merge import PartitionedTable, latest_rows, upsert
from ..plans.staging import stage_orders
from ..plans.warehouse import build_stamp
from ..sources.raw import raw_schema
from ..sources.versions import VersionedTable

#: Microseconds between two purchases of one session at most.
SESSION_GAP = 24 * 3600 * 10 ** 6
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A raw table arriving as Parquet files in ``source_dir``."""
    return (spark.readStream.schema(raw_schema(table)).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _start(df: DataFrame, checkpoint: str, sink, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _upsert_sink(table: VersionedTable, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(table, batch, keys)
    return write


def _staged(spark, source_dir, files_per_batch) -> DataFrame:
    # The build time of staging plays no part in these aggregates.
    return stage_orders(read_stream(spark, source_dir, "order_headers", files_per_batch),
                        build_stamp("1970-01-01 00:00:00"))


# Daily delivery metrics --------------------------------------------------------------

def daily_delivery_metrics_stream(spark: SparkSession, source_dir: str, sink: VersionedTable, checkpoint: str,
                                  start: str = TREND_START, files_per_batch: int = 1,
                                  available_now: bool = True,
                                  customers: DataFrame | None = None) -> StreamingQuery:
    """Keep per-day delivered-order counts and day sums current in ``sink``.

    With ``customers`` (a static staged customer table), orders whose
    customer is unknown are skipped, as the order fact skips them, so the
    stream ends equal to the batch report over the order fact.
    """
    orders = _staged(spark, source_dir, files_per_batch)
    if customers is not None:
        orders = orders.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull()
                             & (F.col("order_purchase_timestamp") >= F.lit(start).cast("timestamp_ntz")))
    sums = delivered.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum(whole_days("order_purchase_timestamp", "order_delivered_customer_date")).alias("delivery_day_sum"))
    return _start(sums, checkpoint, _upsert_sink(sink, ["purchase_date"]), "update", available_now)


def daily_delivery_metrics_result(sink: VersionedTable) -> DataFrame:
    return sink.read().select("purchase_date", "orders_count",
                              ratio_half_away("delivery_day_sum", "orders_count", 1).alias("avg_delivery_days"))


# Hourly intake ----------------------------------------------------------------------------

def hourly_order_intake_stream(spark: SparkSession, source_dir: str, sink: VersionedTable, checkpoint: str,
                               files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Orders per tumbling purchase hour and lower-cased status."""
    orders = _staged(spark, source_dir, files_per_batch)
    counts = orders.groupBy(F.window("order_purchase_timestamp", "1 hour").alias("w"),
                            F.lower("order_status").alias("status")).agg(F.count(F.lit(1)).alias("orders"))
    rows = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "status", "orders")
    return _start(rows, checkpoint, _upsert_sink(sink, ["window_start", "status"]), "update", available_now)


# Seller hand-offs over sliding weeks ------------------------------------------------------

def seller_weekly_handoffs_stream(spark: SparkSession, source_dir: str, stg_orders: DataFrame,
                                  sink_dir: str, checkpoint: str, files_per_batch: int = 1,
                                  available_now: bool = True) -> StreamingQuery:
    """Orders handed to the carrier per seller and day; :func:`seller_weekly_handoffs_result` has the sliding weeks.

    Lines join the static staged orders, and repeated lines of one (seller, order) are de-duplicated in state, so
    each hand-off comes once. A batch writes the counts of its own hand-offs to a folder, replaced if the batch is
    replayed after a restart, so its work grows with the batch and not with all that came before.
    """
    lines = read_stream(spark, source_dir, "order_items", files_per_batch).select("order_id", "seller_id")
    handed = stg_orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", F.to_date("order_delivered_carrier_date").alias("handed_on"))
    once = lines.join(handed, "order_id").dropDuplicates(["seller_id", "order_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("seller_id", "handed_on").agg(F.count(F.lit(1)).alias("handoffs"))
        counts.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    return _start(once, checkpoint, write, "append", available_now)


def seller_weekly_handoffs_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Distinct orders handed over per seller in 7-day windows starting every midnight.

    An order is handed over on one day, so a week's orders are the sum of its days'.
    """
    # Dealt by seller, days are added up where they lie, and the sevenfold rows of the weeks are never shuffled.
    days = spark.read.parquet(sink_dir).repartition("seller_id").groupBy("seller_id", "handed_on").agg(F.sum("handoffs").alias("handoffs"))
    weeks = days.select("seller_id", F.explode(F.sequence(F.date_sub("handed_on", 6), "handed_on")).alias("day"), "handoffs")
    start = F.col("day").cast("timestamp_ntz")
    return weeks.groupBy("seller_id", "day").agg(F.sum("handoffs").alias("handoffs")).select(
        "seller_id", start.alias("window_start"), (start + F.expr("INTERVAL 7 DAYS")).alias("window_end"), "handoffs")


# Late delivery alerts -------------------------------------------------------------------------

def late_delivery_alerts_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                                files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """One alert per order delivered after its estimate, written once per order.

    Order ids already alerted are kept in state, and each batch's alerts go to
    their own folder, replaced if the batch is replayed after a restart.
    """
    orders = _staged(spark, source_dir, files_per_batch)
    late = orders.where(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).select(
        "order_id", "order_estimated_delivery_date", "order_delivered_customer_date",
        whole_hours("order_estimated_delivery_date", "order_delivered_customer_date").alias("hours_late"))
    once = late.dropDuplicates(["order_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    return _start(once, checkpoint, write, "append", available_now)


def late_delivery_alerts_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(sink_dir).drop("batch")


# Continuous order upsert ----------------------------------------------------------------------

def orders_upsert_stream(spark: SparkSession, source_dir: str, target: PartitionedTable, checkpoint: str,
                         files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of staged order headers into ``target`` by order_id.

    The target is partitioned by purchase month, so a batch rewrites only the months its orders lie in, before
    or after.  Of an order that comes more than once in a batch, the last row of the newest file counts.
    """
    position = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    raw = read_stream(spark, source_dir, "order_headers", files_per_batch).select("*", position.alias("arrival"))

    def write(batch: DataFrame, batch_id: int) -> None:
        stamp = build_stamp(_dt.datetime.now())
        target.merge(stage_orders(latest_rows(batch, "order_id", "arrival"), stamp), "order_id", stamp)

    return _start(raw, checkpoint, write, "append", available_now)


# Purchase sessions -------------------------------------------------------------------------------

def _sessions(times: Column) -> Column:
    """Sessions (start, end, orders) of sorted purchase times, in microseconds."""
    firsts = F.filter(F.sequence(F.lit(0), F.size(times) - 1), lambda i: (i == 0) | (F.get(times, i) - F.get(times, i - 1) > SESSION_GAP))

    def session(first: Column, k: Column) -> Column:
        after = F.coalesce(F.get(firsts, k + 1), F.size(times))
        return F.struct(F.get(times, first).alias("start"), F.get(times, after - 1).alias("end"), (after - first).cast("long").alias("orders"))

    return F.when(F.size(times) > 0, F.transform(firsts, session)).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,orders:bigint>>"))


def _changed_sessions(purchases: DataFrame) -> DataFrame:
    """Sessions that a batch's ``purchases(customer_unique_id, at)`` changed, with no orders if merged away.

    The state of a person is all their purchases, each with the time of its batch. Spark logs that time before a
    batch runs, so a replayed batch has the same.
    """
    known = purchases.withColumn("batch_at", F.current_timestamp()).groupBy("customer_unique_id").agg(
        F.collect_list(F.struct("at", "batch_at")).alias("known"))
    times = lambda rows: F.array_sort(F.transform(rows, lambda p: p["at"]))
    earlier = F.filter("known", lambda p: p["batch_at"] != F.current_timestamp())
    # Exploding an array of one keeps the optimizer from fitting the sessions again for every use.
    both = known.select("customer_unique_id", F.explode(F.array(F.struct(times(F.col("known")).alias("now"), times(earlier).alias("before")))).alias("t"))
    both = both.select("customer_unique_id", F.explode(F.array(F.struct(_sessions(F.col("t.now")).alias("now"), _sessions(F.col("t.before")).alias("before")))).alias("s"))
    starts = lambda sessions: F.transform(sessions, lambda s: s["start"])
    gone = F.transform(F.array_except(starts(F.col("s.before")), starts(F.col("s.now"))),
                       lambda start: F.struct(start.alias("start"), start.alias("end"), F.lit(0).cast("long").alias("orders")))
    changed = F.concat(F.array_except("s.now", "s.before"), gone)
    return both.select("customer_unique_id", F.explode(changed).alias("s")).select("customer_unique_id", "s.*")


def purchase_sessions_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Sessions partitioned by the month they start in; read them with :func:`purchase_sessions_result`."""
    return PartitionedTable(spark, path, "start_month", lambda df: F.date_format(df["session_start"], "yyyy-MM"))


def purchase_sessions_stream(spark: SparkSession, source_dir: str, stg_customers: DataFrame,
                             sink: PartitionedTable, checkpoint: str, files_per_batch: int = 1,
                             available_now: bool = True) -> StreamingQuery:
    """Sessions of each person's purchases separated by more than 24 hours.

    Each person's purchases are Spark's state. A batch visits only the people who bought in it, and its changed
    sessions replace those in the sink, where only the months that they start in are written anew. A late
    purchase may join two sessions; the one that ends this way stays in the sink without orders. A batch
    replayed after a restart starts from the same state and writes the same sessions.
    """
    orders = _staged(spark, source_dir, files_per_batch).select("customer_id", "order_purchase_timestamp")
    people = stg_customers.select("customer_id", "customer_unique_id")
    at = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, order_purchase_timestamp)").alias("at")
    purchases = orders.join(people, "customer_id").select("customer_unique_id", at)
    time = lambda c: F.expr(f"timestampadd(MICROSECOND, {c}, {_EPOCH})").alias(f"session_{c}")
    rows = _changed_sessions(purchases).select("customer_unique_id", time("start"), time("end"), "orders")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # a merge reads its rows several times
        sink.merge(batch, ["customer_unique_id", "session_start"])
        batch.unpersist()

    return _start(rows, checkpoint, write, "update", available_now)


def purchase_sessions_result(sink: PartitionedTable) -> DataFrame:
    return sink.read().where("orders > 0")
