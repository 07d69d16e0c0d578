"""Where people lived when they ordered: their address history as validity intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ZIP_LENGTH = 5


def full_zip(zip_prefix: Column) -> Column:
    """A zip prefix with the leading zeros that it may have lost; longer values stay as they are."""
    return F.when(F.length(zip_prefix) < ZIP_LENGTH, F.lpad(zip_prefix, ZIP_LENGTH, "0")).otherwise(zip_prefix)


def dim_customer_history(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per person and stretch of orders sent to the same zip prefix.

    Orders are taken by purchase time, then order_id. A stretch ends where the zip prefix changes, so a return to
    an earlier address starts a new version; spellings of city and state don't matter, and those of the stretch's
    last order are kept. ``valid_to`` is the next version's ``valid_from``, NULL for the current one.
    """
    orders = (stg_orders.select("customer_id", "order_purchase_timestamp", "order_id")
              .join(stg_customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state",
                                         "customer_zip_code_prefix"), "customer_id")
              .withColumn("zip", full_zip(F.col("customer_zip_code_prefix"))))
    person = Window.partitionBy("customer_unique_id")
    in_order = person.orderBy("order_purchase_timestamp", "order_id")
    moved = F.lag("order_id").over(in_order).isNull() | ~F.col("zip").eqNullSafe(F.lag("zip").over(in_order))
    # Running sums over sorted rows keep one order in hand, however many a person has.
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (orders.withColumn("moved", moved.cast("long"))
                .withColumn("version", F.sum("moved").over(running)))
    address = F.struct("customer_city", "customer_state", "customer_zip_code_prefix")
    versions = numbered.groupBy("customer_unique_id", "version").agg(
        F.max_by(address, F.struct("order_purchase_timestamp", "order_id")).alias("address"),
        F.min("order_purchase_timestamp").alias("valid_from"), F.count(F.lit(1)).alias("orders"))
    next_start = F.lead("valid_from").over(person.orderBy("version"))
    return versions.withColumn("valid_to", next_start).select(
        "customer_unique_id", "version", "address.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "orders")
