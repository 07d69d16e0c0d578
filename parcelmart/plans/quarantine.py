"""Rows that the facts drop for want of a parent, set aside so that the missing parent can be supplied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _missing(parent: str, missing_id: Column, absent: Column) -> Column:
    """(missing_parent, missing_id) where ``absent``, else NULL."""
    return F.when(absent, F.struct(F.lit(parent).alias("missing_parent"), missing_id.alias("missing_id")))


def quarantine_dropped_rows(stg_orders: DataFrame, stg_items: DataFrame, fact_orders: DataFrame, dim_seller: DataFrame,
                            dim_product: DataFrame) -> DataFrame:
    """One row per staged order or line that its fact lacks, and per parent that it lacks.

    A line whose order was itself dropped lacks its order. IDs are compared exactly; a NULL ID has no parent.
    """
    known = fact_orders.select(F.col("order_id").alias("known_order")).distinct()
    orders = stg_orders.join(known, F.col("order_id") == F.col("known_order"), "left_anti").select(
        F.lit("fact_orders").alias("fact"), "order_id", F.lit(None).cast("long").alias("order_item_id"),
        F.lit("customer").alias("missing_parent"), F.col("customer_id").alias("missing_id"))
    sellers = dim_seller.select(F.col("seller_id").alias("known_seller")).distinct()
    products = dim_product.select(F.col("product_id").alias("known_product")).distinct()
    checked = (stg_items.select("order_id", "order_item_id", "seller_id", "product_id")
               .join(known, F.col("order_id") == F.col("known_order"), "left")
               .join(sellers, F.col("seller_id") == F.col("known_seller"), "left")
               .join(products, F.col("product_id") == F.col("known_product"), "left"))
    reasons = F.array_compact(F.array(*[_missing(p, F.col(f"{p}_id"), F.col(f"known_{p}").isNull()) for p in ("order", "seller", "product")]))
    lines = checked.select("order_id", "order_item_id", F.explode(reasons).alias("reason")).select(
        F.lit("fact_order_items").alias("fact"), "order_id", "order_item_id", "reason.*")
    return orders.unionByName(lines)
