"""Star schema: customer, seller, product and date dimensions; order and line facts.

Surrogate keys are dense 1..N in a documented order, assigned with
:func:`parcelmart.operators.keys.with_dense_key` so that no step needs a
single-partition window.  Date keys are ``yyyymmdd`` numbers computed from
the timestamps themselves, so facts never have to join the calendar.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blind
from ..functions.time import day_key, elapsed_seconds, month_key
from ..operators.keys import with_dense_key
from .staging import LOADED_AT, UNCLASSIFIED

CALENDAR_PADDING_DAYS = 30
#: Adds a surrogate key: (rows, name of the key, order of the rows).
KeyAssigner = Callable[[DataFrame, str, Sequence[str]], DataFrame]


def dim_customer(stg_customers: DataFrame, stg_orders: DataFrame, loaded_at: Column,
                 assign_key: KeyAssigner = with_dense_key) -> DataFrame:
    """One row per person, with the address of their latest order.

    The latest order is the greatest purchase time, ties broken by the
    greater order_id.  ``max`` over a struct is lexicographic and aggregates
    partially on the map side, so a person with very many orders is reduced
    before the shuffle.  People without orders drop out.
    """
    instances = stg_customers.select("customer_id", "customer_unique_id", "customer_city",
                                     "customer_state", "customer_zip_code_prefix")
    orders = stg_orders.select("customer_id", "order_purchase_timestamp", "order_id")
    latest = (instances.join(orders, "customer_id")
              .groupBy("customer_unique_id")
              .agg(F.max(F.struct("order_purchase_timestamp", "order_id", "customer_city",
                                  "customer_state", "customer_zip_code_prefix")).alias("_latest")))
    people = latest.select("customer_unique_id", "_latest.customer_city", "_latest.customer_state",
                           "_latest.customer_zip_code_prefix", loaded_at.alias(LOADED_AT))
    return assign_key(people, "customer_sk", ["customer_unique_id"])


def dim_seller(stg_sellers: DataFrame, loaded_at: Column, assign_key: KeyAssigner = with_dense_key) -> DataFrame:
    """Every staged seller with a key ordered by seller_id."""
    sellers = stg_sellers.select("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix",
                                 loaded_at.alias(LOADED_AT))
    return assign_key(sellers, "seller_sk", ["seller_id"])


def dim_product(stg_products: DataFrame, stg_translation: DataFrame, loaded_at: Column,
                assign_key: KeyAssigner = with_dense_key) -> DataFrame:
    """Products with the English category ('unclassified' when none matches), key by product_id.

    Categories match translation names ignoring case and accents.  The
    translation is a short fixed list; the planner broadcasts it when its
    measured size allows and falls back to a sort-merge join otherwise.
    """
    translation = stg_translation.select(
        blind("product_category_name").alias("_category"),
        F.col("product_category_name_english").alias("_english"))
    products = stg_products.select(
        "product_id", "product_category_name", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm")
    joined = products.join(translation, blind(products["product_category_name"]) == translation["_category"],
                           "left")
    rows = joined.select(
        "product_id",
        F.coalesce(F.col("_english"), F.lit(UNCLASSIFIED)).alias("product_category"),
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
        loaded_at.alias(LOADED_AT))
    return assign_key(rows, "product_sk", ["product_id"])


def calendar_bounds(stg_orders: DataFrame, stg_items: DataFrame,
                    padding_days: int = CALENDAR_PADDING_DAYS) -> DataFrame:
    """One row (lo, hi): earliest purchase or shipping limit minus the padding, and
    latest estimate, delivery or shipping limit plus the padding."""
    o = stg_orders.agg(
        F.min("order_purchase_timestamp").alias("lo"),
        F.greatest(F.max("order_estimated_delivery_date"), F.max("order_delivered_customer_date")).alias("hi"))
    i = stg_items.agg(F.min("shipping_limit_date").alias("lo"), F.max("shipping_limit_date").alias("hi"))
    pad = F.expr(f"INTERVAL {int(padding_days)} DAYS")
    both = o.unionByName(i).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return both.select((F.col("lo") - pad).alias("lo"), (F.col("hi") + pad).alias("hi"))


def dim_date(stg_orders: DataFrame, stg_items: DataFrame, loaded_at: Column,
             padding_days: int = CALENDAR_PADDING_DAYS) -> DataFrame:
    """Daily calendar from ``lo`` in steps of one day until the first value at or after ``hi``.

    Every value keeps ``lo``'s time of day.  The bounds are one aggregate
    row, so the calendar (a few thousand days) is generated with
    ``sequence`` rather than recursion.
    """
    bounds = calendar_bounds(stg_orders, stg_items, padding_days)
    steps = F.ceil(elapsed_seconds("lo", "hi") / F.lit(86400)).cast("int")
    days = bounds.select(F.explode(F.sequence(
        F.col("lo"), F.col("lo") + F.make_dt_interval(days=F.greatest(steps, F.lit(0))),
        F.expr("INTERVAL 1 DAY"))).alias("date_value"))
    d = F.col("date_value")
    iso_weekday = (F.weekday(d) + 1).cast("int")
    return days.select(
        day_key(d).alias("date_sk"),
        d.alias("date_value"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        month_key(d).alias("date_year_month"),
        F.dayofmonth(d).alias("day_of_month"),
        iso_weekday.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(iso_weekday >= 6, 1).otherwise(0).cast("int").alias("is_weekend"),
        loaded_at.alias(LOADED_AT),
    )


def fact_orders(stg_orders: DataFrame, stg_customers: DataFrame, dim_customer_df: DataFrame,
                loaded_at: Column, assign_key: KeyAssigner = with_dense_key) -> DataFrame:
    """Orders resolved to their person's key, with five NULL-preserving date keys.

    Keyed 1..N by (purchase time, order_id); orders whose customer instance or
    person is unknown drop out.
    """
    people = dim_customer_df.select("customer_unique_id", "customer_sk")
    # Both sides are a few ids a row, so the wide orders are shuffled for one join only.
    bridge = (stg_customers.select("customer_id", "customer_unique_id").join(people, "customer_unique_id")
              .select("customer_id", "customer_sk"))
    rows = stg_orders.join(bridge, "customer_id").select(
        "customer_sk", "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
    # What follows from other columns is added after the rows were sorted for their key.
    return assign_key(rows, "order_sk", ["order_purchase_timestamp", "order_id"]).select(
        "order_sk", "customer_sk",
        day_key("order_purchase_timestamp").alias("purchase_date_sk"),
        day_key("order_approved_at").alias("approved_date_sk"),
        day_key("order_delivered_carrier_date").alias("delivered_carrier_date_sk"),
        day_key("order_delivered_customer_date").alias("delivered_customer_date_sk"),
        day_key("order_estimated_delivery_date").alias("estimated_delivery_date_sk"),
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
        loaded_at.alias(LOADED_AT))


def fact_order_items(stg_items: DataFrame, fact_orders_df: DataFrame, dim_seller_df: DataFrame,
                     dim_product_df: DataFrame, loaded_at: Column,
                     assign_key: KeyAssigner = with_dense_key) -> DataFrame:
    """Lines resolved to order, seller and product keys; lines missing a parent drop.

    Keyed 1..N by (order_id, order_item_id).  Dimensions are far smaller than
    the line table, so the planner broadcasts them when their measured size
    allows; a seller holding a large share of lines is then never a shuffle
    key.  Otherwise adaptive skew-join handling splits hot partitions.
    """
    orders = fact_orders_df.select("order_id", "order_sk")
    sellers = dim_seller_df.select("seller_id", "seller_sk")
    products = dim_product_df.select("product_id", "product_sk")
    # Dimensions first: short keys replace two ids before the lines are shuffled to their orders.
    rows = (stg_items.join(sellers, "seller_id").join(products, "product_id").join(orders, "order_id")
            .select("order_sk", "seller_sk", "product_sk", "order_id", "order_item_id", "shipping_limit_date", "price", "freight_value"))
    return assign_key(rows, "order_item_sk", ["order_id", "order_item_id"]).select(
        "order_item_sk", "order_sk", "seller_sk", "product_sk",
        day_key("shipping_limit_date").alias("shipping_limit_date_sk"),
        "order_id", "order_item_id", "shipping_limit_date", "price", "freight_value",
        loaded_at.alias(LOADED_AT))
