"""Approximate versions of the lead-time, cohort and buyer reports for very large inputs.

They trade exactness for bounded memory and smaller shuffles: sketches are
built map-side and merged, instead of sorting values or shuffling every
distinct person.  Row sets, observation counts and order counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio_half_away
from ..functions.time import month_start_text, months_between_month_starts
from ..operators.percentiles import DEFAULT_PERCENTS
from ..operators.sketches import approx_percentiles, heavy_hitters
from .analysis import COHORT_START, MIN_SHIPMENTS, counting_orders

DISTINCT_RSD = 0.005
HEAVY_SHARE = 0.01
HEAVY_SLACK = 0.001


def approx_seller_lead_time_percentiles(lead_times: DataFrame, dim_seller: DataFrame,
                                        min_shipments: int = MIN_SHIPMENTS) -> DataFrame:
    """Per-seller p50..p99 from a quantile sketch (rank error at most n / 10000); counts exact."""
    pct = approx_percentiles(lead_times, ["seller_sk"], "lead_time_hours", DEFAULT_PERCENTS)
    kept = pct.where(F.col("_n") >= min_shipments).withColumnRenamed("_n", "total_shipments")
    return (kept.join(dim_seller.select("seller_sk", "seller_id"), "seller_sk")
            .select("seller_id", "total_shipments", "p50", "p75", "p90", "p99")
            .orderBy(F.col("p90").desc_nulls_last(), "seller_id"))


def approx_market_lead_time_percentiles(lead_times: DataFrame) -> DataFrame:
    """Marketplace p50..p99 from one merged sketch, without a global sort."""
    return approx_percentiles(lead_times, [], "lead_time_hours", DEFAULT_PERCENTS, prefix="market_p").drop("_n")


def approx_cohort_retention(fact_orders: DataFrame, start: str = COHORT_START,
                            rsd: float = DISTINCT_RSD) -> DataFrame:
    """Cohort retention with HyperLogLog counts of active people per (cohort, month offset).

    Cohort assignment (first counting month per person) stays exact; the
    activity join then feeds sketches directly, with no distinct step.
    """
    counting = counting_orders(fact_orders).select(
        "customer_sk", month_start_text("order_purchase_timestamp").alias("order_month"))
    cohorts = (counting.groupBy("customer_sk").agg(F.min("order_month").alias("cohort_month"))
               .where(F.col("cohort_month") >= F.lit(start)))
    activity = counting.join(cohorts, "customer_sk").select(
        "customer_sk", "cohort_month",
        months_between_month_starts("cohort_month", "order_month").alias("months_since_first"))
    counted = activity.groupBy("cohort_month", "months_since_first").agg(
        F.approx_count_distinct("customer_sk", rsd).alias("active_customers"))
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (counted.withColumn("cohort_size", size)
            .withColumn("retention_percentage",
                        ratio_half_away("active_customers", "cohort_size", 2, precision=5, multiplier=100))
            .select("cohort_month", "months_since_first", "active_customers", "cohort_size",
                    "retention_percentage")
            .orderBy("cohort_month", "months_since_first"))


def approx_buyers_by_state(stg_orders: DataFrame, stg_customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact orders and approximate distinct buying people per (state, purchase month), any status."""
    people = stg_customers.select("customer_id", "customer_unique_id",
                                  F.upper(F.trim("customer_state")).alias("state"))
    joined = stg_orders.select("customer_id", month_start_text("order_purchase_timestamp").alias("purchase_month")) \
        .join(people, "customer_id")
    return joined.groupBy("state", "purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))


def approx_heavy_sellers(items: DataFrame, share: float = HEAVY_SHARE, slack: float = HEAVY_SLACK) -> DataFrame:
    """Sellers with at least ``share`` of all order lines, from one bounded-memory pass."""
    return heavy_hitters(items, "seller_id", share, slack).select(
        F.col("item").alias("seller_id"), F.col("estimate").cast("long").alias("estimated_lines"))
