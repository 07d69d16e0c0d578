"""The three delivery questions: seller lead times, cohort retention, rolling trends.

All functions take mart DataFrames (as built or as published) and return
lazy DataFrames.  Parameter defaults are the warehouse's standard report
settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio_half_away
from ..functions.text import status_is
from ..functions.time import month_start_text, months_between_month_starts, whole_days, whole_hours
from ..operators.percentiles import DEFAULT_PERCENTS, rank_rule_percentiles

MIN_SHIPMENTS = 30
COHORT_START = "2017-01-01"
TREND_START = "2017-01-01 00:00:00"
INACTIVE_STATUSES = ("canceled", "unavailable")
RETENTION_MONTHS = 12


# Seller lead times -----------------------------------------------------------

def seller_lead_times(fact_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """One observation per (order_sk, seller_sk): whole hours from purchase to carrier hand-off.

    Orders without a carrier time are left out; no status filter applies and
    negative lead times are kept.  Lines are reduced to distinct (order,
    seller) pairs before the join, so multi-line orders do not inflate it.
    """
    pairs = fact_items.select("order_sk", "seller_sk").distinct()
    handed = fact_orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_sk",
        whole_hours("order_purchase_timestamp", "order_delivered_carrier_date").alias("lead_time_hours"))
    return pairs.join(handed, "order_sk").select("order_sk", "seller_sk", "lead_time_hours")


def seller_lead_time_percentiles(lead_times: DataFrame, dim_seller: DataFrame,
                                 min_shipments: int = MIN_SHIPMENTS) -> DataFrame:
    """P50/P75/P90/P99 per seller with at least ``min_shipments`` observations, worst p90 first."""
    per_seller = rank_rule_percentiles(lead_times, ["seller_sk"], "lead_time_hours",
                                       count_alias="total_shipments")
    kept = per_seller.where(F.col("total_shipments") >= min_shipments)
    named = kept.join(dim_seller.select("seller_sk", "seller_id"), "seller_sk")
    return named.select("seller_id", "total_shipments", "p50", "p75", "p90", "p99").orderBy(
        F.col("p90").desc_nulls_last(), F.col("seller_id"))


def seller_state_lead_times(lead_times: DataFrame, dim_seller: DataFrame,
                            min_shipments: int = MIN_SHIPMENTS) -> DataFrame:
    """Lead-time percentiles per seller state, beside the median of its sellers' own medians.

    A state whose typical seller is fast but whose percentiles are slow has a few slow sellers; where both
    are slow, the region is. ``median_seller_p50`` takes sellers with ``min_shipments`` observations.
    """
    states = dim_seller.select("seller_sk", F.upper(F.trim("seller_state")).alias("seller_state"))
    observed = lead_times.join(states, "seller_sk")
    shipments = rank_rule_percentiles(observed, ["seller_state"], "lead_time_hours", count_alias="total_shipments")
    per_seller = rank_rule_percentiles(lead_times, ["seller_sk"], "lead_time_hours", count_alias="n")
    typical = per_seller.join(states, "seller_sk").groupBy(F.col("seller_state").alias("_state")).agg(
        F.count(F.lit(1)).alias("sellers"),
        F.median(F.when(F.col("n") >= min_shipments, F.col("p50"))).cast("double").alias("median_seller_p50"))
    return shipments.join(typical, F.col("seller_state").eqNullSafe(F.col("_state"))).select(
        "seller_state", "sellers", "total_shipments", *[f"p{p}" for p in DEFAULT_PERCENTS], "median_seller_p50")


def market_lead_time_percentiles(lead_times: DataFrame) -> DataFrame:
    """The same percentiles over every observation, small sellers included (one row)."""
    return rank_rule_percentiles(lead_times, [], "lead_time_hours", prefix="market_p")


def seller_lead_time_vs_market(seller_pct: DataFrame, market_pct: DataFrame) -> DataFrame:
    """Seller percentiles beside the market's, with seller-minus-market gaps (positive is slower).

    The market side is a single aggregate row; its values enter as scalar
    subqueries, evaluated once.
    """
    joined = seller_pct.select("*", *[market_pct.select(c).scalar().alias(c) for c in market_pct.columns])
    gaps = [(F.col(f"p{p}") - F.col(f"market_p{p}")).alias(f"p{p}_vs_market") for p in DEFAULT_PERCENTS]
    return joined.select(
        "seller_id", "total_shipments", *[f"p{p}" for p in DEFAULT_PERCENTS],
        *[f"market_p{p}" for p in DEFAULT_PERCENTS], *gaps,
    ).orderBy(F.col("p90_vs_market").desc_nulls_last(), F.col("seller_id"))


# Cohort retention -------------------------------------------------------------

def counting_orders(fact_orders: DataFrame) -> DataFrame:
    """Orders that count as activity: status not canceled or unavailable (case/accent blind)."""
    inactive = status_is("order_status", *INACTIVE_STATUSES)
    return fact_orders.where(~F.coalesce(inactive, F.lit(False)))


def customer_first_purchase(fact_orders: DataFrame) -> DataFrame:
    """Month ('YYYY-MM-01') of each person's earliest counting order."""
    return (counting_orders(fact_orders).groupBy("customer_sk")
            .agg(month_start_text(F.min("order_purchase_timestamp")).alias("first_purchase_month")))


def customer_order_months(fact_orders: DataFrame) -> DataFrame:
    """Distinct (person, 'YYYY-MM-01') months with at least one counting order."""
    return (counting_orders(fact_orders)
            .select("customer_sk", month_start_text("order_purchase_timestamp").alias("order_month"))
            .distinct())


def cohort_retention(first_purchase: DataFrame, order_months: DataFrame,
                     start: str = COHORT_START) -> DataFrame:
    """Active people per (cohort month, month offset) and their share of the cohort.

    Cohorts are assigned over all history before the ``start`` cut-off is
    applied, so someone who first bought earlier appears nowhere.  Because
    (person, month) pairs are already distinct, a plain count is the exact
    number of distinct active people.  Offsets with nobody active have no row.
    """
    cohorts = first_purchase.where(F.col("first_purchase_month") >= F.lit(start))
    activity = order_months.join(cohorts, "customer_sk").select(
        F.col("first_purchase_month").alias("cohort_month"),
        months_between_month_starts("first_purchase_month", "order_month").alias("months_since_first"))
    counted = activity.groupBy("cohort_month", "months_since_first").agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (counted.withColumn("cohort_size", size)
            .withColumn("retention_percentage",
                        ratio_half_away("active_customers", "cohort_size", 2, precision=5, multiplier=100))
            .select("cohort_month", "months_since_first", "active_customers", "cohort_size",
                    "retention_percentage")
            .orderBy("cohort_month", "months_since_first"))


def cohort_retention_wide(retention: DataFrame, months: int = RETENTION_MONTHS) -> DataFrame:
    """One row per cohort with ``m0_pct`` .. ``m{months-1}_pct``; missing offsets are NULL."""
    offsets = list(range(months))
    wide = (retention.where(F.col("months_since_first") < months)
            .groupBy("cohort_month")
            .pivot("months_since_first", offsets)
            .agg(F.first("retention_percentage")))
    sizes = retention.groupBy("cohort_month").agg(F.max("cohort_size").alias("cohort_size"))
    return (sizes.join(wide, "cohort_month", "left")
            .select("cohort_month", "cohort_size",
                    *[F.col(str(k)).cast("decimal(5,2)").alias(f"m{k}_pct") for k in offsets])
            .orderBy("cohort_month"))


# Rolling delivery trends -------------------------------------------------------

def _daily_sums(fact_orders: DataFrame, start: str = TREND_START) -> DataFrame:
    delivered = fact_orders.where(
        F.col("order_delivered_customer_date").isNotNull()
        & (F.col("order_purchase_timestamp") >= F.lit(start).cast("timestamp_ntz")))
    return delivered.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum(whole_days("order_purchase_timestamp", "order_delivered_customer_date")).alias("_days"))


def daily_delivery_metrics(fact_orders: DataFrame, start: str = TREND_START) -> DataFrame:
    """Per purchase day: delivered orders and their exact mean whole delivery days to 1 decimal."""
    return daily_metrics_from_sums(_daily_sums(fact_orders, start))


def daily_metrics_from_sums(sums: DataFrame) -> DataFrame:
    """(purchase_date, orders_count, avg_delivery_days) from per-day counts and day sums."""
    return sums.select("purchase_date", "orders_count",
                       ratio_half_away("_days", "orders_count", 1).alias("avg_delivery_days"))


def rolling_delivery_trends(daily: DataFrame) -> DataFrame:
    """Volume-weighted 7-day, 30-day and overall means of the rounded daily means.

    Frames are calendar ranges on the day number, so days without orders are
    simply absent.  The daily table has one row per day, a few hundred per
    year, so these windows run over a small, bounded input.
    """
    tenths = (F.col("avg_delivery_days") * 10).cast("long")
    weighted = daily.withColumn("_w", F.col("orders_count") * tenths).withColumn(
        "_day", F.unix_date("purchase_date"))
    by_day = Window.orderBy("_day")
    overall = Window.partitionBy()

    def weighted_mean(w):
        return _tenths_to_decimal(F.sum("_w").over(w), F.sum("orders_count").over(w))

    return weighted.select(
        "purchase_date", "orders_count", "avg_delivery_days",
        weighted_mean(by_day.rangeBetween(-6, 0)).alias("rolling_7d_avg"),
        weighted_mean(by_day.rangeBetween(-29, 0)).alias("rolling_30d_avg"),
        weighted_mean(overall).alias("overall_avg"),
    )


def _tenths_to_decimal(weighted_tenths, count):
    """Round ``weighted_tenths / count`` to whole tenths (halves away from zero) as decimal(10,1)."""
    return (ratio_half_away(weighted_tenths, count, 0, precision=20).cast("decimal(20,1)") / 10).cast("decimal(10,1)")
