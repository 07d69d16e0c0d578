"""Delivery diagnostics beyond the headline reports.

Where delays accumulate across the order lifecycle, how routes and
distances affect delivery, which stage tips an order into lateness, seller
and category scorecards, review impact, payment reconciliation and demand
peaks.  All functions take staged or mart DataFrames and return lazy plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import great_circle_km
from ..functions.numeric import ratio_half_away
from ..functions.parse import money_or_fail, parse_or_fail
from ..functions.time import month_start_text, whole_days, whole_hours
from ..operators.percentiles import rank_rule_percentiles

# Lifecycle stages, in order: name, start column, end column.
STAGES = (
    ("approval", "order_purchase_timestamp", "order_approved_at"),
    ("handoff", "order_approved_at", "order_delivered_carrier_date"),
    ("transit", "order_delivered_carrier_date", "order_delivered_customer_date"),
)

# Distance bands in km (lower bound inclusive) for route analysis.
DISTANCE_BANDS = ((100, "<100"), (500, "100-500"), (1000, "500-1000"), (2000, "1000-2000"))
FAR_BAND = "2000+"
UNKNOWN_BAND = "unknown"

TOP_SELLERS = 10
BUSIEST_DAYS = 10


def _stage_hours(fact_orders: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (order, stage) with both timestamps present: (…keep, stage, hours)."""
    keep = keep or []
    entries = [F.struct(F.lit(name).alias("stage"), whole_hours(a, b).alias("hours")) for name, a, b in STAGES]
    exploded = fact_orders.select(*keep, F.explode(F.array(*entries)).alias("s"))
    return exploded.select(*keep, "s.stage", "s.hours").where(F.col("hours").isNotNull())


def lifecycle_stage_gaps(fact_orders: DataFrame) -> DataFrame:
    """Per stage: observations, mean, rank-rule p50 and p90, and sample variance of whole hours."""
    hours = _stage_hours(fact_orders)
    moments = hours.groupBy("stage").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("hours").cast("double").alias("mean_hours"),
        F.var_samp("hours").cast("double").alias("variance_hours"))
    pct = rank_rule_percentiles(hours, ["stage"], "hours", percents=(50, 90), suffix="_hours")
    return moments.join(pct, "stage").select("stage", "observations", "mean_hours", "p50_hours",
                                             "p90_hours", "variance_hours")


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinate of the distinct points of each zip prefix (no outlier removal)."""
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        parse_or_fail("geolocation_lat", "double", "geolocation_lat").alias("lat"),
        parse_or_fail("geolocation_lng", "double", "geolocation_lng").alias("lng")).distinct()
    return points.groupBy("zip_code_prefix").agg(
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng"), F.count(F.lit(1)).alias("points"))


def _distance_band(km: Column) -> Column:
    band = F.when(km.isNull(), F.lit(UNKNOWN_BAND))
    for upper, label in DISTANCE_BANDS:
        band = band.when(km < upper, F.lit(label))
    return band.otherwise(F.lit(FAR_BAND))


def delivery_by_route(fact_items: DataFrame, fact_orders: DataFrame, dim_seller: DataFrame,
                      stg_customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Delivery days per (seller state, customer state, distance band).

    Zip centroids (one row per zip prefix, not growing with orders) are
    joined twice; adaptive execution broadcasts them when their measured size
    is small, and the joins fall back to sort-merge otherwise.
    """
    pairs = fact_items.select("order_sk", "seller_sk").distinct()
    orders = fact_orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_sk", "customer_id",
        whole_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"))
    customers = stg_customers.select(
        "customer_id", F.upper(F.trim("customer_state")).alias("customer_state"),
        F.col("customer_zip_code_prefix").alias("_c_zip"))
    sellers = dim_seller.select(
        "seller_sk", F.upper(F.trim("seller_state")).alias("seller_state"),
        F.col("seller_zip_code_prefix").alias("_s_zip"))
    c_pts = centroids.select(F.col("zip_code_prefix").alias("_c_zip"),
                             F.col("lat").alias("_c_lat"), F.col("lng").alias("_c_lng"))
    s_pts = centroids.select(F.col("zip_code_prefix").alias("_s_zip"),
                             F.col("lat").alias("_s_lat"), F.col("lng").alias("_s_lng"))
    obs = (pairs.join(orders, "order_sk").join(customers, "customer_id", "left")
           .join(sellers, "seller_sk", "left")
           .join(c_pts, "_c_zip", "left").join(s_pts, "_s_zip", "left"))
    km = great_circle_km(F.col("_s_lat"), F.col("_s_lng"), F.col("_c_lat"), F.col("_c_lng"))
    obs = obs.select("seller_state", "customer_state", _distance_band(km).alias("distance_band"),
                     "delivery_days")
    keys = ["seller_state", "customer_state", "distance_band"]
    stats = obs.groupBy(*keys).agg(F.count(F.lit(1)).alias("observations"),
                                   F.avg("delivery_days").cast("double").alias("avg_delivery_days"))
    p90 = rank_rule_percentiles(obs, keys, "delivery_days", percents=(90,), suffix="_delivery_days")
    return stats.join(p90, keys, "left").select(*keys, "observations", "avg_delivery_days",
                                                "p90_delivery_days")


def top_sellers_by_category(fact_items: DataFrame, dim_product: DataFrame, dim_seller: DataFrame,
                            n: int = TOP_SELLERS) -> DataFrame:
    """Top ``n`` sellers by revenue per category under rank, dense rank and row number.

    Revenue is aggregated first (partially, map-side), so the ranking window
    sees one row per (category, seller), never the lines.
    """
    lines = (fact_items.select("product_sk", "seller_sk", "price")
             .join(dim_product.select("product_sk", "product_category"), "product_sk")
             .join(dim_seller.select("seller_sk", "seller_id"), "seller_sk"))
    revenue = lines.groupBy("product_category", "seller_id").agg(
        F.sum("price").cast("decimal(20,2)").alias("revenue"))
    by_revenue = Window.partitionBy("product_category").orderBy(F.col("revenue").desc())
    by_row = Window.partitionBy("product_category").orderBy(F.col("revenue").desc(), F.col("seller_id"))
    running = by_row.rowsBetween(Window.unboundedPreceding, 0)
    ranked = revenue.select(
        "product_category", "seller_id", "revenue",
        F.rank().over(by_revenue).cast("int").alias("rank_value"),
        F.dense_rank().over(by_revenue).cast("int").alias("dense_rank_value"),
        F.row_number().over(by_row).cast("int").alias("row_num"),
        (F.sum("revenue").over(running).cast("double")
         / F.sum("revenue").over(Window.partitionBy("product_category")).cast("double")).alias("cumulative_share"))
    return ranked.where(F.col("row_num") <= n)


def late_stage_attribution(fact_orders: DataFrame) -> DataFrame:
    """For each late order, the stage furthest above its median duration (ties: earlier stage).

    Medians use the rank rule over all eligible orders (all three stage
    times present); the three medians enter as scalar subqueries.
    """
    eligible = fact_orders.where(F.col("order_approved_at").isNotNull()
                                 & F.col("order_delivered_carrier_date").isNotNull()
                                 & F.col("order_delivered_customer_date").isNotNull())
    medians = rank_rule_percentiles(_stage_hours(eligible), ["stage"], "hours", percents=(50,))
    median_row = medians.agg(*[F.max(F.when(F.col("stage") == name, F.col("p50"))).alias(f"_m_{name}")
                               for name, _, _ in STAGES])
    late = eligible.where(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    hours = late.select("order_id", *[whole_hours(a, b).alias(f"{name}_hours") for name, a, b in STAGES])
    scored = hours.select("*", *[median_row.select(c).scalar().alias(c) for c in median_row.columns])
    excess = {name: F.col(f"{name}_hours") - F.col(f"_m_{name}") for name, _, _ in STAGES}
    top = F.greatest(*excess.values())
    stage = F.when(excess["approval"] == top, F.lit("approval")).when(
        excess["handoff"] == top, F.lit("handoff")).when(excess["transit"] == top, F.lit("transit"))
    return scored.select("order_id", "approval_hours", "handoff_hours", "transit_hours",
                         stage.alias("attributed_stage"), top.alias("excess_hours"))


def order_delivery_status(fact_orders: DataFrame) -> DataFrame:
    """Per delivered order: purchase date, whole delivery days, days against the estimate, lateness."""
    delivered = fact_orders.where(F.col("order_delivered_customer_date").isNotNull())
    return delivered.select(
        "order_id",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        whole_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        whole_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("days_vs_estimate"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("is_late"))


def monthly_on_time_rate(status: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived by their estimate, per purchase month."""
    monthly = status.groupBy(month_start_text("purchase_date").alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if("is_late").alias("late_orders"))
    return monthly.select(
        "purchase_month", "delivered_orders", "late_orders",
        ratio_half_away(F.col("delivered_orders") - F.col("late_orders"), F.col("delivered_orders"), 2,
                        precision=5, multiplier=100).alias("on_time_pct"))


def seller_delivery_scorecard(fact_items: DataFrame, fact_orders: DataFrame, dim_seller: DataFrame,
                              lead_times: DataFrame) -> DataFrame:
    """Per seller with lines: orders, revenue, freight, delivered and late orders, lead-time p50/p90.

    Lines are first reduced to (seller, order) totals, so a seller holding a
    large share of lines is aggregated map-side before any shuffle.
    """
    per_order = fact_items.groupBy("seller_sk", "order_sk").agg(
        F.sum("price").alias("_rev"), F.sum("freight_value").alias("_fr"))
    outcome = fact_orders.select(
        "order_sk",
        F.col("order_delivered_customer_date").isNotNull().alias("_delivered"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"))
    sales = per_order.join(outcome, "order_sk", "left").groupBy("seller_sk").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_rev").cast("decimal(20,2)").alias("revenue"),
        F.sum("_fr").cast("decimal(20,2)").alias("freight"),
        F.count_if(F.coalesce(F.col("_delivered"), F.lit(False))).alias("delivered_orders"),
        F.count_if(F.coalesce(F.col("_delivered") & F.col("_late"), F.lit(False))).alias("late_orders"))
    leads = rank_rule_percentiles(lead_times, ["seller_sk"], "lead_time_hours", percents=(50, 90),
                                  prefix="lead_p")
    joined = (sales.join(leads, "seller_sk", "left")
              .join(dim_seller.select("seller_sk", "seller_id"), "seller_sk"))
    return joined.select(
        "seller_id", "orders", "revenue", "freight", "delivered_orders", "late_orders",
        ratio_half_away("late_orders", "delivered_orders", 2, precision=5, multiplier=100).alias("late_pct"),
        "lead_p50", "lead_p90")


def category_delivery_times(fact_items: DataFrame, dim_product: DataFrame, status: DataFrame,
                            fact_orders: DataFrame) -> DataFrame:
    """Delivery days and lateness per product category over distinct (order, category) pairs."""
    delivered = status.join(fact_orders.select("order_id", "order_sk"), "order_id").select(
        "order_sk", "delivery_days", "is_late")
    pairs = (fact_items.select("order_sk", "product_sk")
             .join(dim_product.select("product_sk", "product_category"), "product_sk")
             .select("order_sk", "product_category").distinct())
    obs = pairs.join(delivered, "order_sk")
    stats = obs.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
        (F.count_if("is_late") * 100.0 / F.count(F.lit(1))).cast("double").alias("late_pct"))
    weights = dim_product.groupBy("product_category").agg(
        F.avg("product_weight_g").cast("double").alias("avg_weight_g"))
    return stats.join(weights, "product_category", "left")


def delay_bucket(days: Column) -> Column:
    return (F.when(days.isNull(), F.lit("not delivered"))
            .when(days <= -7, F.lit("<=-7"))
            .when(days <= -1, F.lit("-6..-1"))
            .when(days == 0, F.lit("0"))
            .when(days <= 6, F.lit("1..6"))
            .otherwise(F.lit(">=7")))


def review_score_by_delay(reviews: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Review count, mean score and one-star share per delivery-delay bucket.

    Exact repeated review rows count once; rows whose trimmed score is not
    1..5 (shifted records) are skipped.  Repeats are found from a SHA-256
    digest of the whole row (its JSON form keeps NULL apart from ''), so the
    de-duplicating shuffle carries 32 bytes per review instead of its text.
    """
    score = F.trim("review_score")
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in reviews.columns])), 256)
    valid = (reviews.where(score.isin("1", "2", "3", "4", "5"))
             .select("order_id", score.cast("int").alias("score"), digest.alias("_row"))
             .distinct().drop("_row"))
    delays = stg_orders.select(
        "order_id",
        whole_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay"))
    joined = valid.join(delays, "order_id")
    return joined.groupBy(delay_bucket(F.col("delay")).alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("score").cast("double").alias("avg_score"),
        (F.count_if(F.col("score") == 1) * 100.0 / F.count(F.lit(1))).cast("double").alias("one_star_pct"))


MATCH_TOLERANCE = "0.01"


def payment_reconciliation(stg_orders: DataFrame, stg_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's line total (price + freight) against its payments, with a status.

    The three inputs are stacked into one keyed relation and aggregated once
    by order_id: a single shuffle, where full outer joins would need three.
    """
    item_rows = stg_items.select(
        "order_id", (F.col("price") + F.col("freight_value")).cast("decimal(20,2)").alias("_item"),
        F.lit(None).cast("decimal(20,2)").alias("_pay"), F.lit(0).alias("_rows"))
    pay_rows = payments.select(
        "order_id", F.lit(None).cast("decimal(20,2)").alias("_item"),
        money_or_fail("payment_value", "payment_value").cast("decimal(20,2)").alias("_pay"),
        F.lit(1).alias("_rows"))
    header_rows = stg_orders.select(
        "order_id", F.lit(None).cast("decimal(20,2)").alias("_item"),
        F.lit(None).cast("decimal(20,2)").alias("_pay"), F.lit(0).alias("_rows"))
    totals = item_rows.unionByName(pay_rows).unionByName(header_rows).groupBy("order_id").agg(
        F.sum("_item").cast("decimal(20,2)").alias("items_total"),
        F.sum("_pay").cast("decimal(20,2)").alias("payments_total"),
        F.sum("_rows").cast("long").alias("payment_rows"))
    gap = F.abs(F.col("items_total") - F.col("payments_total"))
    status = (F.when(F.col("payments_total").isNull(), F.lit("no_payments"))
              .when(F.col("items_total").isNull(), F.lit("no_items"))
              .when(gap <= F.lit(MATCH_TOLERANCE).cast("decimal(20,2)"), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return totals.select("order_id", "items_total", "payments_total", "payment_rows", status.alias("status"))


def busiest_purchase_days(fact_orders: DataFrame, n: int = BUSIEST_DAYS) -> DataFrame:
    """Days with the most orders (any status); ties share a rank, so more than ``n`` rows may return.

    Ranking runs over the daily table, one row per calendar day.
    """
    daily = fact_orders.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders_count"))
    ranked = daily.withColumn("day_rank", F.rank().over(Window.orderBy(F.col("orders_count").desc())).cast("int"))
    return ranked.where(F.col("day_rank") <= n).orderBy("day_rank", "purchase_date")
