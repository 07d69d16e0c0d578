"""Why deliveries take long: how complete recent months are, what drives each stage, who misses hand-offs,
and whether people come back after a delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio_half_away
from ..functions.text import status_is
from ..functions.time import month_start_text, whole_days, whole_hours
from .analysis import INACTIVE_STATUSES, counting_orders
from .delivery import STAGES, delay_bucket

ALL_STAGES = (*STAGES, ("total", "order_purchase_timestamp", "order_delivered_customer_date"))
FACTORS = ("seller", "category", "route", "month")
#: Days in which a person is expected back.
FOLLOW_UP_DAYS = 120


def delivery_completion_curve(fact_orders: DataFrame) -> DataFrame:
    """Share of each purchase month's orders delivered within so many days, orders under way included.

    An order under way counts for as many days as it had been waiting at the latest delivery known, and then leaves
    the comparison (the product-limit estimate), so a recent month isn't judged by its quickest orders. Canceled and
    unavailable orders without a delivery are left out. One row per month and number of days with a delivery.
    """
    arrived = F.col("order_delivered_customer_date")
    as_of = fact_orders.agg(F.max("order_delivered_customer_date")).scalar()
    given_up = F.coalesce(status_is("order_status", *INACTIVE_STATUSES), F.lit(False))
    waits = (fact_orders.where(arrived.isNotNull() | ~given_up).withColumn("until", F.coalesce(arrived, as_of))
             .select(month_start_text("order_purchase_timestamp").alias("purchase_month"),
                     whole_days("order_purchase_timestamp", "until").alias("days"), arrived.isNotNull().alias("arrived")))
    counts = waits.groupBy("purchase_month", "days").agg(F.count(F.lit(1)).alias("orders"), F.count_if("arrived").alias("delivered"))
    # A month has a few hundred different waits at most.
    longest_first = Window.partitionBy("purchase_month").orderBy(F.col("days").desc())
    shortest_first = Window.partitionBy("purchase_month").orderBy("days")
    still_waiting = F.product(1 - F.col("delivered") / F.col("at_risk")).over(shortest_first)
    return (counts.withColumn("at_risk", F.sum("orders").over(longest_first)).where("delivered > 0")
            .select("purchase_month", "days", "at_risk", "delivered", (1 - still_waiting).alias("delivered_share")))


def _squared_deviations(n: Column, total: Column, squares: Column) -> Column:
    """Sum of squared deviations from the mean, from whole-number sums; the difference is taken exactly."""
    exact = [c.cast("decimal(38,0)") for c in (n, squares, total, total)]
    return F.when(n > 0, (exact[0] * exact[1] - exact[2] * exact[3]).cast("double") / n).otherwise(F.lit(0.0))


def delay_sources(fact_items: DataFrame, fact_orders: DataFrame, dim_seller: DataFrame, dim_product: DataFrame,
                  stg_customers: DataFrame) -> DataFrame:
    """How much of the variation of each stage's hours lies between sellers, categories, routes or months.

    An order counts once per seller and product category. ``explained_share`` is the share of the squared deviations
    that disappears when each group is compared with its own mean; ``adjusted_share`` discounts many small groups.
    All factors and stages come out of one aggregation of counts, sums and sums of squares, which merge before the
    shuffle, so a seller with a large share of the orders is no hot spot.
    """
    pairs = (fact_items.select("order_sk", "seller_sk", "product_sk")
             .join(dim_product.select("product_sk", "product_category"), "product_sk")
             .select("order_sk", "seller_sk", "product_category").distinct())
    states = dim_seller.select("seller_sk", F.upper(F.trim("seller_state")).alias("seller_state"))
    hours = {name: whole_hours(start, end) for name, start, end in ALL_STAGES}
    orders = (fact_orders.select("order_sk", "customer_id", month_start_text("order_purchase_timestamp").alias("month"),
                                 *[h.alias(name) for name, h in hours.items()])
              .join(stg_customers.select("customer_id", F.upper(F.trim("customer_state")).alias("customer_state")), "customer_id", "left"))
    nothing = F.lit(None).cast("string")
    values = {"seller": (F.col("seller_sk").cast("string"), nothing), "category": (F.col("product_category"), nothing),
              "route": (F.col("seller_state"), F.col("customer_state")), "month": (F.col("month"), nothing)}
    keys = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), a.alias("value"), b.alias("other")) for f, (a, b) in values.items()]))
    rows = pairs.join(states, "seller_sk", "left").join(orders, "order_sk").select(keys.alias("key"), *hours)
    sums = []
    for name in hours:
        hour = F.col(name).cast("decimal(18,0)")
        sums += [F.count(name).alias(f"{name}_n"), F.sum(hour).alias(f"{name}_sum"), F.sum(hour * hour).alias(f"{name}_squares")]
    stage = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), *[F.col(f"{s}_{c}").alias(c) for c in ("n", "sum", "squares")])
                                for s in hours]))
    groups = rows.groupBy("key").agg(*sums).select("key.factor", stage.alias("s")).select("factor", "s.*").where("n > 0")
    found = groups.groupBy("stage", "factor").agg(
        F.sum("n").alias("observations"), F.count(F.lit(1)).alias("groups"),
        F.sum(_squared_deviations(F.col("n"), F.col("sum"), F.col("squares"))).alias("within"),
        _squared_deviations(F.sum("n"), F.sum("sum"), F.sum("squares")).alias("overall"))
    n, g, ratio = F.col("observations"), F.col("groups"), F.col("within") / F.col("overall")
    varies = F.col("overall") > 0
    wanted = fact_orders.sparkSession.createDataFrame([(s, f) for s in hours for f in FACTORS], "stage string, factor string")
    return wanted.join(found, ["stage", "factor"], "left").select(
        "stage", "factor", F.coalesce(n, F.lit(0)).alias("observations"), F.coalesce(g, F.lit(0)).alias("groups"),
        F.when(varies, 1 - ratio).alias("explained_share"),
        F.when(varies & (n > g), 1 - ratio * (n - 1) / (n - g)).alias("adjusted_share"))


def seller_handoff_compliance(fact_items: DataFrame, fact_orders: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Per seller, how many shipments were handed over after their limit, and how many of those arrived late.

    A shipment is an order's lines from one seller; the earliest of their shipping limits counts. Handing over at the
    limit is in time. Late deliveries count with or without a known hand-off.
    """
    shipments = fact_items.groupBy("seller_sk", "order_sk").agg(F.min("shipping_limit_date").alias("limit"))
    handed, delivered = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    orders = fact_orders.select("order_sk", "order_delivered_carrier_date",
                                F.coalesce(delivered > F.col("order_estimated_delivery_date"), F.lit(False)).alias("late"))
    missed = F.coalesce(handed > F.col("limit"), F.lit(False))
    counts = shipments.join(orders, "order_sk").groupBy("seller_sk").agg(
        F.count(F.lit(1)).alias("shipments"), F.count(handed).alias("handed_over"), F.count_if(missed).alias("missed_limit"),
        F.count_if("late").alias("late_deliveries"), F.count_if(F.col("late") & missed).alias("late_after_miss"))
    share = ratio_half_away("missed_limit", "handed_over", 2, precision=5, multiplier=100)
    return counts.join(dim_seller.select("seller_sk", "seller_id"), "seller_sk").select(
        "seller_id", "shipments", "handed_over", "missed_limit", share.alias("missed_pct"), "late_deliveries", "late_after_miss")


def return_after_delay(fact_orders: DataFrame, follow_up: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Share of people who bought again within ``follow_up`` days, by how late their first order came.

    The days run from the delivery, or from the promised date if there was none. People for whom they aren't
    over yet are left out, as they had less time to return. What was bought before the outcome was known is no
    return. A person's orders are reduced to the first before anything is joined to them.
    """
    counting = counting_orders(fact_orders).select("customer_sk", "order_id", F.col("order_purchase_timestamp").alias("bought"),
                                                   F.col("order_delivered_customer_date").alias("delivered"),
                                                   F.col("order_estimated_delivery_date").alias("promised"))
    last = fact_orders.agg(F.max("order_purchase_timestamp")).scalar()
    first = counting.groupBy("customer_sk").agg(F.min(F.struct("bought", "order_id", "delivered", "promised")).alias("first"))
    known = F.coalesce("first.delivered", "first.promised")
    until = known + F.make_dt_interval(days=F.lit(follow_up))
    people = first.select("customer_sk", F.col("first.order_id").alias("first_id"), known.alias("known"), until.alias("until"),
                          delay_bucket(whole_days("first.promised", "first.delivered")).alias("delay_bucket")).where(F.col("until") <= last)
    again = (F.col("order_id") != F.col("first_id")) & (F.col("bought") > F.col("known")) & (F.col("bought") <= F.col("until"))
    returned = counting.join(people, "customer_sk").groupBy("customer_sk", "delay_bucket").agg(F.bool_or(again).alias("again"))
    return returned.groupBy("delay_bucket").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("again").alias("returned"),
        (100.0 * F.count_if("again") / F.count(F.lit(1))).cast("double").alias("return_pct"))
