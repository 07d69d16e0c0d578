"""Post-build checks of the marts: grain, reconciliation, NULL rules, orphans, ranges.

Every check returns one row of counts (except the orphan-row listing), built
from a few distributed aggregates combined through scalar subqueries.  Orphan
tests are left joins on de-duplicated parent keys, so a duplicated parent row
cannot inflate the counts, and adaptive execution broadcasts a parent (the
calendar, a dimension) when its measured size is small and sort-merges
otherwise.

:func:`validate_warehouse` turns the counts into (model, check, observed,
expected, passed) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blind
from ..functions.time import month_start_text
from .staging import UNCLASSIFIED


def _nulls(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def _one_row(base: DataFrame, other: DataFrame) -> DataFrame:
    """A one-row aggregate with the columns of another one-row aggregate attached.

    The other side's values are scalar subqueries, which Spark merges and
    evaluates once; no join is involved.
    """
    return base.select("*", *[other.select(c).scalar().alias(c) for c in other.columns])


def check_dim_customer(dim: DataFrame, stg_customers: DataFrame) -> DataFrame:
    grain = dim.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("customer_sk").alias("distinct_sk"),
        F.count_distinct("customer_unique_id").alias("distinct_natural_key"),
        _nulls("customer_unique_id").alias("null_unique_id"),
        _nulls("customer_state").alias("null_state"))
    source = stg_customers.agg(F.count_distinct("customer_unique_id").alias("source_customers"))
    return _one_row(grain, source).select(
        "row_count", "distinct_sk", "distinct_natural_key", "null_unique_id", "null_state",
        "source_customers", F.col("row_count").alias("marts_customers"),
        (F.col("source_customers") - F.col("row_count")).alias("dropped_customers"))


def check_dim_date(dim: DataFrame) -> DataFrame:
    return dim.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("date_sk").alias("distinct_sk"),
        F.min("date_value").alias("first_date"),
        F.max("date_value").alias("last_date"),
        F.coalesce(F.sum("is_weekend"), F.lit(0)).cast("long").alias("weekend_days"))


def check_dim_product(dim: DataFrame, stg_products: DataFrame, stg_translation: DataFrame) -> DataFrame:
    unclassified = F.col("product_category") == F.lit(UNCLASSIFIED)
    grain = dim.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("product_sk").alias("distinct_sk"),
        F.count_distinct("product_id").alias("distinct_natural_key"),
        _nulls("product_category").alias("null_category"),
        F.count_if(unclassified).alias("marts_unclassified"))
    names = stg_translation.select(blind("product_category_name").alias("_name")).distinct()
    staged = stg_products.select("product_category_name")
    translated = staged.join(names, blind(staged["product_category_name"]) == names["_name"], "left")
    is_unclassified = F.col("product_category_name") == F.lit(UNCLASSIFIED)
    source = translated.agg(
        F.count(F.lit(1)).alias("source_products"),
        F.count_if(is_unclassified).alias("staging_unclassified"),
        F.count_if(~is_unclassified & F.col("_name").isNull()).alias("missing_translations"))
    return _one_row(grain, source).select(
        "row_count", "distinct_sk", "distinct_natural_key", "null_category",
        F.col("marts_unclassified").alias("unclassified_count"),
        "source_products", F.col("row_count").alias("marts_products"),
        (F.col("source_products") - F.col("row_count")).alias("diff"),
        "staging_unclassified", "missing_translations", "marts_unclassified",
        (F.col("marts_unclassified") - F.col("staging_unclassified") - F.col("missing_translations"))
        .alias("unexplained_unclassified"))


def check_dim_seller(dim: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    grain = dim.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("seller_sk").alias("distinct_sk"),
        F.count_distinct("seller_id").alias("distinct_natural_key"),
        _nulls("seller_id").alias("null_seller_id"),
        _nulls("seller_state").alias("null_state"))
    source = stg_sellers.agg(F.count(F.lit(1)).alias("source_sellers"))
    return _one_row(grain, source).select(
        "row_count", "distinct_sk", "distinct_natural_key", "null_seller_id", "null_state",
        "source_sellers", F.col("row_count").alias("marts_sellers"),
        (F.col("source_sellers") - F.col("row_count")).alias("diff"))


def _present(parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct parent keys with a marker column."""
    return parent.select(F.col(key).alias(flag + "_key")).distinct().withColumn(flag, F.lit(True))


def _with_presence(df: DataFrame, column: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    p = _present(parent, parent_key, flag)
    return df.join(p, df[column] == p[flag + "_key"], "left").drop(flag + "_key")


_ORDER_DATE_ROLES = (
    ("purchase", "purchase_date_sk", True),
    ("estimated", "estimated_delivery_date_sk", True),
    ("approved", "approved_date_sk", False),
    ("carrier", "delivered_carrier_date_sk", False),
    ("customer", "delivered_customer_date_sk", False),
)


def _with_order_parents(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders with a marker for each parent row that exists."""
    checked = _with_presence(fact, "customer_sk", dim_customer, "customer_sk", "_cust")
    for role, column, _ in _ORDER_DATE_ROLES:
        checked = _with_presence(checked, column, dim_date, "date_sk", f"_d_{role}")
    return checked


def _order_counts() -> list[Column]:
    """Aggregates over :func:`_with_order_parents`: grain, NULLs and orphans."""
    orphan_dates = []
    for role, column, required in _ORDER_DATE_ROLES:
        missing = F.col(f"_d_{role}").isNull()
        cond = missing if required else (missing & F.col(column).isNotNull())
        orphan_dates.append(F.count_if(cond).alias(f"orphan_{role}_date"))
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("order_sk").alias("distinct_sk"),
        F.count_distinct("order_id").alias("distinct_natural_key"),
        _nulls("order_sk").alias("null_order_sk"),
        _nulls("order_id").alias("null_order_id"),
        _nulls("customer_id").alias("null_customer_id"),
        _nulls("customer_sk").alias("null_customer_sk"),
        _nulls("order_status").alias("null_order_status"),
        _nulls("purchase_date_sk").alias("null_purchase_date_sk"),
        _nulls("estimated_delivery_date_sk").alias("null_estimated_date_sk"),
        _nulls("order_purchase_timestamp").alias("null_purchase_ts"),
        _nulls("order_estimated_delivery_date").alias("null_estimated_ts"),
        _nulls("approved_date_sk").alias("null_approved_sk"),
        _nulls("order_approved_at").alias("null_approved_ts"),
        _nulls("delivered_carrier_date_sk").alias("null_carrier_sk"),
        _nulls("order_delivered_carrier_date").alias("null_carrier_ts"),
        _nulls("delivered_customer_date_sk").alias("null_customer_sk_date"),
        _nulls("order_delivered_customer_date").alias("null_customer_ts"),
        F.count_if(F.col("_cust").isNull()).alias("orphan_count"),
        *orphan_dates]


_ORDER_CHECK_COLUMNS = (
    "row_count", "distinct_sk", "distinct_natural_key", "source_orders", "marts_orders", "diff",
    "null_order_sk", "null_order_id", "null_customer_id", "null_customer_sk", "null_order_status",
    "null_purchase_date_sk", "null_estimated_date_sk", "null_purchase_ts", "null_estimated_ts",
    "null_approved_sk", "null_approved_ts", "null_carrier_sk", "null_carrier_ts",
    "null_customer_sk_date", "null_customer_ts", "orphan_count",
    *[f"orphan_{role}_date" for role, _, _ in _ORDER_DATE_ROLES])


def _reconciled(counts: DataFrame) -> DataFrame:
    return counts.withColumns({"marts_orders": F.col("row_count"), "diff": F.col("source_orders") - F.col("row_count")})


def check_fact_orders(fact: DataFrame, stg_orders: DataFrame, dim_customer: DataFrame,
                      dim_date: DataFrame) -> DataFrame:
    """Grain, reconciliation, NULL rules and orphans of the order fact.

    A NULL date key is an orphan for the purchase and estimate roles (they
    are required) and is skipped for the three optional lifecycle roles.
    """
    counts = _with_order_parents(fact, dim_customer, dim_date).agg(*_order_counts())
    source = stg_orders.agg(F.count(F.lit(1)).alias("source_orders"))
    return _reconciled(_one_row(counts, source)).select(*_ORDER_CHECK_COLUMNS)


def check_fact_orders_by_month(fact: DataFrame, stg_orders: DataFrame, dim_customer: DataFrame,
                               dim_date: DataFrame) -> DataFrame:
    """:func:`check_fact_orders` per purchase month, so that a broken load can be found and repeated by itself.

    Orders without a purchase time form a month of their own, NULL. A month that only one side has stays, with
    0 for the other's counts. ``keys_in_other_months`` counts a month's orders whose order_id or order_sk stands
    in another month too, which distinct counts within a month can't show.
    """
    month = F.coalesce(month_start_text("order_purchase_timestamp"), F.lit("")).alias("month")
    rows = fact.withColumn("month", month)

    def spread(key: str) -> DataFrame:
        """Keys found in several months; none in a sound fact, so the join below broadcasts next to nothing."""
        months = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"{key}_spread")).agg(
            F.min("month").alias("first"), F.max("month").alias("last"))
        return months.where("first < last").select(f"{key}_spread")

    checked = _with_order_parents(rows, dim_customer, dim_date)
    for key in ("order_id", "order_sk"):
        found = spread(key)
        checked = checked.join(found, checked[key] == found[f"{key}_spread"], "left")
    elsewhere = F.count_if(F.col("order_id_spread").isNotNull() | F.col("order_sk_spread").isNotNull())
    counts = checked.groupBy("month").agg(*_order_counts(), elsewhere.alias("keys_in_other_months"))
    source = stg_orders.groupBy(month).agg(F.count(F.lit(1)).alias("source_orders"))
    return _reconciled(counts.join(source, "month", "full").na.fill(0)).select(
        F.nullif("month", F.lit("")).alias("purchase_month"), *_ORDER_CHECK_COLUMNS, "keys_in_other_months")


def check_fact_order_items(fact: DataFrame, stg_items: DataFrame, fact_orders: DataFrame,
                           dim_seller: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Key, reconciliation, composite grain, NULL rules and orphans (NULL keys count) of the line fact."""
    checked = _with_presence(fact, "order_sk", fact_orders, "order_sk", "_order")
    checked = _with_presence(checked, "seller_sk", dim_seller, "seller_sk", "_seller")
    checked = _with_presence(checked, "product_sk", dim_product, "product_sk", "_product")
    checked = _with_presence(checked, "shipping_limit_date_sk", dim_date, "date_sk", "_ship")
    composite = F.concat(F.col("order_id"), F.lit("-"), F.col("order_item_id").cast("string"))
    marts = checked.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("order_item_sk").alias("distinct_sk"),
        F.count_distinct(composite).alias("composite_count"),
        _nulls("order_item_sk").alias("null_sk"),
        _nulls("order_sk").alias("null_order_sk"),
        _nulls("seller_sk").alias("null_seller_sk"),
        _nulls("product_sk").alias("null_product_sk"),
        _nulls("shipping_limit_date_sk").alias("null_ship_date_sk"),
        _nulls("order_id").alias("null_order_id"),
        _nulls("order_item_id").alias("null_order_item_id"),
        _nulls("shipping_limit_date").alias("null_ship_date_ts"),
        _nulls("price").alias("null_price"),
        _nulls("freight_value").alias("null_freight"),
        F.count_if(F.col("_order").isNull()).alias("orphan_order_sk"),
        F.count_if(F.col("_seller").isNull()).alias("orphan_seller_sk"),
        F.count_if(F.col("_product").isNull()).alias("orphan_product_sk"),
        F.count_if(F.col("_ship").isNull()).alias("orphan_ship_date"))
    source = stg_items.agg(F.count(F.lit(1)).alias("source_items"))
    return _one_row(marts, source).select(
        "row_count", "distinct_sk", "source_items", F.col("row_count").alias("marts_items"),
        (F.col("source_items") - F.col("row_count")).alias("diff"), "composite_count",
        "null_sk", "null_order_sk", "null_seller_sk", "null_product_sk", "null_ship_date_sk",
        "null_order_id", "null_order_item_id", "null_ship_date_ts", "null_price", "null_freight",
        "orphan_order_sk", "orphan_seller_sk", "orphan_product_sk", "orphan_ship_date")


def check_item_orphan_rows(fact_items: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines whose shipping-limit date key has no calendar row (NULL keys included)."""
    days = dim_date.select(F.col("date_sk").alias("shipping_limit_date_sk")).distinct()
    return fact_items.join(days, "shipping_limit_date_sk", "left_anti").select(
        "order_id", "order_item_id", "shipping_limit_date", "shipping_limit_date_sk")


def check_item_measures(fact_items: DataFrame) -> DataFrame:
    """Minimum, maximum and exact mean (as double) of line price and freight."""
    def mean(c: str) -> Column:
        return (F.sum(c) / F.count(c)).cast("double")

    return fact_items.agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), mean("price").alias("avg_price"),
        F.min("freight_value").alias("min_freight"), F.max("freight_value").alias("max_freight"),
        mean("freight_value").alias("avg_freight"))


# Report -------------------------------------------------------------------------

_COUNT_CHECKS_EXACT = ("composite_count", "diff", "dropped_customers", "unexplained_unclassified")
#: A stage's date key is NULL exactly where its timestamp is, as orders that haven't got there have neither.
_PAIRED_NULLS = {"null_approved_sk": "null_approved_ts", "null_carrier_sk": "null_carrier_ts",
                 "null_customer_sk_date": "null_customer_ts"}


def people_without_orders(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row: the number of people none of whose customer instances has an order."""
    ordered = stg_orders.select(F.col("customer_id").alias("_ordered")).distinct()
    people = (stg_customers.where(F.col("customer_unique_id").isNotNull())
              .join(ordered, F.col("customer_id") == F.col("_ordered"), "left")
              .groupBy("customer_unique_id").agg(F.count("_ordered").alias("orders")))
    return people.agg(F.count_if(F.col("orders") == 0).alias("people"))


def check_report(model: str, result: DataFrame, expected: dict[str, Column] | None = None) -> DataFrame:
    """(model, check, observed, expected, passed) for the count-based columns of a one-row check.

    distinct_* and composite_count are expected to equal row_count, the NULLs of a stage's date key those of its
    timestamp and the other way round, and all others to be 0, unless ``expected`` says otherwise.
    """
    cols = [c for c in result.columns
            if c.startswith(("distinct_", "null_", "orphan_")) or c in _COUNT_CHECKS_EXACT]
    pairs = _PAIRED_NULLS | {b: a for a, b in _PAIRED_NULLS.items()}
    entries = []
    for c in cols:
        default = (F.col("row_count") if c.startswith("distinct_") or c == "composite_count"
                   else F.col(pairs[c]) if pairs.get(c) in cols else F.lit(0))
        entries.append(F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("observed"),
                                (expected or {}).get(c, default).cast("long").alias("expected")))
    rows = result.select(F.explode(F.array(*entries)).alias("r"))
    return rows.select(F.lit(model).alias("model"), "r.check", "r.observed", "r.expected",
                       (F.col("r.observed") == F.col("r.expected")).alias("passed"))
