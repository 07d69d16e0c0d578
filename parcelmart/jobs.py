"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

The raw folder holds one ``<table>.parquet`` per raw table (all-text
columns).  Report jobs build the warehouse lazily from it and return the
report; staging and mart jobs also enforce their contracts and write their
table under the session's warehouse folder, returning the stored table.
"""

from __future__ import annotations

import threading
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from .operators.contracts import key_violations, length_report, null_counts
from .plans import addresses, analysis, approx, backlog, checks, delays, delivery, history, predictions, profiling, quarantine, sites
from .plans.staging import CONTRACTS
from .plans.warehouse import MART_MODELS, MaterializedWarehouse, PublishedWarehouse, Warehouse
from .session import prepare
from .sources.raw import RAW_COLUMNS, RawTables
from .sources.store import WarehouseStore, default_root


_SHARED: dict[tuple, Warehouse] = {}
_SHARED_LOCK = threading.Lock()


def _fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """(path, size, modification time) of every raw file: a listing, no data is read."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    entries = []
    for table in RAW_COLUMNS:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{table}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            entries.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(entries))


def warehouse(spark: SparkSession, data_dir: str, loaded_at=None) -> Warehouse:
    """A lazily built warehouse over the raw tables in ``data_dir``.

    Without an injected build time, reports in one session share one build
    per raw folder listing: each mart is computed once, stored under the
    session's checkpoint folder and read back by every report.  A changed
    listing (new or rewritten raw files) starts a new build.
    """
    spark = prepare(spark)
    if loaded_at is not None:
        return Warehouse.from_parquet(spark, data_dir, loaded_at)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), _fingerprint(spark, data_dir))
    with _SHARED_LOCK:
        if key not in _SHARED:
            _SHARED.clear()
            folder = f"{model_scratch(spark)}/{uuid.uuid4().hex}"
            _SHARED[key] = MaterializedWarehouse(RawTables.from_parquet(spark, data_dir), folder)
        return _SHARED[key]


ORDER_MARTS = ("fact_orders",)


def marts(spark: SparkSession, data_dir: str, names=MART_MODELS) -> Warehouse:
    """The shared warehouse with the named marts (and their parents) stored, each built once."""
    wh = warehouse(spark, data_dir)
    return wh.build(names) if isinstance(wh, MaterializedWarehouse) else wh


def model_scratch(spark: SparkSession) -> str:
    """Shared folder for stored intermediate marts: the session's checkpoint folder if named,
    else a folder under its warehouse root."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    base = named.rstrip("/") if named else f"{default_root(spark)}/_intermediate"
    return f"{base}/parcelmart-models"


def _publish(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Build, check and write the named models in order; return the last one as stored."""
    spark = prepare(spark)
    wh = PublishedWarehouse(RawTables.from_parquet(spark, data_dir), WarehouseStore(spark, default_root(spark)))
    return wh.publish_all(names)[names[-1]]


# Staging ----------------------------------------------------------------------------

def stg_customers(spark, data_dir):
    """Stage customer instances (city and state trimmed), check key and lengths, write staging.stg_customers."""
    return _publish(spark, data_dir, "stg_customers")


def stg_sellers(spark, data_dir):
    """Stage sellers (city and state trimmed), check key and lengths, write staging.stg_sellers."""
    return _publish(spark, data_dir, "stg_sellers")


def stg_orders(spark, data_dir):
    """Stage order headers (status trimmed, five timestamps parsed, unreached stages NULL), check and write."""
    return _publish(spark, data_dir, "stg_orders")


def stg_order_items(spark, data_dir):
    """Stage order lines (line number, shipping limit, price and freight typed), check the composite key, write."""
    return _publish(spark, data_dir, "stg_order_items")


def stg_products(spark, data_dir):
    """Stage products (blank category becomes 'unclassified', measures typed, names fixed), check and write."""
    return _publish(spark, data_dir, "stg_products")


def stg_product_category_translation(spark, data_dir):
    """Stage the category translation (names trimmed), check its case- and accent-blind key, write."""
    return _publish(spark, data_dir, "stg_product_category_translation")


def enforce_primary_key(spark, data_dir):
    """Key violations (NULL or repeated keys) of the six staged tables, before publishing."""
    wh = warehouse(spark, data_dir)
    frames = [key_violations(wh.model(name), c.key, name, c.blind_key) for name, c in CONTRACTS.items()]
    return reduce(DataFrame.unionByName, frames)


def enforce_not_null(spark, data_dir):
    """NULL counts of the required columns: order status and both category columns."""
    wh = warehouse(spark, data_dir)
    return (null_counts(wh.stg_orders, ["order_status"], "stg_orders")
            .unionByName(null_counts(wh.stg_products, ["product_category_name"], "stg_products"))
            .unionByName(null_counts(wh.dim_product, ["product_category"], "dim_product")))


def enforce_max_length(spark, data_dir):
    """Longest value and limit violations of every length-limited staged column."""
    wh = warehouse(spark, data_dir)
    frames = [length_report(wh.model(name), c.max_length, name) for name, c in CONTRACTS.items()]
    return reduce(DataFrame.unionByName, frames)


# Marts ----------------------------------------------------------------------------------

def dim_customer(spark, data_dir):
    """Build and write the person dimension: latest address per person, keyed by customer_unique_id order."""
    return _publish(spark, data_dir, "stg_customers", "stg_orders", "dim_customer")


def dim_seller(spark, data_dir):
    """Build and write the seller dimension, keyed by seller_id order."""
    return _publish(spark, data_dir, "stg_sellers", "dim_seller")


def dim_product(spark, data_dir):
    """Build and write the product dimension with English categories, keyed by product_id order."""
    return _publish(spark, data_dir, "stg_products", "stg_product_category_translation", "dim_product")


def dim_date(spark, data_dir):
    """Build and write the padded daily calendar covering every order and shipping-limit time."""
    return _publish(spark, data_dir, "stg_orders", "stg_order_items", "dim_date")


def fact_orders(spark, data_dir):
    """Build and write the order fact, keyed by (purchase time, order_id), with five date keys."""
    return _publish(spark, data_dir, "stg_customers", "stg_orders", "dim_customer", "fact_orders")


def fact_order_items(spark, data_dir):
    """Build and write the order-line fact and everything it depends on, in lineage waves."""
    return _publish(spark, data_dir, "stg_customers", "stg_sellers", "stg_orders", "stg_order_items",
                    "stg_products", "stg_product_category_translation", "dim_customer", "dim_seller",
                    "dim_product", "fact_orders", "fact_order_items")


def dim_customer_history(spark, data_dir):
    """Build and write each person's address history as validity intervals, one version per stretch of orders."""
    spark = prepare(spark)
    store = WarehouseStore(spark, default_root(spark))
    wh = PublishedWarehouse(RawTables.from_parquet(spark, data_dir), store)
    wh.publish_all(("stg_customers", "stg_orders"))
    return store.write(history.dim_customer_history(wh.stg_customers, wh.stg_orders), "marts", "dim_customer_history")


# Checks -----------------------------------------------------------------------------------

def check_dim_customer(spark, data_dir):
    """Grain, NULL and reconciliation counts of the person dimension."""
    wh = marts(spark, data_dir, ("dim_customer",))
    return checks.check_dim_customer(wh.dim_customer, wh.stg_customers)


def check_dim_date(spark, data_dir):
    """Size, key uniqueness, first and last day, and weekend count of the calendar."""
    return checks.check_dim_date(marts(spark, data_dir, ("dim_date",)).dim_date)


def check_dim_product(spark, data_dir):
    """Grain, NULL category, reconciliation and accounting of 'unclassified' products."""
    wh = marts(spark, data_dir, ("dim_product",))
    return checks.check_dim_product(wh.dim_product, wh.stg_products, wh.stg_product_category_translation)


def check_dim_seller(spark, data_dir):
    """Grain, NULL and reconciliation counts of the seller dimension."""
    wh = marts(spark, data_dir, ("dim_seller",))
    return checks.check_dim_seller(wh.dim_seller, wh.stg_sellers)


def check_fact_orders(spark, data_dir):
    """Grain, reconciliation, NULL rules and orphans of the order fact."""
    wh = marts(spark, data_dir, ("fact_orders", "dim_date"))
    return checks.check_fact_orders(wh.fact_orders, wh.stg_orders, wh.dim_customer, wh.dim_date)


def check_fact_orders_by_month(spark, data_dir):
    """The order fact's checks per purchase month, to find the month that a load broke."""
    wh = marts(spark, data_dir, ("fact_orders", "dim_date"))
    return checks.check_fact_orders_by_month(wh.fact_orders, wh.stg_orders, wh.dim_customer, wh.dim_date)


def check_fact_order_items(spark, data_dir):
    """Key, reconciliation, composite grain, NULL rules and orphans of the line fact."""
    wh = marts(spark, data_dir)
    return checks.check_fact_order_items(wh.fact_order_items, wh.stg_order_items, wh.fact_orders,
                                         wh.dim_seller, wh.dim_product, wh.dim_date)


def check_item_orphan_rows(spark, data_dir):
    """Lines whose shipping-limit date key has no calendar row."""
    wh = marts(spark, data_dir)
    return checks.check_item_orphan_rows(wh.fact_order_items, wh.dim_date)


def check_item_measures(spark, data_dir):
    """Minimum, maximum and mean of line price and freight."""
    return checks.check_item_measures(marts(spark, data_dir).fact_order_items)


def validate_checks(wh: Warehouse) -> DataFrame:
    """Every post-build check of ``wh`` as (model, check, observed, expected, passed)."""
    reports = [
        checks.check_report("dim_customer", checks.check_dim_customer(wh.dim_customer, wh.stg_customers), {
            "dropped_customers": checks.people_without_orders(wh.stg_customers, wh.stg_orders).scalar()}),
        checks.check_report("dim_date", checks.check_dim_date(wh.dim_date)),
        checks.check_report("dim_product", checks.check_dim_product(
            wh.dim_product, wh.stg_products, wh.stg_product_category_translation)),
        checks.check_report("dim_seller", checks.check_dim_seller(wh.dim_seller, wh.stg_sellers)),
        checks.check_report("fact_orders", checks.check_fact_orders(
            wh.fact_orders, wh.stg_orders, wh.dim_customer, wh.dim_date)),
        checks.check_report("fact_order_items", checks.check_fact_order_items(
            wh.fact_order_items, wh.stg_order_items, wh.fact_orders, wh.dim_seller, wh.dim_product,
            wh.dim_date)),
    ]
    return reduce(DataFrame.unionByName, reports)


def validate_warehouse(spark, data_dir):
    """Build the warehouse, then run every check and report each result with pass or fail."""
    spark = prepare(spark)
    store = WarehouseStore(spark, default_root(spark))
    wh = PublishedWarehouse(RawTables.from_parquet(spark, data_dir), store)
    wh.publish_all()
    return store.write(validate_checks(wh), "marts", "validation_report")


def quarantine_dropped_rows(spark, data_dir):
    """Write every order and line that the facts drop to marts.quarantined_rows, naming each missing parent."""
    wh = marts(spark, data_dir)
    rows = quarantine.quarantine_dropped_rows(wh.stg_orders, wh.stg_order_items, wh.fact_orders, wh.dim_seller, wh.dim_product)
    return WarehouseStore(wh.spark, default_root(wh.spark)).write(rows, "marts", "quarantined_rows")


# Analyses ---------------------------------------------------------------------------------

def _lead_times(wh: Warehouse) -> DataFrame:
    return analysis.seller_lead_times(wh.fact_order_items, wh.fact_orders)


def seller_lead_times(spark, data_dir):
    """Whole hours from purchase to carrier hand-off, once per (order, seller)."""
    return _lead_times(marts(spark, data_dir))


def seller_lead_time_percentiles(spark, data_dir, min_shipments: int = analysis.MIN_SHIPMENTS):
    """P50/P75/P90/P99 lead times per seller with enough shipments, worst tail first."""
    wh = marts(spark, data_dir)
    return analysis.seller_lead_time_percentiles(_lead_times(wh), wh.dim_seller, min_shipments)


def seller_state_lead_times(spark, data_dir, min_shipments: int = analysis.MIN_SHIPMENTS):
    """Lead-time percentiles per seller state, beside the state's typical seller."""
    wh = marts(spark, data_dir)
    return analysis.seller_state_lead_times(_lead_times(wh), wh.dim_seller, min_shipments)


def market_lead_time_percentiles(spark, data_dir):
    """Marketplace-wide lead-time percentiles over every observation."""
    return analysis.market_lead_time_percentiles(_lead_times(marts(spark, data_dir)))


def seller_lead_time_vs_market(spark, data_dir, min_shipments: int = analysis.MIN_SHIPMENTS):
    """Seller percentiles beside the market's, with seller-minus-market gaps."""
    wh = marts(spark, data_dir)
    lt = _lead_times(wh)
    return analysis.seller_lead_time_vs_market(
        analysis.seller_lead_time_percentiles(lt, wh.dim_seller, min_shipments),
        analysis.market_lead_time_percentiles(lt))


def customer_first_purchase(spark, data_dir):
    """Month of each person's first order that was not canceled or unavailable."""
    return analysis.customer_first_purchase(marts(spark, data_dir, ORDER_MARTS).fact_orders)


def customer_order_months(spark, data_dir):
    """Distinct months in which each person placed a counting order."""
    return analysis.customer_order_months(marts(spark, data_dir, ORDER_MARTS).fact_orders)


def cohort_retention(spark, data_dir, start: str = analysis.COHORT_START):
    """Active people per first-purchase cohort and month offset, as a share of the cohort."""
    fo = marts(spark, data_dir, ORDER_MARTS).fact_orders
    return analysis.cohort_retention(analysis.customer_first_purchase(fo), analysis.customer_order_months(fo),
                                     start)


def cohort_retention_wide(spark, data_dir, start: str = analysis.COHORT_START):
    """Cohort retention pivoted to one row per cohort, offsets 0 to 11."""
    return analysis.cohort_retention_wide(cohort_retention(spark, data_dir, start))


def daily_delivery_metrics(spark, data_dir, start: str = analysis.TREND_START):
    """Delivered orders and mean whole delivery days per purchase day."""
    return analysis.daily_delivery_metrics(marts(spark, data_dir, ORDER_MARTS).fact_orders, start)


def rolling_delivery_trends(spark, data_dir, start: str = analysis.TREND_START):
    """Volume-weighted 7-day, 30-day and overall delivery-time trends."""
    return analysis.rolling_delivery_trends(daily_delivery_metrics(spark, data_dir, start))


# Delivery diagnostics ----------------------------------------------------------------------

def lifecycle_stage_gaps(spark, data_dir):
    """Hours in approval, hand-off and transit, summarised per stage."""
    return delivery.lifecycle_stage_gaps(marts(spark, data_dir, ORDER_MARTS).fact_orders)


def zip_centroids(spark, data_dir):
    """One mean coordinate per zip prefix from de-duplicated geolocation points."""
    return delivery.zip_centroids(warehouse(spark, data_dir).raw["geolocation"])


def standard_addresses(spark, data_dir):
    """Each customer's and seller's zip prefix, city and state in one standard spelling."""
    raw = RawTables.from_parquet(prepare(spark), data_dir)
    return addresses.standard_addresses(raw["customers"], raw["sellers"], raw["geolocation"])


def delivery_by_route(spark, data_dir):
    """Delivery days by seller state, customer state and distance band."""
    wh = marts(spark, data_dir)
    return delivery.delivery_by_route(wh.fact_order_items, wh.fact_orders, wh.dim_seller, wh.stg_customers,
                                      delivery.zip_centroids(wh.raw["geolocation"]))


def top_sellers_by_category(spark, data_dir, n: int = delivery.TOP_SELLERS):
    """Top sellers by revenue per category under three tie rules, with cumulative share."""
    wh = marts(spark, data_dir)
    return delivery.top_sellers_by_category(wh.fact_order_items, wh.dim_product, wh.dim_seller, n)


def late_stage_attribution(spark, data_dir):
    """For each late order, the stage furthest above its median duration."""
    return delivery.late_stage_attribution(marts(spark, data_dir, ORDER_MARTS).fact_orders)


def order_delivery_status(spark, data_dir):
    """Per delivered order: delivery days, days against the estimate, lateness."""
    return delivery.order_delivery_status(marts(spark, data_dir, ORDER_MARTS).fact_orders)


def monthly_on_time_rate(spark, data_dir):
    """Share of delivered orders that arrived by their estimate, per purchase month."""
    return delivery.monthly_on_time_rate(order_delivery_status(spark, data_dir))


def seller_delivery_scorecard(spark, data_dir):
    """Per seller: orders, revenue, freight, lateness and lead-time percentiles."""
    wh = marts(spark, data_dir)
    return delivery.seller_delivery_scorecard(wh.fact_order_items, wh.fact_orders, wh.dim_seller,
                                              _lead_times(wh))


def category_delivery_times(spark, data_dir):
    """Delivery time and lateness per product category."""
    wh = marts(spark, data_dir)
    return delivery.category_delivery_times(wh.fact_order_items, wh.dim_product,
                                            delivery.order_delivery_status(wh.fact_orders), wh.fact_orders)


def review_score_by_delay(spark, data_dir):
    """Review count, mean score and one-star share per delivery-delay bucket."""
    wh = warehouse(spark, data_dir)
    return delivery.review_score_by_delay(wh.raw["order_reviews"], wh.stg_orders)


def payment_reconciliation(spark, data_dir):
    """Each order's line total against its payments, with a match status."""
    wh = warehouse(spark, data_dir)
    return delivery.payment_reconciliation(wh.stg_orders, wh.stg_order_items, wh.raw["order_payments"])


def busiest_purchase_days(spark, data_dir, n: int = delivery.BUSIEST_DAYS):
    """The days with the most orders placed (ties share a rank)."""
    return delivery.busiest_purchase_days(marts(spark, data_dir, ORDER_MARTS).fact_orders, n)


def delivery_completion_curve(spark, data_dir):
    """Share of each purchase month's orders delivered within so many days, orders under way included."""
    return delays.delivery_completion_curve(marts(spark, data_dir, ORDER_MARTS).fact_orders)


def delay_sources(spark, data_dir):
    """How much of each stage's variation sellers, categories, routes and months explain."""
    wh = marts(spark, data_dir)
    return delays.delay_sources(wh.fact_order_items, wh.fact_orders, wh.dim_seller, wh.dim_product, wh.stg_customers)


def seller_handoff_compliance(spark, data_dir):
    """Hand-offs after the shipping limit per seller, and the late deliveries that followed."""
    wh = marts(spark, data_dir)
    return delays.seller_handoff_compliance(wh.fact_order_items, wh.fact_orders, wh.dim_seller)


def stage_backlog(spark, data_dir):
    """Orders waiting in each fulfilment stage at the end of every day, and how many are overdue."""
    return backlog.stage_backlog(marts(spark, data_dir, ORDER_MARTS).fact_orders)


def return_after_delay(spark, data_dir, follow_up: int = delays.FOLLOW_UP_DAYS):
    """How many people buy again, by how late their first order came."""
    return delays.return_after_delay(marts(spark, data_dir, ORDER_MARTS).fact_orders, follow_up)


def _stored_features(wh: Warehouse, fact_orders: DataFrame, cutoff: str) -> DataFrame:
    """What is known of each order at purchase, stored, as training reads it many times."""
    features = predictions.order_features(wh.fact_order_items, fact_orders, wh.dim_seller, wh.dim_product, wh.stg_customers,
                                          delivery.zip_centroids(wh.raw["geolocation"]), cutoff)
    path = f"{model_scratch(wh.spark)}/{uuid.uuid4().hex}"
    features.write.parquet(path)
    return wh.spark.read.parquet(path)


def delivery_days_model(spark, data_dir, held_months: int = predictions.HELD_MONTHS):
    """Delivery days predicted at purchase for the orders of the last months, beside the promised and the actual days."""
    wh = marts(spark, data_dir)
    cutoff = predictions.cutoff_month(wh.fact_orders, held_months)
    features = _stored_features(wh, wh.fact_orders, cutoff)
    return predictions.predicted_delivery_days(features, predictions.fit_delivery_days(features, cutoff))


def late_delivery_risk_model(spark, data_dir, as_of: str | None = None):
    """How likely each order under way is to arrive after its estimate; ``as_of`` looks from an earlier moment."""
    wh = marts(spark, data_dir)
    orders = predictions.orders_known_at(wh.fact_orders, as_of)
    cutoff = predictions.cutoff_month(orders)
    features = _stored_features(wh, orders, cutoff)
    return predictions.late_delivery_risk(features, orders, predictions.fit_delivery_days(features, cutoff), as_of)


def delivery_days_error(spark, data_dir, held_months: int = predictions.HELD_MONTHS):
    """How many days the predicted and the promised delivery times are off, per month that the model hasn't seen."""
    return predictions.delivery_days_error(delivery_days_model(spark, data_dir, held_months))


# Profiles --------------------------------------------------------------------------------------

def _raw(spark, data_dir) -> dict:
    return profiling.raw_tables(RawTables.from_parquet(prepare(spark), data_dir))


def profile_row_count(spark, data_dir):
    """Rows of every raw table."""
    return profiling.profile_row_count(_raw(spark, data_dir))


def profile_key_uniqueness(spark, data_dir):
    """Total rows against distinct values of each raw table's first column."""
    return profiling.profile_key_uniqueness(_raw(spark, data_dir))


def profile_null_or_empty(spark, data_dir):
    """NULL and empty counts per raw column."""
    return profiling.profile_null_or_empty(_raw(spark, data_dir))


def profile_raw_layer(spark, data_dir):
    """Counts, NULLs, empties, blanks, distinct values and length range of every raw column."""
    return profiling.profile_raw_layer(_raw(spark, data_dir))


def profile_value_frequency(spark, data_dir, table: str = "sellers", column: str = "seller_state",
                            count_name: str = "seller_count"):
    """Case- and accent-blind histogram of a raw text column, most frequent first."""
    return profiling.profile_value_frequency(_raw(spark, data_dir)[table], column, count_name)


def profile_length_distribution(spark, data_dir, table: str = "sellers", column: str = "seller_zip_code_prefix",
                                length_name: str = "zip_length"):
    """Histogram of character lengths of a raw text column, shortest first."""
    return profiling.profile_length_distribution(_raw(spark, data_dir)[table], column, length_name)


def profile_casing_variants(spark, data_dir, table: str = "sellers", column: str = "seller_city",
                            lower_name: str = "city_lower"):
    """Raw text values spelled with more than one casing."""
    return profiling.profile_casing_variants(_raw(spark, data_dir)[table], column, lower_name)


# Approximate reports -----------------------------------------------------------------------------

def approx_seller_lead_time_percentiles(spark, data_dir, min_shipments: int = analysis.MIN_SHIPMENTS):
    """Per-seller lead-time percentiles from quantile sketches."""
    wh = marts(spark, data_dir)
    return approx.approx_seller_lead_time_percentiles(_lead_times(wh), wh.dim_seller, min_shipments)


def approx_market_lead_time_percentiles(spark, data_dir):
    """Marketplace lead-time percentiles from one merged sketch."""
    return approx.approx_market_lead_time_percentiles(_lead_times(marts(spark, data_dir)))


def approx_cohort_retention(spark, data_dir, start: str = analysis.COHORT_START):
    """Cohort retention with HyperLogLog counts of active people."""
    return approx.approx_cohort_retention(marts(spark, data_dir, ORDER_MARTS).fact_orders, start)


def approx_buyers_by_state(spark, data_dir):
    """Exact orders and approximate distinct buyers per state and purchase month."""
    wh = warehouse(spark, data_dir)
    return approx.approx_buyers_by_state(wh.stg_orders, wh.stg_customers)


def approx_heavy_sellers(spark, data_dir):
    """Sellers with at least 1% of order lines, from one bounded-memory pass."""
    return approx.approx_heavy_sellers(RawTables.from_parquet(prepare(spark), data_dir)["order_items"])


# Fulfilment sites ----------------------------------------------------------------------------------

def warehouse_site_clusters(spark, data_dir, k: int = sites.SITES):
    """k candidate fulfilment sites from order-weighted customer zip centroids."""
    wh = marts(spark, data_dir)
    points = sites.customer_demand(wh.fact_orders, wh.stg_customers, delivery.zip_centroids(wh.raw["geolocation"]))
    return sites.warehouse_site_clusters(points, k)
