"""Small hand-built inputs with known answers.

Every order, customer, product and payment row here is made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelmart.functions.numeric import ratio_half_away
from parcelmart.functions.time import whole_days, whole_hours
from parcelmart.operators.keys import with_dense_key
from parcelmart.plans import analysis, delivery, profiling
from parcelmart.plans.warehouse import Warehouse

from .conftest import make_raw


def _hex(i, prefix="a"):
    return f"{prefix}{i:031x}"


def rank_rule(values, p):
    """Brute force: smallest v with (#values below v) / (n - 1) >= p / 100."""
    n = len(values)
    if n <= 1:
        return None
    hits = [v for v in values if 100 * sum(1 for w in values if w < v) >= p * (n - 1)]
    return min(hits) if hits else None


def test_whole_units_truncate_toward_zero_in_any_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [("2017-01-01 10:50:00", "2017-01-01 12:10:00"), ("2017-01-01 12:10:00", "2017-01-01 10:50:00"),
             ("2017-10-15 00:30:00", "2017-10-15 05:30:00"), ("2017-01-01 23:00:00", "2017-01-03 01:00:00")],
            "a string, b string").select(F.col("a").cast("timestamp_ntz").alias("a"),
                                         F.col("b").cast("timestamp_ntz").alias("b"))
        rows = df.select(whole_hours("a", "b").alias("h"), whole_days("a", "b").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.h for r in rows] == [1, -1, 5, 26]
    assert rows[3].d == 1


def test_ratio_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (2, 3), (0, 5), (1, 0)], "n long, d long")
    got = [r.x for r in df.select(ratio_half_away("n", "d", 2).alias("x")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.67"), Decimal("0.00"), None]


def test_dense_keys_are_one_to_n_in_order(spark):
    rng = random.Random(3)
    ids = rng.sample(range(10 ** 6), 2000)
    df = spark.createDataFrame([(i % 17, f"{i:08d}") for i in ids], "g int, k string").repartition(5)
    keyed = with_dense_key(df, "sk", ["k"], ranges=7).collect()
    by_key = sorted(keyed, key=lambda r: r.k)
    assert [r.sk for r in by_key] == list(range(1, len(ids) + 1))


def _order(i, purchase, status="delivered", approved="", carrier="", delivered="", estimate="2018-02-01 00:00:00",
           customer=None):
    return (_hex(i, "o"), customer or _hex(i, "c"), status, purchase, approved, carrier, delivered, estimate)


def test_calendar_bounds_and_padding(spark):
    raw = make_raw(spark, order_headers=[_order(1, "2018-01-01 10:00:00", estimate="2018-01-03 12:00:00")],
                   order_items=[(_hex(1, "o"), "1", _hex(1, "p"), _hex(1, "s"), "2018-01-02 00:00:00", "1.00", "0.00")])
    rows = Warehouse(raw, "2020-01-01 00:00:00").dim_date.orderBy("date_value").collect()
    assert len(rows) == 64
    assert rows[0].date_value == dt.datetime(2017, 12, 2, 10) and rows[-1].date_value == dt.datetime(2018, 2, 3, 10)
    raw = make_raw(spark, order_headers=[_order(1, "2018-01-01 10:00:00", estimate="2018-01-03 10:00:00")],
                   order_items=[(_hex(1, "o"), "1", _hex(1, "p"), _hex(1, "s"), "2018-01-02 00:00:00", "1.00", "0.00")])
    rows = Warehouse(raw, "2020-01-01 00:00:00").dim_date.orderBy("date_value").collect()
    assert len(rows) == 63 and rows[-1].date_value == dt.datetime(2018, 2, 2, 10)
    first = rows[0]
    assert (first.day_name, first.month_name, first.day_of_week, first.is_weekend) == ("Saturday", "December", 6, 1)


def test_latest_address_breaks_ties_by_greater_order_id(spark):
    person = _hex(9, "u")
    raw = make_raw(
        spark,
        order_headers=[_order(1, "2018-01-01 10:00:00", customer=_hex(1, "c")),
                       _order(2, "2018-01-01 10:00:00", customer=_hex(2, "c"))],
        customers=[(_hex(1, "c"), person, "01000", "first", "SP"), (_hex(2, "c"), person, "02000", "second", "RJ"),
                   (_hex(3, "c"), _hex(8, "u"), "03000", "never ordered", "MG")])
    rows = Warehouse(raw).dim_customer.collect()
    assert [(r.customer_sk, r.customer_city, r.customer_state) for r in rows] == [(1, "second", "RJ")]


def test_blank_and_untranslated_categories_are_unclassified(spark):
    raw = make_raw(
        spark,
        products=[(_hex(1, "p"), "", "", "", "", "1", "2", "3", "4"), (_hex(2, "p"), "  ", "", "", "", "", "", "", ""),
                  (_hex(3, "p"), "promo", "1", "2", "3", " 5", "6", "7", "8"),
                  (_hex(4, "p"), "Jardineria", "1", "2", "3", "0", "6", "7", "8"),
                  (_hex(5, "p"), None, "", "", "", "1", "1", "1", "1")],
        category_names=[("jardinería ", "garden")])
    wh = Warehouse(raw)
    got = {r.product_id[-1]: (r.product_category, r.product_weight_g) for r in wh.dim_product.collect()}
    assert got == {"1": ("unclassified", 1), "2": ("unclassified", None), "3": ("unclassified", 5),
                   "4": ("garden", 0), "5": ("unclassified", 1)}


def test_profiles_respect_collation_rules(spark):
    # Made-up seller rows for the test.
    sellers = spark.createDataFrame(
        [(_hex(i, "s"), "01000", city, st) for i, (city, st) in enumerate(
            [("são paulo", "SP"), ("Sao Paulo", "sp"), ("sao paulo", " SP"), ("rio", None)])],
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")
    freq = profiling.profile_value_frequency(sellers, "seller_city", "seller_count").collect()
    assert (freq[0].seller_city, freq[0].seller_count) == ("Sao Paulo", 3)
    casing = profiling.profile_casing_variants(sellers, "seller_city", "city_lower").collect()
    assert [(r.city_lower, r.casing_variants, r.variants) for r in casing] == [
        ("sao paulo", 2, "Sao Paulo | sao paulo")]
    states = {r.seller_state: r.seller_count
              for r in profiling.profile_value_frequency(sellers, "seller_state", "n").withColumnRenamed(
                  "n", "seller_count").collect()}
    assert states == {"SP": 2, " SP": 1, None: 1}


def test_blank_optional_time_is_null_but_blank_purchase_fails(spark):
    raw = make_raw(spark, order_headers=[_order(1, "2018-01-01 10:00:00", approved="")])
    assert Warehouse(raw).stg_orders.first().order_approved_at is None
    raw = make_raw(spark, order_headers=[_order(1, "")])
    with pytest.raises(Exception, match="cannot parse|CANNOT_PARSE|cast"):
        Warehouse(raw).stg_orders.collect()


def _cohort_raw(spark):
    people = {"A": ["2017-01-05", "2017-01-20", "2017-03-02"], "B": ["2017-01-31", "2017-02-01 canceled"],
              "C": ["2017-01-10 shipped"], "D": ["2016-12-15", "2017-01-15"],
              "E": ["2017-01-03 unavailable", "2017-02-10"]}
    orders, customers, i = [], [], 0
    for p, days in people.items():
        for d in days:
            i += 1
            day, _, status = d.partition(" ")
            orders.append(_order(i, f"{day} 12:00:00", status=status or "delivered"))
            customers.append((_hex(i, "c"), p * 32, "01000", "x", "SP"))
    return make_raw(spark, order_headers=orders, customers=customers)


def test_cohort_example(spark):
    fo = Warehouse(_cohort_raw(spark)).fact_orders
    long = analysis.cohort_retention(analysis.customer_first_purchase(fo), analysis.customer_order_months(fo))
    assert [tuple(r) for r in long.collect()] == [
        ("2017-01-01", 0, 3, 3, Decimal("100.00")), ("2017-01-01", 2, 1, 3, Decimal("33.33")),
        ("2017-02-01", 0, 1, 1, Decimal("100.00"))]
    wide = analysis.cohort_retention_wide(long).collect()
    assert wide[0].m1_pct is None and wide[0].m2_pct == Decimal("33.33")


def test_rolling_trend_example(spark):
    orders, i = [], 0
    for day, days_list in [("2017-01-01", [10, 10, 11]), ("2017-01-07", [20]), ("2017-01-08", [4, 5])]:
        for d in days_list:
            i += 1
            purchase = dt.datetime.fromisoformat(f"{day} 08:00:00")
            delivered = purchase + dt.timedelta(days=d, hours=1)
            orders.append(_order(i, str(purchase), delivered=str(delivered)))
    customers = [(_hex(k, "c"), _hex(k, "u"), "01000", "x", "SP") for k in range(1, i + 1)]
    fo = Warehouse(make_raw(spark, order_headers=orders, customers=customers)).fact_orders
    rows = analysis.rolling_delivery_trends(analysis.daily_delivery_metrics(fo)).orderBy("purchase_date").collect()
    got = [(str(r.avg_delivery_days), str(r.rolling_7d_avg), str(r.rolling_30d_avg), str(r.overall_avg)) for r in rows]
    assert got == [("10.3", "10.3", "10.3", "10.0"), ("20.0", "12.7", "12.7", "10.0"), ("4.5", "9.7", "10.0", "10.0")]


def test_payment_reconciliation_statuses(spark):
    raw = make_raw(
        spark,
        order_headers=[_order(1, "2018-01-01 10:00:00"), _order(2, "2018-01-01 10:00:00"),
                       _order(3, "2018-01-01 10:00:00")],
        order_items=[(_hex(1, "o"), "1", "p", "s", "2018-01-02 00:00:00", "10.00", "1.00"),
                     (_hex(2, "o"), "1", "p", "s", "2018-01-02 00:00:00", "10.00", "1.00"),
                     (_hex(4, "o"), "1", "p", "s", "2018-01-02 00:00:00", "3.00", "0.00")],
        order_payments=[(_hex(1, "o"), "1", "voucher", "1", "5.00"), (_hex(1, "o"), "3", "credit_card", "2", "6.01"),
                        (_hex(2, "o"), "1", "credit_card", "1", "20.00"), (_hex(5, "o"), "1", "voucher", "1", "1.00")])
    wh = Warehouse(raw)
    got = {r.order_id[-1]: (r.status, r.payment_rows) for r in
           delivery.payment_reconciliation(wh.stg_orders, wh.stg_order_items, wh.raw["order_payments"]).collect()}
    assert got == {"1": ("match", 2), "2": ("mismatch", 1), "3": ("no_payments", 0), "4": ("no_payments", 0),
                   "5": ("no_items", 1)}


def test_dense_keys_on_a_hot_timestamp_stay_dense_and_balanced(spark):
    # A third of all orders share one purchase instant; the rest are spread out.
    hot = dt.datetime(2017, 11, 24, 10, 0, 0)
    rows = [(hot, f"o{i:06d}") for i in range(1000)]
    rows += [(hot + dt.timedelta(minutes=i), f"p{i:06d}") for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, id string").repartition(3)
    keyed = with_dense_key(df, "sk", ["t", "id"], ranges=8)
    got = sorted((r.t, r.id, r.sk) for r in keyed.collect())
    assert [sk for _, _, sk in got] == list(range(1, len(rows) + 1))
    # The hot instant is split across files of the stored copy: none holds much more than its share.
    stored = spark.read.parquet(*keyed.inputFiles())
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) >= 7 and max(sizes) <= 2 * len(rows) / 8


def test_dense_keys_order_null_fields_first(spark):
    rows = [(None, "b"), ("x", None), ("x", "a"), (None, "a"), ("y", "c")] + [(f"k{i:03d}", "z") for i in range(60)]
    df = spark.createDataFrame(rows, "a string, b string")
    keyed = with_dense_key(df, "sk", ["a", "b"], ranges=4).orderBy("sk").collect()
    expected = sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))
    assert [(r.a, r.b) for r in keyed] == expected
