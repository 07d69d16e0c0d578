"""The order fact's checks per month: they add up to the whole, and a fault shows in its month."""

import datetime as dt

from pyspark.sql import functions as F

from parcelmart import jobs
from parcelmart.plans import checks


def test_months_add_up_to_the_whole(spark, data_dir):
    whole = jobs.check_fact_orders(spark, f"{data_dir}/sf0.001").first().asDict()
    months = jobs.check_fact_orders_by_month(spark, f"{data_dir}/sf0.001")
    assert months.select([F.sum(c).alias(c) for c in whole]).first().asDict() == whole
    assert months.where("keys_in_other_months <> 0 or diff <> 0").count() == 0


def test_a_fault_shows_in_its_month(spark):
    day = lambda month: dt.datetime(2018, month, 5)
    # Made-up orders: one was loaded into February again, March is missing, one has no purchase time.
    columns = ("order_sk long, order_id string, customer_id string, customer_sk long, order_status string, purchase_date_sk long, "
               "estimated_delivery_date_sk long, approved_date_sk long, delivered_carrier_date_sk long, delivered_customer_date_sk long, "
               "order_purchase_timestamp timestamp_ntz, order_estimated_delivery_date timestamp_ntz, order_approved_at timestamp_ntz, "
               "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz")
    row = lambda sk, key, at, person=1: (sk, key, "c", person, "shipped", 20180105, 20180105, None, None, None, at, day(1), None, None, None)
    fact = spark.createDataFrame([row(1, "a", day(1)), row(2, "b", day(1), 9), row(3, "a", day(2)), row(4, "d", None)], columns)
    source = spark.createDataFrame([("a", day(1)), ("b", day(1)), ("c", day(3)), ("d", None)], "order_id string, order_purchase_timestamp timestamp_ntz")
    people, days = spark.createDataFrame([(1,)], "customer_sk long"), spark.createDataFrame([(20180105,)], "date_sk long")
    found = checks.check_fact_orders_by_month(fact, source, people, days).collect()
    assert {r.purchase_month: (r.source_orders, r.marts_orders, r.diff, r.orphan_count, r.keys_in_other_months) for r in found} == {
        "2018-01-01": (2, 2, 0, 1, 1), "2018-02-01": (0, 1, -1, 0, 1), "2018-03-01": (1, 0, 1, 0, 0), None: (1, 1, 0, 0, 0)}
