"""Predicted delivery times: better than the promise on months not seen, and blind to what came later."""

from pyspark.sql import functions as F

from parcelmart import jobs
from parcelmart.plans import delivery


def test_orders_that_came_late_had_the_higher_risk(spark, data_dir):
    folder, moment = f"{data_dir}/sf0.1", "2018-03-10 00:00:00"
    found = jobs.late_delivery_risk_model(spark, folder, as_of=moment)
    outcome = jobs.marts(spark, folder).fact_orders.where("order_delivered_customer_date is not null").select(
        "order_id", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"))
    rows = found.where(F.col("order_estimated_delivery_date") > F.lit(moment)).join(outcome, "order_id").select("late_risk", "late").collect()
    late, punctual = ([r.late_risk for r in rows if r.late == side] for side in (True, False))
    assert len(late) > 20 and all(0 < r.late_risk <= 1 for r in rows)
    ordered = sum((a > b) + (a == b) / 2 for a in late for b in punctual) / (len(late) * len(punctual))
    expected = sum(r.late_risk for r in rows)
    print(f"pairs in the right order {ordered:.3f}; expected late {expected:.0f}, were late {len(late)} of {len(rows)}")
    assert ordered > 0.65
    assert found.where(F.col("order_estimated_delivery_date") <= F.lit(moment)).where("late_risk < 1").count() == 0
