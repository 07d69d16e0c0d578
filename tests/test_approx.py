"""Approximate reports stay within their stated error bounds of exact brute-force answers."""

import math
from collections import Counter

import pytest

from parcelmart import jobs


def _positions(sorted_vals, v):
    first = sorted_vals.index(v) + 1
    return first, first + sorted_vals.count(v) - 1


def _acceptable(vals, got, p, tol):
    """``got`` is observed and its positions lie within ``tol`` of the exact rule's positions."""
    vals = sorted(vals)
    n = len(vals)
    if got not in vals:
        return False
    exact = None
    if n > 1:
        hits = [v for v in vals if 100 * sum(1 for w in vals if w < v) >= p * (n - 1)]
        exact = min(hits) if hits else None
    lo, hi = _positions(vals, exact) if exact is not None else (math.ceil(p * n / 100),) * 2
    g_lo, g_hi = _positions(vals, got)
    gap = max(0, lo - g_hi, g_lo - hi)
    return gap <= tol


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_seller_percentiles_within_rank_bound(spark, folder):
    obs = {}
    for r in jobs.seller_lead_times(spark, folder).collect():
        obs.setdefault(r.seller_sk, []).append(r.lead_time_hours)
    wh = jobs.warehouse(spark, folder)
    ids = {r.seller_id: r.seller_sk for r in wh.dim_seller.collect()}
    got = jobs.approx_seller_lead_time_percentiles(spark, folder).collect()
    exact_ids = {r.seller_id for r in jobs.seller_lead_time_percentiles(spark, folder).collect()}
    assert {r.seller_id for r in got} == exact_ids
    for r in got:
        vals = obs[ids[r.seller_id]]
        assert r.total_shipments == len(vals)
        for p in (50, 75, 90, 99):
            assert _acceptable(vals, getattr(r, f"p{p}"), p, max(1, 0.01 * len(vals))), (r.seller_id, p)


def test_market_percentiles_within_rank_bound(spark, folder):
    vals = sorted(r.lead_time_hours for r in jobs.seller_lead_times(spark, folder).collect())
    row = jobs.approx_market_lead_time_percentiles(spark, folder).first()
    n = len(vals)
    for p in (50, 75, 90, 99):
        got = getattr(row, f"market_p{p}")
        lo, hi = _positions(vals, got)
        target = math.ceil(p * n / 100)
        assert max(0, target - hi, lo - target) <= max(1, 0.001 * n)


def _close(approx_value, exact_value):
    return abs(approx_value - exact_value) <= (3 if exact_value < 100 else 0.03 * exact_value)


def test_cohort_counts_within_three_percent(spark, folder):
    exact = {(r.cohort_month, r.months_since_first): r for r in jobs.cohort_retention(spark, folder).collect()}
    got = {(r.cohort_month, r.months_since_first): r for r in jobs.approx_cohort_retention(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, r in got.items():
        assert _close(r.active_customers, exact[k].active_customers) and _close(r.cohort_size, exact[k].cohort_size)
        if k[1] == 0:
            assert str(r.retention_percentage) == "100.00"


def test_buyers_by_state_within_three_percent(spark, folder):
    wh = jobs.warehouse(spark, folder)
    people = {r.customer_id: (r.customer_unique_id, r.customer_state.strip().upper())
              for r in wh.stg_customers.collect()}
    orders, buyers = Counter(), {}
    for o in wh.stg_orders.collect():
        if o.customer_id not in people:
            continue
        uid, state = people[o.customer_id]
        key = (state, o.order_purchase_timestamp.strftime("%Y-%m-01"))
        orders[key] += 1
        buyers.setdefault(key, set()).add(uid)
    got = {(r.state, r.purchase_month): r for r in jobs.approx_buyers_by_state(spark, folder).collect()}
    assert set(got) == set(orders)
    for k, r in got.items():
        assert r.orders == orders[k] and _close(r.buyers, len(buyers[k]))


def test_heavy_sellers_bounds(spark, folder):
    lines = Counter(r.seller_id for r in jobs.warehouse(spark, folder).raw["order_items"].select("seller_id").collect())
    n = sum(lines.values())
    got = {r.seller_id: r.estimated_lines for r in jobs.approx_heavy_sellers(spark, folder).collect()}
    for seller, count in lines.items():
        if count >= 0.01 * n:
            assert seller in got
    for seller, est in got.items():
        assert lines[seller] >= 0.009 * n and abs(est - lines[seller]) <= 0.001 * n


def test_heavy_hitter_bounds_hold_with_fewer_counters_than_items(spark):
    from parcelmart.operators.sketches import heavy_hitters

    # Made-up items: one holds a third of the rows, a few hold 5-8%, many are rare.
    rows = ["hot"] * 3000 + [f"mid{i}" for i in range(4) for _ in range(450 + 100 * i)]
    rows += [f"rare{i}" for i in range(2400) for _ in range(1)]
    rows += [f"tail{i % 300}" for i in range(1000)]
    truth = Counter(rows)
    n = len(rows)
    df = spark.createDataFrame([(r,) for r in rows], "seller_id string").repartition(6)
    support, slack = 0.05, 0.02  # 350 items are tracked, far fewer than there are
    got = {r.item: r.estimate for r in heavy_hitters(df, "seller_id", support, slack).collect()}
    for item, count in truth.items():
        if count >= support * n:
            assert item in got
    for item, est in got.items():
        assert truth[item] >= (support - slack) * n
        assert abs(est - truth[item]) <= slack * n
