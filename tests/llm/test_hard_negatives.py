"""Hard negatives against scoring every pair, on vectors made up for the tests."""

import math
import random

import numpy as np
import pytest

from parcelmart.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string, anchor_id string"


def by_hand(rows, anchors):
    usable = [(i, lab, [math.floor(256 * x) for x in v]) for i, lab, v in rows
              if None not in (i, lab, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, lab, v in (r for r in usable if r[0] in anchors):
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i)
        for top, j in [(-s, j) for s, j, other in scores if other == lab][:5]:
            window = [(-s, k) for s, k, other in scores if other != lab and 80 * top <= 100 * -s <= 100 * top]
            found += [(i, j, rank, k, top, s) for rank, (s, k) in enumerate(window[:5], 1)]
    return found


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_equal_scoring_every_pair(spark, spread):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 6))
    rows = [(k, int(pick.integers(4)), (centres[k % 12] * (1 + k % 3) + spread * pick.normal(size=6)).tolist()) for k in range(900)]
    rows += [(1000 + k, k % 3, rows[7][2]) for k in range(300)]  # copies of one vector
    rows += [(2000, None, rows[0][2]), (2001, 1, None), (2002, 1, [None] * 6), (2003, 1, [math.nan] * 6), (None, 1, rows[0][2]),
             (2005, 1, [math.inf] + [0.0] * 5), (2006, 2, rows[0][2][:3]), (2007, 2, []), (2008, 1, [0.0] * 6)]
    anchors = {*range(0, 900, 9), 1000, 1001, *range(2000, 2009)}
    expected = by_hand(rows, anchors)
    docs = table(spark, rows)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hard_negatives, "LEAF_ROWS", 8)
        found = hard_negatives.hard_negatives(docs, docs.where(docs.vec_id.isin(*anchors))).collect()
    assert len(expected) > 1000 and sorted(map(tuple, found)) == sorted(expected)


def test_clusters_let_a_search_pass_over_most_leaves():
    pick = np.random.default_rng(4)
    vectors = np.floor(256 * (np.repeat(pick.normal(size=(40, 8)) * 9, 100, axis=0) + 0.02 * pick.normal(size=(4000, 8)))).astype(np.int64)
    tree = hard_negatives.CoverTree.build(np.arange(4000), np.zeros(4000, np.int64), vectors)
    search = hard_negatives.Search(np.array([5]), np.array([0]), vectors[5:6], True, 5)
    seen, score = [], search._score
    search._score = lambda tree, start, end, who: (seen.append(end - start), score(tree, start, end, who))
    search.visit(tree)
    best = np.argsort(-(vectors @ vectors[5]), kind="stable")
    assert search.id.tolist() == [k for k in best if k != 5][:5] and sum(seen) < 1000


def test_large_components_and_empty_tables(spark):
    rows = [(k, k % 2, [float(2 ** 21 + random.Random(k).randrange(10 ** 6)), float(k)]) for k in range(30)]
    docs = table(spark, rows)
    assert sorted(map(tuple, hard_negatives.hard_negatives(docs, docs.where("vec_id < 4")).collect())) == sorted(by_hand(rows, {0, 1, 2, 3}))
    none = docs.where("false")
    assert hard_negatives.hard_negatives(none, none).count() == hard_negatives.hard_negatives(none, docs).count() == 0
