"""Gradient-boosted trees for two classes, with monotonic constraints and flat node arrays.

Training is on one bounded in-memory sample: features are cut into quantile bins once, and each tree
grows level by level from histograms of gradients. A constrained feature may only split where the
child values keep its direction, and child values stay within the bounds their ancestors' splits set, so
the whole score is monotonic in that feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class FlatTrees:
    """Trees as complete binary heaps: node i has children 2i+1 (value <= cut) and 2i+2."""

    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # trees x inner nodes; infinity sends every row to the first child
    leaf: np.ndarray  # trees x leaves
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of features."""
        inner, total = self.feature.shape[1], np.full(len(rows), self.base)
        index = np.arange(len(rows))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (rows[index, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def _best_splits(grad: np.ndarray, hess: np.ndarray, low: np.ndarray, high: np.ndarray,
                 direction: np.ndarray, penalty: float, least: float) -> tuple[np.ndarray, ...]:
    """Best (feature, bin) of each node from histograms of nodes x features x bins; values of its children."""
    left_g, left_h = grad.cumsum(2), hess.cumsum(2)
    all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
    right_g, right_h = all_g - left_g, all_h - left_h
    bounds = low[:, None, None], high[:, None, None]
    left, right = (np.clip(-g / (h + penalty), *bounds) for g, h in ((left_g, left_h), (right_g, right_h)))
    whole = np.clip(-all_g / (all_h + penalty), *bounds)
    value = lambda g, h, w: -(g * w + 0.5 * (h + penalty) * w * w)
    gain = value(left_g, left_h, left) + value(right_g, right_h, right) - value(all_g, all_h, whole)
    legal = (left_h >= least) & (right_h >= least) & ((right - left) * direction[None, :, None] >= 0)
    gain = np.where(legal, gain, 0.0).reshape(len(grad), -1)
    best = gain.argmax(1)
    node = np.arange(len(grad))
    pick = lambda x: x.reshape(len(grad), -1)[node, best]
    return gain[node, best], best // grad.shape[2], best % grad.shape[2], pick(left), pick(right), whole[:, 0, 0]


def train(rows: np.ndarray, positive: np.ndarray, direction: np.ndarray, n_trees: int = 80, depth: int = 4,
          rate: float = 0.15, bins: int = 64, penalty: float = 1.0, least: float = 2.0) -> FlatTrees:
    """Fit log-loss trees. ``direction`` has +1 or -1 for features the score must rise or fall with, else 0."""
    positive = np.asarray(positive, float)
    share = np.clip(positive.mean() if len(positive) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner, n_features = 2 ** depth - 1, rows.shape[1]
    trees = FlatTrees(np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf),
                      np.zeros((n_trees, inner + 1)), base)
    if not len(rows):
        return trees
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1], method="lower")) for f in range(n_features)]
    binned = np.column_stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)])
    total = np.full(len(rows), base)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        grad, hess = chance - positive, chance * (1 - chance)
        node, value = np.zeros(len(rows), np.int64), np.zeros(1)
        low, high = np.full(1, -np.inf), np.full(1, np.inf)
        for level in range(depth):
            width = 2 ** level
            place = ((node[:, None] * n_features + np.arange(n_features)) * bins + binned).ravel()
            shape = (width, n_features, bins)
            histogram = [np.bincount(place, np.repeat(x, n_features), width * n_features * bins).reshape(shape)
                         for x in (grad, hess)]
            gain, feature, at, left, right, whole = _best_splits(*histogram, low, high, direction, penalty, least)
            splits = gain > 1e-9
            first = width - 1
            trees.feature[tree, first:first + width] = np.where(splits, feature, 0)
            trees.cut[tree, first:first + width] = [cuts[f][b] if s and b < len(cuts[f]) else np.inf
                                                    for s, f, b in zip(splits, feature, at)]
            left, right = np.where(splits, left, whole), np.where(splits, right, whole)
            middle, way = (left + right) / 2, np.where(splits, direction[feature], 0)
            value = np.column_stack([left, right]).ravel()
            low = np.column_stack([np.where(way < 0, middle, low), np.where(way > 0, middle, low)]).ravel()
            high = np.column_stack([np.where(way > 0, middle, high), np.where(way < 0, middle, high)]).ravel()
            node = 2 * node + (splits[node] & (binned[np.arange(len(rows)), feature[node]] > at[node]))
        trees.leaf[tree] = rate * value
        total += trees.leaf[tree][node]
    return trees
