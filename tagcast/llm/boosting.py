"""Histogram gradient-boosted trees for a yes/no label, in numpy.

All trees have the same depth and are stored as flat arrays, so that a batch
of rows walks down all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Node ``k`` of a tree goes to ``2k+1``, or to ``2k+2`` where ``feature > threshold``."""

    features: np.ndarray    # trees x inner nodes
    thresholds: np.ndarray  # trees x inner nodes
    leaves: np.ndarray      # trees x leaves
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        trees, inner = self.features.shape
        tree = np.arange(trees)
        node = np.zeros((len(rows), trees), dtype=np.int64)
        for _ in range(int(np.log2(inner + 1))):
            values = np.take_along_axis(rows, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return 1 / (1 + np.exp(-self.base - self.leaves[tree, node - inner].sum(axis=1)))


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
                      bins: int = 64, penalty: float = 1.0, least_weight: float = 2.0) -> BoostedTrees:
    """Fit by Newton steps on the logistic loss.

    ``penalty`` is the L2 penalty of leaf values; ``least_weight`` the smallest
    sum of second derivatives on either side of a split. Without rows, or with
    one label only, the result gives everything the smoothed share of ones.
    """
    count, width = rows.shape
    share = (labels.sum() + 0.5) / (count + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    model = BoostedTrees(np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), base)
    if not count or labels.min() == labels.max():
        return model
    edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins, method="lower")) for column in rows.T]
    binned = np.column_stack([np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)])
    cell = binned + np.arange(width) * bins
    score = np.full(count, base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = chance - labels, chance * (1 - chance)
        node = np.zeros(count, dtype=np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            place = ((node - first)[:, None] * (width * bins) + cell).ravel()
            slopes, weights = (np.bincount(place, np.repeat(x, width), nodes * width * bins)
                               .reshape(nodes, width, bins).cumsum(axis=2) for x in (slope, weight))
            all_slopes, all_weights = slopes[:, :, -1:], weights[:, :, -1:]
            gain = (slopes ** 2 / (weights + penalty) + (all_slopes - slopes) ** 2 / (all_weights - weights + penalty)
                    - all_slopes ** 2 / (all_weights + penalty))
            gain[(weights < least_weight) | (all_weights - weights < least_weight)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            useful = gain.reshape(nodes, -1).max(axis=1) > 1e-9
            for k in np.flatnonzero(useful):
                feature, cut = divmod(int(best[k]), bins)
                model.features[tree, first + k], model.thresholds[tree, first + k] = feature, edges[feature][cut]
            above = rows[np.arange(count), model.features[tree, node]] > model.thresholds[tree, node]
            node = 2 * node + 1 + above
        leaf = node - inner
        values = -rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + penalty)
        model.leaves[tree] = values
        score += values[leaf]
    return model
