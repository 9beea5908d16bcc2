"""Histogram gradient-boosted trees kept in flat arrays.

Training works on a table that fits one process (a bounded sample, or rows that
Spark has summed up, with their counts as weights). Scoring walks all trees of
a batch of rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of one depth: a row goes right at a node if its feature exceeds the threshold."""

    base: float
    depth: int
    feature: np.ndarray  # trees x inner nodes, level by level
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves

    def margin(self, x: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        for level in range(self.depth):
            at = node + (2**level - 1)
            node = 2 * node + (np.take_along_axis(x, self.feature[trees, at], 1) > self.threshold[trees, at])
        return self.base + self.value[trees, node].sum(1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x))


def fit_forest(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, *, trees: int = 80, depth: int = 4,
    rate: float = 0.12, bins: int = 64, l2: float = 1.0, least: float = 2.0,
) -> Forest:
    """Logistic boosting. Without rows the forest says 0.5; with one class it says nearly that class."""
    weight = np.ones(len(y)) if weight is None else weight.astype(float)
    share = (float(weight @ y) + 0.5) / (float(weight.sum()) + 1.0)
    base = float(np.log(share / (1 - share)))
    inner, width = 2**depth - 1, x.shape[1]
    if len(y) == 0 or y.min() == y.max():
        return Forest(base, depth, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, 2**depth)))
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(width)]
    binned = [np.searchsorted(cuts[f], x[:, f], side="left") for f in range(width)]
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value, margin = np.zeros((trees, 2**depth)), np.full(len(y), base)
    for t in range(trees):
        p = sigmoid(margin)
        slope, curve = weight * (y - p), weight * p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            k = 2**level
            best = np.full(k, 1e-9)
            for f in range(width):
                size = len(cuts[f]) + 1
                cell = node * size + binned[f]
                g = np.bincount(cell, slope, k * size).reshape(k, size).cumsum(1)
                h = np.bincount(cell, curve, k * size).reshape(k, size).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
                gain[(h < least / 4) | (h_all - h < least / 4)] = 0
                gain = gain[:, :-1]
                if not gain.size:
                    continue
                cut = gain.argmax(1)
                top = gain[np.arange(k), cut]
                better = np.flatnonzero(top > best)
                best[better] = top[better]
                feature[t, k - 1 + better], threshold[t, k - 1 + better] = f, cuts[f][cut[better]]
            at = k - 1 + node
            node = 2 * node + (x[np.arange(len(y)), feature[t, at]] > threshold[t, at])
        value[t] = rate * np.bincount(node, slope, 2**depth) / (np.bincount(node, curve, 2**depth) + l2)
        margin += value[t, node]
    return Forest(base, depth, feature, threshold, value)
