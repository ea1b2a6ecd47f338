"""Histogram gradient-boosted trees for a yes-or-no label, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees as arrays of one row per tree and one entry per node; node ``i`` leads to ``2i+1`` and ``2i+2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, line = np.full(len(rows), self.base), np.arange(len(rows))
        depth = int(np.log2(self.value.shape[1] + 1)) - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[line, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, *, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, ridge: float = 2.0, least: int = 10) -> Trees:
    """Fit trees to ``labels`` (0 or 1), each splitting on binned statistics where the loss falls most.

    Without rows, or with one label only, every prediction is that label's smoothed share.
    """
    count, width = len(rows), rows.shape[1]
    share = (labels.sum() + 0.5) / (count + 1)
    nodes = 2 ** (depth + 1) - 1
    out = Trees(float(np.log(share / (1 - share))), np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes)))
    if not 0 < labels.sum() < count:
        return out
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(width)], axis=1)
    score = np.full(count, out.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            best, choice = np.zeros(many), np.zeros((many, 2), np.int64)
            for f in range(width):
                cell = (node - first) * bins + binned[:, f]
                g, h, n = (np.bincount(cell, w, many * bins).reshape(many, bins).cumsum(axis=1) for w in (slope, bend, None))
                left, right = n[:, :-1], n[:, -1:] - n[:, :-1]
                gain = g[:, :-1] ** 2 / (h[:, :-1] + ridge) + (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain[(left < least) | (right < least)] = 0
                at = gain.argmax(axis=1)
                top = gain[np.arange(many), at]
                better = top > best + 1e-9
                best[better], choice[better] = top[better], np.stack([np.full(many, f), at], axis=1)[better]
            for k in np.flatnonzero(best > 0):
                out.feature[t, first + k], out.threshold[t, first + k] = choice[k, 0], edges[choice[k, 0]][choice[k, 1]]
            node = 2 * node + 1 + (rows[np.arange(count), out.feature[t, node]] > out.threshold[t, node])
        first = 2**depth - 1
        g, h = np.bincount(node - first, slope, first + 1), np.bincount(node - first, bend, first + 1)
        out.value[t, first:] = rate * g / (h + ridge)
        score += out.value[t, node]
    return out
