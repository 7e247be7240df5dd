"""Gradient-boosted decision trees for two classes, on arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete trees of one depth.  Node k has the children 2k + 1 (feature
    at most the limit) and 2k + 2; the last level holds the values."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, label: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
        """Newton boosting on the logistic loss.  Limits are chosen among
        quantiles of each feature, by counting gradients in bins."""
        n, width = rows.shape
        edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1], method="lower")) for f in range(width)]
        binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)])
        share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
        start = float(np.log(share / (1 - share)))
        odds, inner, found = np.full(n, start), 2**depth - 1, []
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-odds))
            slope, bend = label - chance, chance * (1 - chance)
            at, feature, limit = np.zeros(n, np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf)
            cut = np.full(inner, BINS)
            for level in range(depth):
                first, nodes = 2**level - 1, 2**level
                best = np.full(nodes, 1e-6)
                for f in range(width):
                    cell = (at - first) * BINS + binned[f]
                    g, h = (np.bincount(cell, w, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for w in (slope, bend))
                    total_g, total_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g**2 / (total_h + 1)
                    gain = gain[:, : len(edges[f])]
                    k = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(nodes), k] > best)
                    best[better] = gain[better, k[better]]
                    feature[first + better], cut[first + better], limit[first + better] = f, k[better], edges[f][k[better]]
                at = 2 * at + 1 + (binned[feature[at], np.arange(n)] > cut[at])
            leaf = at - inner
            value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
            odds += value[leaf]
            found.append((feature, limit, value))
        return cls(start, *(np.array(x) for x in zip(*found, strict=True)))

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of class 1 for each row."""
        total, every, inner = np.full(len(rows), self.start), np.arange(len(rows)), self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            at = np.zeros(len(rows), np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (rows[every, feature[at]] > limit[at])
            total += value[at - inner]
        return total
