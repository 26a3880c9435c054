"""Gradient-boosted trees for two classes, over features cut into bins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Each tree is complete: node ``k`` of a level leads to ``2k`` and ``2k + 1`` of the next."""

    features: np.ndarray  # trees x inner nodes
    limits: np.ndarray
    leaves: np.ndarray  # trees x leaves
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.ones(len(rows), np.int64)
            while node[0:1].sum() and node[0] < len(leaves):
                node = 2 * node + (rows[every, features[node]] > limits[node])
            total += leaves[node - len(leaves)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
    """Add trees that each follow the gradient of the log loss, with Newton steps as leaves."""
    n, d = rows.shape
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(d)]
    bins = np.column_stack([np.searchsorted(cuts[f], rows[:, f], side="left") for f in range(d)])
    mean = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3))
    model = BoostedTrees(
        np.zeros((trees, 1 << depth), np.int64), np.full((trees, 1 << depth), np.inf), np.zeros((trees, 1 << depth)), np.log(mean / (1 - mean))
    )
    odds = np.full(n, model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        pull, bend = labels - chance, chance * (1 - chance)
        node = np.ones(n, np.int64)
        for level in range(depth):
            size = 1 << level
            best = np.zeros(size)
            for f in range(d):
                cell = (node - size) * BINS + bins[:, f]
                g = np.bincount(cell, pull, size * BINS).reshape(size, BINS).cumsum(axis=1)
                h = np.bincount(cell, bend, size * BINS).reshape(size, BINS).cumsum(axis=1)
                whole_g, whole_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (whole_g - g) ** 2 / (whole_h - h + 1) - whole_g**2 / (whole_h + 1)
                gain = gain[:, : len(cuts[f])]
                if gain.shape[1]:
                    at = gain.argmax(axis=1)
                    value = gain[np.arange(size), at]
                    better = np.flatnonzero(value > best + 1e-9)
                    best[better] = value[better]
                    model.features[tree, size + better] = f
                    model.limits[tree, size + better] = cuts[f][at[better]]
            node = 2 * node + (rows[np.arange(n), model.features[tree, node]] > model.limits[tree, node])
        leaf = node - (1 << depth)
        step = rate * np.bincount(leaf, pull, 1 << depth) / (np.bincount(leaf, bend, 1 << depth) + 1)
        model.leaves[tree] = step
        odds += step[leaf]
    return model
