"""Small gradient-boosted trees for a few thousand training rows; a fitted model is a few arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: the feature and bound of each inner node, and the leaves' log-odds."""

    base: float
    features: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        odds, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, bounds, leaves in zip(self.features, self.bounds, self.leaves):
            node = np.zeros(len(x), dtype=int)
            while len(x) and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > bounds[node])
            odds += leaves[node - len(features)]
        return 1 / (1 + np.exp(-odds))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Boost logistic loss; every split takes the feature and bound that lower it most."""
    inner = 2**depth - 1
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    cuts = [np.unique(column)[:-1] for column in x.T]
    cuts = [c if len(c) <= 24 else np.unique(np.quantile(c, np.linspace(0, 1, 24))) for c in cuts]
    model = BoostedTrees(base, np.zeros((trees, inner), int), np.zeros((trees, inner)), np.zeros((trees, inner + 1)))
    odds = np.full(len(y), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve, node = y - p, p * (1 - p), np.zeros(len(y), dtype=int)
        for at in range(inner):
            here = node == at
            g, h, best = slope[here], curve[here], 0.0
            for feature, bounds in enumerate(cuts):
                if not len(bounds):
                    continue
                right = x[here, feature][:, None] > bounds
                g1, h1 = g @ right, h @ right
                gain = g1**2 / (h1 + 1) + (g.sum() - g1) ** 2 / (h.sum() - h1 + 1)
                if gain.max() > best:
                    best = float(gain.max())
                    model.features[tree, at], model.bounds[tree, at] = feature, bounds[gain.argmax()]
            split = x[here, model.features[tree, at]] > model.bounds[tree, at]
            node[here] = 2 * at + 1 + split
        leaf = node - inner
        for k in range(inner + 1):
            model.leaves[tree, k] = rate * slope[leaf == k].sum() / (curve[leaf == k].sum() + 1)
        odds += model.leaves[tree, leaf]
    return model
