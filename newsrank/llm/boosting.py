"""Small gradient-boosted trees for a two-class problem, fitted on one machine."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of ``depth`` levels, each fitted to what the ones before leave of the labels."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3):
        self.start = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
        self.depth, self.trees = depth, []
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 17)[:-1])) for c in x.T]
        score = np.full(len(y), self.start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(x, y - p, p * (1 - p), cuts, depth, rate)
            self.trees.append(tree)
            score += self._values(tree, x)

    def _grow(self, x, gradient, weight, cuts, depth, rate):
        """(feature, cut, tree up to it, tree above) or a leaf's value."""
        total, size = gradient.sum(), weight.sum() + 1.0
        best = (total**2 / size + 1e-6, None, None)
        for feature, values in enumerate(cuts if depth else []):
            for cut in values:
                low = x[:, feature] <= cut
                g, w = gradient[low].sum(), weight[low].sum() + 1.0
                gain = g**2 / w + (total - g) ** 2 / (size - w + 2.0)
                if gain > best[0]:
                    best = gain, feature, cut
        _, feature, cut = best
        if feature is None:
            return rate * total / size
        low = x[:, feature] <= cut
        sides = (self._grow(x[s], gradient[s], weight[s], cuts, depth - 1, rate) for s in (low, ~low))
        return feature, cut, *sides

    def _values(self, tree, x: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        feature, cut, low, high = tree
        return np.where(x[:, feature] <= cut, self._values(low, x), self._values(high, x))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.start - sum(self._values(t, x) for t in self.trees)))
