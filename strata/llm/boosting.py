"""Gradient-boosted decision trees for small feature tables, in numpy.

Trained on a bounded sample; applied inside tasks to batches of rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Binary classifier: the sum of the trees is the log-odds of class 1."""

    start: float = 0.0
    # Each tree in heap order: (feature, threshold, leaf value) per node.
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    depth: int = 3

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        model = cls(float(np.log(share / (1 - share))), [], depth)
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in x.T]
        odds = np.full(len(y), model.start)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-odds))
            tree = model._grow(x, y - p, p * (1 - p), cuts, rate)
            model.trees.append(tree)
            odds += model._apply(tree, x)
        return model

    def _grow(self, x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray], rate: float) -> tuple:
        size = 2 ** (self.depth + 1)
        feature, threshold, value = np.full(size, -1), np.zeros(size), np.zeros(size)
        rows = {1: np.arange(len(x))}
        for node in range(1, size):
            if node not in rows:
                continue
            own = rows.pop(node)
            g, h = gradient[own].sum(), weight[own].sum()
            value[node] = rate * g / (h + 1)
            best = (1e-6, None, None)
            for j, edges in enumerate(cuts) if node < size // 2 else ():
                if len(edges) == 0:
                    continue
                place = np.searchsorted(edges, x[own, j])
                left_g = np.cumsum(np.bincount(place, gradient[own], len(edges) + 1))[:-1]
                left_h = np.cumsum(np.bincount(place, weight[own], len(edges) + 1))[:-1]
                gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g**2 / (h + 1)
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (gain[k], j, edges[k])
            if best[1] is not None:
                feature[node], threshold[node] = best[1], best[2]
                low = x[own, best[1]] <= best[2]
                rows[2 * node], rows[2 * node + 1] = own[low], own[~low]
        return feature, threshold, value

    def _apply(self, tree: tuple[np.ndarray, np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
        feature, threshold, value = tree
        node = np.ones(len(x), np.int64)
        for _ in range(self.depth):
            inner = feature[node] >= 0
            right = x[np.arange(len(x)), np.maximum(feature[node], 0)] > threshold[node]
            node = np.where(inner, 2 * node + right, node)
        return value[node]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        odds = np.full(len(x), self.start)
        for tree in self.trees:
            odds += self._apply(tree, x)
        return 1 / (1 + np.exp(-odds))
