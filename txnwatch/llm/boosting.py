"""Gradient-boosted trees for rows of small whole-number features, each with its count."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Trees:
    """Each tree: arrays of feature, threshold and leaf value, node i's children at 2i+1 and 2i+2."""

    depth: int = 3
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def raw(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for feature, threshold, value in self.trees:
            total += value[self.leaves(x, feature, threshold)]
        return total

    def leaves(self, x: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        return node

    def fit(self, x: np.ndarray, y: np.ndarray, n: np.ndarray, rounds: int = 60, rate: float = 0.3, ridge: float = 1.0) -> Trees:
        """Second-order boosting of the logistic loss, where row i stands for ``n[i]`` equal ones."""
        self.start = float(np.log(((n * y).sum() + 1) / ((n * (1 - y)).sum() + 1)))
        score = np.full(len(y), self.start)
        inner = 2**self.depth - 1
        for _ in range(rounds):
            p = sigmoid(score)
            slope, bend = n * (p - y), n * p * (1 - p)
            feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
            node = np.zeros(len(y), np.int64)
            for i in range(inner):
                rows = node == i
                if rows.sum() > 1:
                    feature[i], threshold[i] = self.split(x[rows], slope[rows], bend[rows], ridge)
                node[rows] = 2 * i + 1 + (x[rows, feature[i]] > threshold[i])
            size = 2 * inner + 1
            value = -rate * np.bincount(node, slope, size) / (np.bincount(node, bend, size) + ridge)
            self.trees.append((feature, threshold, value))
            score += value[node]
        return self

    @staticmethod
    def split(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, ridge: float) -> tuple[int, float]:
        """The feature and threshold that lower the loss most; no split if none does."""
        best, found = 1e-9, (0, np.inf)
        whole = slope.sum() ** 2 / (bend.sum() + ridge)
        for k in range(x.shape[1]):
            column = x[:, k].astype(np.int64)
            values = np.flatnonzero(np.bincount(column))
            if len(values) < 2:
                continue
            g, h = (np.cumsum(np.bincount(column, weights)[values])[:-1] for weights in (slope, bend))
            gain = g**2 / (h + ridge) + (slope.sum() - g) ** 2 / (bend.sum() - h + ridge) - whole
            if gain.max() > best:
                best, found = gain.max(), (k, float(values[gain.argmax()]))
        return found
