"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated by few random splits are outliers."""

import numpy as np


class IsolationForest:
    """An ensemble of random-split trees, each fitted on its own subsample of ``tree_rows`` points.

    Each tree is a full binary tree stored in heap order. Splits below a leaf send all rows left, so
    every traversal takes the same number of steps and can be vectorized over a batch.
    """

    def __init__(self, points: np.ndarray, n_trees: int, tree_rows: int, seed: int):
        rng = np.random.default_rng(seed)
        self.n_rows = min(tree_rows, len(points))
        self.depth = max(self.n_rows - 1, 1).bit_length()
        shape = (n_trees, 1 << self.depth)
        self.features = np.zeros(shape, np.int64)
        self.cuts = np.full(shape, np.inf)
        self.path_lengths = np.zeros(shape)
        for tree in range(n_trees):
            subsample = points[rng.choice(len(points), self.n_rows, replace=False)]
            self._grow(tree, 1, subsample, rng)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score from 0 to 1. Scores well above 0.5 indicate outliers."""
        if self.n_rows < 2:
            return np.full(len(points), 0.5)
        trees = np.arange(len(self.cuts))
        rows = np.arange(len(points))[:, None]
        nodes = np.ones((len(points), len(trees)), np.int64)
        for _ in range(self.depth):
            feature_values = points[rows, self.features[trees, nodes]]
            nodes = 2 * nodes + (feature_values > self.cuts[trees, nodes])
        lengths = self.path_lengths[trees, nodes - (1 << self.depth)]
        return 2 ** (-lengths.mean(axis=1) / expected_path_length(self.n_rows))

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        level = node.bit_length() - 1
        low = points.min(axis=0, initial=np.inf)
        high = points.max(axis=0, initial=-np.inf)
        splittable_features = np.flatnonzero(low < high)
        if level == self.depth or not len(splittable_features):
            leaf = (node << (self.depth - level)) - (1 << self.depth)
            self.path_lengths[tree, leaf] = level + expected_path_length(len(points))
            return
        feature = self.features[tree, node] = rng.choice(splittable_features)
        threshold = self.cuts[tree, node] = rng.uniform(low[feature], high[feature])
        right_mask = points[:, feature] > threshold
        self._grow(tree, 2 * node, points[~right_mask], rng)
        self._grow(tree, 2 * node + 1, points[right_mask], rng)


def expected_path_length(n_rows: int) -> float:
    """Return the average number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / k for k in range(2, n_rows + 1))
