"""Isolation forest (Liu, Ting and Zhou, 2008), which detects outliers as points isolated by few random splits."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest stored as complete binary trees in heap layout for vectorised traversal."""

    features: np.ndarray  # split feature index per tree and internal node
    cuts: np.ndarray  # split thresholds; greater values go to the right child
    path_lengths: (
        np.ndarray
    )  # path length per tree and leaf, normalised by the average path length

    @classmethod
    def fit(
        cls, samples: np.ndarray, n_trees: int, max_samples: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on its own random subsample. Requires at least two ``samples``."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(samples))
        height = (sample_size - 1).bit_length()
        features = np.zeros((n_trees, 2**height), np.int64)
        thresholds = np.full((n_trees, 2**height), np.inf)
        path_lengths = np.zeros((n_trees, 2**height))
        for tree in range(n_trees):
            stack = [(1, samples[rng.choice(len(samples), sample_size, replace=False)])]
            while stack:
                node, subset = stack.pop()
                depth = node.bit_length() - 1
                lower = subset.min(axis=0)
                upper = subset.max(axis=0)
                candidate_features = np.flatnonzero(upper > lower)
                if depth == height or not len(candidate_features):
                    # Thresholds below an early leaf are infinite, so traversal ends at its leftmost descendant.
                    path_lengths[tree, (node << (height - depth)) - 2**height] = (
                        depth + average_path_length(len(subset))
                    )
                    continue
                feature = candidate_features[rng.integers(len(candidate_features))]
                threshold = min(
                    rng.uniform(lower[feature], upper[feature]),
                    np.nextafter(upper[feature], -np.inf),
                )
                features[tree, node], thresholds[tree, node] = feature, threshold
                is_above = subset[:, feature] > threshold
                stack += [
                    (2 * node, subset[~is_above]),
                    (2 * node + 1, subset[is_above]),
                ]
        return cls(
            features, thresholds, path_lengths / average_path_length(sample_size)
        )

    def score(self, samples: np.ndarray) -> np.ndarray:
        """Compute each sample's anomaly score from 0 to 1. An average path length scores 0.5."""
        n_trees, n_leaves = self.cuts.shape
        tree_idx = np.arange(n_trees)[:, None]
        sample_idx = np.arange(len(samples))
        nodes = np.ones((n_trees, len(samples)), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                samples[sample_idx, self.features[tree_idx, nodes]]
                > self.cuts[tree_idx, nodes]
            )
        return 2 ** -self.path_lengths[tree_idx, nodes - n_leaves].mean(axis=0)


def average_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` samples."""
    return 2 * sum(1 / i for i in range(2, n_samples + 1))
