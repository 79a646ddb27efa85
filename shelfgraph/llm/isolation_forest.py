"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

Split thresholds are drawn from a node's whole region, starting with the bounding box of the full dataset,
rather than from the range of the node's samples. This lets the forest isolate outliers along features
that are constant in its training samples, which may contain no anomalies.
"""

import math

import numpy as np


def _average_path_length(n_points: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_points`` points."""
    return (
        2 * (math.log(n_points - 1) + np.euler_gamma - 1 + 1 / n_points)
        if n_points > 2
        else max(n_points - 1, 0)
    )


class IsolationForest:
    """An ensemble of trees fitted on random subsets of ``sample``, within the bounds ``low`` and ``high``."""

    def __init__(
        self,
        sample: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        trees: int,
        rows_per_tree: int,
        seed: int,
    ) -> None:
        rng = np.random.default_rng(seed)
        subsample_size = min(rows_per_tree, len(sample))
        self._depth = max(subsample_size - 1, 0).bit_length()
        self._norm = _average_path_length(max(subsample_size, 2))
        # Trees use a 1-indexed heap layout. Below a leaf, infinite thresholds route points left to the last level.
        self._features = np.zeros((trees, 2**self._depth), np.int64)
        self._cuts = np.full((trees, 2**self._depth), np.inf)
        self._paths = np.zeros((trees, 2**self._depth))
        for features, thresholds, path_lengths in zip(
            self._features, self._cuts, self._paths
        ):
            stack = [
                (
                    1,
                    sample[rng.choice(len(sample), subsample_size, replace=False)],
                    low,
                    high,
                )
            ]
            while stack:
                node, points, lower, upper = stack.pop()
                level = node.bit_length() - 1
                splittable_features = np.flatnonzero(upper > lower)
                if (
                    level == self._depth
                    or len(points) < 2
                    or not len(splittable_features)
                ):
                    path_lengths[(node << self._depth - level) - len(path_lengths)] = (
                        level + _average_path_length(len(points))
                    )
                    continue
                features[node] = feature = splittable_features[
                    rng.integers(len(splittable_features))
                ]
                thresholds[node] = threshold = rng.uniform(
                    lower[feature], upper[feature]
                )
                feature_mask = np.arange(len(low)) == feature
                right_mask = points[:, feature] >= threshold
                stack.append(
                    (
                        2 * node,
                        points[~right_mask],
                        lower,
                        np.where(feature_mask, threshold, upper),
                    )
                )
                stack.append(
                    (
                        2 * node + 1,
                        points[right_mask],
                        np.where(feature_mask, threshold, lower),
                        upper,
                    )
                )

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each point. A shorter mean path gives a higher score."""
        total_length = np.zeros(len(points))
        row_indices = np.arange(len(points))
        for features, thresholds, path_lengths in zip(
            self._features, self._cuts, self._paths
        ):
            node = np.ones(len(points), np.int64)
            for _ in range(self._depth):
                node = 2 * node + (
                    points[row_indices, features[node]] >= thresholds[node]
                )
            total_length += path_lengths[node - len(path_lengths)]
        return 2 ** (-total_length / len(self._paths) / self._norm)
