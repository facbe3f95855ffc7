"""Gradient-boosted decision trees with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flowledger.llm.fitting import sigmoid

MAX_BINS = 256

# A leaf has an infinite threshold and is its own left child, so further traversal steps are no-ops.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i8"),
        ("threshold", "f8"),
        ("left", "i8"),
        ("right", "i8"),
        ("value", "f8"),
    ]
)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `penalty` is L2 regularization on leaf values; `min_gain` is the minimum split gain."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.3
    penalty: float = 1.0
    min_gain: float = 0.1


@dataclass(frozen=True)
class TreeEnsemble:
    """Boosted trees stored in a single `nodes` array, with each tree's root index in `roots`."""

    nodes: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> TreeEnsemble:
        """Fit the log-odds of binary `labels` from `features`. With no training rows, the log-odds are always zero.

        Predictions are non-decreasing in features with a constraint of 1 and non-increasing in those with -1.
        """
        builder = _TreeBuilder(features, constraints, params)
        base_logit = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        logits = np.full(len(labels), base_logit)
        roots = []
        for _ in range(params.trees):
            probs = sigmoid(logits)
            roots.append(len(builder.nodes))
            logits += builder.grow(probs - labels, probs * (1 - probs))
        return cls(
            np.array(builder.nodes, NODE_DTYPE),
            np.array(roots, np.int64),
            params.depth,
            base_logit,
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per row. Traversal is level by level, vectorized over rows and trees."""
        feature, threshold, left, right, value = (
            self.nodes[field] for field in NODE_DTYPE.names
        )
        node = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            node = np.where(
                np.take_along_axis(features, feature[node], axis=1) <= threshold[node],
                left[node],
                right[node],
            )
        return sigmoid(self.base + value[node].sum(axis=1))


class _TreeBuilder:
    """Builds trees using Newton steps on feature histograms and appends their nodes to `nodes`."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, params: BoostingParams
    ) -> None:
        self.edges = [_compute_bin_edges(column) for column in features.T]
        self.bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T)
            ]
        )
        self.trends, self.settings = constraints, params
        self.nodes: list[tuple] = []

    def grow(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Add one tree fitted to the loss gradients and Hessians, and return its prediction for each row."""
        predictions = np.zeros(len(gradients))

        def add_node(rows: np.ndarray, depth: int, bounds: tuple[float, float]) -> int:
            node_idx = len(self.nodes)
            value = (
                self.settings.learning_rate
                * self._leaf(gradients[rows].sum(), hessians[rows].sum(), bounds)[0]
            )
            self.nodes.append((0, np.inf, node_idx, node_idx, value))
            predictions[rows] = value
            if depth and (
                split := self._best_split(rows, gradients[rows], hessians[rows], bounds)
            ):
                feature, split_bin, midpoint = split
                # A monotonic constraint requires all leaf values in one subtree to stay below those in the other.
                low = (bounds[0], midpoint)
                high = (midpoint, bounds[1])
                child_bounds = {0: (bounds, bounds), 1: (low, high), -1: (high, low)}[
                    self.trends[feature]
                ]
                left_mask = self.bins[feature, rows] <= split_bin
                children = [
                    add_node(rows[mask], depth - 1, limits)
                    for mask, limits in zip((left_mask, ~left_mask), child_bounds)
                ]
                self.nodes[node_idx] = (
                    feature,
                    self.edges[feature][split_bin],
                    *children,
                    value,
                )
            return node_idx

        add_node(np.arange(len(gradients)), self.settings.depth, (-np.inf, np.inf))
        return predictions

    def _leaf(
        self, grad_sum: np.ndarray, hess_sum: np.ndarray, bounds: tuple[float, float]
    ) -> tuple:
        """Return the optimal leaf value within `bounds` and its loss reduction, given gradient and Hessian sums."""
        hess_sum = hess_sum + self.settings.penalty
        value = np.clip(-grad_sum / hess_sum, *bounds)
        return value, -value * (grad_sum + hess_sum * value / 2)

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, int, float] | None:
        """Return the best (feature, last left bin, mean child value), or None if no split exceeds `min_gain`."""
        grad_sum, hess_sum = (
            np.cumsum(
                [np.bincount(bins, weights, MAX_BINS) for bins in self.bins[:, rows]],
                axis=1,
            )
            for weights in (gradients, hessians)
        )
        left, left_gain = self._leaf(grad_sum, hess_sum, bounds)
        right, right_gain = self._leaf(
            grad_sum[:, -1:] - grad_sum, hess_sum[:, -1:] - hess_sum, bounds
        )
        gain = np.where(
            self.trends[:, None] * (right - left) >= 0,
            left_gain + right_gain - left_gain[:, -1:],
            0,
        )
        feature = int(gain.max(axis=1).argmax())
        if gain[feature].max() <= self.settings.min_gain:
            return None
        tied_bins = np.flatnonzero(gain[feature] == gain[feature].max())
        split_bin = int(tied_bins[len(tied_bins) // 2])
        return (
            feature,
            split_bin,
            (left[feature, split_bin] + right[feature, split_bin]) / 2,
        )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Combine quantile edges, which resolve dense ranges, with equal-width edges, which allow splits inside gaps."""
    if not len(column):
        return np.zeros(0)
    fractions = np.linspace(0, 1, MAX_BINS // 2 + 1)[1:-1]
    return np.unique(
        [np.quantile(column, fractions), column.min() + fractions * np.ptp(column)]
    )
