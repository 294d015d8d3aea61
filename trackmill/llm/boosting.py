"""Gradient-boosted trees for binary classification, fitted on a bounded sample and stored as flat node arrays."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Each tree samples `feature_share` of the features, bucketed into about `n_bins` bins."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 2
    l2: float = 1.0
    min_gain: float = 0.5
    feature_share: float = 0.7
    n_bins: int = 128
    seed: int = 0


class Split(NamedTuple):
    """A split condition on one feature: `value > threshold` if `above`, otherwise `value <= threshold`."""

    feature: int
    above: bool
    threshold: float


class Forest(NamedTuple):
    """A tree ensemble as flat node arrays. Leaves point to themselves, so every traversal takes `depth` steps."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row. Traversal is vectorised over rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            above = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, above.astype(np.intp)]
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))

    def paths(self) -> Iterator[tuple[Split, ...]]:
        """Yield the decision path to each non-root node."""
        stack = [(root, ()) for root in self.roots]
        while stack:
            node, path = stack.pop()
            for above, child in zip((False, True), self.children[node]):
                if child != node:
                    child_path = (
                        *path,
                        Split(
                            int(self.feature[node]), above, float(self.threshold[node])
                        ),
                    )
                    stack.append((child, child_path))
                    yield child_path


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1 with pseudocounts of 0.9 positive and 0.1 negative. Empty labels give a 90% prior."""
    return float(np.log((labels.sum() + 0.9) / (len(labels) - labels.sum() + 0.1)))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int] | None = None,
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit gradient-boosted trees with logistic loss.

    `constraints` gives each feature's monotonic constraint on the predicted probability: 1 for non-decreasing,
    -1 for non-increasing and 0 for unconstrained.
    """
    n_features = features.shape[1]
    grower = _TreeGrower(
        features,
        np.zeros(n_features) if constraints is None else np.asarray(constraints),
        settings,
    )
    rng = np.random.default_rng(settings.seed)
    bias = prior_log_odds(labels)
    margins, roots = np.full(len(labels), bias), []
    for _ in range(settings.n_trees):
        predicted = sigmoid(margins)
        feature_subset = rng.permutation(n_features)[
            : max(1, round(settings.feature_share * n_features))
        ]
        roots.append(
            grower.grow(
                predicted - labels, predicted * (1 - predicted), feature_subset, margins
            )
        )
    feature, threshold, children, value = (
        np.array(column) for column in zip(*grower.nodes)
    )
    return Forest(
        bias, settings.depth, np.array(roots), feature, threshold, children, value
    )


class _SplitCandidate(NamedTuple):
    gain: float
    feature: int
    last_low_bin: int
    middle_value: float


class _TreeGrower:
    """Grows trees from gradient histograms into a shared list of `(feature, threshold, children, value)` nodes.

    A split on a constrained feature must order its child values accordingly. Their midpoint then becomes an upper
    bound for one subtree and a lower bound for the other, which makes the whole tree monotonic.
    """

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: BoostingConfig
    ):
        self.nodes: list[tuple] = []
        self._directions = constraints
        self._settings = settings
        self._edges = [_bin_edges(column, settings.n_bins) for column in features.T]
        self._bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(self._edges, features.T)
        ]

    def grow(
        self,
        gradients: np.ndarray,
        hessians: np.ndarray,
        feature_subset: np.ndarray,
        margins: np.ndarray,
    ) -> int:
        """Grow one tree, add its predictions to `margins` in place, and return its root index."""

        def build_node(
            rows: np.ndarray, depth: int, bounds: tuple[float, float]
        ) -> int:
            index = len(self.nodes)
            grad_hess = (gradients[rows], hessians[rows])
            value = self._settings.learning_rate * self._value(
                grad_hess[0].sum(), grad_hess[1].sum(), bounds
            )
            self.nodes.append((0, 0.0, (index, index), value))
            splits = [
                self._best_cut(feature, rows, *grad_hess, bounds)
                for feature in feature_subset
                if depth < self._settings.depth
            ]
            split = max(filter(None, splits), default=None)
            if split is None:
                margins[rows] += value
                return index
            lower = (bounds[0], split.middle_value)
            upper = (split.middle_value, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                self._directions[split.feature]
            ]
            is_left = self._bins[split.feature][rows] <= split.last_low_bin
            children = build_node(
                rows[is_left], depth + 1, child_bounds[0]
            ), build_node(rows[~is_left], depth + 1, child_bounds[1])
            self.nodes[index] = (
                split.feature,
                self._edges[split.feature][split.last_low_bin],
                children,
                value,
            )
            return index

        return build_node(np.arange(len(gradients)), 0, (-np.inf, np.inf))

    def _best_cut(
        self, feature: int, rows, gradients, hessians, bounds: tuple[float, float]
    ) -> _SplitCandidate | None:
        bins = self._bins[feature][rows]
        n_bins = len(self._edges[feature]) + 1
        left = np.cumsum(
            [
                np.bincount(bins, weights, n_bins)
                for weights in (gradients, hessians, None)
            ],
            axis=1,
        )
        right = left[:, -1:] - left
        left_value = self._value(*left[:2], bounds)
        right_value = self._value(*right[:2], bounds)
        scores = self._score(*left[:2], left_value) + self._score(
            *right[:2], right_value
        )
        is_valid = np.minimum(left[2], right[2]) >= max(self._settings.min_leaf_rows, 1)
        is_valid &= self._directions[feature] * (right_value - left_value) >= 0
        gains = np.where(is_valid, scores - scores[-1], 0)
        if gains.max() <= self._settings.min_gain:
            return None
        # Empty bins have equal gains. Pick the middle one to maximise the distance to the rows on either side.
        ties = np.flatnonzero(gains == gains.max())
        best_bin = ties[len(ties) // 2]
        return _SplitCandidate(
            gains[best_bin],
            feature,
            best_bin,
            (left_value[best_bin] + right_value[best_bin]) / 2,
        )

    def _value(self, gradient, hessian, bounds: tuple[float, float]):
        return np.clip(-gradient / (hessian + self._settings.l2), *bounds)

    def _score(self, gradient, hessian, value):
        """Return twice the second-order loss reduction for a leaf with `value` and these gradient and hessian sums."""
        return -value * (2 * gradient + (hessian + self._settings.l2) * value)


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Combine quantile edges, which resolve dense regions, with equal-width edges, which cover the gaps between them."""
    if len(column) == 0:
        return column
    steps = np.linspace(0, 1, n_bins // 2, endpoint=False)
    return np.unique(
        np.concatenate(
            [np.quantile(column, steps), column.min() + steps * np.ptp(column)]
        )
    )
