"""Gradient-boosted binary classifier (Friedman, 2001), fitted on a small sample and evaluated as a column expression."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, exp, expr

# The L2 penalty on leaf values, and the minimum gain in regularized log loss required to split.
_L2_PENALTY = 1.0
_MIN_GAIN = 0.2
_PLATT_STEPS = 50


class Split(NamedTuple):
    """A decision tree node: rows with feature <= threshold go to `low`, the rest to `high`. Leaves are floats."""

    feature: int
    threshold: int
    low: "Split | float"
    high: "Split | float"


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _grow_tree(
    features: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    """Grow a tree greedily, choosing the split with the highest second-order gain at each node."""
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_gain = grad_sum**2 / (hess_sum + _L2_PENALTY) + _MIN_GAIN
    best_split = None
    for feature in range(features.shape[1] if depth else 0):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        low_grad_sums, low_hess_sums = (
            np.cumsum(np.bincount(bins, weights))[:-1]
            for weights in (gradients, hessians)
        )
        gains = low_grad_sums**2 / (low_hess_sums + _L2_PENALTY)
        gains += (grad_sum - low_grad_sums) ** 2 / (
            hess_sum - low_hess_sums + _L2_PENALTY
        )
        if gains.max(initial=0) > best_gain:
            best_bin = gains.argmax()
            best_gain = gains[best_bin]
            best_split = (feature, int(values[best_bin] + values[best_bin + 1]) // 2)
    if best_split is None:
        return float(-learning_rate * grad_sum / (hess_sum + _L2_PENALTY))
    is_low = features[:, best_split[0]] <= best_split[1]
    subtrees = (
        _grow_tree(
            features[mask], gradients[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *subtrees)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float) -> str:
    """Compile the tree to a SQL expression over an array named `features`."""
    if not isinstance(tree, Split):
        return f"{tree}D"
    return f"if(features[{tree.feature}] <= {tree.threshold}, {_tree_to_sql(tree.low)}, {_tree_to_sql(tree.high)})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose positive-class probability is sigmoid(`scale` * sum of tree outputs + `shift`)."""

    trees: tuple[Split | float, ...]
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float = 0.5,
    ) -> Self:
        """Fit the ensemble to an integer feature matrix by minimizing log loss."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probabilities = _sigmoid(margins)
            trees.append(
                _grow_tree(
                    features,
                    probabilities - labels,
                    probabilities * (1 - probabilities),
                    depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> Self:
        """Return a copy with probabilities calibrated on held-out rows using Platt scaling."""
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([self._margins(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(_PLATT_STEPS):
            predictions = _sigmoid(inputs @ weights)
            hessian = (
                inputs.T * (predictions * (1 - predictions))
            ) @ inputs + _L2_PENALTY * np.eye(2)
            weights -= np.linalg.solve(hessian, inputs.T @ (predictions - targets))
        return BoostedTrees(self.trees, *weights.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a feature matrix."""
        return _sigmoid(self.scale * self._margins(features) + self.shift)

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array column, which is evaluated once for all trees."""
        # A SQL string reaches the JVM in one call; the Column API would take dozens of calls per split.
        ensemble_lambda = expr(
            f"features -> {' + '.join(map(_tree_to_sql, (0.0, *self.trees)))}"
        )
        margin = call_function("transform", array(features), ensemble_lambda)[0]
        return 1 / (1 + exp(-self.scale * margin - self.shift))

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)
