"""Lightweight models that are fitted on a bounded sample and then used to score all rows in Spark."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, from_json, lit, when

from nextoffer.llm.spans import let

_NODES_SCHEMA = (
    "array<struct<feature: int, cut: int, low: int, high: int, value: double>>"
)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method.

    Returns one weight per feature, followed by the intercept. Targets may be soft labels. The
    result is finite even for empty input, a single class or separable classes.
    """
    design = np.column_stack([features, np.ones(len(features), features.dtype)])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-2)

    def compute_loss(weights: np.ndarray) -> float:
        margins = design @ weights.astype(design.dtype)
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + ridge @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = sigmoid(design @ weights.astype(design.dtype))
        gradient = (probs - targets).astype(design.dtype) @ design + ridge * weights
        weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        current_loss = compute_loss(weights)
        while gradient @ step > 1e-3 and compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if gradient @ step <= 1e-3:
            break
    return weights


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling on held-out margins (one column per model) using ``fit_logistic``.

    Labels are Laplace-smoothed so that small samples never yield probabilities of 0 or 1.
    """
    positives = np.count_nonzero(labels)
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    return fit_logistic(margins.astype(float), targets, penalty=1e-2)


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows to ``low`` if ``feature`` is at most ``cut``. Leaves are floats."""

    feature: int
    cut: int
    low: "Split | float"
    high: "Split | float"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.3,
) -> list[Split | float]:
    """Fit gradient-boosted trees with logistic loss. Features must be small non-negative integers."""
    margins, forest = np.zeros(len(labels)), []
    for _ in range(trees):
        probs = sigmoid(margins)
        forest.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        margins += _predict_tree(forest[-1], features)
    return forest


def forest_margins(forest: list[Split | float], features: np.ndarray) -> np.ndarray:
    """Return the sum of all tree predictions for each row."""
    return sum(
        (_predict_tree(tree, features) for tree in forest), np.zeros(len(features))
    )


def forest_margin_column(forest: list[Split | float], features: Column) -> Column:
    """Build a Spark expression equivalent to ``forest_margins`` for a feature array column.

    The expression traverses a single literal array of nodes, which keeps the query plan small.
    """
    nodes = []

    def flatten_tree(tree: Split | float) -> tuple[int, int]:
        """Append a tree's nodes and return its root index and depth. Leaves point to themselves."""
        if isinstance(tree, Split):
            (low, low_depth), (high, high_depth) = flatten_tree(tree.low), flatten_tree(
                tree.high
            )
            nodes.append(
                {"feature": tree.feature, "cut": tree.cut, "low": low, "high": high}
            )
            return len(nodes) - 1, 1 + max(low_depth, high_depth)
        nodes.append(
            {
                "feature": 0,
                "cut": 0,
                "low": len(nodes),
                "high": len(nodes),
                "value": tree,
            }
        )
        return len(nodes) - 1, 0

    roots, depths = zip(*map(flatten_tree, forest or [0.0]))
    steps = array_repeat(lit(0), max(depths))

    def sum_trees(node_array: Column) -> Column:
        def select_child(node_idx: Column, _: Column) -> Column:
            node = node_array[node_idx]
            is_low = features[node["feature"]] <= node["cut"]
            return when(is_low, node["low"]).otherwise(node["high"])

        def add_tree(acc: Column, root: Column) -> Column:
            return acc + node_array[aggregate(steps, root, select_child)]["value"]

        return aggregate(lit(list(roots)), lit(0.0), add_tree)

    return let(from_json(lit(json.dumps(nodes)), _NODES_SCHEMA), sum_trees)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    resid_sum = residuals.sum()
    hess_sum = hessians.sum()
    leaf_value = float(learning_rate * resid_sum / (hess_sum + 1))
    if depth == 0 or len(features) < 2:
        return leaf_value

    n_features = features.shape[1]
    n_bins = features.max() + 1
    bin_idx = (features + np.arange(n_features) * n_bins).ravel()

    def cumsum_by_bin(weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            bin_idx, np.repeat(weights, n_features), n_features * n_bins
        )
        return histogram.reshape(n_features, n_bins).cumsum(axis=1)

    low_resid = cumsum_by_bin(residuals)
    low_hess = cumsum_by_bin(hessians)
    scores = low_resid**2 / (low_hess + 1) + (resid_sum - low_resid) ** 2 / (
        hess_sum - low_hess + 1
    )
    if scores.max() - resid_sum**2 / (hess_sum + 1) < 1e-2:
        return leaf_value

    feature, threshold = map(int, np.unravel_index(scores.argmax(), scores.shape))
    masks = (features[:, feature] <= threshold, features[:, feature] > threshold)
    children = (
        _grow_tree(features[m], residuals[m], hessians[m], depth - 1, learning_rate)
        for m in masks
    )
    return Split(feature, threshold, *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.cut
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )
