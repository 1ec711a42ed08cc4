"""Gradient-boosted decision trees that are fitted to a sample and applied as a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

from fleetsite.llm.fitting import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters, including the number of ``trees``, maximum ``depth`` and quantile ``bins`` per feature."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    bins: int = 64
    ridge: float = 2.0
    least_gain: float = 0.5


@dataclass(frozen=True)
class SplitNode:
    """A split that routes a row to ``low`` if its ``feature`` is at most ``cut``. Leaves are log-odds floats."""

    feature: int
    cut: float
    low: SplitNode | float
    high: SplitNode | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of label 1."""

    trees: list[SplitNode | float]

    def probability(self, feature_exprs: Sequence[str]) -> Column:
        """Return the predicted probability of label 1, given one SQL expression per feature."""

        def to_sql(node: SplitNode | float) -> str:
            if not isinstance(node, SplitNode):
                return f"{node!r}D"
            return f"IF({feature_exprs[node.feature]} <= {node.cut!r}D, {to_sql(node.low)}, {to_sql(node.high)})"

        return 1 / (1 + exp(-expr(" + ".join(["0D", *map(to_sql, self.trees)]))))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit histogram-based trees by Newton boosting on the logistic loss. Empty input gives no trees."""
    if not len(labels):
        return BoostedTrees([])
    bin_edges = [_compute_bin_edges(column, settings.bins) for column in features.T]
    bin_ids = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    flat_bin_ids = bin_ids + np.arange(len(bin_edges)) * settings.bins
    margins = np.zeros(len(labels))

    def score_node(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + settings.ridge)

    def build_cumulative_histogram(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            flat_bin_ids[rows].ravel(),
            np.repeat(values[rows], len(bin_edges)),
            len(bin_edges) * settings.bins,
        )
        return sums.reshape(len(bin_edges), -1).cumsum(axis=1)

    def grow_tree(
        rows: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
    ) -> SplitNode | float:
        grad_sum = gradients[rows].sum()
        hess_sum = hessians[rows].sum()
        if depth:
            left_grad = build_cumulative_histogram(rows, gradients)
            left_hess = build_cumulative_histogram(rows, hessians)
            gains = (
                score_node(left_grad, left_hess)
                + score_node(grad_sum - left_grad, hess_sum - left_hess)
                - score_node(grad_sum, hess_sum)
            )
            feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            if gains[feature, split_bin] > settings.least_gain:
                left_mask = bin_ids[rows, feature] <= split_bin
                children = [
                    grow_tree(child_rows, gradients, hessians, depth - 1)
                    for child_rows in (rows[left_mask], rows[~left_mask])
                ]
                return SplitNode(
                    int(feature), float(bin_edges[feature][split_bin]), *children
                )
        leaf_value = float(
            -settings.learning_rate * grad_sum / (hess_sum + settings.ridge)
        )
        margins[rows] += leaf_value
        return leaf_value

    trees = []
    for _ in range(settings.trees):
        probs = sigmoid(margins)
        trees.append(
            grow_tree(
                np.arange(len(labels)),
                probs - labels,
                probs * (1 - probs),
                settings.depth,
            )
        )
    return BoostedTrees(trees)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return at most ``num_bins - 1`` edges, each midway between two adjacent distinct values."""
    distinct = np.unique(values)
    if len(distinct) <= num_bins:
        return (distinct[:-1] + distinct[1:]) / 2
    indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    )
    indices = np.unique(np.minimum(indices, len(distinct) - 2))
    return (distinct[indices] + distinct[indices + 1]) / 2
