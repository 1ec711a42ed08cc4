"""Utilities for drawing bounded training samples and fitting small linear models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)

from fleetsite.llm.texts import RaggedArray

MAX_CLASSES = 512


def sample_by_hash(df: DataFrame, size: int, per: str | None = None) -> DataFrame:
    """Sample about ``size`` distinct rows, or all if there are fewer, and add a ``draw`` sort key.

    Rows are selected by content hash, so the sample does not depend on partitioning and duplicates
    count once. If ``per`` is given, the sample is stratified equally across that column's values.
    """
    row_hash = xxhash64(*df.columns)
    stratum = xxhash64(per) if per else lit(0).cast("long")
    counts = (
        df.groupBy(stratum.alias("stratum"))
        .agg(approx_count_distinct(row_hash))
        .take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{per} has more than {MAX_CLASSES} values")
    scale_by_stratum = map_from_arrays(
        lit([stratum_id for stratum_id, _ in counts]).cast("array<long>"),
        lit([float(count * len(counts)) for _, count in counts]).cast("array<double>"),
    )
    draw = (
        shiftrightunsigned(row_hash, 11)
        / float(1 << 53)
        * try_element_at(scale_by_stratum, stratum)
    )
    return df.withColumn("draw", draw).where(col("draw") < size).distinct()


def collect_sample(sample: DataFrame, size: int, *columns: Column | str) -> pa.Table:
    """Collect ``columns`` for the first ``size`` rows ordered by ``draw``. Columns must be of bounded width."""
    # Force a shuffle; otherwise Spark would compute the columns after the limit, in a single task.
    return (
        sample.select("draw", *columns)
        .hint("rebalance", "draw")
        .orderBy("draw")
        .limit(size)
        .toArrow()
    )


def join_sampled_labels(
    docs: DataFrame, labels: DataFrame, size: int, key: str = "doc_id"
) -> DataFrame:
    """Join ``docs`` to a hash-based sample of at most ``size`` label rows.

    The labels are sampled first, so that they can be broadcast and no text is shuffled.
    """
    sampled_labels = labels.orderBy(xxhash64(key), *labels.columns).limit(size)
    return docs.drop(*[name for name in labels.columns if name != key]).join(
        broadcast(sampled_labels), key
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softplus(values: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, values)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_ones(cls, columns: RaggedArray, num_cols: int) -> SparseMatrix:
        """Build a multi-hot matrix with a 1 in the listed columns of each row."""
        return cls(
            columns.owners(),
            columns.values,
            np.ones(len(columns.values)),
            (len(columns), num_cols),
        )

    def with_column(self, values: np.ndarray) -> SparseMatrix:
        num_rows, num_cols = self.shape
        return SparseMatrix(
            np.append(self.rows, np.arange(num_rows)),
            np.append(self.columns, np.full(num_rows, num_cols)),
            np.append(self.values, values),
            (num_rows, num_cols + 1),
        )

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])


@dataclass(frozen=True)
class LinearModel:
    """A linear model of log-odds."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        return features @ self.weights + self.bias

    def probabilities(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        return sigmoid(self.margins(features))


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
    ridge: float = 1.0,
    lasso: float = 0.0,
) -> LinearModel:
    """Fit a logistic regression to ``targets`` in [0, 1], with L2 and smoothed L1 regularisation."""
    features_t = features.transpose()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        margins = features @ weights + bias
        residuals = sample_weights * (sigmoid(margins) - targets)
        smooth_abs = np.sqrt(weights**2 + 1e-3)
        # A small L2 penalty keeps the bias finite when all targets are the same.
        penalty = (
            ridge * weights @ weights / 2 + lasso * smooth_abs.sum() + 1e-3 * bias**2
        )
        grad = features_t @ residuals + ridge * weights + lasso * weights / smooth_abs
        loss = np.sum(sample_weights * (softplus(margins) - targets * margins))
        return loss + penalty, np.append(grad, residuals.sum() + 2e-3 * bias)

    solution = minimise_lbfgs(objective, np.zeros(features.shape[1] + 1))
    return LinearModel(solution[:-1], float(solution[-1]))


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Find the minimiser of a convex function with L-BFGS. ``objective`` returns its value and gradient."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        step = -_newton_step(grad, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (grad @ step):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - grad
        params, (loss, grad) = params + step, trial
        if improvement <= 1e-8 * (1 + abs(loss)) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
    return params


def _newton_step(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return grad / (1 + np.linalg.norm(grad))
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
