"""A text quality classifier trained on trusted and unlabelled texts, with no negative examples.

The class prior (the fraction of positives in the unlabelled corpus) is estimated first, by best-bin
estimation (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021). Given the prior, the
negative-class risk can be expressed in terms of the two samples. A small network minimises that
unbiased risk, constrained to be non-negative to prevent overfitting (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Features for all distinct unlabelled texts are materialised once, and every training step is full-batch.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from fleetsite.llm.fitting import (
    LinearModel,
    sample_by_hash,
    collect_sample,
    minimise_lbfgs,
    sigmoid,
    softplus,
)
from fleetsite.llm.texts import (
    SPLIT_AT_SPACE,
    RaggedArray,
    window_hashes,
    text_udf,
    word_hashes,
)
from fleetsite.workspace import spool, stage

_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    *(char.encode() for char in string.punctuation + " \n\t"),
]
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], float
)
_REPEAT_WIDTHS = (1, 3)
_LINE_AND_SIZE_FEATURES = 9
NUM_FEATURES = len(_BYTE_CLASSES) + len(_REPEAT_WIDTHS) + _LINE_AND_SIZE_FEATURES

_HIDDEN_UNITS, _STEPS, _STEP_SIZE = 12, 300, 0.03
_SCORE_BINS = 50
# About 12 MB of features per task.
_ROWS_PER_TASK = 1 << 16


def text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Compute ``NUM_FEATURES`` language-agnostic features, roughly in [0, 1], over each full text.

    The features are the proportions of character classes, of repeated words, n-grams and lines, and
    of sentence-ending and short lines, plus text, line and word lengths.
    """
    byte_lengths = np.array([max(len(text), 1) for text in texts])
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    words = word_hashes(texts, SPLIT_AT_SPACE)
    word_counts = np.maximum(words.lengths(), 1)
    words_remaining = np.repeat(words.offsets[1:], words.lengths()) - np.arange(
        len(words.values)
    )
    repeat_ratios = []
    for width in _REPEAT_WIDTHS:
        ngrams = RaggedArray(window_hashes(words.values, width), words.offsets).where(
            words_remaining >= width
        )
        repeat_ratios.append(
            (ngrams.lengths() - ngrams.distinct().lengths()) / word_counts
        )
    return np.column_stack(
        [
            np.sqrt(byte_counts @ _BYTE_CLASS_MATRIX / byte_lengths[:, None]),
            *repeat_ratios,
            [_line_features(text) for text in texts],
            np.log(word_counts) / 10,
            np.log(byte_lengths / word_counts) / 3,
            *(np.exp(-words.lengths() / length_scale) for length_scale in (1, 8, 32)),
        ]
    ).astype(np.float32)


def _line_features(text: bytes) -> tuple[float, float, float, float]:
    lines = [line for line in map(bytes.strip, text.splitlines()) if line] or [b""]
    return (
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
        sum(len(line) < 30 for line in lines) / len(lines),
        np.log1p(len(text) / len(lines)) / 10,
    )


@dataclass(frozen=True)
class QualityModel:
    """A single-hidden-layer network over scaled ``text_features``, with the class ``prior`` used in training."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    prior: float

    def scores(self, texts: Sequence[bytes]) -> pa.Array:
        _, logits = _forward(
            (text_features(texts) - self.centre) / self.scale, self.layers
        )
        return pa.array(
            sigmoid(logits.astype(float)) * [bool(text.strip()) for text in texts]
        )


def train_quality_model(
    trusted_df: DataFrame,
    unlabelled_df: DataFrame,
    text: str = "text",
    sample_rows: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Train on all distinct unlabelled texts and at most ``sample_rows`` distinct trusted texts.

    If ``prior`` is omitted, it is estimated from the same data. If either input is empty, there are
    no classes to separate and the model scores every non-blank text 0.5.
    """
    positive = _sample_features(trusted_df, text, sample_rows)
    if not len(positive) or unlabelled_df.isEmpty():
        return QualityModel(
            np.zeros(NUM_FEATURES),
            np.ones(NUM_FEATURES),
            [0 * layer for layer in _init_layers()],
            0.5,
        )
    with _corpus_features(unlabelled_df, text) as mixture:
        centre = positive.mean(axis=0)
        scale = _feature_stddevs(mixture) + np.float32(0.05)

        def rescale(block: np.ndarray) -> np.ndarray:
            return (block - centre) / scale

        positive, mixture = rescale(positive), (
            mixture.map(rescale) if isinstance(mixture, RDD) else rescale(mixture)
        )
        if prior is None:
            prior = _estimate_prior(positive, mixture)
        return QualityModel(
            centre, scale, minimise_pu_risk(positive, mixture, prior), prior
        )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that the full, untruncated text is high quality.

    Null or blank text scores 0.
    """
    return docs.withColumn("score", text_udf(model.scores, "DOUBLE")(col(text)))


def best_bin_prior(positive_counts: np.ndarray, mixture_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in a mixture from both samples' histograms, in ascending score order.

    Above a threshold that no negative reaches, the ratio of the two tails equals that fraction. The
    tail with the lowest upper confidence bound on the ratio is used. The estimate is biased low by its
    sampling error: overestimating the prior causes false positives, while a slight underestimate is harmless.
    """
    positive, mixture = (
        np.cumsum(counts[::-1])[::-1] / counts.sum()
        for counts in (positive_counts, mixture_counts)
    )
    sampling_error = np.sqrt(0.5 / positive_counts.sum()) + np.sqrt(
        0.5 / mixture_counts.sum()
    )
    best_bin = np.argmin((mixture + sampling_error) / np.maximum(positive, 1e-12))
    return float(
        np.clip(mixture[best_bin] / (positive[best_bin] + sampling_error), 0.01, 0.99)
    )


def minimise_pu_risk(
    positive: np.ndarray, mixture: np.ndarray | RDD, prior: float
) -> list[np.ndarray]:
    """Minimise the non-negative positive-unlabelled risk with Adam and return the trained layers.

    Uses the sigmoid loss because it is bounded. With an unbounded loss, confident predictions would
    amplify a small error in the prior into a large error in the risk.
    """
    layers = _init_layers(positive.shape[1])
    decay = 2e-4 + 0.3 / len(positive)
    count = _total(mixture, len)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    split_indices = np.cumsum([1, *(layer.size for layer in layers[:-1])])
    for step in range(1, _STEPS + 1):
        positive_term = (
            prior * _score_sum_and_gradient(positive, layers) / len(positive)
        )
        negative_term = (
            _total(mixture, lambda block: _score_sum_and_gradient(block, layers))
            / count
            - positive_term
        )
        # A negative-class risk below zero indicates overfitting, so take a gradient ascent step on it instead.
        _, *grads = np.split(
            -negative_term if negative_term[0] < 0 else negative_term - positive_term,
            split_indices,
        )
        for layer, grad, weight_decay, m, v in zip(
            layers, grads, (decay, 0, decay, 0), first_moments, second_moments
        ):
            grad = grad.reshape(layer.shape) + weight_decay * layer
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            learning_rate = (
                _STEP_SIZE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            layer -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return layers


def _init_layers(features: int = NUM_FEATURES) -> list[np.ndarray]:
    rng = np.random.default_rng(0)
    shapes = (features, _HIDDEN_UNITS), _HIDDEN_UNITS, _HIDDEN_UNITS, 1
    return [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]


def _forward(
    inputs: np.ndarray, layers: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(inputs @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def _score_sum_and_gradient(
    inputs: np.ndarray, layers: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a flat array of the summed scores followed by the gradient with respect to every weight."""
    hidden, logits = _forward(inputs, layers)
    probs = sigmoid(logits)
    d_logits = probs * (1 - probs)
    d_hidden = np.outer(d_logits, layers[2]) * (1 - hidden**2)
    sums = [
        probs.sum(),
        (inputs.T @ d_hidden).ravel(),
        d_hidden.sum(axis=0),
        hidden.T @ d_logits,
        d_logits.sum(),
    ]
    return np.hstack(sums, dtype=float)


def _features_column(text: str) -> Column:
    features_udf = text_udf(
        lambda texts: RaggedArray.of_matrix(text_features(texts)).to_arrow(),
        "ARRAY<FLOAT>",
    )
    return features_udf(col(text)).alias("features")


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return RaggedArray.from_arrow(rows["features"]).values.reshape(-1, NUM_FEATURES)


def _sample_features(rows: DataFrame, text: str, size: int) -> np.ndarray:
    sample_df = sample_by_hash(rows.select(col(text).alias("text")), size)
    return _to_feature_matrix(collect_sample(sample_df, size, _features_column("text")))


@contextmanager
def _corpus_features(rows: DataFrame, text: str) -> Iterator[np.ndarray | RDD]:
    """Yield features for the distinct texts as an RDD of matrices, or a local matrix if they fit in one task."""

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [_to_feature_matrix(batch).tobytes()]})
            for batch in batches
        )

    staged = stage(
        rows.select(xxhash64(text).alias("key"), _features_column(text)).dropDuplicates(
            ["key"]
        ),
        spool,
    )
    if staged.rows <= _ROWS_PER_TASK:
        yield _to_feature_matrix(staged.frame.toArrow().sort_by("key"))
        return
    sorted_df = staged.frame.repartition(
        math.ceil(staged.rows / _ROWS_PER_TASK), "key"
    ).sortWithinPartitions("key")
    serialised_rdd = sorted_df.mapInArrow(serialise_batches, "block BINARY").rdd
    # Use an RDD to avoid query planning and row conversion on each of the hundreds of short passes.
    blocks = serialised_rdd.map(
        lambda row: np.frombuffer(row.block, np.float32).reshape(-1, NUM_FEATURES)
    )
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def _total(
    features: np.ndarray | RDD, block_fn: Callable[[np.ndarray], np.ndarray | int]
) -> np.ndarray | int:
    """Apply ``block_fn`` to each feature block and sum the results."""
    return (
        features.map(block_fn).sum()
        if isinstance(features, RDD)
        else block_fn(features)
    )


def _feature_stddevs(features: np.ndarray | RDD) -> np.ndarray:
    count = _total(features, len)
    mean = _total(features, lambda block: block.sum(axis=0, dtype=float)) / count
    return np.sqrt(
        _total(features, lambda block: ((block - mean) ** 2).sum(axis=0)) / count
    ).astype(np.float32)


def _fit_ranker(
    positive: np.ndarray, mixture: np.ndarray | RDD, ridge: float
) -> LinearModel:
    """Fit a logistic regression that separates the positives from the full unlabelled mixture."""

    def loss_and_gradient(
        block: np.ndarray, params: np.ndarray, target: int
    ) -> np.ndarray:
        logits = block @ params[:-1] + params[-1]
        residuals = sigmoid(logits) - target
        return np.hstack(
            [
                np.sum(softplus(logits) - target * logits),
                residuals @ block,
                residuals.sum(),
            ]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sums = loss_and_gradient(positive, params, 1) + _total(
            mixture, lambda x: loss_and_gradient(x, params, 0)
        )
        penalty_grad = np.append(ridge * params[:-1], 2e-3 * params[-1])
        return sums[0] + penalty_grad @ params / 2, sums[1:] + penalty_grad

    best_params = minimise_lbfgs(objective, np.zeros(NUM_FEATURES + 1))
    return LinearModel(best_params[:-1], float(best_params[-1]))


def _estimate_prior(positive: np.ndarray, mixture: np.ndarray | RDD) -> float:
    """Fit a ranker on half the positives, then estimate the prior from held-out and corpus score histograms."""
    ranker = _fit_ranker(positive[1::2], mixture, ridge=20)
    bin_edges = (
        np.quantile(
            ranker.margins(positive[::2]), np.arange(1, _SCORE_BINS) / _SCORE_BINS
        )
        - 1e-6
    )

    def compute_histogram(block: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(bin_edges, ranker.margins(block)), minlength=_SCORE_BINS
        )

    return best_bin_prior(
        compute_histogram(positive[::2]), _total(mixture, compute_histogram)
    )
