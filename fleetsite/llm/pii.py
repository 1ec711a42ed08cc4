"""PII detection and redaction using weak supervision, with no hand-labelled examples.

Format, gazetteer and context labelers vote on candidate spans. Each labeler's accuracy is estimated
by expectation-maximisation (EM) over the votes for the whole corpus (Dawid and Skene, 1979; Ratner et
al., "Data Programming", 2016). The resulting soft labels train a span classifier, which also uses
shape, token and context features to generalise beyond the labelers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, when

from fleetsite.llm.fitting import (
    LinearModel,
    SparseMatrix,
    sample_by_hash,
    collect_sample,
    fit_logistic,
    sigmoid,
)
from fleetsite.llm.pii_labelers import (
    FOR,
    KINDS,
    LABELERS,
    LEARNED_KINDS,
    Span,
    find_candidate_spans,
    is_certain,
)
from fleetsite.llm.texts import RaggedArray, text_udf
from fleetsite.workspace import spool

_FEATURE_BUCKETS = 1 << 16
# Prior on labeler accuracy, and its weight as a pseudo-count of votes.
_PRESUMED_ACCURACY, _PRESUMED_VOTES = 0.85, 20
# Soft label for a candidate on which every labeler abstains.
_UNSUPPORTED_SPAN_PROB = 0.02
_EM_STEPS = 100

_EXAMPLES_SCHEMA = (
    "ARRAY<STRUCT<kind STRING, votes ARRAY<BIGINT>, features ARRAY<BIGINT>>>"
)
_EXAMPLES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "votes": pa.list_(pa.int64()),
            "features": pa.list_(pa.int64()),
        }
    )
)
_SPANS_SCHEMA = "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT, score DOUBLE>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, from vote patterns and their counts.

    Assumes that labelers make independent errors and are better than chance. A single vote carries no
    information about agreement, so only patterns with at least two votes are used.
    """
    has_vote = votes != 0
    counts = counts * (has_vote.sum(axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRESUMED_ACCURACY)
    for _ in range(_EM_STEPS):
        posterior = soft_labels(votes, accuracies)[:, None]
        num_correct = (
            counts @ (has_vote * np.where(votes == FOR, posterior, 1 - posterior))
            + _PRESUMED_ACCURACY * _PRESUMED_VOTES
        )
        accuracies = np.clip(
            num_correct / (counts @ has_vote + _PRESUMED_VOTES), 0.55, 0.99
        )
    return accuracies


def soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each span is PII, given its labeler votes."""
    return np.where(
        votes.any(axis=1),
        sigmoid(votes @ np.log(accuracies / (1 - accuracies))),
        _UNSUPPORTED_SPAN_PROB,
    )


def _apply_labelers(span: Span) -> list[int]:
    return [labeler(span) for labeler in LABELERS]


def _hash_features(names: Sequence[str]) -> list[int]:
    return [zlib.crc32(name.encode()) % _FEATURE_BUCKETS for name in names]


def _vote_features(votes: Sequence[int]) -> list[int]:
    return _hash_features(
        [f"vote {labeler}" f" {vote}" for labeler, vote in enumerate(votes) if vote]
        or ["no vote"]
    )


def _span_features(span: Span, votes: Sequence[int]) -> list[int]:
    shape = re.sub(
        r"\d+", "0", re.sub("[A-Z]+", "A", re.sub(r"[^\W\dA-Z]+", "a", span.text))
    )
    words = span.text.lower().split(" ")
    feature_names = [
        f"shape {shape}",
        f"length {len(span.text).bit_length()}",
        f"first {words[0]}",
        f"last {words[-1]}",
        *(f"before {word}" for word in span.before),
        *(f"after {word}" for word in span.after),
    ]
    return _vote_features(votes) + _hash_features(
        [f"{span.kind} {name}" for name in feature_names]
    )


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler ``accuracies`` and the span classifier trained from them.

    The ``threshold`` is above 0.5 so that spans with tied evidence are not flagged.
    """

    accuracies: np.ndarray
    classifier: LinearModel
    threshold: float = 0.6

    def find(self, text: str) -> list[tuple[str, int, int, float]]:
        """Return ``(kind, start, end, probability)`` for each detected span, sorted by ``KINDS`` order, then start."""
        detections = []
        for span in find_candidate_spans(text):
            if is_certain(span):
                detections.append((*span[:3], 1.0))
            elif (
                span.kind in LEARNED_KINDS
                and (score := self._probability(span)) > self.threshold
            ):
                detections.append((*span[:3], score))
        return sorted(detections, key=lambda span: (KINDS.index(span[0]), span[1:]))

    def redact(self, text: str) -> str:
        """Replace each detected span with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(
            self.find(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _probability(self, span: Span) -> float:
        return float(
            sigmoid(
                self.classifier.weights[
                    _span_features(span, _apply_labelers(span))
                ].sum()
                + self.classifier.bias
            )
        )


def train_pii_model(
    docs: DataFrame, text: str = "text", sample_spans: int = 50_000
) -> PiiModel:
    """Estimate labeler accuracies from all candidate spans and fit the classifier to their soft labels.

    The classifier is fitted on at most ``sample_spans`` distinct candidates, stratified equally by kind.
    Every possible vote pattern is added as a synthetic, vote-only example, so the classifier falls back
    to the votes for cases missing from the corpus, including when the corpus is empty.
    """

    def build_examples(texts: list[bytes]) -> pa.Array:
        spans_with_votes = [
            [
                (span, _apply_labelers(span))
                for span in find_candidate_spans(_decode_text(text))
            ]
            for text in texts
        ]
        rows = [
            [(span.kind, votes, _span_features(span, votes)) for span, votes in spans]
            for spans in spans_with_votes
        ]
        return pa.array(rows, _EXAMPLES_ARROW_TYPE)

    spans = spool(
        docs.select(inline(text_udf(build_examples, _EXAMPLES_SCHEMA)(col(text))))
    )
    vote_patterns = spans.groupBy("votes").count().toArrow()
    accuracies = estimate_accuracies(
        _vote_matrix(vote_patterns), vote_patterns["count"].to_numpy()
    )

    sample = collect_sample(
        sample_by_hash(spans, sample_spans, per="kind"),
        sample_spans,
        "votes",
        "features",
    )
    synthetic_votes = np.indices([3] * len(LABELERS)).reshape(len(LABELERS), -1).T - 1
    feature_indices = pa.array(
        [
            *sample["features"].to_pylist(),
            *map(_vote_features, synthetic_votes.tolist()),
        ]
    )
    features = SparseMatrix.of_ones(
        RaggedArray.from_arrow(feature_indices), _FEATURE_BUCKETS
    )
    targets = soft_labels(
        np.vstack([_vote_matrix(sample), synthetic_votes]), accuracies
    )
    weights = np.repeat(
        [1, 10 + len(sample) / len(synthetic_votes)],
        [len(sample), len(synthetic_votes)],
    )
    return PiiModel(accuracies, fit_logistic(features, targets, weights, ridge=5.0))


def find_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of all PII in the full text.

    Offsets are in code points with an exclusive end, and spans are sorted by kind, then start.
    Email addresses, IP addresses, card numbers and international phone numbers that pass validation are
    always included with score 1. Spans of different kinds may overlap. Null or empty text yields no spans.
    """
    find_spans_udf = text_udf(
        lambda texts: pa.array(
            [model.find(_decode_text(text)) for text in texts], _SPANS_ARROW_TYPE
        ),
        _SPANS_SCHEMA,
    )
    return docs.withColumn("spans", find_spans_udf(col(text)))


def redact_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Replace each span that ``find_pii`` detects with a placeholder such as ``[EMAIL]``. Nulls are preserved."""
    redact_udf = text_udf(
        lambda texts: pa.array([model.redact(_decode_text(text)) for text in texts]),
        "STRING",
    )
    return docs.withColumn(text, when(col(text).isNotNull(), redact_udf(col(text))))


def _decode_text(text: bytes) -> str:
    return text.decode(errors="replace")


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return RaggedArray.from_arrow(table["votes"]).values.reshape(-1, len(LABELERS))
