"""Language identification using error-correcting output codes (ECOC) over byte n-grams.

Each language is assigned a codeword, and one binary classifier is trained to predict each bit. The
classifiers use naive Bayes on n-gram counts from all training texts, calibrated on a bounded sample.
Loss-weighted decoding (Escalera et al., "On the Decoding Process in Ternary Error-Correcting Output
Codes", 2010) selects the nearest codeword, weighting each bit by its accuracy for that language.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct, when

from fleetsite.llm.fitting import (
    MAX_CLASSES,
    LinearModel,
    sample_by_hash,
    collect_sample,
    fit_logistic,
    softplus,
)
from fleetsite.llm.frames import with_struct_fields
from fleetsite.llm.texts import (
    RaggedArray,
    fold,
    struct_array,
    text_udf,
    make_translation_table,
)

UNDETERMINED = "und"

# Masks that extract the 2-byte and 4-byte n-grams starting at each position.
_NGRAM_MASKS = np.uint32([[0xFFFF], [0xFFFFFFFF]])
_BUCKET_BITS = 16
_LETTERS_ONLY = make_translation_table(
    string.whitespace + string.punctuation + string.digits
)
_MAX_EXHAUSTIVE_CLASSES = 6
_POSITION_BATCH_SIZE = 1 << 15


def build_code_matrix(num_classes: int) -> np.ndarray:
    """Build one +1/-1 codeword per class: an exhaustive code for few classes, else the best of many random codes."""
    if num_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 1 << max(num_classes - 1, 1))
        return (splits >> np.arange(num_classes)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(num_classes)
    num_bits = math.ceil(10 * math.log2(num_classes))
    balanced_code = np.tile(np.arange(num_classes)[:, None] % 2 * 2 - 1, num_bits)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(200)), key=least_distance
    )


def least_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) // 2
    return int(distances[np.triu_indices(len(code), 1)].min(initial=code.shape[1]))


def hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield batches of hashed n-grams after normalizing the text to lowercase, single-spaced words."""
    normalized = b" %b " % fold(text).translate(_LETTERS_ONLY)
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    byte_windows = np.ndarray(
        len(normalized) - 1, "<u4", normalized + b"   ", strides=(1,)
    )
    for start in range(0, len(byte_windows), _POSITION_BATCH_SIZE):
        ngrams = byte_windows[start : start + _POSITION_BATCH_SIZE] & _NGRAM_MASKS
        yield (ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).ravel().astype(
            np.intp
        )


def _log_ratio_features(texts: Sequence[bytes], log_ratios: np.ndarray) -> np.ndarray:
    """Return each text's summed log-ratio per bit, followed by its n-gram count, all divided by sqrt(count)."""
    sums = np.zeros((len(texts), log_ratios.shape[1] + 1))
    for row, text in zip(sums, texts):
        for buckets in hash_ngrams(text):
            row[:-1] += np.ones(len(buckets), np.float32) @ log_ratios.take(
                buckets, axis=0
            )
            row[-1] += len(buckets)
    return sums / np.sqrt(np.maximum(sums[:, -1:], 1))


def _bit_margins(
    features: np.ndarray, classifiers: Sequence[LinearModel]
) -> np.ndarray:
    return np.column_stack(
        [model.margins(features[:, [bit, -1]]) for bit, model in enumerate(classifiers)]
    )


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model with a ``code`` matrix, one classifier per bit and per-language bit weights (``trust``)."""

    languages: list[str]
    code: np.ndarray
    log_ratios: np.ndarray
    classifiers: list[LinearModel]
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit log-odds to language probabilities using each codeword's weighted loss."""
        loss = softplus(-margins) @ (self.trust * (self.code > 0)).T
        loss += softplus(margins) @ (self.trust * (self.code < 0)).T
        # The bits that distinguish two languages are redundant, so rescale to count their evidence once.
        odds = np.exp(
            (loss.min(axis=1, keepdims=True) - loss)
            * self.code.shape[1]
            / least_distance(self.code)
        )
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: Sequence[bytes]) -> pa.Array:
        probs = self.decode(
            _bit_margins(_log_ratio_features(texts, self.log_ratios), self.classifiers)
        )
        sorted_probs = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)
        labels = pa.array(self.languages).take(probs.argmax(axis=1))
        return struct_array(
            language=labels,
            score=sorted_probs[:, -1],
            lead=sorted_probs[:, -1] - sorted_probs[:, -2],
        )


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_rows: int = 8_000,
) -> LanguageModel:
    """Train a language classifier on the labeled rows whose text contains a letter.

    N-grams are counted over all such rows. The bit classifiers are calibrated on at most ``sample_rows``
    distinct rows, split equally across languages. If no rows qualify, the model has no languages.
    """
    train_df = docs.select(
        col(label_col).cast("string").alias("lang"),
        col(text_col).cast("string").alias("text"),
    )
    train_df = train_df.where(col("lang").isNotNull() & _has_letter(col("text")))
    languages, counts = _count_ngrams(train_df)
    code = build_code_matrix(len(languages))
    probs = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    likelihoods = [
        (mask.T @ probs + 1e-12) / np.maximum(mask.sum(axis=0), 1)[:, None]
        for mask in (code > 0, code < 0)
    ]
    log_ratios = np.ascontiguousarray(
        np.log(likelihoods[0] / likelihoods[1]).T, np.float32
    )

    def extract_features(texts: list[bytes]) -> pa.Array:
        return RaggedArray.of_matrix(_log_ratio_features(texts, log_ratios)).to_arrow()

    features_expr = text_udf(extract_features, "ARRAY<DOUBLE>")(col("text")).alias(
        "evidence"
    )
    sample = collect_sample(
        sample_by_hash(train_df, sample_rows, per="lang"),
        sample_rows,
        "lang",
        features_expr,
    )
    features = RaggedArray.from_arrow(sample["evidence"]).values.reshape(
        -1, code.shape[1] + 1
    )
    labels = np.array(
        [languages.index(name) for name in sample["lang"].to_pylist()], np.intp
    )
    classifiers = [
        fit_logistic(features[:, [bit, -1]], signs[labels] > 0)
        for bit, signs in enumerate(code.T)
    ]
    num_correct = np.ones(code.shape)
    np.add.at(
        num_correct, labels, _bit_margins(features, classifiers) * code[labels] > 0
    )
    return LanguageModel(
        languages,
        code,
        log_ratios,
        classifiers,
        num_correct / num_correct.sum(axis=1, keepdims=True),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_margin: float = 0.1,
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, its probability (``score``) and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two probabilities differ by less than ``min_margin``. Ties
    resolve to the first language in sorted order. If the text is null or has no letters, or the model
    has no languages, the prediction is ``und`` with score 0 and is flagged as ambiguous.
    """
    return with_struct_fields(docs, _predict_language(col(text_col), model, min_margin))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    text_col: str = "text",
    min_margin: float = 0.1,
) -> DataFrame:
    """Keep rows unambiguously classified as one of ``languages`` (any by default), without adding columns.

    A model with no languages cannot classify text, so by default it keeps every row containing a letter.
    """
    if languages is None and not model.languages:
        return docs.where(_has_letter(col(text_col)))
    prediction = _predict_language(col(text_col), model, min_margin)
    allowed_languages = model.languages if languages is None else languages
    return docs.where(
        ~prediction["ambiguous"] & prediction["lang_pred"].isin(list(allowed_languages))
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _predict_language(text: Column, model: LanguageModel, min_margin: float) -> Column:
    def build_result(language: Column, score: Column, ambiguous: Column) -> Column:
        return struct(
            language.alias("lang_pred"),
            score.alias("score"),
            ambiguous.alias("ambiguous"),
        )

    undetermined = build_result(lit(UNDETERMINED), lit(0.0), lit(True))
    if not model.languages:
        return undetermined
    prediction = text_udf(model.predict, "language STRING, score DOUBLE, lead DOUBLE")(
        text
    )
    result = build_result(
        prediction["language"], prediction["score"], prediction["lead"] < min_margin
    )
    return when(_has_letter(text), result).otherwise(undetermined)


def _count_ngrams(df: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the sorted languages and a matrix of n-gram counts by language and hash bucket."""
    partial_counts = df.select("lang", col("text").cast("binary")).mapInArrow(
        _count_partition_ngrams, "lang STRING, bucket BIGINT, grams BIGINT"
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("grams").alias("grams"))
    by_language = totals.groupBy("lang").agg(
        collect_list(struct("bucket", "grams")).alias("seen")
    )
    table = (
        by_language.select("lang", "seen.bucket", "seen.grams")
        .orderBy("lang")
        .limit(MAX_CLASSES + 1)
        .toArrow()
    )
    if len(table) > MAX_CLASSES:
        raise ValueError(f"There are more than {MAX_CLASSES} languages")
    buckets = RaggedArray.from_arrow(table["bucket"])
    counts = np.zeros((len(table), 1 << _BUCKET_BITS))
    counts[buckets.owners(), buckets.values] = RaggedArray.from_arrow(
        table["grams"]
    ).values
    return table["lang"].to_pylist(), counts


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(1 << _BUCKET_BITS, np.int64)
    )
    for batch in batches:
        for language, text in zip(*batch.columns):
            for buckets in hash_ngrams(text.as_py()):
                np.add.at(counts_by_language[language.as_py()], buckets, 1)
    for language, counts in counts_by_language.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "grams": counts[buckets],
            }
        )
