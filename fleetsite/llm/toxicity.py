"""Multi-label toxicity classification with a classifier chain (Read et al., "Classifier Chains", 2011).

Each category has a linear model over word features and the predicted probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so a later model relies on
an earlier one only to the extent that it generalises to unseen texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    lower,
    split,
    when,
)

from fleetsite.llm.fitting import (
    LinearModel,
    SparseMatrix,
    sample_by_hash,
    collect_sample,
    fit_logistic,
)
from fleetsite.llm.frames import stored, with_struct_fields
from fleetsite.llm.texts import (
    RaggedArray,
    normalised_word_hashes,
    struct_array,
    text_udf,
)

# Seed words used to split a binary "toxic" label into categories.
CATEGORY_SEEDS = {
    "insult": "clown dumb fool idiot idiots imbecile jerk loser losers moron morons stupid".split(),
    "contempt": "disgusting filth garbage parasite pathetic scum subhuman trash vermin worthless".split(),
    "obscene": "asshole bastard bitch bullshit crap fuck fucking shit".split(),
    "threat": "behead hurt kill murder shoot slaughter stab strangle".split(),
}

# Feature selection thresholds that a word must exceed for some category: the odds ratio, and the
# critical value of the G-test at p = 0.01.
_LEAST_ODDS_RATIO, _SIGNIFICANT = 4, 6.63


def derive_category_labels(
    labelled_df: DataFrame,
    label: str = "toxic",
    seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
    text: str = "text",
) -> DataFrame:
    """Add a 0/1 column per category to a corpus that has a single binary label.

    A text belongs to a category if its label is positive and it contains one of the category's seed words.
    """
    words = split(lower(coalesce(text, lit(""))), r"\P{L}+")
    return labelled_df.withColumns(
        {
            category: (
                (col(label).cast("int") == 1) & arrays_overlap(words, lit(list(terms)))
            ).cast("int")
            for category, terms in seeds.items()
        }
    )


def _vocabulary_indices(
    word_hashes: RaggedArray, vocabulary: np.ndarray
) -> RaggedArray:
    """Return each row's distinct vocabulary indices, dropping out-of-vocabulary words."""
    indices = pd.Index(vocabulary).get_indexer(word_hashes.values.view(np.int64))
    return RaggedArray(indices, word_hashes.offsets).where(indices >= 0).distinct()


@dataclass(frozen=True)
class ToxicityModel:
    """A chain of one classifier per category, over the hashed words in ``vocabulary`` and earlier predictions."""

    categories: list[str]
    vocabulary: np.ndarray
    links: list[LinearModel]

    def predict(self, texts: Sequence[bytes]) -> pa.Array:
        features = SparseMatrix.of_ones(
            _vocabulary_indices(normalised_word_hashes(texts), self.vocabulary),
            len(self.vocabulary),
        )
        scores = predict_classifier_chain(features, self.links)
        return struct_array(
            **{f"{name}_score": column for name, column in zip(self.categories, scores)}
        )


def fit_classifier_chain(
    features: SparseMatrix, targets: np.ndarray, folds: int
) -> list[LinearModel]:
    """Fit one model per column of ``targets``. Rows must be shuffled, as folds are assigned round-robin."""
    fold_ids = np.arange(len(targets)) % folds
    models = []

    def fit(target: np.ndarray, row_weights: np.ndarray | float) -> LinearModel:
        return fit_logistic(features, target, row_weights, ridge=0.01, lasso=0.1)

    for target in targets.T:
        models.append(fit(target, 1.0))
        if len(models) < targets.shape[1]:
            oof_scores = np.choose(
                fold_ids,
                [
                    fit(target, fold_ids != holdout).probabilities(features)
                    for holdout in range(folds)
                ],
            )
            features = features.with_column(oof_scores)
    return models


def predict_classifier_chain(
    features: SparseMatrix, models: Sequence[LinearModel]
) -> list[np.ndarray]:
    """Return the predicted probabilities for each category, in chain order."""
    scores = []
    for model in models:
        scores.append(model.probabilities(features))
        features = features.with_column(scores[-1])
    return scores


def train_toxicity_model(
    labelled_df: DataFrame,
    categories: Sequence[str],
    text: str = "text",
    sample_rows: int = 30_000,
    vocabulary_size: int = 2_000,
    folds: int = 3,
) -> ToxicityModel:
    """Fit a chain over the 0/1 columns ``categories``, in order, on at most ``sample_rows`` distinct rows.

    The features are the ``vocabulary_size`` words most over-represented in any category. Rows with
    a null label are dropped. A category without positive examples is never predicted, and an empty
    training set gives a probability of 0.5 for every category.
    """
    labels = array(*[col(name).cast("int") for name in categories])
    train_df = labelled_df.dropna(subset=list(categories)).select(
        labels.alias("labels"), col(text).alias("text")
    )
    hash_words = text_udf(
        lambda texts: normalised_word_hashes(texts).distinct().to_arrow(),
        "ARRAY<BIGINT>",
    )
    sample = stored(
        sample_by_hash(train_df, sample_rows).select(
            "draw", "labels", hash_words(col("text")).alias("words")
        ),
        positives=_count_positive_labels(len(categories)),
    )
    vocabulary = _select_vocabulary(
        sample.frame, sample.rows, sample.metrics["positives"], vocabulary_size
    )

    def encode_words(batch: pa.Array) -> pa.Array:
        return _vocabulary_indices(RaggedArray.from_arrow(batch), vocabulary).to_arrow()

    word_indices = arrow_udf(encode_words, "ARRAY<BIGINT>")("words").alias("places")
    table = collect_sample(sample.frame, sample_rows, "labels", word_indices)
    features = SparseMatrix.of_ones(
        RaggedArray.from_arrow(table["places"]), len(vocabulary)
    )
    targets = RaggedArray.from_arrow(table["labels"]).values.reshape(
        -1, len(categories)
    )
    return ToxicityModel(
        list(categories), vocabulary, fit_classifier_chain(features, targets, folds)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` probability per category, and set ``flagged`` if any exceeds ``threshold``.

    Word features are binary, so a slur has the same weight regardless of text length. A null or
    empty text gets the same scores as a text with no vocabulary words.
    """
    score_cols = [f"{category}_score" for category in model.categories]
    predict_udf = text_udf(
        model.predict, ", ".join(f"`{name}` DOUBLE" for name in score_cols)
    )
    return with_struct_fields(docs, predict_udf(col(text))).withColumn(
        "flagged", array_max(array(*score_cols)) > threshold
    )


def _count_positive_labels(num_categories: int) -> Column:
    return array(
        *[count_if(col("labels")[index] == 1) for index in range(num_categories)]
    )


def _select_vocabulary(
    sample_df: DataFrame, num_rows: int, positive_counts: Sequence[int], max_size: int
) -> np.ndarray:
    """Return the hashes of the words most over-represented in any category, ranked by G statistic."""

    def weighted_entropy(positives: Column, total: Column) -> Column:
        terms = [
            count * log(greatest(count, lit(1)))
            for count in (total, positives, total - positives)
        ]
        return terms[0] - terms[1] - terms[2]

    def g_statistic(category_index: int, num_positives: int) -> Column:
        hits = col("hits")[category_index]
        doc_freq = col("texts")
        gain = (
            weighted_entropy(lit(num_positives), lit(num_rows))
            - weighted_entropy(hits, doc_freq)
            - weighted_entropy(num_positives - hits, num_rows - doc_freq)
        )
        return when(
            hits * (num_rows - num_positives)
            > _LEAST_ODDS_RATIO * (doc_freq - hits) * num_positives,
            2 * gain,
        )

    word_stats_df = (
        sample_df.select("labels", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("texts"),
            _count_positive_labels(len(positive_counts)).alias("hits"),
        )
        .withColumn(
            "statistic",
            array_max(
                array(*map(g_statistic, range(len(positive_counts)), positive_counts))
            ),
        )
    )
    top_words_df = (
        word_stats_df.where(col("statistic") > _SIGNIFICANT)
        .orderBy(desc("statistic"), "word")
        .limit(max_size)
    )
    return top_words_df.select("word").toArrow()["word"].to_numpy()
