"""Tests for the quality, toxicity and language classifiers on held-out data. Abusive texts are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from fleetsite.llm import language, quality, queries, toxicity
from fleetsite.llm.fitting import (
    SparseMatrix,
    sample_by_hash,
    collect_sample,
    fit_logistic,
    sigmoid,
)
from fleetsite.llm.texts import RaggedArray
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    column,
    documents,
    frame,
    generate_text,
    stored,
    words,
    write_corpus,
)


def assign_fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_logistic_regression_recovers_known_weights():
    features = np.random.default_rng(0).normal(size=(2000, 3))
    model = fit_logistic(features, sigmoid(features @ [2.0, -1.0, 0.0] + 0.5), ridge=0)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5], abs=0.01)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(9000).selectExpr(
        "IF(id < 600, 'rare', 'common') AS kind", "LEAST(id, 5000) AS value"
    )
    first, second = (
        collect_sample(
            sample_by_hash(df.repartition(n), 400, "kind"), 400, "kind", "value"
        )
        for n in (1, 5)
    )
    assert first == second
    assert 300 < len(set(first["value"].to_pylist())) == len(first) <= 400
    assert first["kind"].to_pylist().count("rare") == pytest.approx(200, abs=50)


def test_quality_model_learns_prior_and_scores_without_negative_labels(spark):
    corruptions = [
        " | ".join,
        lambda text: "!! ".join(text).upper(),
        lambda text: " ".join(text[:3] * 20),
    ]

    def make_corpus(seed, count, negative_rate):
        texts = [words(30 + i % 50, (seed, i)) for i in range(count)]
        return [
            (
                corruptions[n % 3](text)
                if n < negative_rate * count
                else " ".join(text) + "."
            )
            for n, text in enumerate(texts)
        ]

    # A third of the web corpus consists of duplicates of one high-quality text.
    web = make_corpus("web", 1500, 0.6) + make_corpus("copied", 1, 0) * 750
    model = quality.train_quality_model(
        documents(spark, make_corpus("trusted", 600, 0)), documents(spark, web)
    )
    assert model.prior == pytest.approx(0.4, abs=0.05)
    scores = column(
        quality.score_quality(
            documents(spark, [*make_corpus("new", 200, 0.5), None, " "]), model
        ),
        "score",
    )
    assert np.mean((np.array(scores[:200]) >= 0.5) == (np.arange(200) >= 100)) >= 0.98
    assert scores[200:] == [0, 0]


@pytest.mark.parametrize("rows_per_task", [300, 1000])
def test_quality_model_trains_on_all_unlabelled_texts(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(quality, "_ROWS_PER_TASK", rows_per_task, raising=False)
    trusted = [generate_text(30 + n % 50, ("trusted", n)) for n in range(80)]
    # Synthetic low-quality texts: one common pattern, and one too rare to appear in a sample.
    negatives = [" | ".join(words(40, n)) for n in range(200)] + ["#$% 0101 " * 40]
    web = [generate_text(30 + n % 50, ("web", n)) for n in range(399)] + negatives
    model = quality.train_quality_model(
        documents(spark, trusted), documents(spark, web + web[:50]), sample_rows=100
    )
    positive, unlabelled = (
        quality.text_features([text.encode() for text in texts])
        for texts in (trusted, web)
    )
    assert model.scale == pytest.approx(unlabelled.std(axis=0) + 0.05, abs=1e-5)
    layers = quality.minimise_pu_risk(
        *((x - model.centre) / model.scale for x in (positive, unlabelled)), model.prior
    )
    reference = quality.QualityModel(model.centre, model.scale, layers, model.prior)
    texts = list(map(str.encode, web))
    assert model.scores(texts).to_pylist() == pytest.approx(
        reference.scores(texts).to_pylist(), abs=0.01
    )


@pytest.mark.parametrize("prior", [0.75, 0.85, 0.865])
def test_small_prior_error_does_not_inflate_scores_of_negatives(prior):
    points = np.random.default_rng(0).normal(size=(20_000, 4)).astype(np.float32)
    points[-1500:, 0] += 7
    layers = quality.minimise_pu_risk(points[:10_000], points[10_000:], prior)
    scores = sigmoid(np.tanh(points @ layers[0] + layers[1]) @ layers[2] + layers[3])
    assert (
        np.mean(scores[-1500:] < 0.3) >= 0.9 and np.mean(scores[:-1500] >= 0.3) >= 0.95
    )


def test_predicts_held_out_quality_without_label_leakage(spark, sample_dir, tmp_path):
    result = queries.quality_scores(spark, sample_dir).toArrow()
    labels = {row["doc_id"]: row["quality"] for row in stored(sample_dir, "labels")}
    rows = result.to_pylist()
    assert all(row["held_out"] == (assign_fold(row["doc_id"], 5) == 0) for row in rows)
    correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert np.mean(correct) >= 0.95

    flipped = [
        (key, label ^ (assign_fold(key, 5) == 0)) for key, label in labels.items()
    ]
    texts = [(row["doc_id"], row["text"]) for row in stored(sample_dir, "documents")]
    assert_same_rows(
        queries.quality_scores(
            spark, write_corpus(tmp_path, documents=texts, labels=flipped)
        ),
        result,
    )


def test_predicts_toxicity_categories_for_unseen_texts(spark):
    def make_corpus(seed, count):
        phrases = [
            "",
            "",
            "you idiot",
            "I will strangle you",
            "grobnak",
            "kill the process",
        ]
        return documents(
            spark,
            [f"{generate_text(30, (seed, n))} {phrases[n % 6]}" for n in range(count)],
        )

    labelled_df = make_corpus("old", 360).withColumn(
        "toxic", (col("doc_id") % 6).between(2, 4).cast("int")
    )
    model = toxicity.train_toxicity_model(
        toxicity.derive_category_labels(labelled_df),
        ["toxic", "insult", "threat", "obscene"],
    )
    result = (
        toxicity.score_toxicity(make_corpus("new", 60), model)
        .toArrow()
        .sort_by("doc_id")
    )
    assert result["flagged"].to_pylist() == [False, False, True, True, True, False] * 10
    for category, expected in {"insult": {2}, "threat": {3}, "obscene": set()}.items():
        assert (
            set(np.flatnonzero(result[f"{category}_score"].to_numpy() > 0.5) % 6)
            == expected
        )
    edge_case_df = documents(
        spark, [None, "", f"{generate_text(30, 'long') * 3000} IDIOT, YOU!"]
    )
    assert column(toxicity.score_toxicity(edge_case_df, model), "flagged") == [
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("learnable", [True, False])
def test_chain_uses_earlier_classifier_only_if_predictive_out_of_fold(learnable):
    target = np.random.default_rng(0).integers(0, 2, 600)
    # Either many texts share each predictive word, or each text has a unique word that can only be memorised.
    word_ids = np.arange(600) % 20 + 20 * target if learnable else np.arange(600)
    features = SparseMatrix.of_ones(RaggedArray.of_lengths(word_ids, [1] * 600), 600)
    _, second = toxicity.fit_classifier_chain(
        features, np.column_stack([target, target]), folds=3
    )
    assert (second.weights[-1] > 4) == learnable


def test_flags_held_out_toxic_documents(spark, tables_root):
    docs_df, labels_df = (
        spark.read.parquet(f"{tables_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled_df = docs_df.join(labels_df, "doc_id")
    model = toxicity.train_toxicity_model(
        labelled_df.where("doc_id % 4 > 0"), ["toxic"]
    )
    scored_df = toxicity.score_toxicity(labelled_df.where("doc_id % 4 = 0"), model)
    flag_rates = dict(
        scored_df.groupBy("toxic").agg(avg(col("flagged").cast("int"))).collect()
    )
    assert flag_rates[1] >= 0.8 and flag_rates[0] <= 0.01


@pytest.mark.parametrize("classes", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(classes):
    code = language.build_code_matrix(classes)
    model = language.LanguageModel(
        [], code, np.empty(0), [], np.full(code.shape, 1 / code.shape[1])
    )
    errors = (language.least_distance(code) - 1) // 2
    margins = 5.0 * code
    for row in margins:
        row[random.Random(classes).sample(range(len(row)), errors)] *= -1
    assert errors >= 1
    assert list(model.decode(margins).argmax(axis=1)) == list(range(classes))
    (tied_scores,) = model.decode(2.5 * (code[[0]] + code[[1]]))
    assert (
        tied_scores[0] == pytest.approx(tied_scores[1])
        and tied_scores[0] > tied_scores[2:].max()
    )


def test_identifies_languages_and_flags_ambiguous_predictions(spark):
    rows = [
        (n, generate_text(3 + n % 20, n, lang), lang)
        for lang in SYLLABLES
        for n in range(80)
    ]
    # Two languages with identical training texts are indistinguishable.
    rows += [(n, text, "dd twin") for n, text, lang in rows if lang == "dd"] + [
        (0, "unlabelled", None)
    ]
    model = language.train_language_model(frame(spark, "documents", rows))
    docs_df = documents(
        spark,
        [
            *(generate_text(8, "new", lang).upper() for lang in SYLLABLES),
            None,
            "",
            "12 + 3 = 15 🚌",
        ],
    )
    result = (
        language.identify_language(docs_df, model)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert [lang[:3].strip() for lang in result["lang_pred"]] == [
        *SYLLABLES,
        "und",
        "und",
        "und",
    ]
    assert result["ambiguous"] == [False] * 3 + [True] * 4
    assert column(language.filter_by_language(docs_df, model), "doc_id") == [0, 1, 2]
    assert column(language.filter_by_language(docs_df, model, ["bb"]), "doc_id") == [1]


def test_single_language_model_always_predicts_that_language(spark):
    model = language.train_language_model(
        frame(spark, "documents", [(1, "only text", "aa")])
    )
    assert tuple(
        language.identify_language(documents(spark, ["другой"]), model).first()
    )[-3:] == ("aa", 1.0, False)


def test_filter_without_language_labels_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, ["no label", None, "12"])
    assert column(
        language.filter_by_language(docs_df, language.train_language_model(docs_df)),
        "doc_id",
    ) == [0]


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    docs = stored(sample_dir, "documents")
    result = queries.document_languages(spark, sample_dir).toArrow()
    expected = {
        row["doc_id"]: row["lang"] for row in docs if assign_fold(row["doc_id"], 4) == 2
    }
    predicted = {
        row["doc_id"]: row["lang_pred"] for row in result.to_pylist() if row["held_out"]
    }
    assert predicted.keys() == expected.keys()
    assert len(predicted.items() & expected.items()) >= 0.99 * len(expected)

    relabelled = [
        (row["doc_id"], row["text"], "zz" if row["doc_id"] in expected else row["lang"])
        for row in docs
    ]
    assert_same_rows(
        queries.document_languages(spark, write_corpus(tmp_path, documents=relabelled)),
        result,
    )
