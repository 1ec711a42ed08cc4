"""Tests for the end-to-end pipeline, and for every query and stage on edge-case input."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetsite.llm import queries
from fleetsite.sources.tables import read_table
from tests.llm.corpus import SYLLABLES, generate_text, stored, write_corpus

INPUT_TABLE_BY_QUERY = {
    "benchmark_contamination": "documents",
    "quality_scores": "documents",
    "toxicity_scores": "documents",
    "document_languages": "documents",
    "embedding_duplicates": "embeddings",
    "document_licenses": "documents",
    "url_verdicts": "pages",
    "text_duplicates": "documents",
    "personal_data": "documents",
    "token_digests": "documents",
}
STAGES = dict(corpus_pipeline.STAGES)
CONFLICTING_COLUMNS = (
    "id node size count score draw labels label spans ids matches toxic quality host rule base digest component "
    "kept stays bucket features vector item_id held_out lang_pred n_words insult contaminated"
).split() + ["dotted.name"]
NULLABLE_COLUMNS = {
    "doc_id",
    "vec_id",
    "page_id",
    "component_id",
    "item_id",
    "first_word",
    "last_word",
    "rule",
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    valid_docs = [
        (n, generate_text(40, n, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 5, start=10)
    ]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, generate_text(200_000, "long"), "aa"),
        (5, "7" * 100_000),
        (None, "kalo minu"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        CONFLICTING_COLUMNS,
        documents=[*valid_docs, *edge_cases, valid_docs[0], ()],
        benchmark=[
            (1, valid_docs[1][1]),
            (1, valid_docs[1][1]),
            (None, generate_text(9, "item")),
            (2, None),
            (3, ""),
        ],
        labels=[(n, n % 2, n % 2) for n in range(30)]
        + [(10, 1, 1), (11, None, None), ()],
        embeddings=[
            (1, [1.0, 2.0]),
            (1, [1.0, 2.0]),
            (2, None),
            (3, []),
            (None, [2.0, 1.0]),
            (),
        ],
        pages=[
            (1, None),
            (2, ""),
            (3, "http://a.example/" + "x" * 200_000),
            (4, "a://org/"),
            (4, "a://org/"),
            (),
        ],
    )


def run_query(spark, name, data_dir):
    if name in STAGES:
        return STAGES[name](
            spark, read_table(spark, data_dir, "documents"), data_dir
        ).toArrow()
    return getattr(queries, name)(spark, data_dir).toArrow()


@pytest.fixture(scope="module")
def on_odd(spark, odd_dir, run_ahead):
    return run_ahead(
        test_odd_rows_and_clashing_columns, lambda name: run_query(spark, name, odd_dir)
    )


@pytest.fixture(scope="module")
def on_nothing(spark, tmp_path_factory, run_ahead):
    empty_dir = write_corpus(tmp_path_factory.mktemp("nothing"))
    return run_ahead(test_empty_tables, lambda name: run_query(spark, name, empty_dir))


@pytest.mark.parametrize("name", [*INPUT_TABLE_BY_QUERY, *STAGES])
def test_odd_rows_and_clashing_columns(name, on_odd, odd_dir):
    result = on_odd[name].result()
    input_rows = stored(odd_dir, INPUT_TABLE_BY_QUERY.get(name, "documents"))
    num_dropped = {"language_id": 5, "near_dedup": 1, "decontamination": 1}.get(name, 0)
    assert result.num_rows == len(input_rows) - num_dropped
    if name in INPUT_TABLE_BY_QUERY or name == "bpe":
        assert {
            column for column in result.column_names if result[column].null_count
        } <= NULLABLE_COLUMNS
    else:
        assert result.column_names == list(input_rows[0])
        assert all(
            set(result[column].to_pylist()) == {"extra"}
            for column in CONFLICTING_COLUMNS
        )


@pytest.mark.parametrize("name", [*INPUT_TABLE_BY_QUERY, *STAGES])
def test_empty_tables(name, on_nothing):
    assert on_nothing[name].result().num_rows == 0


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = [
        (n, generate_text(60, n, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 5)
    ]
    eval_item = generate_text(20, "item")
    message = generate_text(30, "letter")
    # The email address is fictitious.
    dirty_texts = [
        "12 34",
        f"{clean_docs[0][1]} kalo",
        f"{generate_text(40, 'leak')} {eval_item}",
        f"{message} jo@example.org",
    ]
    docs = clean_docs + [(100 + n, text, "aa") for n, text in enumerate(dirty_texts)]
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=docs, benchmark=[(1, eval_item)])
    )
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    expected = {doc_id: text for doc_id, text, _ in clean_docs} | {
        103: f"{message} [EMAIL]"
    }
    assert {row.doc_id: row.ids for row in result.collect()} == {
        k: tokenizer.encode(t).ids for k, t in expected.items()
    }
