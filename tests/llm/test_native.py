"""Tests for licence scanning and URL filtering, which run without Python UDFs. The URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fleetsite.llm import queries, urls
from fleetsite.llm.boosting import fit_boosted_trees
from fleetsite.llm.license_rules import RULES, parse_rules
from fleetsite.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import column, documents, frame, stored, words, write_corpus

LICENSE_STATEMENTS = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "See https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the\n"
    " * License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Dual: GPLv3 or the MIT License. ALL RIGHTS RESERVED": [
        "gpl-3.0",
        "mit",
        "reserved",
    ],
    "Mozilla Public License, v. 2.0": ["mpl-2.0"],
    "Alle Rechte vorbehalten. Tous droits réservés.": ["reserved"],
    "Er kam mit dem Bus; the general public reserved seats by acc by noon": [],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " .",
    "CC_by:cc\0BY-cc by",
    "écc by cc byé ÇÇ",
    "x general public license[all rights reserved",
]
EDGE_CASE_URLS = [
    *[
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "http://example.org?/es/",
        "http://org/",
    ],
    *[
        "HTTP://WWW.Example.ORG/es/1#/x",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://É.com/de/\n",
    ],
    *[
        "http://example.org/en/12",
        "http://example.org:80/es/",
        "http://a.com/fr/?u=http://b.com/de/",
        "x://borg/",
    ],
]


def test_most_specific_license_takes_precedence(spark):
    assert len(RULES) > 200
    assert column(
        scan_licenses(documents(spark, LICENSE_STATEMENTS)), "licenses"
    ) == list(LICENSE_STATEMENTS.values())


@settings(deadline=None, max_examples=2000)
@given(st.sampled_from(RULES), st.data())
def test_keyword_prefilter_has_no_false_negatives(rule, data):
    text = data.draw(st.from_regex(rule.pattern, fullmatch=True))
    assert set(rule.keywords) & set(text.split(" "))


def test_rules_require_keywords_and_containment_overrides_priority(spark):
    table = "inner 99 b b\nouter 10 a a b c\nleft 50 x x y\nright 60 z y z\ntwin 60 z y z\nungated 90 absent q"
    (detections,) = column(
        scan_licenses(documents(spark, ["a b c, b, x y z q"]), parse_rules(table)),
        "detections",
    )
    assert [tuple(match.values())[:3] for match in detections] == [
        (0, 3, "outer"),
        (3, 4, "inner"),
        (5, 7, "right"),
    ]


def test_base_phrases_match_brute_force(spark, sample_dir, tmp_path):
    texts = [
        *(row["text"] for row in stored(sample_dir, "documents")),
        *LICENSE_STATEMENTS,
        *EDGE_CASE_TEXTS,
        "cc by " * 20_000,
    ]
    result = queries.document_licenses(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    ).toArrow()
    expected = [
        (key, *brute_force.match_license_phrases(text))
        for key, text in enumerate(texts)
    ]
    assert_same_rows(result.drop_columns(["labels", "score"]), expected)
    assert all(
        {*row["base_labels"].split(",")} <= {"", *row["labels"].split(",")}
        for row in result.to_pylist()
    )


def test_hosts_paths_and_rules_match_brute_force(spark, sample_dir, tmp_path):
    page_urls = [*(row["url"] for row in stored(sample_dir, "pages")), *EDGE_CASE_URLS]
    result = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=list(enumerate(page_urls)))
    ).collect()
    expected = [
        (key, *brute_force.match_url_rule(url, queries.URL_RULES))
        for key, url in enumerate(page_urls)
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for row in result:
        assert row.verdict == queries.URL_RULES.get(
            row.rule, urls.BLOCK if row.block_score > 0.5 else urls.ALLOW
        )


def test_boosted_trees_learn_feature_interaction_and_run_as_sql(spark):
    points = np.random.default_rng(0).random((3000, 2))
    labels = (points[:, 0] > 0.3) ^ (points[:, 1] > 0.6)
    model = fit_boosted_trees(points[:2000], labels[:2000])
    test_df = spark.createDataFrame(
        pa.table([np.arange(1000), *points[2000:].T], names=["row", "x", "y"])
    )
    predicted = column(
        test_df.withColumn("label", model.probability(["x", "y"]) > 0.5), "label"
    )
    assert np.mean(predicted == labels[2000:]) > 0.97


def test_classifies_unseen_urls_by_lexical_features_and_suffix(spark):
    def make_urls(seed, count):
        rng = random.Random(seed)
        for i, name in enumerate(words(count, seed)):
            generated_url = f"http://{rng.getrandbits(48):x}.example/?a={i}&b=1&c=2"
            yield [
                f"https://{name}.fine/page",
                f"https://{name}.foul/page",
                generated_url,
            ][i % 3]

    train_df = frame(spark, "pages", enumerate(make_urls(1, 600))).withColumn(
        "blocked", col("page_id") % 3 > 0
    )
    result = urls.classify_urls(
        frame(spark, "pages", enumerate(make_urls(2, 90))),
        urls.train_url_model(train_df),
        {},
    )
    assert column(result, "verdict") == [urls.ALLOW, urls.BLOCK, urls.BLOCK] * 30


def test_entropy(spark):
    df = documents(spark, ["", "aaaa", "abab", "a\n🚌é"]).withColumn(
        "bits", urls.entropy(col("text"))
    )
    assert column(df, "bits") == pytest.approx([0, 0, 1, 2])


@pytest.mark.parametrize("query", [queries.document_licenses, queries.url_verdicts])
def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir, capsys, query):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not [
        node
        for node in (
            "EvalPython",
            "InArrow",
            "InPandas",
            "ExistingRDD",
            "partitioning(",
        )
        if node in plan
    ]
