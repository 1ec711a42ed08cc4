"""Tests for near-duplicate vector detection against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetsite.llm import queries
from fleetsite.llm.grid_order import (
    GridSettings,
    near_duplicate_vectors,
    candidate_interval_pairs,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import frame, stored


def test_sample_matches_brute_force(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in stored(sample_dir, "embeddings")
    }
    assert_same_rows(
        queries.embedding_duplicates(spark, sample_dir),
        brute_force.find_vector_duplicates(vectors),
    )


@pytest.mark.parametrize("block_bytes", [5_000, 1 << 20])
def test_clusters_chains_and_invalid_vectors_match_brute_force(spark, block_bytes):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=8) + rng.normal(0, 0.15, (500, 8))
    invalid = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [math.nan] * 8,
        [math.inf] + [1.0] * 7,
    ] * 2
    # The first two vectors have a cosine similarity of exactly 19/20.
    edge_cases = [
        [1.0, 0, 0, 0, 0],
        [19.0, 5, 3, 2, 1],
        [1.0, 0, 0],
        [2.0, 0, 0],
        *[[3.0] * 8] * 40,
    ]
    vectors = [
        *rng.normal(size=(900, 8)).tolist(),
        *cluster.tolist(),
        *invalid,
        *edge_cases,
    ]
    by_id = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    result = near_duplicate_vectors(
        frame(spark, "embeddings", by_id.items()), GridSettings(block_bytes=block_bytes)
    )
    assert_same_rows(result, brute_force.find_vector_duplicates(by_id))


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(2)
    # Build pairs whose cosine similarity is within float32 rounding error of the threshold.
    base, orthogonal = np.linalg.qr(rng.normal(size=(200, 16, 2))).Q.transpose(2, 0, 1)
    vectors = np.vstack(
        [base, 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal]
    ).astype(np.float32)
    by_id = dict(enumerate(vectors.tolist()))
    df = spark.createDataFrame(by_id.items(), "vec_id BIGINT, embedding ARRAY<FLOAT>")
    expected = brute_force.find_vector_duplicates(by_id)
    assert 100 < sum(row[1] for row in expected) < 300
    assert_same_rows(
        near_duplicate_vectors(df, GridSettings(block_bytes=10_000)), expected
    )


def test_handles_extreme_magnitudes_duplicate_rows_and_null_keys(spark):
    rows = [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (3, [1.0, -1.0]),
        (3, [1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (3, 1, 3, True),
        (None, 0, None, True),
    ]
    assert_same_rows(near_duplicate_vectors(frame(spark, "embeddings", rows)), expected)


def test_distant_intervals_are_pruned():
    points = np.linspace(0, 20, 20_000)[:, None]
    pairs = list(candidate_interval_pairs(points, range(20_000), range(20_000), 0.3))
    assert sum(len(left) * len(right) for left, right in pairs) < 0.05 * 20_000**2
