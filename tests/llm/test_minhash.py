"""Tests for MinHash deduplication and connected components against a brute-force reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsite.llm import minhash, queries
from fleetsite.llm.components import connected_components
from fleetsite.llm.minhash import CirculantMinHash, MinHashSettings
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, frame, generate_text, stored, words


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé É\t\n\0\x1f", max_size=40), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(row.tolist())
        for row in MinHashSettings(width).sets([text.encode() for text in texts])
    ]
    exact = [brute_force.shingles(text, width) for text in texts]
    assert [len(left & right) for left in hashed for right in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


def test_signature_values_are_min_rank_shingles_under_shifted_permutations():
    sets = MinHashSettings().sets(
        [generate_text(count, count).encode() for count in (1, 30, 2500)]
    )
    hasher = CirculantMinHash(16, seed=3)
    initial_permutation, ranking, *_ = hasher.permutations()
    for shingles, signature in zip(sets, hasher.signatures(sets)):
        positions = initial_permutation[shingles >> 44]
        assert list(signature) == [
            shingles[np.roll(ranking, -shift)[positions].argmin()]
            for shift in range(16)
        ]


def test_signatures_estimate_jaccard_similarity():
    text = words(304, "overlap")
    pair = MinHashSettings().sets(
        [" ".join(part).encode() for part in (text[:204], text[100:])]
    )
    left, right = CirculantMinHash(2000, seed=1).signatures(pair)
    assert np.mean(left == right) == pytest.approx(1 / 3, abs=0.04)


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}
    assert_same_rows(
        queries.text_duplicates(spark, sample_dir),
        brute_force.text_duplicates(texts, 4),
    )


def test_skewed_buckets_do_not_miss_duplicates(spark, no_room_to_broadcast):
    rng = random.Random(1)
    boilerplate = words(60, "boilerplate")
    base_text = words(400, "story")
    # Clusters that match only internally, all prefixed with a boilerplate text that is shorter than any member.
    clusters = [
        boilerplate + words(rng.randint(17, 30), cluster_id)
        for cluster_id in range(60)
        for _ in range(2)
    ]
    chain = [base_text[start : start + 100] for start in range(0, 300, 9)]
    copies = [base_text[:150] + [str(i)] for i in range(80)]
    # Edited copies on both sides of the similarity threshold, some of which share their edits.
    copies += [
        ["x" if rng.random() < 0.03 else word for word in words(120, "edited")]
        for _ in range(300)
    ]
    boundary_cases = [
        words(13, "edge"),
        words(11, "edge"),
        words(13, "past"),
        words(10, "past"),
    ]
    texts = [
        " ".join(text)
        for text in [boilerplate, *clusters, *chain, *copies, *boundary_cases]
    ]
    texts += ["One two", "one\tTWO\n", "É", "é", "", " ", None, None]
    rng.shuffle(texts)
    result = minhash.near_duplicates(
        documents(spark, texts), MinHashSettings(4, tile_shingles=2000)
    )
    assert_same_rows(result, brute_force.text_duplicates(dict(enumerate(texts)), 4))


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(50, "kept")
    rows = [
        (5, text),
        (3, f"{text} more"),
        (7, "twice"),
        (7, "twice"),
        (None, text),
        (8, None),
        (9, None),
    ]
    deduplicated_df = minhash.drop_near_duplicates(frame(spark, "documents", rows))
    assert_same_rows(deduplicated_df, frame(spark, "documents", [rows[1], *rows[3:]]))


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, node) for node in range(-200, -1)],
        (5, 5),
        (7, 8),
        (7, 8),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    expected = brute_force.lowest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), names=["node", "other"]))
    )
    assert_same_rows(
        result.frame, [(node, root) for node, root in expected.items() if node != root]
    )
