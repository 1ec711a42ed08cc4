"""Tests that benchmark contamination is detected without flagging clean documents."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from fleetsite.llm import queries
from fleetsite.llm.decontamination import (
    DecontaminationSettings,
    HammingIndex,
    SimHasher,
    find_contamination,
    choose_window,
)
from tests.llm.corpus import column, documents, frame, generate_text, stored, words


def matches(spark, texts, items, **settings):
    benchmark_df = frame(spark, "benchmark", enumerate(items))
    result = find_contamination(
        documents(spark, texts), benchmark_df, DecontaminationSettings(**settings)
    )
    return [
        [tuple(match.values()) for match in doc_matches]
        for doc_matches in column(result, "matches")
    ]


def brute_force_matches(texts, items):
    """Compute the expected output of ``matches`` for word lists by scoring every candidate window."""

    def shingles(text):
        return [tuple(text[start : start + 5]) for start in range(len(text) - 4)]

    sets = [set(shingles(item)) for item in items]
    item_frequency = Counter(
        shingle for item_shingles in sets for shingle in item_shingles
    )

    def weight(shingle_set):
        return math.fsum(
            1 / (1 + math.log(item_frequency[shingle])) for shingle in shingle_set
        )

    def best_match(text, item_id):
        item_shingles = sets[item_id]
        width = len(items[item_id]) + 2 * (len(items[item_id]) // 4) - 4
        starts = [
            start for start, shingle in enumerate(text) if shingle in item_shingles
        ]
        scores = [
            round(
                weight(item_shingles.intersection(text[i : i + width]))
                / weight(item_shingles),
                9,
            )
            for i in starts
        ]
        return item_id, max(scores), starts[scores.index(max(scores))]

    candidates = [
        [best_match(text, n) for n, s in enumerate(sets) if not s.isdisjoint(text)]
        for text in map(shingles, texts)
    ]
    return [
        sorted((match for match in row if match[1] >= 0.8), key=lambda match: -match[1])
        for row in candidates
    ]


@pytest.mark.parametrize("radius", [0, 2, 7, 12])
@pytest.mark.parametrize("most_entries", [0, 1 << 20])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(
    radius, most_entries
):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 1 << 64, 200, dtype=np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 4).view(
        np.uint64
    )
    probes = rng.choice(indexed, 3000) ^ noise
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert np.array_equal(
        HammingIndex(indexed, radius, most_entries).search(probes), expected
    )


@pytest.mark.parametrize("width", [1, 31, 301])
def test_simhash_fingerprint_is_bitwise_majority(width):
    features = np.random.default_rng(0).integers(0, 1 << 64, 2000, dtype=np.uint64)
    window = features[1500 : 1500 + width].tolist()
    expected = sum(
        (sum(feature >> bit & 1 for feature in window) > width / 2) << bit
        for bit in range(64)
    )
    assert SimHasher(features, width).fingerprints(np.array([1500]), width) == [
        expected
    ]


@pytest.mark.parametrize("width", [255, 257])
def test_counter_overflow_does_not_corrupt_adjacent_counters(width):
    feature = 0xF0F0_00FF_AAAA_0001
    hasher = SimHasher(np.full(70_000, feature, np.uint64), width)
    assert set(hasher.fingerprints(np.arange(70_000 - width), width).tolist()) == {
        feature
    }


def test_window_is_close_to_item_length_and_stride_cannot_skip_an_item():
    for num_features in range(4, 3000):
        width, stride = choose_window(num_features)
        assert 0.7 * num_features <= width <= num_features - stride + 1


def test_detects_verbatim_copies_at_any_offset(spark):
    lengths = [*range(5, 70), 400]
    items = [generate_text(length, length) for length in lengths]
    cases = [(item, offset) for item in range(len(items)) for offset in range(12)] + [
        (30, 16_370)
    ]
    texts = [
        f"{generate_text(offset, 'before')} {items[item]} {generate_text(offset % 2, 'after')}"
        for item, offset in cases
    ]
    assert matches(spark, texts, items) == [
        [(item, 1.0, offset)] for item, offset in cases
    ]


def test_detects_edited_copies_but_not_fragments(spark):
    items = [words(50, item, "cc") for item in range(100)]
    edits = {
        "restyled": lambda item: [f"«{word.upper()}»," for word in item],
        "replaced": lambda item: [*item[:25], "other", *item[26:]],
        "inserted": lambda item: [*item[:25], "other", *item[25:]],
        "shortened": lambda item: item[:45],
        "half": lambda item: item[:25],
        "reversed": lambda item: item[::-1],
    }
    edited = [edit(item) for edit in edits.values() for item in items]
    texts = [
        " ".join([*words(n % 20, n), *item, *words(9, -n)])
        for n, item in enumerate(edited)
    ]
    detected = np.reshape(
        [bool(row) for row in matches(spark, texts, map(" ".join, items))],
        (len(edits), -1),
    )
    assert detected[0].all() and detected[1:4].mean(axis=1).min() >= 0.95
    assert not detected[4:].any()


@pytest.mark.parametrize(
    "length, removed, inserted",
    [(38, 0, 8), (38, 0, 5), (51, 5, 5), (100, 15, 15), (60, 6, 0)],
)
def test_detects_all_copies_with_multi_word_edits(spark, length, removed, inserted):
    # The benchmark items and their edited copies are synthetic.
    items = [words(length, item, "cc") for item in range(100)]
    mid = length // 2
    texts = [
        [
            *words(n % 20, n),
            *item[:mid],
            *words(inserted, (n, "new")),
            *item[mid + removed :],
            *words(n % 7, -n),
        ]
        for n, item in enumerate(items * 3)
    ]
    expected = brute_force_matches(texts, items)
    result = matches(spark, [" ".join(text) for text in texts], map(" ".join, items))
    assert sum(map(bool, result)) == len(texts)
    assert result == expected


def test_spliced_and_repetitive_texts_match_brute_force(spark):
    # Synthetic data: items that are repetitive or share a prompt, and texts spliced from them.
    rng = np.random.default_rng(0)
    items = [words(length, length, "cc") for length in range(5, 85, 4)]
    items += [words(4, item) * 5 + words(item, -item) for item in range(1, 9)]
    items += [words(40, "prompt") + words(item, (item, "own")) for item in range(1, 13)]
    texts = []
    for doc_id, item in enumerate(items * 15):
        texts.append([])
        for segment in range(rng.integers(1, 5)):
            start, end = rng.integers(-len(item) // 2, len(item) // 2, 2).clip(0)
            texts[-1] += item[start : len(item) - end] + words(
                rng.choice([0, 1, 6, 90]), (doc_id, segment)
            )
    expected = brute_force_matches(texts, items)
    assert any(expected) and not all(expected)
    assert (
        matches(spark, [" ".join(text) for text in texts], map(" ".join, items))
        == expected
    )


def test_shared_prompt_is_downweighted(spark):
    prompt = generate_text(50, "prompt")
    items = [f"{prompt} {generate_text(8, item)}" for item in range(40)]
    assert matches(spark, [f"{prompt} {generate_text(8, 'own')}", items[3]], items) == [
        [],
        [(3, 1.0, 0)],
    ]


def test_sharded_benchmark_index_returns_same_matches(spark):
    items = [None, "", "too few words", *[generate_text(20, item) for item in range(9)]]
    texts = [None, "", "too few words", " ".join(items[3:])]
    expected = [[], [], [], [(3 + item, 1.0, 20 * item) for item in range(9)]]
    assert matches(spark, texts, items, index_bytes=500) == expected


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(row["text"].lower().split()) for row in stored(sample_dir, "benchmark")
    ]
    texts = [
        " ".join(row["text"].lower().split()) for row in stored(sample_dir, "documents")
    ]
    expected = [any(item in text for item in items) for text in texts]
    assert any(expected)
    assert (
        column(queries.benchmark_contamination(spark, sample_dir), "contaminated")
        == expected
    )
