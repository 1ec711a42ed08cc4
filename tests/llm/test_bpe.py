"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetsite.llm import bpe, queries
from tests.compare import assert_same_rows
from tests.llm.brute_force import sha256
from tests.llm.corpus import column, documents, stored

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "it's",
    "'LL",
    "ΟΔΟΣ",
    "İ",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "aaa",
    "12",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def agrees(request):
    path = str(Path(queries.tokenizer_file()).with_name(request.param))
    tokenizer = bpe.BpeTokenizer(path)
    reference = Tokenizer.from_file(path)

    def assert_matches_reference(texts):
        ids = tokenizer.encode([text.encode() for text in texts])
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            text
            for text, actual, ref_ids in zip(texts, ids.to_pylist(), expected)
            if actual != ref_ids
        ] == []
        assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
            expected, skip_special_tokens=False
        )

    return assert_matches_reference


@settings(deadline=None, max_examples=300)
@given(parts=st.lists(st.text(max_size=8) | st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_arbitrary_text_matches_reference(agrees, parts):
    agrees(["".join(parts)])


def test_low_code_points_match_reference(agrees):
    agrees(
        [
            f"a{chr(code)}B {chr(code)}{chr(code)}! 1{chr(code)}"
            for code in range(0x3100)
        ]
    )


def test_long_and_repetitive_words_match_reference(agrees):
    rng = random.Random(1)
    runs = [
        unit * count
        for unit in ("a", "ha", ".", "!", "😂", "zz", "=-")
        for count in range(1, 70)
    ]
    random_words = [
        "".join(rng.choices("aeinst", k=rng.randrange(1, 30))) for _ in range(5000)
    ]
    agrees([*runs, *random_words, "".join(random_words), "a" * 50_001])


def test_batch_with_mixed_word_lengths_and_blank_texts_matches_reference(agrees):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeinst", k=length)) for length in range(1, 400)]
    agrees(
        [
            "",
            " \n",
            "<|endoftext|>" * 2,
            "\xa0 \u2003",
            *words,
            "",
            " ".join([*words, "公交车" * 40, "\0"]),
        ]
    )
    agrees([])


def test_sample_matches_reference(spark, sample_dir):
    reference = Tokenizer.from_file(queries.tokenizer_file())
    expected = []
    for row in stored(sample_dir, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        digests = sha256(" ".join(map(str, ids))), sha256(
            reference.decode(ids, skip_special_tokens=False)
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)


def test_byte_level_bpe_round_trips_text(spark):
    path = str(Path(queries.tokenizer_file()).with_name("byte_bpe_50k.json"))
    texts = ["  Two  spaces,\r\n\tand a 🚌. ", "", None]
    assert column(
        bpe.decode(bpe.encode(documents(spark, texts), path), path), "decoded"
    ) == [texts[0], "", ""]


def test_null_and_unknown_ids_are_skipped(spark):
    df = spark.sql(
        "VALUES (1, ARRAY(320, NULL, -4, 999999, 321)), (2, NULL) AS rows(number, ids)"
    )
    assert column(bpe.decode(df, queries.tokenizer_file()), "decoded") == [
        "a</w> b</w>",
        "",
    ]


def test_rejects_tokenizer_with_dropout(tmp_path):
    spec = json.loads(Path(queries.tokenizer_file()).read_text("utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain"):
        bpe.BpeTokenizer(str(tmp_path / "tokenizer.json"))
