"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and decoding.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
their concatenated text encodes to the same two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The encoding of a prefix is therefore that of a shorter prefix plus one token.
An automaton lists the tokens that end at each byte, and exactly one of them is compatible with the
preceding token. The ids are recovered by backtracking, in time linear in the word length.

A task deduplicates the words in each megabyte of text and encodes them together, one byte position
per vectorised step. Its lookup tables have a fixed size, regardless of how much text it processes.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from fleetsite.llm.frames import with_struct_fields
from fleetsite.llm.texts import RaggedArray, struct_array, text_udf

# Symbols are byte values. If the vocabulary marks word ends, a word's last byte is offset by 256.
_WORD_END = 256
# Bit width of state and token ids, chosen so that three can be packed into one int64.
_ID_BITS = 21
_NO_TOKEN = (1 << _ID_BITS) - 1
_TABLE_BITS = 20
_SLICE_BYTES = 1 << 20
# Longer words are too rare to benefit from vectorisation and are encoded individually.
_MAX_VECTORISED_LENGTH = 256
# Below U+0180, all Unicode versions agree on character classes and case, and no characters compose.
_NON_LATIN_LEAD_BYTE = r"[\xC6-\xFF]"
_BEFORE_SPACE = re.compile(rb"(?<=[!-~])(?= )")


class _PairCache:
    """Bounded cache for a function that maps a pair of ids to an id."""

    def __init__(self, compute: Callable[[int, int], int]):
        self._compute = compute
        self._entries = np.full(1 << _TABLE_BITS, -1)
        self.of_one = lru_cache(1 << 16)(compute)

    def of_arrays(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids << _ID_BITS | right_ids
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - _TABLE_BITS
        ).view(np.int64)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(entries >> _ID_BITS != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = map(
                self._compute,
                (new_keys >> _ID_BITS).tolist(),
                (new_keys & _NO_TOKEN).tolist(),
            )
            self._entries[slots[misses]] = entries[misses] = (
                new_keys << _ID_BITS | np.fromiter(results, np.int64)
            )[inverse]
        return entries & _NO_TOKEN


def _encode_and_concat(
    lists: pa.ListArray, encode_items: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids of each list's items, encoding each distinct item once."""
    items = lists.values.dictionary_encode()
    ids = encode_items(items.dictionary).take(items.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)


def _suffixes(symbols: str) -> Iterator[str]:
    return (symbols[start:] for start in range(len(symbols)))


def _char_to_byte_map() -> dict[int, int]:
    """Map the printable code points of a byte-level vocabulary to the bytes they represent."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


class WordEncoder:
    """Encodes words with the BPE ``model`` of a tokenizer file."""

    def __init__(self, model: dict[str, Any]):
        vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        char_to_byte = _char_to_byte_map()
        base_tokens = [
            chr(code) + suffix for code in char_to_byte for suffix in {"", self._suffix}
        ]
        # Maps each token to (merge rank, left token, right token). Base tokens need no merge.
        self._origin = {
            vocabulary[base_token]: (-1, _NO_TOKEN, _NO_TOKEN)
            for base_token in base_tokens
        }
        for (left, right), rank in self._ranks.items():
            if (
                left in self._origin
                and right in self._origin
                and self._stay_apart(left, right, rank)
            ):
                self._origin[vocabulary["".join(merges[rank])]] = (rank, left, right)

        token_ids = {}
        for token, token_id in vocabulary.items():
            if token_id in self._origin:
                stem = token.removesuffix(self._suffix)
                token_ids[
                    self._symbols(stem.translate(char_to_byte), stem != token)
                ] = token_id
        # An automaton state is the longest suffix of the input that is a prefix of some token.
        self._beginnings = sorted(
            {symbols[:end] for symbols in token_ids for end in range(len(symbols) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._beginnings)}
        if max(len(self._states), *self._origin) >= _NO_TOKEN:
            raise ValueError("The vocabulary is too large")

        def find_longest_suffix(text: str) -> int:
            return next(
                (
                    token_ids[suffix]
                    for suffix in _suffixes(text)
                    if suffix in token_ids
                ),
                _NO_TOKEN,
            )

        # The tokens that end at a state form a linked list, from longest to shortest.
        self._longest = np.array(
            [find_longest_suffix(prefix) for prefix in self._beginnings]
        )
        self._shorter, self._lengths = np.zeros((2, max(self._origin) + 1), np.int64)
        for symbols, token_id in token_ids.items():
            self._shorter[token_id], self._lengths[token_id] = find_longest_suffix(
                symbols[1:]
            ), len(symbols)
        self._moves, self._may_follow = _PairCache(self._move), _PairCache(
            self._compatible
        )

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        lengths = pc.binary_length(words).to_numpy()
        word_bytes = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), b""
        )[0].as_py()
        symbols = np.frombuffer(word_bytes, np.uint8).astype(np.int64)
        last_ids = RaggedArray.of_lengths(np.zeros_like(symbols), lengths)
        symbols[last_ids.offsets[1:] - 1] += _WORD_END * bool(self._suffix)
        starts = last_ids.offsets[:-1]
        is_short = lengths <= _MAX_VECTORISED_LENGTH
        mask = np.zeros(len(symbols), bool)
        self._read_in_step(
            symbols, starts[is_short], lengths[is_short], last_ids.values, mask
        )
        for span in map(slice, starts[~is_short], last_ids.offsets[1:][~is_short]):
            self._read_alone(
                symbols[span].data, last_ids.values[span].data, mask[span].data
            )
        return last_ids.where(mask).to_arrow().cast(pa.list_(pa.int32()))

    def _read_in_step(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        last_ids: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Encode a batch: store each prefix's last token in ``last_ids`` and flag output tokens in ``mask``."""
        order = np.argsort(-lengths)
        starts, lengths, states = starts[order], lengths[order], np.zeros_like(starts)
        for offset in range(lengths.max(initial=0)):
            positions = starts[: np.count_nonzero(lengths > offset)] + offset
            states = self._moves.of_arrays(states[: len(positions)], symbols[positions])
            tokens = self._longest[states]
            while len(positions):
                last_ids[positions], token_lengths = tokens, self._lengths[tokens]
                prev_tokens = np.where(
                    token_lengths > offset,
                    _NO_TOKEN,
                    last_ids[positions - token_lengths],
                )
                incompatible = np.flatnonzero(
                    self._may_follow.of_arrays(prev_tokens, tokens) == 0
                )
                positions = positions[incompatible]
                tokens = self._shorter[tokens[incompatible]]
        positions = starts + lengths - 1
        while len(positions):
            mask[positions] = True
            positions -= self._lengths[last_ids[positions]]
            active = np.flatnonzero(positions >= starts)
            positions = positions[active]
            starts = starts[active]

    def _read_alone(
        self, symbols: memoryview, last_ids: memoryview, mask: memoryview
    ) -> None:
        """Encode a single word. Scalar version of ``_read_in_step``."""
        longest = self._longest.data
        shorter = self._shorter.data
        lengths = self._lengths.data
        state = 0
        for pos, symbol in enumerate(symbols):
            state = self._moves.of_one(state, symbol)
            token = longest[state]
            while lengths[token] <= pos and not self._may_follow.of_one(
                last_ids[pos - lengths[token]], token
            ):
                token = shorter[token]
            last_ids[pos] = token
        while pos >= 0:
            mask[pos] = True
            pos -= lengths[last_ids[pos]]

    def _move(self, state: int, symbol: int) -> int:
        suffix = self._beginnings[state] + chr(symbol)
        while suffix not in self._states:
            suffix = suffix[1:]
        return self._states[suffix]

    def _compatible(self, left: int, right: int) -> bool:
        return left == _NO_TOKEN or self._stay_apart(left, right, math.inf)

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Their merges are undone in reverse order. Each pair exposed at the boundary must have lower
        priority than the merge that consumed one of its tokens. Ties go to the leftmost merge.
        """
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False

    @staticmethod
    def _symbols(chars: str, ends_word: bool) -> str:
        return chars[:-1] + chr(ord(chars[-1]) + _WORD_END) if ends_word else chars


class PreTokenizer:
    """Normalises text segments and splits them into words, as configured in the tokenizer file.

    Character classes and composition depend on the Unicode version, so this step is delegated to
    the ``tokenizers`` library, except for Latin text under the most common configuration.
    """

    def __init__(self, spec: dict[str, Any]):
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        pipeline = Tokenizer.from_str(
            json.dumps(spec | {"model": empty_model, "added_tokens": []})
        )
        self._normalizer = pipeline.normalizer
        self._cutter = pipeline.pre_tokenizer
        self._alphabet = _char_to_byte_map()
        self.keeps_spaces = bool(self._by_library(" "))
        self._pattern = None
        match (spec["normalizer"] or {}).get("normalizers"), spec["pre_tokenizer"].get(
            "pretokenizers"
        ):
            case (
                [
                    {"type": "NFC"},
                    {"pattern": {"Regex": r"\s+"}, "content": " "},
                    {"type": "Lowercase"},
                ],
                [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ],
            ) if not self.keeps_spaces:
                self._pattern = regex.compile(f" |{pattern}")

    def words(self, segments: pa.BinaryArray) -> pa.ListArray:
        """Split each segment into words."""
        fallback = pc.match_substring_regex(
            segments, _NON_LATIN_LEAD_BYTE if self._pattern else ""
        )
        words = [
            self._by_library(seg.decode(errors="replace"))
            for seg in segments.filter(fallback).to_pylist()
        ]
        results = [
            self._by_pattern(segments.filter(pc.invert(fallback))),
            pa.array(words, pa.list_(pa.binary())),
        ]
        return pa.concat_arrays(results).take(pc.rank(fallback).to_numpy() - 1)

    def _by_pattern(self, segments: pa.BinaryArray) -> pa.ListArray:
        """Split all segments in one regex pass, using a leading space to delimit each segment."""
        joined = (
            b" ".join([b"", *segments.to_numpy(zero_copy_only=False)])
            .decode(errors="replace")
            .lower()
        )
        matches = pa.array(
            self._pattern.findall(joined, concurrent=False) if joined else [],
            pa.binary(),
        )
        is_word = pc.not_equal(matches, b" ").to_numpy(zero_copy_only=False)
        offsets = np.append(np.flatnonzero(~is_word), len(matches)) - np.arange(
            len(segments) + 1
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), matches.filter(is_word)
        )

    def _by_library(self, segment: str) -> list[bytes]:
        normalised = (
            self._normalizer.normalize_str(segment) if self._normalizer else segment
        )
        splits = self._cutter.pre_tokenize_str(normalised)
        return [word.translate(self._alphabet).encode("latin-1") for word, _ in splits]


class _TextEncoder:
    """Splits texts into segments at special tokens and spaces, then into words, and encodes them."""

    def __init__(self, spec: dict[str, Any]):
        self._encoder = WordEncoder(spec["model"])
        self._splitter = PreTokenizer(spec)
        self._cut = _BEFORE_SPACE.split if self._splitter.keeps_spaces else bytes.split
        added_tokens = {
            token["content"].encode(): [token["id"]] for token in spec["added_tokens"]
        }
        self._special = pa.array(added_tokens.keys(), pa.binary())
        self._special_ids = pa.array(added_tokens.values(), pa.list_(pa.int32()))
        alternation = (
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._special_pattern = re.compile(b"(" + alternation + b")")

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        list_type = pa.list_(pa.binary())
        segments = pa.chunked_array(
            (pa.array([self._pieces(text)], list_type) for text in texts), list_type
        )
        return _encode_and_concat(segments.combine_chunks(), self._encode_pieces)

    def _pieces(self, text: bytes) -> list[bytes]:
        segments = []
        for i, part in enumerate(self._special_pattern.split(text)):
            segments += [part] if i % 2 else self._cut(part)
        return segments

    def _encode_pieces(self, segments: pa.BinaryArray) -> pa.ListArray:
        regular_ids = _encode_and_concat(
            self._splitter.words(segments), self._encoder.encode
        )
        indices = pc.coalesce(
            pc.index_in(segments, self._special),
            np.arange(len(segments)) + len(self._special),
        )
        return pa.concat_arrays([self._special_ids, regular_ids]).take(indices)


@lru_cache(1)
def _load_text_encoder(source: str) -> _TextEncoder:
    return _TextEncoder(json.loads(source))


@lru_cache(1)
def _load_decode_table(source: str) -> pa.BinaryArray:
    """Build the lookup table from token id to decoded bytes from a tokenizer's JSON."""
    spec = json.loads(source)
    char_to_byte = _char_to_byte_map()
    id_to_bytes = {
        token_id: (
            token.translate(char_to_byte).encode("latin-1")
            if spec["decoder"]
            else token.encode()
        )
        for token, token_id in spec["model"]["vocab"].items()
    } | {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
    )


class BpeTokenizer:
    """Encodes and decodes text using a byte-level BPE file from the ``tokenizers`` library.

    Only the file's JSON is serialised to tasks. Each worker builds its tables once, on first use.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self._source = file.read()
        spec = json.loads(self._source)
        self._separator = b"" if spec["decoder"] else b" "
        model = spec["model"]
        pre_tokenizer_json = json.dumps(spec["pre_tokenizer"])
        unsupported = [
            model.get("type", "BPE") != "BPE",
            *(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            ),
            "ByteLevel" not in pre_tokenizer_json
            or '"add_prefix_space": true' in pre_tokenizer_json,
            spec["decoder"] and spec["decoder"]["type"] != "ByteLevel",
            *(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in spec["added_tokens"]
            ),
            *(
                token["normalized"] and spec["normalizer"]
                for token in spec["added_tokens"]
            ),
        ]
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        return _load_text_encoder(self._source).encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        decode_table = _load_decode_table(self._source)
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        rows = RaggedArray.of_lengths(
            flat_ids, ids.value_lengths().fill_null(0).to_numpy()
        )
        valid_ids = rows.where(
            (flat_ids >= 0) & (flat_ids < len(decode_table))
        ).to_arrow()
        tokens = pa.ListArray.from_arrays(
            valid_ids.offsets, decode_table.take(valid_ids.values)
        )
        joined = pc.binary_join(tokens, pa.scalar(self._separator))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add an ``ids`` column with the token ids that the ``tokenizers`` library produces for the full text.

    No tokens are added and there is no truncation or padding, regardless of text or word length.
    Special tokens in the text map to their ids. Null or empty text yields no ids.
    """
    return docs.withColumn(
        "ids",
        text_udf(BpeTokenizer(tokenizer_file).encode, "ARRAY<INT>", _SLICE_BYTES)(
            col(text)
        ),
    )


def decode(df: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text for each row's token ids, including special tokens.

    If the tokenizer file has no decoder, the raw token strings are joined with spaces. Null and
    out-of-vocabulary ids are skipped, and a null list decodes to an empty string.
    """
    tokenizer = BpeTokenizer(tokenizer_file)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return tokenizer.decode(batch)

    return df.withColumn("decoded", arrow_udf(decode_batch, "STRING")(col(ids)))


def round_trip(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Apply ``encode`` and ``decode`` in one pass, to show each text as a model will receive it."""
    tokenizer = BpeTokenizer(tokenizer_file)

    def encode_and_decode(texts: list[bytes]) -> pa.Array:
        ids = tokenizer.encode(texts)
        return struct_array(ids=ids, decoded=tokenizer.decode(ids))

    return with_struct_fields(
        docs,
        text_udf(encode_and_decode, "ids ARRAY<INT>, decoded STRING", _SLICE_BYTES)(
            col(text)
        ),
    )
