"""NumPy helpers for processing full texts in Spark tasks: tokenisation, shingling and 64-bit hashing."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from fleetsite.session import set_defaults

# Target amount of text to process at once, so that arrays stay in CPU cache. Longer texts are not split.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 1024
# The JVM and Python each hold several copies of an Arrow batch, so keep batches small unless the session overrides this.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_WORD_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPACE = ord(" ")
# Non-ASCII punctuation ranges, followed by scripts that are written without spaces.
_WORD_BREAK_PATTERN = re.compile(r"[\u00a1-\u00bf\u2000-\u206f\u3000-\u9fff]")
_FIRST_UNSPACED = chr(0x3040)


def iter_text_slices(
    batch: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive lists of whole texts from a binary column, treating nulls as empty."""
    texts, num_bytes = [], 0
    for value in batch:
        texts.append(value.as_py() or b"")
        num_bytes += len(texts[-1])
        if num_bytes >= slice_bytes or len(texts) == SLICE_ROWS:
            yield texts
            texts, num_bytes = [], 0
    if texts:
        yield texts


def text_udf(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of UTF-8 texts from ``iter_text_slices``."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_slices(batch, slice_bytes))

    set_defaults(SparkSession.active(), BATCH_SETTINGS)
    udf = arrow_udf(evaluate, return_type)
    return lambda text: udf(text.cast("string").cast("binary"))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine the named columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> RaggedArray:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        combined = (
            list_array.combine_chunks()
            if isinstance(list_array, pa.ChunkedArray)
            else list_array
        )
        return cls.of_lengths(
            combined.flatten().to_numpy(), combined.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean ``mask``, preserving all rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as int64 because Spark integers are signed."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _span_hashes(
    byte_windows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each non-empty span of a text, given the 8-byte window starting at every byte offset."""
    chunk_counts = (ends - starts + 7) >> 3
    cumulative_counts = np.cumsum(chunk_counts)
    chunk_offsets = np.repeat(
        starts - 8 * (cumulative_counts - chunk_counts), chunk_counts
    ) + 8 * np.arange(chunk_counts.sum())
    bytes_remaining = np.repeat(ends, chunk_counts) - chunk_offsets
    chunks = (
        byte_windows[chunk_offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_remaining, 8)]
    )
    prefix_sums = np.cumsum(
        mix64(chunks + bytes_remaining.view(np.uint64) * _HASH_MULTIPLIER)
    )
    return np.diff(prefix_sums[cumulative_counts - 1], prepend=np.uint64(0))


def make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the ASCII ``separators`` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


SPLIT_AT_SPACE = make_translation_table(string.whitespace)
SPLIT_AT_PUNCTUATION = make_translation_table(string.whitespace + string.punctuation)


def fold(text: bytes) -> bytes:
    """Apply the Unicode equivalent of ``SPLIT_AT_PUNCTUATION`` after NFKC normalisation. Each ideograph becomes a word."""
    if text.isascii():
        return text
    normalised = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    return _WORD_BREAK_PATTERN.sub(
        lambda match: f" {match[0]} " if match[0] >= _FIRST_UNSPACED else " ",
        normalised,
    ).encode()


def word_hashes(texts: Sequence[bytes], translation_table: bytes) -> RaggedArray:
    """Return each text's word hashes in order, splitting on spaces after applying ``translation_table``."""
    data = b" ".join([b"", *(text.translate(translation_table) for text in texts), b""])
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    byte_windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WORD_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
        hashes[batch] = _span_hashes(byte_windows, starts[batch], ends[batch])
    return RaggedArray(hashes, np.searchsorted(starts, text_starts))


def normalised_word_hashes(texts: Sequence[bytes]) -> RaggedArray:
    """Return ``word_hashes`` ignoring case, punctuation and Unicode presentation forms."""
    return word_hashes([fold(text) for text in texts], SPLIT_AT_PUNCTUATION)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position, zero-padded past the end."""
    hashes = values.copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes[:-offset] += values[offset:]
    return mix64(hashes)


def shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return each row's distinct ``width``-word shingle hashes. A shorter, non-empty row yields one shingle."""
    hashes = window_hashes(words.values, width)
    lengths = words.lengths()
    is_valid = np.arange(width, len(hashes) + width) <= np.repeat(
        words.offsets[1:], lengths
    )
    for row in np.flatnonzero((lengths > 0) & (lengths < width)):
        start, end = words.offsets[row : row + 2]
        hashes[start], is_valid[start] = (
            window_hashes(words.values[start:end], width)[0],
            True,
        )
    return RaggedArray(hashes, words.offsets).where(is_valid).distinct()
