"""Detect benchmark items in documents using SimHash over item-sized windows and shingle overlap.

Items are bucketed by window size, with each window covering at least about three quarters of its
items' length. Every window of an item is indexed, and documents are scanned with a stride that aligns
each copy of an item exactly with one of those windows. The cost per word therefore does not grow with
the number of distinct item lengths.

A multi-index over the four blocks of a fingerprint (Norouzi et al., "Fast Search in Hamming Space
with Multi-Index Hashing", 2012) returns every indexed window within the Hamming radius. Each candidate
is then verified against the weighted shingles of the whole item.

Edits can move a fingerprint beyond any useful radius, so every document shingle is also looked up
among the items' *anchors*: enough of their rarest shingles that the rest cannot reach the threshold
(prefix filtering). Every matching passage contains an anchor, so the best passage around each anchor
is also a candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)

from fleetsite.llm.frames import temp_column_name
from fleetsite.llm.texts import (
    RaggedArray,
    mix64,
    normalised_word_hashes,
    concat_ranges,
    window_hashes,
    shingle_sets,
    struct_array,
    text_udf,
)
from fleetsite.workspace import spool

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_WINDOW_BATCH_SIZE = 1 << 14
_POSITION_BATCH_SIZE = 1 << 18
_PREFILTER_BITS = 20
# Large enough that each index table is reused many times while it is in cache.
_SLICE_BYTES = 2 << 20
_MATCHES_SCHEMA = "ARRAY<STRUCT<item_id STRING, similarity DOUBLE, first_word BIGINT>>"


@dataclass(frozen=True)
class DecontaminationSettings:
    """Matching options. A passage matches if it contains at least ``threshold`` of an item's shingle weight.

    ``radius`` is the maximum Hamming distance between the 64-bit fingerprints of a candidate window
    and an item; passages beyond it are found through anchors. ``index_bytes`` is the approximate limit
    on benchmark text per index; a larger benchmark requires multiple passes over the documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 12
    index_bytes: int = 4 << 20


class SimHasher:
    """Computes SimHash fingerprints for windows of a feature sequence using per-bit prefix sums."""

    def __init__(self, features: np.ndarray, max_width: int):
        self._counter = np.min_scalar_type(max_width)
        bits = (
            np.unpackbits(features.view(np.uint8))
            .astype(self._counter, copy=False)
            .reshape(-1, 64)
        )
        # Several counters are packed into one integer. Carries cancel out in the difference over a window.
        self._counts = np.zeros((len(features) + 1, 64), self._counter).view(np.uint64)
        np.cumsum(bits.view(np.uint64), axis=0, out=self._counts[1:])

    def fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        bit_counts = self._counts.take(starts + width, axis=0) - self._counts.take(
            starts, axis=0
        )
        return np.packbits(bit_counts.view(self._counter) > width // 2).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a query.

    The radius is split across the blocks so that any matching pair is within at least one block's
    radius. A small index stores each fingerprint under every block value within that radius, so a query
    needs one probe per block. If that would exceed ``max_entries``, queries probe those values instead.
    """

    def __init__(
        self, fingerprints: np.ndarray, radius: int, max_entries: int = 1 << 20
    ):
        self._fingerprints = fingerprints
        self._radius = radius
        self._most_entries = max_entries
        self._tables: list[tuple[np.ndarray, ...]] = []

    def _table(self, block: int) -> tuple[np.ndarray, ...]:
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        size = len(self._fingerprints)
        masks = values[np.bitwise_count(values) <= (self._radius - block) // _BLOCKS]
        index_masks, probe_masks = (
            (masks, masks[:1])
            if len(masks) * size <= self._most_entries
            else (masks[:1], masks)
        )
        keys = (self._block(self._fingerprints, block)[:, None] ^ index_masks).ravel()
        postings = (np.argsort(keys, kind="stable") // len(index_masks)).astype(
            np.min_scalar_type(size)
        )
        counts = np.bincount(keys, minlength=_BLOCK_VALUES)
        return (
            probe_masks,
            counts > 0,
            np.append(0, np.cumsum(counts)).astype(np.int32),
            postings,
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        # The tables are far larger than the fingerprints, so each task builds its own.
        self._tables = self._tables or [
            self._table(block) for block in range(min(_BLOCKS, self._radius + 1))
        ]
        query_cost = sum(
            len(masks) * (1 + len(postings) / _BLOCK_VALUES)
            for masks, *_, postings in self._tables
        )
        batch_size = math.ceil((1 << 18) / query_cost)
        size = len(self._fingerprints)
        pairs = [np.empty(0, np.int64)]
        for block, (masks, occupied, offsets, postings) in enumerate(self._tables):
            for batch_start in range(0, len(queries), batch_size):
                batch = queries[batch_start : batch_start + batch_size]
                keys = (
                    (self._block(batch, block)[:, None] ^ masks).ravel().astype(np.intp)
                )
                hits = np.flatnonzero(occupied.take(keys))
                keys = keys.take(hits)
                query_idx = hits // len(masks)
                bucket_sizes = offsets[1:].take(keys) - offsets.take(keys)
                cum_sizes = np.cumsum(bucket_sizes)
                hit_idx = np.repeat(np.arange(len(hits)), bucket_sizes)
                candidates = postings.take(
                    (offsets[1:].take(keys) - cum_sizes).take(hit_idx)
                    + np.arange(len(hit_idx))
                )
                distances = np.bitwise_count(
                    batch.take(query_idx).take(hit_idx)
                    ^ self._fingerprints.take(candidates)
                )
                in_radius = np.flatnonzero(distances <= self._radius)
                pairs.append(
                    (query_idx[hit_idx[in_radius]] + batch_start) * size
                    + candidates[in_radius]
                )
        return np.divmod(np.unique(np.concatenate(pairs)), size)

    @staticmethod
    def _block(fingerprints: np.ndarray, block: int) -> np.ndarray:
        return fingerprints.view(np.uint16)[block::_BLOCKS]


def choose_window(features: int) -> tuple[int, int]:
    """Return the largest bucket's (width, stride) that guarantees a window inside an item of this length."""
    width, stride = 1, 1
    while (next_width := (width * 8 // 7 + 1) | 1) + next_width // 6 <= features:
        width, stride = next_width, next_width // 6 + 1
    return width, stride


def _strided_ranges(starts: np.ndarray, lengths: np.ndarray, stride: int) -> np.ndarray:
    """Return every ``stride``-th index of each range, beginning at its start."""
    counts = np.maximum(-(-lengths // stride), 0)
    return np.repeat(
        starts - stride * (np.cumsum(counts) - counts), counts
    ) + stride * np.arange(counts.sum())


def _batch_indices(sizes: np.ndarray) -> list[np.ndarray]:
    """Split the indices of ``sizes`` into contiguous batches with a total size of about ``_POSITION_BATCH_SIZE``."""
    return np.split(
        np.arange(len(sizes)),
        np.flatnonzero(np.diff(np.cumsum(sizes) // _POSITION_BATCH_SIZE)) + 1,
    )


class BenchmarkIndex:
    """Index of the windows and weighted shingles of benchmark items. Window features are word bigrams.

    A shingle that occurs in n items has weight 1 / (1 + ln n), which down-weights shared prompts.
    """

    def __init__(self, items: pa.Table, settings: DecontaminationSettings):
        self._settings = settings
        self._ids = items["item_id"].combine_chunks()
        words = normalised_word_hashes(items["text"].to_pylist())
        self._lengths = words.lengths()
        window_specs = np.array(
            [choose_window(length - 1) for length in self._lengths], np.int64
        ).reshape(-1, 2)
        self._widest = int(window_specs.max(initial=1))
        hasher = SimHasher(window_hashes(words.values, 2), self._widest)
        self._ladder = []
        for width, stride in np.unique(window_specs, axis=0).tolist():
            bucket_items = np.flatnonzero(window_specs[:, 0] == width)
            counts = self._lengths[bucket_items] - width
            window_items = np.repeat(bucket_items, counts)
            starts = concat_ranges(words.offsets[bucket_items], counts)
            index = HammingIndex(hasher.fingerprints(starts, width), settings.radius)
            self._ladder.append(
                (
                    width,
                    stride,
                    index,
                    window_items,
                    starts - words.offsets[window_items],
                )
            )

        shingles = RaggedArray.from_arrow(items["shingles"])
        weights = 1 / (1 + np.log(RaggedArray.from_arrow(items["holders"]).values))
        keys = self._keyed(shingles.values.view(np.uint64), shingles.owners())
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = weights[order]
        self._totals = np.bincount(shingles.owners(), weights, len(shingles))

        item_idx = shingles.owners()
        by_rarity = np.lexsort((shingles.values, -weights, item_idx))
        norm_weights = weights[by_rarity] / self._totals[item_idx]
        prefix_sums = np.cumsum(norm_weights) - norm_weights
        # Rounding error may add an anchor, but must never drop one.
        anchor_idx = by_rarity[
            prefix_sums - prefix_sums[shingles.offsets[item_idx]]
            <= 1 - settings.threshold + 1e-6
        ]
        anchor_idx = anchor_idx[np.argsort(shingles.values[anchor_idx].view(np.uint64))]
        self._anchors = shingles.values[anchor_idx].view(np.uint64)
        self._anchored = item_idx[anchor_idx]
        # Number of shingles in a passage, including its margins.
        self._reaches = (
            self._lengths + 2 * (self._lengths // 4) - settings.shingle_words + 1
        )

    def matches(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the best-matching passage for every item found in each text."""
        words = normalised_word_hashes(texts)
        shingles = window_hashes(words.values, self._settings.shingle_words)
        candidates = [np.empty((3, 0), np.int64), *self._candidates(words)]
        candidates += [
            self._best_passages(shingles, *spans)
            for spans in self._around_anchors(words, shingles)
        ]
        docs, items, starts = np.unique(np.hstack(candidates), axis=1)
        similarity, starts = self._verify(words, shingles, docs, items, starts)
        order = np.lexsort((starts, -similarity))
        order = order[similarity[order] >= self._settings.threshold]
        best = order[
            np.unique((docs * len(self._ids) + items)[order], return_index=True)[1]
        ]
        passages = struct_array(
            item_id=self._ids.take(items[best]),
            similarity=similarity[best],
            first_word=starts[best] - words.offsets[docs[best]],
        )
        offsets = np.searchsorted(docs[best], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), passages)

    def _candidates(self, words: RaggedArray) -> Iterator[np.ndarray]:
        """Yield SimHash candidates as arrays with rows (document, item, implied start position)."""
        features = window_hashes(words.values, 2)
        lengths = words.lengths()
        windows = [
            _strided_ranges(words.offsets[:-1], lengths - width, stride)
            for width, stride, *_ in self._ladder
        ]
        fingerprints = [np.empty(len(starts), np.uint64) for starts in windows]
        for batch_start in range(0, len(features), _WINDOW_BATCH_SIZE):
            hasher = SimHasher(
                features[batch_start : batch_start + _WINDOW_BATCH_SIZE + self._widest],
                self._widest,
            )
            for (width, *_), starts, hashes in zip(self._ladder, windows, fingerprints):
                batch = slice(
                    *np.searchsorted(
                        starts, [batch_start, batch_start + _WINDOW_BATCH_SIZE]
                    )
                )
                hashes[batch] = hasher.fingerprints(starts[batch] - batch_start, width)
        for (*_, index, window_items, window_offsets), starts, hashes in zip(
            self._ladder, windows, fingerprints
        ):
            query_idx, match_idx = index.search(hashes)
            docs = np.searchsorted(words.offsets, starts[query_idx], "right") - 1
            yield np.stack(
                [
                    docs,
                    window_items[match_idx],
                    starts[query_idx] - window_offsets[match_idx],
                ]
            )

    def _around_anchors(
        self, words: RaggedArray, shingles: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield spans covering all passages with an anchor, as rows (document, item, first shingle, length)."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self._anchors >> 64 - _PREFILTER_BITS] = True
        hits = np.flatnonzero(prefilter[shingles >> 64 - _PREFILTER_BITS])
        lower, upper = (
            np.searchsorted(self._anchors, shingles[hits], side)
            for side in ("left", "right")
        )
        for hit_batch in _batch_indices(upper - lower):
            counts = upper[hit_batch] - lower[hit_batch]
            items = self._anchored[concat_ranges(lower[hit_batch], counts)]
            pos = np.repeat(hits[hit_batch], counts)
            order = np.argsort(items, kind="stable")
            items, pos = items[order], pos[order]
            docs = np.searchsorted(words.offsets, pos, "right") - 1
            starts = np.maximum(pos - self._reaches[items] + 1, words.offsets[docs])
            ends = np.minimum(
                pos + self._reaches[items],
                words.offsets[docs + 1] - self._settings.shingle_words + 1,
            )
            is_boundary = np.ones(len(pos) + 1, bool)
            is_boundary[1:-1] = (
                (items[1:] != items[:-1])
                | (docs[1:] != docs[:-1])
                | (starts[1:] > ends[:-1])
            )
            is_first = is_boundary[:-1]
            is_last = is_boundary[1:]
            spans = np.stack(
                [
                    docs[is_first],
                    items[is_first],
                    starts[is_first],
                    (ends[is_last] - starts[is_first]).clip(0),
                ]
            )
            yield from (spans[:, batch] for batch in _batch_indices(spans[3]))

    def _best_passages(
        self,
        shingles: np.ndarray,
        docs: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the earliest highest-scoring passage in each span, in the same format as ``_candidates``."""
        span_idx = np.repeat(np.arange(len(docs)), counts)
        positions = concat_ranges(starts, counts)
        is_hit, slots = self._look_up(shingles[positions], items[span_idx])
        span_idx = span_idx[is_hit]
        positions = positions[is_hit]
        slots = slots[is_hit]
        hit_items = items[span_idx]
        sort_keys = span_idx << 32 | positions
        # Each hit starts a passage. A hit counts towards passages that cover it and start after its previous occurrence.
        first_passage = np.searchsorted(
            sort_keys, sort_keys - self._reaches[hit_items], "right"
        )
        order = np.argsort(slots, kind="stable")
        duplicates = np.flatnonzero(np.diff(slots[order]) == 0)
        np.maximum.at(first_passage, order[duplicates + 1], order[duplicates] + 1)
        norm_weights = self._weights[slots] / self._totals[hit_items]
        scores = np.cumsum(
            np.bincount(first_passage, norm_weights, len(norm_weights)) - norm_weights
        )
        order = np.lexsort((-np.round(scores, 9), span_idx))
        best = order[np.unique(span_idx, return_index=True)[1]]
        return np.stack(
            [
                docs[span_idx[best]],
                hit_items[best],
                positions[best] + self._lengths[hit_items[best]] // 4,
            ]
        )

    def _verify(
        self,
        words: RaggedArray,
        shingles: np.ndarray,
        docs: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the fraction of each item's weight found in its passage, and the first matching word position.

        A passage extends a quarter of the item's length beyond each end, to allow for inserted words.
        """
        width = self._settings.shingle_words
        lengths = self._lengths[items]
        span_starts = np.maximum(starts - lengths // 4, words.offsets[docs])
        span_ends = np.minimum(starts + lengths + lengths // 4, words.offsets[docs + 1])
        counts = np.maximum(span_ends - span_starts - width + 1, 0)
        weights = np.zeros(len(docs))
        first_match = span_ends.copy()
        for batch in np.array_split(
            np.arange(len(docs)), 1 + counts.sum() // (1 << 20)
        ):
            passages = np.repeat(batch, counts[batch])
            positions = concat_ranges(span_starts[batch], counts[batch])
            is_hit, slots = self._look_up(shingles[positions], items[passages])
            unique_hits = np.unique(passages[is_hit] << 32 | slots[is_hit])
            np.add.at(
                weights, unique_hits >> 32, self._weights[unique_hits & 0xFFFFFFFF]
            )
            np.minimum.at(first_match, passages[is_hit], positions[is_hit])
        return [np.round(weights / self._totals[items], 9), first_match]

    def _look_up(
        self, shingles: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each item contains the paired shingle and, if so, the index of its weight."""
        keys = self._keyed(shingles, items)
        slots = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._keys[slots] == keys, slots

    @staticmethod
    def _keyed(shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
        return shingles ^ mix64(items.astype(np.uint64))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    text: str = "text",
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns by searching for benchmark items (``item_id``, ``text``).

    ``matches`` lists ``item_id``, ``similarity`` and ``first_word`` for each item found, ordered by
    descending similarity, then by id. Ties between passages go to the earliest. Case and punctuation
    are ignored, and texts are never truncated. Every passage that meets the threshold is found,
    regardless of how it was edited. A passage is at most 1.5 times as long as its item.

    Null or empty documents are clean. Items that are null or shorter than a shingle match nothing,
    duplicate items count once, and an empty benchmark leaves all documents clean.
    """
    temp_col = temp_column_name()
    matches_df = _with_matches(docs, temp_col, benchmark, settings, text)
    id_type = benchmark.schema["item_id"].dataType

    def add_sort_key(match: Column) -> Column:
        typed_match = match.withField("item_id", match["item_id"].cast(id_type))
        return struct((-match["similarity"]).alias("rank"), typed_match.alias("match"))

    matches = array_sort(transform(temp_col, add_sort_key))["match"]
    return matches_df.withColumns(
        {"contaminated": F.size(temp_col) > 0, "matches": matches}
    ).drop(temp_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the rest unchanged."""
    temp_col = temp_column_name()
    return (
        _with_matches(docs, temp_col, benchmark, settings, text)
        .where(F.size(temp_col) == 0)
        .drop(temp_col)
    )


def _with_matches(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    settings: DecontaminationSettings,
    text: str,
) -> DataFrame:
    docs = docs.withColumn(output_col, array().cast(_MATCHES_SCHEMA))
    for shard_idx, items in enumerate(_item_shards(benchmark, settings)):
        shard_matches = text_udf(
            BenchmarkIndex(items, settings).matches, _MATCHES_SCHEMA, _SLICE_BYTES
        )(col(text))
        # Materialise the previous pass so that executors hold only one index in memory at a time.
        docs = (spool(docs) if shard_idx else docs).withColumn(
            output_col, concat(output_col, shard_matches)
        )
    return docs


def _item_shards(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> Iterator[pa.Table]:
    """Yield size-bounded shards of items, with their shingles and the number of items containing each shingle."""
    if settings.shingle_words < 2:
        raise ValueError("A shingle needs at least two words")

    def extract_full_shingles(texts: list[bytes]) -> pa.Array:
        words = normalised_word_hashes(texts)
        has_min_length = np.repeat(
            words.lengths() >= settings.shingle_words, words.lengths()
        )
        return shingle_sets(
            words.where(has_min_length), settings.shingle_words
        ).to_arrow()

    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    items = items.withColumn("item", xxhash64("item_id", "text"))
    shingles = text_udf(extract_full_shingles, "ARRAY<BIGINT>")(col("text"))
    item_shingles = spool(items.select("item", explode(shingles).alias("shingle")))
    items_with_counts = (
        item_shingles.join(item_shingles.groupBy("shingle").count(), "shingle")
        .groupBy("item")
        .agg(collect_list(struct("shingle", "count")).alias("uses"))
        .join(items, "item")
        .selectExpr(
            "item",
            "item_id",
            "binary(text) text",
            "uses.shingle shingles",
            "uses.count holders",
        )
    )
    total_bytes = benchmark.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = math.ceil(total_bytes / settings.index_bytes)
    for shard_idx in range(num_shards):
        yield items_with_counts.where(
            pmod("item", lit(num_shards)) == shard_idx
        ).toArrow()
