"""Near-duplicate document detection with circulant MinHash, LSH banding and exact Jaccard verification.

Every pair of documents that shares a band is resolved without expanding buckets into all their pairs:

1. Documents with identical shingle sets are deduplicated into one node.
2. The most central node in each bucket is its *pivot*, and the other nodes are compared against it.
   This connects a near-duplicate cluster of any size in linear time.
3. If a pivot's candidates still span several components, the cause is usually boilerplate. An exact
   bound prunes the nodes that share too few shingles with other components to match.
4. The remaining candidates are compared in bounded-size tiles, which return only spanning edges.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from fleetsite.llm.components import connected_components, union_sets, with_component
from fleetsite.llm.frames import broadcast_if_small, stored
from fleetsite.llm.texts import (
    SPLIT_AT_SPACE,
    RaggedArray,
    mix64,
    shingle_sets,
    struct_array,
    text_udf,
    word_hashes,
)
from fleetsite.workspace import Staged

_SLOT_BITS = 20
_SHINGLE_BATCH_SIZE = 2048
# Per-row overhead, measured in shingles, which limits the row count of tiles made of very short texts.
_ROW_WEIGHT = 64


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching documents whose shingles have a Jaccard similarity of at least ``percent``.

    With the default bands, a pair at exactly 80% similarity is missed about three times in a million.
    ``tile_shingles`` is the approximate number of shingles a task reads from each side of a tile.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 1
    tile_shingles: int = 1 << 18

    def sets(self, texts: list[bytes]) -> RaggedArray:
        return shingle_sets(word_hashes(texts, SPLIT_AT_SPACE), self.shingle_words)

    def reached(
        self, numerator: Column | np.ndarray, denominator: Column | np.ndarray
    ) -> Column | np.ndarray:
        return numerator * 100 >= denominator * self.percent


@dataclass
class CirculantMinHash:
    """Computes MinHash signatures from just two permutations (Li and Li, "C-MinHash", 2022).

    The first permutation randomizes the shingles' hash slots. Coordinate ``k`` is the shingle with
    the lowest rank under the second permutation, circularly shifted by ``k``, so one contiguous
    read gives a shingle's rank in every coordinate.
    """

    coordinates: int
    seed: int
    _tables: list[np.ndarray] = field(default_factory=list, repr=False)

    def permutations(self) -> list[np.ndarray]:
        """Return both permutations followed by their inverses, generated lazily in the task that needs them."""
        if not self._tables:
            rng = np.random.default_rng(self.seed)
            slots = np.arange(1 << _SLOT_BITS, dtype=np.int32)
            self._tables = [
                rng.permutation(slots),
                rng.permutation(slots),
                slots.copy(),
                slots.copy(),
            ]
            for forward, inverse in zip(self._tables, self._tables[2:]):
                inverse[forward] = slots
        return self._tables

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one signature (a row of shingle hashes) per set. Sets must be sorted and non-empty."""
        slot_perm, rank_perm, inv_slot_perm, inv_rank_perm = self.permutations()
        shifted = sliding_window_view(
            np.append(rank_perm, rank_perm[: self.coordinates]), self.coordinates
        )
        slots = (sets.values >> 64 - _SLOT_BITS).astype(np.int64)
        min_ranks = np.full((len(sets), self.coordinates), len(rank_perm) - 1, np.int32)
        for ranks, permuted_slots in zip(
            min_ranks, RaggedArray(slot_perm[slots], sets.offsets)
        ):
            for start in range(0, len(permuted_slots), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    ranks,
                    shifted[permuted_slots[start : start + _SHINGLE_BATCH_SIZE]].min(
                        axis=0
                    ),
                    out=ranks,
                )
        # Return the selected shingle's full hash to distinguish shingles that collide on a slot.
        selected_slots = inv_slot_perm[
            (inv_rank_perm[min_ranks] - np.arange(self.coordinates)) % len(rank_perm)
        ]
        lookup_keys = np.arange(len(sets))[:, None] << _SLOT_BITS | selected_slots
        return sets.values[
            np.searchsorted(sets.owners() << _SLOT_BITS | slots, lookup_keys)
        ]


def near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms
    a single shingle, and long texts are never truncated. Matches are verified on the full sets of
    64-bit shingle hashes. ``component_id`` is the minimum ID in the connected component, and the
    document with that ID is marked ``kept``.

    Documents with null text, no words or a null ID never match and are always kept. Duplicate rows
    produce duplicate results, and empty input returns no rows. Other columns are ignored.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    sketches = stored(
        texts.select("id", _compute_sketch(settings).alias("sketch")).select(
            "id", "sketch.*"
        )
    ).frame
    is_valid = (col("size") > 0) & col("id").isNotNull()
    nodes = stored(
        sketches.where(is_valid)
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            first("size").alias("size"),
            first("buckets").alias("buckets"),
        )
    )
    labels = _link(nodes.frame, texts.withColumnRenamed("id", "node"), settings)
    members = sketches.where(is_valid).join(
        nodes.frame.select("digest", "node"), "digest"
    )
    singletons = sketches.where(~is_valid).select(
        "id", "size", col("id").alias("component")
    )
    return (
        with_component(members, labels)
        .select(*singletons.columns)
        .union(singletons)
        .withColumn("kept", col("id").eqNullSafe(col("component")))
        .toDF(id_col, "n_shingles", "component_id", "kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``near_duplicates`` marks as kept, with all their columns.

    Rows with the same ID and text are deduplicated to one.
    """
    dedup_results = near_duplicates(docs, settings, id_col, text_col).where(
        col(id_col).isNotNull()
    )
    kept_counts = dedup_results.groupBy(id_col).agg(count_if("kept").alias("stays"))
    duplicate_ids = stored(
        kept_counts.where("stays != 1"), repeated=count_if(col("stays") > 1)
    )
    deduped_df = docs.join(broadcast_if_small(duplicate_ids), id_col, "left_anti")
    if duplicate_ids.metrics["repeated"]:
        repeated_df = docs.join(
            broadcast_if_small(duplicate_ids).where("stays > 1"), id_col, "left_semi"
        )
        deduped_df = deduped_df.union(repeated_df.dropDuplicates([id_col, text_col]))
    return deduped_df.select(*[f"`{name}`" for name in docs.columns])


def _compute_sketch(settings: MinHashSettings) -> Column:
    hasher = CirculantMinHash(settings.bands * settings.band_rows, settings.seed)
    salts = mix64(np.arange(hasher.coordinates, dtype=np.uint64))

    def sketch_batch(texts: list[bytes]) -> pa.Array:
        sets = settings.sets(texts)
        signatures = hasher.signatures(
            RaggedArray(sets.values, np.unique(sets.offsets))
        )
        buckets = mix64(signatures ^ salts).reshape(-1, settings.band_rows).sum(axis=1)
        return struct_array(
            size=sets.lengths(),
            digest=pa.array([hashlib.sha256(row).digest()[:16] for row in sets]),
            buckets=RaggedArray.of_lengths(
                buckets, (sets.lengths() > 0) * settings.bands
            ).to_arrow(),
        )

    return text_udf(sketch_batch, "size BIGINT, digest BINARY, buckets ARRAY<BIGINT>")(
        col("text")
    )


def _pivot_candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Return the distinct (``node``, bucket ``pivot``) pairs and their set sizes, excluding self-pairs.

    A bucket's pivot is its node with the largest sum of shared bucket sizes. Among edited copies, this
    is the one closest to the original. It is the same in most bands, so each node has few pivots.
    """
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    collisions = stored(entries.groupBy("bucket").count().where("count > 1"))
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    # The hash breaks ties consistently across bands.
    centrality = shiftleft(total_bucket_size, 20) + pmod(F.hash("node"), lit(1 << 20))
    members = stored(
        entries.join(broadcast_if_small(collisions), "bucket").withColumn(
            "centrality", centrality
        )
    ).frame
    pivot = F.max(struct("centrality", "node", "size"))
    pivots = members.groupBy("bucket").agg(
        pivot["node"].alias("pivot"), pivot["size"].alias("pivot_size")
    )
    candidates = members.join(broadcast_if_small(stored(pivots)), "bucket").where(
        "node != pivot"
    )
    return stored(
        candidates.select("node", "size", "pivot", "pivot_size").distinct()
    ).frame


def _link(nodes: DataFrame, texts: DataFrame, settings: MinHashSettings) -> Staged:
    """Group nodes into connected components using verified matches as edges."""
    candidates = _pivot_candidate_pairs(nodes)
    candidate_nodes = stored(
        candidates.select(explode(array("node", "pivot")).alias("node")).distinct()
    )
    shingles = text_udf(lambda batch: settings.sets(batch).to_arrow(), "ARRAY<BIGINT>")(
        col("text")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_nodes), "node", "left_semi"
    )
    sets = stored(
        candidate_texts.select("node", shingles.alias("shingles"))
    ).frame.where(size("shingles") > 0)

    pairs = candidates.where(
        settings.reached(least("size", "pivot_size"), greatest("size", "pivot_size"))
    )
    labels = connected_components(
        _verify_pairs(pairs.select("node", col("pivot").alias("other")), sets, settings)
    )
    unresolved = stored(
        _multi_component_groups(with_component(candidates, labels), settings)
    )
    if not unresolved.rows:
        return labels
    remaining = stored(_prune_candidates(unresolved.frame, sets, settings))
    if not remaining.rows:
        return labels
    new_edges = stored(
        _compare_in_tiles(
            _multi_component_groups(remaining.frame, settings), sets, settings
        )
    )
    return (
        connected_components(new_edges.frame.union(labels.frame))
        if new_edges.rows
        else labels
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    joined = pairs.join(sets, "node").join(sets.toDF("other", "theirs"), "other")
    overlap = size(array_intersect("shingles", "theirs")).cast("long")
    total_size = size("shingles").cast("long") + size("theirs")
    return joined.where(
        overlap * (100 + settings.percent) >= total_size * settings.percent
    ).select("node", "other")


def _multi_component_groups(
    candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the candidates in pivot groups that span multiple components, with each group's tile layout.

    Tiles form a grid: all candidates are split into ``down`` rows, and those outside the largest (``main``)
    component into ``across`` columns. A single outlier therefore costs one pass over a huge component.
    ``least`` is the size of the group's smallest shingle set.
    """
    candidates = candidates.select("pivot", "node", "size", "component")
    component_stats = candidates.groupBy("pivot", "component").agg(
        F.sum(col("size") + _ROW_WEIGHT).alias("weight"), F.min("size").alias("least")
    )
    probe_weight = F.sum("weight") - F.max("weight")
    tile_size = lit(settings.tile_shingles)
    # When few nodes are outside the main component, replicating them across tiles costs no more than the group itself.
    grids = component_stats.groupBy("pivot").agg(
        max_by("component", "weight").alias("main"),
        ceil(
            F.sum("weight") / least(greatest(probe_weight, tile_size / 16), tile_size)
        ).alias("down"),
        ceil(probe_weight / tile_size).alias("across"),
        F.min("least").alias("least"),
    )
    return candidates.join(
        broadcast_if_small(stored(grids.where("across > 0"))), "pivot"
    )


def _prune_candidates(
    candidates: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep only the candidates that could match a node in another component of their group.

    The Jaccard upper bound assumes a match contains all of the node's shingles that occur in other
    components, plus as few extra shingles as the group's minimum set size (``least``) allows.
    """
    nodes = stored(candidates.select("node", "component").distinct())
    postings = sets.join(broadcast_if_small(nodes), "node").select(
        "node",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("crosses")
    )
    shared_shingles = stored(shingle_flags.where("crosses").select("shingle"))
    overlap = stored(
        postings.join(broadcast_if_small(shared_shingles), "shingle", "left_semi")
        .groupBy("node")
        .count()
    )
    min_union_size = col("size") + greatest(col("least") - col("count"), lit(0))
    return candidates.join(broadcast_if_small(overlap), "node").where(
        settings.reached(col("count"), min_union_size)
    )


def _compare_in_tiles(
    candidates: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    def hash_to_index(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def explode_indices(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def assign_tiles(
        df: DataFrame, row: Column, column: Column, is_probe: bool
    ) -> DataFrame:
        tile_cols = (
            row.alias("row"),
            column.alias("column"),
            lit(is_probe).alias("probes"),
        )
        return df.select("pivot", "node", "component", *tile_cols)

    targets = assign_tiles(
        candidates, hash_to_index("down"), explode_indices("across"), False
    )
    probes = assign_tiles(
        candidates.where("component != main"),
        explode_indices("down"),
        hash_to_index("across"),
        True,
    )
    tiles = targets.union(probes).join(sets, "node").groupBy("pivot", "row", "column")
    return tiles.applyInArrow(
        lambda tile: _spanning_links(tile, settings), "node BIGINT, other BIGINT"
    )


def _spanning_links(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Compare each probe against all rows in its tile and return spanning edges between matching components."""
    sets = RaggedArray.from_arrow(tile["shingles"])
    vocabulary, shingle_ids = np.unique(sets.values, return_inverse=True)
    component_ids, component_idx = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(component_ids))
    sizes = sets.lengths()
    in_probe = np.zeros(len(vocabulary), bool)
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        if not roots.any():
            break
        probe_shingles = shingle_ids[sets.offsets[probe] : sets.offsets[probe + 1]]
        in_probe[probe_shingles] = True
        overlap = np.add.reduceat(
            in_probe[shingle_ids], sets.offsets[:-1], dtype=np.int64
        )
        in_probe[probe_shingles] = False
        matched_components = component_idx[
            settings.reached(overlap, sizes + len(probe_shingles) - overlap)
        ]
        union_sets(
            roots,
            matched_components,
            np.full(len(matched_components), component_idx[probe]),
        )
    is_merged = roots != np.arange(len(component_ids))
    return pa.table(
        {"node": component_ids[is_merged], "other": component_ids[roots[is_merged]]}
    )
