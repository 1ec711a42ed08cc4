"""Near-duplicate vector detection with an epsilon grid order join (Böhm et al., "Epsilon Grid Order", 2001).

Unit vectors with high cosine similarity are within distance epsilon of each other, as are their
projections. Vectors are sorted by cell in an epsilon-wide grid over the top principal axes, then split
into equal-sized blocks regardless of cell skew. Intervals of the sorted rows are joined recursively:
Spark narrows them down to block pairs, and each task splits its pair further. An interval pair is pruned
only when its bounding boxes are more than epsilon apart, so no match is missed.

Pruning depends on the data: if no axis has a spread wider than epsilon, nearly every block pair is
compared. Tasks return neighbor counts and spanning edges rather than all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    count,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from fleetsite.llm.components import connected_components, union_sets, with_component
from fleetsite.llm.frames import broadcast_if_small, stored
from fleetsite.llm.texts import RaggedArray
from fleetsite.workspace import spool

_FAN_OUT = 16
_LEAF_ROWS = 512
# Per-row overhead in a block, excluding the vector.
_ROW_BYTES = 64
# Exceeds the rounding error of a distance or a single-precision cosine similarity.
_TOLERANCE = 1e-3
_PARTITION_SHIFT = 33


@dataclass(frozen=True)
class GridSettings:
    """Join settings: cosine similarity ``threshold``, number of grid ``axes`` and block size (two blocks per task)."""

    threshold: float = 0.95
    axes: int = 12
    block_bytes: int = 4 << 20

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold) + _TOLERANCE


def near_duplicate_vectors(
    df: DataFrame,
    settings: GridSettings = GridSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return one row per vector with its integer ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows whose double-precision cosine similarity meets the threshold.
    ``component_id`` is the minimum ID in the connected component, and the row with that ID is marked
    ``kept``. Identical vectors, including duplicate rows, are joined once but counted per occurrence.

    A vector never matches if it is null, empty or all zeros, contains a null or non-finite element, or
    has a null ID. Vectors of different dimensions never match each other. Empty input returns no rows.
    Other columns are ignored.
    """
    values = col(vector_col).cast(
        "array<float>"
        if _is_single_precision(df.select(vector_col))
        else "array<double>"
    )
    inputs = df.select(col(id_col).cast("long").alias("id"), values.alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    ).eqNullSafe(True)
    digest = struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    )
    valid_df = inputs.where(is_valid).withColumn("digest", digest)
    nodes = stored(
        valid_df.groupBy("digest").agg(
            F.min("id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        ),
        width=F.max(size("vector")),
    )
    result = inputs.where(~is_valid).select(
        "id", lit(0).cast("long").alias("links"), col("id").alias("component")
    )
    if nodes.rows:
        edges = spool(
            _join_in_grid_order(
                nodes.frame.drop("digest"), nodes.rows, nodes.metrics["width"], settings
            )
        )
        degrees = stored(edges.groupBy("node").agg(F.sum("links").alias("links")))
        joined = valid_df.drop("vector").join(nodes.frame.drop("vector"), "digest")
        joined = with_component(
            joined.join(broadcast_if_small(degrees), "node", "left"),
            connected_components(edges),
        )
        result = result.union(
            joined.select("id", zeroifnull("links") + col("copies") - 1, "component")
        )
    is_kept = col("id").eqNullSafe(col("component"))
    return result.withColumn("kept", is_kept).toDF(
        id_col, "n_links", "component_id", "kept"
    )


def _is_single_precision(vectors: DataFrame) -> bool:
    """Return whether the only column is a float array. Such vectors are upcast to double only inside tasks."""
    return getattr(vectors.schema[0].dataType, "elementType", None) == FloatType()


def _join_in_grid_order(
    nodes: DataFrame, num_nodes: int, dim: int, settings: GridSettings
) -> DataFrame:
    """Return the neighbor count (``links``) and a connected node (``other``) per block pair and ``node``."""
    row_bytes = _ROW_BYTES + dim * (
        4 if _is_single_precision(nodes.select("vector")) else 8
    )
    block_rows = max(2, settings.block_bytes // row_bytes)
    axes = _principal_axes(nodes, dim, settings.axes)
    indexed = _with_grid_index(
        _with_projection(nodes, axes, settings.epsilon), settings.epsilon
    )
    indexed = indexed.withColumn("block", floor(col("place") / block_rows))
    pairs = _candidate_block_pairs(
        indexed, math.ceil(num_nodes / block_rows), 1 + axes.shape[1], settings.epsilon
    )
    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("first", "second")))
    )
    # Each block is replicated for every pair it is in, so recompute projections in the task instead of shuffling them.
    return (
        indexed.drop("point")
        .join(pair_blocks, "block")
        .groupBy("first", "second")
        .applyInArrow(
            lambda tile: _join_blocks(tile, axes, settings),
            "node BIGINT, other BIGINT, links BIGINT",
        )
    )


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors, zero-padded to ``dim`` and scaled by a power of two to avoid rounding, and their norms."""
    ragged = RaggedArray.from_arrow(vectors)
    matrix = np.zeros((len(ragged), dim))
    matrix[np.arange(dim) < ragged.lengths()[:, None]] = ragged.values
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1, keepdims=True)


def _principal_axes(nodes: DataFrame, dim: int, num_axes: int) -> np.ndarray:
    """Return the top principal axes (PCA) of all normalized vectors as orthonormal columns."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.pad(
                np.divide(*_to_scaled_matrix(batch["vector"], dim)),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"entry": np.arange(moments.size), "value": moments.ravel()}
        )

    sums = (
        nodes.select("vector")
        .mapInArrow(compute_moments, "entry BIGINT, value DOUBLE")
        .groupBy("entry")
        .sum("value")
    )
    moments = sums.toArrow().sort_by("entry").column(1).to_numpy().reshape(dim + 1, -1)
    scatter = (
        moments[:-1, :-1]
        - np.outer(moments[-1, :-1], moments[-1, :-1]) / moments[-1, -1]
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_axes]


def _project_vectors(
    vectors: pa.Array | pa.ChunkedArray, axes: np.ndarray, epsilon: float
) -> np.ndarray:
    """Project normalized vectors onto ``axes``, prepending a coordinate that separates different dimensions."""
    dim_offsets = 2 * epsilon * RaggedArray.from_arrow(vectors).lengths()
    return np.column_stack(
        [dim_offsets, np.divide(*_to_scaled_matrix(vectors, len(axes))) @ axes]
    ).astype(np.float32)


def _with_projection(nodes: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    def project(vectors: pa.Array) -> pa.Array:
        return RaggedArray.of_matrix(
            _project_vectors(vectors, axes, epsilon)
        ).to_arrow()

    return nodes.withColumn("point", arrow_udf(project, "ARRAY<FLOAT>")("vector"))


def _with_grid_index(points: DataFrame, epsilon: float) -> DataFrame:
    """Add a global row index (``place``) in grid order, using a range sort and per-partition row counts."""
    cells = transform("point", lambda value: floor(value / epsilon))
    sorted_df = spool(
        points.orderBy(cells, "node").withColumn("place", monotonically_increasing_id())
    )
    partition_id = shiftright("place", _PARTITION_SHIFT).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(max(partition_sizes))),
        initial=0,
    )
    return sorted_df.withColumn(
        "place",
        lit(list(offsets))[partition_id] + col("place") % (1 << _PARTITION_SHIFT),
    )


def _candidate_block_pairs(
    points: DataFrame, num_blocks: int, num_axes: int, epsilon: float
) -> DataFrame:
    """Find block pairs (``first`` <= ``second``) that may contain a match by recursively splitting block intervals."""

    def compute_bounding_boxes(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy(interval.alias("block")).agg(
            array(*[F.min(col(low_col)[axis]) for axis in range(num_axes)]).alias(
                "low"
            ),
            array(*[F.max(col(high_col)[axis]) for axis in range(num_axes)]).alias(
                "high"
            ),
        )

    def split(interval_col: str) -> Column:
        return explode(
            sequence(
                col(interval_col) * _FAN_OUT, (col(interval_col) + 1) * _FAN_OUT - 1
            )
        )

    def gap(axis: int) -> Column:
        low, high, other_low, other_high = (
            col(name)[axis] for name in ("low", "high", "other_low", "other_high")
        )
        return greatest(low - other_high, other_low - high, lit(0.0))

    pairs = points.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS first", "id AS second"
    )
    if num_blocks == 1:
        return pairs
    block_boxes = spool(compute_bounding_boxes(points, col("block"), "point", "point"))
    for level in reversed(
        range(math.ceil(math.log2(num_blocks) / math.log2(_FAN_OUT)))
    ):
        boxes = compute_bounding_boxes(
            block_boxes, floor(col("block") / _FAN_OUT**level), "low", "high"
        )
        children = (
            pairs.withColumn("first", split("first"))
            .withColumn("second", split("second"))
            .where("first <= second")
        )
        joined = children.join(boxes.toDF("first", "low", "high"), "first")
        joined = joined.join(boxes.toDF("second", "other_low", "other_high"), "second")
        pairs = spool(
            joined.where(
                sum(gap(i) ** 2 for i in range(num_axes)) <= epsilon**2
            ).select("first", "second")
        )
    return pairs


def candidate_interval_pairs(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Recursively split two equal or disjoint intervals, yielding the leaf pairs that may contain a match."""
    left_pts = points[left.start : left.stop]
    right_pts = points[right.start : right.stop]
    gaps = np.maximum(
        left_pts.min(axis=0) - right_pts.max(axis=0),
        right_pts.min(axis=0) - left_pts.max(axis=0),
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(len(left), len(right)) <= _LEAF_ROWS:
        yield left, right
        return
    for left_child in _split_interval(left):
        for right_child in _split_interval(right):
            if left_child.start <= right_child.start:
                yield from candidate_interval_pairs(
                    points, left_child, right_child, epsilon
                )


def _split_interval(interval: range) -> tuple[range, ...]:
    middle = len(interval) // 2
    return (
        (interval[:middle], interval[middle:])
        if len(interval) > _LEAF_ROWS
        else (interval,)
    )


def _join_blocks(tile: pa.Table, axes: np.ndarray, settings: GridSettings) -> pa.Table:
    tile = tile.sort_by("place")
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors, norms = _to_scaled_matrix(tile["vector"], len(axes))
    normalized = (vectors / norms).astype(np.float32)
    points = _project_vectors(tile["vector"], axes, settings.epsilon)
    left_block = range(np.count_nonzero(blocks == blocks[0]))
    right_block = range(len(left_block), len(tile)) or left_block

    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in candidate_interval_pairs(
        points, left_block, right_block, settings.epsilon
    ):
        mask = (
            normalized[left.start : left.stop] @ normalized[right.start : right.stop].T
            >= settings.threshold - _TOLERANCE
        )
        if mask.any():
            left_idx = left.start + np.flatnonzero(mask.any(axis=1))
            right_idx = right.start + np.flatnonzero(mask.any(axis=0))
            similarities = (
                vectors[left_idx]
                @ vectors[right_idx].T
                / (norms[left_idx] * norms[right_idx].T)
            )
            is_comparable = (left_idx[:, None] < right_idx) & (
                points[left_idx, :1] == points[right_idx, 0]
            )
            adjacency = is_comparable & (similarities >= settings.threshold)
            degrees[left_idx] += adjacency @ copies[right_idx]
            degrees[right_idx] += copies[left_idx] @ adjacency
            rows, columns = np.nonzero(adjacency)
            union_sets(roots, left_idx[rows], right_idx[columns])
    return pa.table({"node": nodes, "other": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )
