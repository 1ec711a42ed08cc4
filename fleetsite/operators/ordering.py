"""Top-N, lag/lead and percentile operators that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from fleetsite.workspace import materialize


def top_n_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order``, overall or per group, ranked from 1.

    Each task keeps only its local top rows before the shuffle.
    """
    if partition_by:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order)
        )
        return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
    sortable_row = struct(
        struct(*order).alias("order"), struct(*df.columns).alias("row")
    )
    top_rows = (
        df.orderBy(*order)
        .limit(n)
        .agg(sort_array(collect_list(sortable_row)).alias("all"))
    )
    return top_rows.select(posexplode("all")).select(
        "col.row.*", (col("pos") + 1).alias(rank_col)
    )


def with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    name: str,
    extra_cols: Sequence[str] = (),
    following: bool = False,
) -> DataFrame:
    """Add struct column ``name`` with the ``order`` and ``extra_cols`` values of the previous row per key.

    Equivalent to ``lag`` (or ``lead`` if ``following``) for keys too large for one task. ``block`` splits
    the sort order into contiguous ranges, such as days. The window runs within each block, and only
    one boundary row per block is propagated to the adjacent non-empty block.
    """
    offset_fn, boundary_agg = (lead, F.min) if following else (lag, F.max)
    values = struct(*order, *extra_cols)
    block_keys = [*keys, "_block"]
    # A nullable join key would add a null filter to one branch and prevent shuffle reuse.
    blocked_df = df.withColumn("_block", coalesce(block, lit(0)))
    boundary_rows = (
        blocked_df.groupBy(*block_keys)
        .agg(boundary_agg(values).alias("_edge"))
        .withColumn(
            "_edge",
            offset_fn("_edge").over(Window.partitionBy(*keys).orderBy("_block")),
        )
    )
    return (
        blocked_df.withColumn(
            name,
            offset_fn(values).over(Window.partitionBy(*block_keys).orderBy(*order)),
        )
        .join(boundary_rows, block_keys)
        .withColumn(name, coalesce(name, "_edge"))
        .drop("_block", "_edge")
    )


def value_counts(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Materialize the ``count`` of each value combination, for ``exact_percentiles`` and other aggregations."""
    return materialize(df.groupBy(*columns).count())


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    block_width: float,
) -> DataFrame:
    """Compute nearest-rank percentiles, at rank ``ceil(p * n / 100)``, per non-null key of ``value_counts``.

    Cumulative counts over blocks of width ``block_width`` locate each target rank, and only the blocks
    that contain one are sorted.
    """
    histogram = counts.select(
        *keys, value_col, "count", floor(col(value_col) / block_width).alias("_block")
    )
    key_window = Window.partitionBy(*keys)
    target_ranks = {
        name: expr(f"(_total * {int(p)} + 99) DIV 100")
        for name, p in percentiles.items()
    }
    preceding_count = col("_through") - col("_size")
    contains_rank = [
        (preceding_count < rank) & (rank <= col("_through"))
        for rank in target_ranks.values()
    ]
    target_blocks = (
        histogram.groupBy(*keys, "_block")
        .agg(F.sum("count").alias("_size"))
        .withColumn("_through", F.sum("_size").over(key_window.orderBy("_block")))
        .withColumn("_total", F.sum("_size").over(key_window))
        .where(reduce(or_, contains_rank))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    percentile_aggs = [
        F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return (
        histogram.join(target_blocks, [*keys, "_block"])
        .withColumn("_reached", preceding_count + F.sum("count").over(block_window))
        .groupBy(*keys)
        .agg(*percentile_aggs)
    )
