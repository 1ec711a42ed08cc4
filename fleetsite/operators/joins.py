"""Lookup joins for large tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from fleetsite.workspace import Staged

BROADCAST_ROWS_SETTING = "spark.fleetsite.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 10_000
# Hash tables cannot spill, so fall back to a sort-merge join above this many lookup rows per shuffle partition.
MAX_HASH_JOIN_ROWS = 2_000_000
_HOT_KEY_SAMPLE_FRACTION = 0.05


def broadcast_limit(table: Staged) -> int:
    """Return the session's maximum row count for broadcasting a narrow table."""
    configured = table.frame.sparkSession.conf.get(BROADCAST_ROWS_SETTING, None)
    return int(configured or DEFAULT_BROADCAST_ROWS)


def join_lookup(df: DataFrame, lookup: Staged, keys: Sequence[str]) -> DataFrame:
    """Left-join ``lookup``, which has one narrow row per key, using null-safe equality.

    If the lookup contains arrays, set ``lookup.rows`` to their total element count.
    A lookup within the broadcast limit is broadcast, so ``df`` is not shuffled. Otherwise, only the
    hot keys found in a sample of ``df`` are broadcast, including any missing from the lookup. Rows
    with hot keys are resolved by that broadcast join, then salted to avoid skew in the shuffle join
    that handles all other keys. With a shuffled hash join, each task holds only its partition of
    the lookup and streams ``df`` without sorting it.
    """
    limit = broadcast_limit(lookup)
    value_cols = [name for name in lookup.frame.columns if name not in keys]

    def add_prefix(table: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
        return table.withColumnsRenamed({name: f"{prefix}{name}" for name in columns})

    def match_keys(prefix: str) -> Column:
        return expr(" AND ".join(f"`{key}` <=> `{prefix}{key}`" for key in keys))

    lookup_df = add_prefix(lookup.frame, "_any_", keys)
    if lookup.rows <= limit:
        return df.join(broadcast(lookup_df), match_keys("_any_"), "left").drop(
            *[f"_any_{key}" for key in keys]
        )

    key_counts = (
        df.select(*keys).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    hot_keys = (
        key_counts.orderBy(desc("count"), *keys)
        .limit(min(limit, MAX_HOT_KEYS))
        .drop("count")
    )
    hot_df = hot_keys.join(lookup_df, match_keys("_any_"), "left").select(
        *keys, *value_cols, lit(True).alias("_key")
    )
    salt = when(isnull("_hot__key"), 0).otherwise(spark_partition_id() + 1)
    # The lookup's salt is 0. Use explode, since a literal would be folded into a filter and dropped from the join key.
    zero_salt_lookup = lookup_df.withColumn("_any_salt", explode(array(lit(0))))
    if lookup.rows <= MAX_HASH_JOIN_ROWS * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        zero_salt_lookup = zero_salt_lookup.hint("shuffle_hash")
    return (
        df.join(
            broadcast(add_prefix(hot_df, "_hot_", hot_df.columns)),
            match_keys("_hot_"),
            "left",
        )
        .withColumn("_salt", salt)
        .join(
            zero_salt_lookup,
            match_keys("_any_") & (col("_salt") == col("_any_salt")),
            "left",
        )
        .select(
            *df.columns,
            *[coalesce(f"_hot_{name}", name).alias(name) for name in value_cols],
        )
    )
