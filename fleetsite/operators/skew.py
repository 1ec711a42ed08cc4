"""Handle data skew by identifying the rows worth pre-aggregating before a shuffle.

Spark partially aggregates in each task before it shuffles. With few duplicates, that costs a sort and
only makes the rows wider. However, it also prevents a hot key from overloading a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    desc,
    xxhash64,
)

from fleetsite.operators.joins import MAX_HOT_KEYS
from fleetsite.workspace import materialize, observe_metrics, stage

# Expected sample count for a key at the threshold. A key with twice as many rows is then almost never missed.
_EXPECTED_SAMPLES_AT_LIMIT = 50


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows_per_key: int, identity: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows to shuffle directly by ``keys`` and skewed rows to pre-aggregate.

    Rows are skewed if their key is non-null and has more than about ``max_rows_per_key`` rows. If most rows
    are duplicates on the ``identity`` columns, all are treated as skewed. An eager scan of just these columns
    decides the split. Regardless of estimation error, each row is in exactly one output, along with all other
    rows of its key, and at most ``MAX_HOT_KEYS`` keys are broadcast.
    """
    observed_df, get_metrics = observe_metrics(
        df.select(*keys, xxhash64(*identity).alias("_identity")),
        mostly_repeats=count("*") > 2 * approx_count_distinct("_identity"),
    )
    sample_fraction = min(1.0, _EXPECTED_SAMPLES_AT_LIMIT / max_rows_per_key)
    sample = materialize(observed_df.sample(sample_fraction, seed=0).dropna())
    if get_metrics()["mostly_repeats"]:
        return df.limit(0), df
    hot_key_counts = (
        sample.groupBy(*keys)
        .count()
        .where(col("count") > max_rows_per_key * sample_fraction)
    )
    staged_hot_keys = stage(
        hot_key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).drop("count")
    )
    if not staged_hot_keys.rows:
        return df, df.limit(0)
    hot_keys = broadcast(staged_hot_keys.frame)
    return df.join(hot_keys, list(keys), "left_anti"), df.join(
        hot_keys, list(keys), "left_semi"
    )
