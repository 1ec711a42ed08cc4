"""A regression model for targets that do not vary smoothly with location and time."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    grouping,
    lit,
    try_divide,
    when,
)

from fleetsite.operators.joins import join_lookup
from fleetsite.storage import Folder
from fleetsite.workspace import Staged, stage

_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class HierarchicalMeans:
    """Target means over a hierarchy of groups, each shrunk towards its parent's estimate.

    With levels area, cell and hour, a well-observed cell-hour is predicted by its own mean, a sparse
    one mostly by its cell, and an unseen cell falls back to its area. ``strength`` is the prior weight
    of the parent's estimate, in rows. Training is one aggregation and the model is a DataFrame, so
    neither has to fit on one machine.
    """

    levels: list[list[str]]
    strength: float
    overall_mean: float | None
    level_sizes: list[int]
    groups: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        hierarchy: Sequence[Sequence[str]],
        strength: float,
        weight: str | None = None,
    ) -> HierarchicalMeans:
        """Fit to a non-null ``target``. Each ``hierarchy`` entry lists the grouping columns added at that level."""
        row_weight = col(weight) if weight else lit(1)
        levels = [
            [name for added_cols in hierarchy[: depth + 1] for name in added_cols]
            for depth in range(len(hierarchy))
        ]
        group_keys = levels[-1]
        depth = sum(1 - grouping(added_cols[0]) for added_cols in hierarchy).cast("int")
        at_depth = [col("depth") == n for n in range(len(levels) + 1)]
        groups = stage(
            df.groupBy(*group_keys)
            .agg(
                F.sum(target * row_weight).alias("total"),
                F.sum(row_weight).alias("seen"),
            )
            .groupingSets([[], *levels], *group_keys)
            .agg(
                depth.alias("depth"),
                F.sum("total").alias("total"),
                F.sum("seen").alias("seen"),
            ),
            mean=F.max(when(at_depth[0], try_divide("total", "seen"))),
            **{f"size_{n}": count_if(at_depth[n + 1]) for n in range(len(levels))},
        )
        level_sizes = [groups.metrics[f"size_{n}"] for n in range(len(levels))]
        return cls(levels, strength, groups.metrics["mean"], level_sizes, groups.frame)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. It is null only if the model had no training data."""
        df = df.withColumn(output_col, lit(self.overall_mean).cast("double"))
        smoothed_mean = (col("total") + col(output_col) * self.strength) / (
            col("seen") + self.strength
        )
        for depth, (join_keys, size) in enumerate(
            zip(self.levels, self.level_sizes), start=1
        ):
            level_df = self.groups.where(col("depth") == depth).select(
                *join_keys, "total", "seen"
            )
            df = join_lookup(df, Staged(level_df, size, {}), join_keys)
            df = df.withColumn(output_col, coalesce(smoothed_mean, output_col)).drop(
                "total", "seen"
            )
        return df

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.groups.write.parquet(f"{path}/groups")
        settings = {
            name: value for name, value in vars(self).items() if name != "groups"
        }
        Folder.at(self.groups.sparkSession, path).write(
            _SETTINGS_FILE, json.dumps(settings).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HierarchicalMeans:
        """Load a saved model."""
        settings = json.loads(Folder.at(spark, path).read(_SETTINGS_FILE))
        return cls(**settings, groups=spark.read.parquet(f"{path}/groups"))
