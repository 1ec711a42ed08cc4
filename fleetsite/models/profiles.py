"""Clustering of cells by hourly activity profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_position,
    col,
    expr,
    lit,
    transform,
    xxhash64,
)

from fleetsite.functions.geo import CELL_COLUMNS
from fleetsite.operators.reports import filter_located_and_timed
from fleetsite.workspace import stage


def cluster_cell_profiles(
    reports: DataFrame, num_clusters: int = 4, min_reports: int = 24, seed: int = 0
) -> DataFrame:
    """Cluster cells with at least ``min_reports`` reports by k-means on their hourly report distribution.

    Cells that are busy overnight suit slow chargers, while those busy at peak hours suit fast chargers.
    """
    hourly_counts = expr(
        f"ARRAY({', '.join(f'COUNT_IF(hour_of_day = {hour})' for hour in range(24))})"
    )
    hourly_shares = transform("hourly", lambda count: count / col("report_count"))
    profiles = stage(
        filter_located_and_timed(reports)
        .groupBy(*CELL_COLUMNS)
        .agg(F.count("*").alias("report_count"), hourly_counts.alias("hourly"))
        .where(col("report_count") >= min_reports),
        distinct=approx_count_distinct(xxhash64(hourly_shares)),
    ).select(
        *CELL_COLUMNS,
        "report_count",
        (array_position("hourly", array_max("hourly")) - 1)
        .cast("int")
        .alias("peak_hour"),
        array_to_vector(hourly_shares).alias("features"),
    )
    # KMeans fails if its initialisation finds fewer than k distinct points.
    num_clusters = min(num_clusters, profiles.metrics["distinct"])
    if num_clusters < 2:
        return profiles.frame.withColumn("profile_group", lit(0)).drop("features")
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        seed=seed,
        maxIter=100,
        predictionCol="profile_group",
    )
    return kmeans.fit(profiles.frame).transform(profiles.frame).drop("features")
