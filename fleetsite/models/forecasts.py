"""Week-ahead forecasts of grid demand and fleet activity, returned alongside the actual values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from fleetsite.functions.epochs import (
    DAY_S,
    QUARTER_HOUR_S,
    WEEK_S,
    day_of_week,
    to_local_epoch,
)
from fleetsite.functions.geo import AREA_COLUMNS
from fleetsite.functions.numeric import safe_divide
from fleetsite.models.nested_means import HierarchicalMeans
from fleetsite.operators.reports import filter_tracked
from fleetsite.workspace import materialize, stage

# Minimum weight given to each of the recent and older periods when blending them.
_MIN_BLEND_WEIGHT = 0.02


def forecast_grid_demand(
    demand: DataFrame, cutoff: int, time_zone: str, decay_weeks: float = 4
) -> DataFrame:
    """Forecast quarter-hourly demand for the week starting at ``cutoff``, training on earlier readings.

    Demand follows local time, so it is modelled by time of day in ``time_zone`` and by weekday or
    weekend. All earlier readings are used, with time-decayed weights to track seasonal changes: a
    reading ``decay_weeks`` older than the latest gets a quarter of the weight, and older ones less.
    """
    timestamp = col("reading_timestamp")
    local_epoch = to_local_epoch(timestamp, time_zone)
    calendar_features = {
        "hour": floor(pmod(local_epoch, lit(DAY_S)) / 3600),
        "is_weekend": day_of_week(local_epoch) > 5,
        "quarter": floor(pmod(local_epoch, lit(3600)) / QUARTER_HOUR_S),
    }
    series = stage(
        demand.select(timestamp, "demand_mw"),
        latest=F.max(when(timestamp < cutoff, timestamp)),
    )
    scaled_age = ((series.metrics["latest"] or cutoff) - timestamp) / (
        decay_weeks * WEEK_S
    )
    training = stage(
        series.frame.where(timestamp < cutoff).withColumn(
            "weight", (1 + scaled_age) ** -2
        ),
        mean=avg("weight"),
    )
    weighted_df = training.frame.withColumns(
        {**calendar_features, "weight": col("weight") / (training.metrics["mean"] or 1)}
    )
    model = HierarchicalMeans.fit(
        weighted_df,
        col("demand_mw"),
        [[name] for name in calendar_features],
        0.5,
        "weight",
    )

    horizon_df = demand.sparkSession.range(
        cutoff, cutoff + WEEK_S, QUARTER_HOUR_S, numPartitions=1
    )
    actuals_df = series.frame.where(timestamp.between(cutoff, cutoff + WEEK_S))
    return (
        model.predict(
            horizon_df.toDF("reading_timestamp").withColumns(calendar_features),
            "forecast_mw",
        )
        .join(actuals_df, "reading_timestamp", "left")
        .select(timestamp, col("demand_mw").alias("actual_mw"), "forecast_mw")
    )


def forecast_area_activity(
    reports: DataFrame, cutoff: int, recent_weeks: int = 3, strength: float = 24
) -> DataFrame:
    """Forecast report counts per known area and hour of day for the week starting at ``cutoff``.

    All earlier reports are used. Expected volume is a weighted average of the weekly means of the last
    ``recent_weeks`` and of all older weeks, with the weight fitted to the latest week by least squares.
    Each area's hourly profile is smoothed towards the fleet-wide profile, with a prior weight of
    ``strength`` reports, to avoid overfitting to a few chance visits in low-traffic areas.
    """
    age = col("age")
    count = col("count")
    hour = col("hour_of_day")

    def count_in_age_range(min_age: int, max_age: float) -> Column:
        return F.sum(when(age.between(min_age, max_age), count).otherwise(0))

    def sum_by_hour(name: str) -> Column:
        return expr(
            f"ARRAY({', '.join(f'SUM(IF(hour_of_day = {h}, {name}, 0))' for h in range(24))})"
        )

    age_weeks = floor((cutoff - 1 - col("vehicle_timestamp")) / WEEK_S).alias("age")
    weekly_df = materialize(
        filter_tracked(reports).groupBy(*AREA_COLUMNS, hour, age_weeks).count()
    )
    # Collects at most one row per week of the century. Near-empty weeks add little to the effective week count.
    older_counts = [
        row[1]
        for row in weekly_df.where(age >= recent_weeks)
        .groupBy(age)
        .sum("count")
        .collect()
    ]
    effective_older_weeks = (
        sum(older_counts) ** 2 / sum(total**2 for total in older_counts)
        if older_counts
        else 1
    )
    baseline = (col("past_reports") - col("latest")) / max(recent_weeks - 1, 1)
    older_delta = col("older") - baseline
    residual = col("latest") - baseline
    counts = stage(
        weekly_df.groupBy(*AREA_COLUMNS, hour).agg(
            count_in_age_range(-1, -1).alias("actual_reports"),
            count_in_age_range(0, recent_weeks - 1).alias("past_reports"),
            count_in_age_range(0, 0).alias("latest"),
            (count_in_age_range(recent_weeks, math.inf) / effective_older_weeks).alias(
                "older"
            ),
        ),
        best_blend=try_divide(
            F.sum(older_delta * residual), F.sum(older_delta * older_delta)
        ),
        past=F.sum("past_reports"),
        older=F.sum("older"),
    )
    recent_mean = (counts.metrics["past"] or 0) / recent_weeks
    older_mean = counts.metrics["older"] or 0
    older_weight = min(
        max(counts.metrics["best_blend"] or 0, _MIN_BLEND_WEIGHT), 1 - _MIN_BLEND_WEIGHT
    )
    older_weight = (
        older_weight if recent_mean and older_mean else float(not recent_mean)
    )
    expected_df = counts.frame.withColumn(
        "expected",
        col("past_reports") / recent_weeks * (1 - older_weight)
        + col("older") * older_weight,
    )
    fleet_share = safe_divide(
        F.sum("expected"),
        lit(recent_mean * (1 - older_weight) + older_mean * older_weight),
    )
    fleet_profile_df = expected_df.groupBy(hour).agg(fleet_share.alias("fleet_share"))
    hourly_cols = ("actual_reports", "past_reports", "expected")
    volume = col("volume")
    hourly_share = (
        col("expected") * recent_weeks + zeroifnull("fleet_share") * strength
    ) / (volume * recent_weeks + strength)
    return (
        expected_df.groupBy(*AREA_COLUMNS)
        .agg(
            *[sum_by_hour(name).alias(name) for name in hourly_cols],
            F.sum("expected").alias("volume"),
        )
        .where(volume > 0)
        .select(
            *AREA_COLUMNS,
            volume,
            posexplode(arrays_zip(*hourly_cols)).alias("hour_of_day", "counts"),
        )
        .select(*AREA_COLUMNS, volume, hour, "counts.*")
        .join(broadcast(fleet_profile_df), "hour_of_day", "left")
        .select(
            *AREA_COLUMNS,
            hour,
            "actual_reports",
            "past_reports",
            (volume * hourly_share).alias("forecast_reports"),
        )
    )
