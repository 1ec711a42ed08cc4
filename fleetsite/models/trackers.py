"""Anomaly detection for trackers whose telemetry deviates from the fleet baseline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile,
    sqrt,
    struct,
    try_subtract,
    when,
)

from fleetsite.functions.epochs import DAY_S, utc_date
from fleetsite.functions.speed import has_plausible_speed
from fleetsite.operators.movement import MAX_SPEED_KMH, deduplicate_fixes, build_steps
from fleetsite.operators.quality import LATE_AFTER_S
from fleetsite.workspace import materialize

# A vehicle is clearly driving above the first speed, and clearly stationary below the second.
_DRIVING_KMH, _STILL_KMH = 15, 0.5
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Cap each vehicle-day's weight at this many trials so that one placeholder ID cannot dominate the baseline.
_FULL_WEIGHT_TRIALS = 200


def detect_faulty_trackers(reports: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each vehicle-day by its most anomalous symptom, and flag scores above ``threshold``.

    Each symptom is a fault rate. Its baseline and spread are the trial-weighted median and IQR over all
    vehicle-days, which are robust to a minority of faulty trackers. The score is a z-score that accounts
    for sampling variance, so a day with few reports needs a larger deviation to be flagged.
    """
    faults, trials = col("faults"), col("trials")
    # The Anscombe transform stabilises the sampling variance at 1 / (4 * trials + 2) for any rate.
    transformed_rate = asin(sqrt((faults + 0.375) / (trials + 0.75)))
    symptoms_df = materialize(symptom_counts(reports)).withColumns(
        {"level": transformed_rate, "rate": faults / trials}
    )
    weight = least(trials, lit(_FULL_WEIGHT_TRIALS))
    # Rounding bounds the number of distinct values that an exact percentile keeps in memory.
    q1, median, q3 = (
        percentile(F.round("level", 4), [0.25, 0.5, 0.75], weight)[n] for n in range(3)
    )
    # One row per symptom.
    baseline_df = symptoms_df.groupBy("symptom").agg(
        median.alias("normal_level"),
        ((q3 - q1) / _NORMAL_IQR).alias("scatter"),
        percentile(F.round("rate", 4), 0.5, weight).alias("normal_rate"),
    )
    stddev = greatest("scatter", F.pow(trials * 4 + 2, -0.5))
    excess = when(
        F.round("rate", 4) > col("normal_rate"), col("level") - col("normal_level")
    )
    scored_symptom = struct(
        greatest(excess / stddev, lit(0.0)).alias("anomaly_score"),
        col("symptom").alias("main_symptom"),
        col("rate").alias("symptom_rate"),
        "normal_rate",
    )
    return (
        symptoms_df.join(broadcast(baseline_df), "symptom", "left")
        .groupBy("vehicle_id", "report_date")
        .agg(
            F.max(trials).alias("report_count"), F.max(scored_symptom).alias("finding")
        )
        .select("vehicle_id", "report_date", "report_count", "finding.*")
        .withColumn("is_faulty", col("anomaly_score") > threshold)
    )


def symptom_counts(reports: DataFrame) -> DataFrame:
    """Count ``faults`` and ``trials`` per vehicle, day and ``symptom``.

    Reports without a valid timestamp fall back to the date of their feed snapshot.
    """
    speed = col("speed_kmh")
    derived_speed = col("derived_kmh")
    lag = try_subtract("feed_timestamp", "vehicle_timestamp")
    has_clock_error = ~col("is_timed").eqNullSafe(True) | ~lag.between(
        -LATE_AFTER_S, LATE_AFTER_S
    )
    timestamp_count = count("vehicle_timestamp")
    report_symptoms = {
        "no_position": (count("*") - count_if("is_located"), count("*")),
        "wrong_clock": (count_if(has_clock_error), count("*")),
        "stale_report": (
            timestamp_count - count_distinct("vehicle_timestamp"),
            timestamp_count,
        ),
        "impossible_speed": (count_if(~speed.between(0, MAX_SPEED_KMH)), count(speed)),
    }
    is_reported_driving = (
        has_plausible_speed() & (speed > _DRIVING_KMH) & isnotnull(derived_speed)
    )
    is_driving = (
        derived_speed.between(_DRIVING_KMH, MAX_SPEED_KMH) & has_plausible_speed()
    )
    step_symptoms = {
        "position_jump": (
            count_if(derived_speed > MAX_SPEED_KMH),
            count(derived_speed),
        ),
        "frozen_position": (
            count_if(is_reported_driving & (derived_speed < _STILL_KMH)),
            count_if(is_reported_driving),
        ),
        "dead_speedometer": (count_if(is_driving & (speed == 0)), count_if(is_driving)),
    }
    dated_df = reports.withColumn("report_date", coalesce("report_date", "feed_date"))
    report_counts_df = (
        dated_df.dropna(subset=["vehicle_id", "report_date"])
        .groupBy("vehicle_id", "report_date")
        .agg(_symptoms_to_array(report_symptoms))
    )
    step_counts_df = (
        build_steps(deduplicate_fixes(reports, carry=["speed_kmh"]))
        .groupBy("vehicle_id", "day")
        .agg(_symptoms_to_array(step_symptoms))
        .withColumn("day", utc_date(col("day") * DAY_S))
    )
    combined_df = report_counts_df.union(step_counts_df)
    return combined_df.select("vehicle_id", "report_date", inline("symptoms")).where(
        "trials > 0"
    )


def _symptoms_to_array(symptoms: Mapping[str, tuple[Column, Column]]) -> Column:
    entries = [
        struct(
            lit(name).alias("symptom"), faults.alias("faults"), trials.alias("trials")
        )
        for name, (faults, trials) in symptoms.items()
    ]
    return array(*entries).alias("symptoms")
