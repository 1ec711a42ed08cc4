"""Machine learning queries. Predictive models train on data before ``cutoff`` and are tested on the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from fleetsite.models import forecasts, predictors, profiles, trackers
from fleetsite.models.nested_means import HierarchicalMeans
from fleetsite.operators.density import CELL_HOUR, weighted_mean, score_report_groups
from fleetsite.operators.reports import filter_located_and_timed
from fleetsite.plans.inputs import CUTOFF, FLEET_ZONE, grid_demand, read_report_history
from fleetsite.workspace import materialize, new_folder


def learn_viability(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: int = CUTOFF
) -> DataFrame:
    """Train and save a viability model, then compare predicted and actual scores by cell and hour."""
    model_path = output or new_folder(spark, "model")
    # Null for reports that count towards density but are excluded from the training and test sets.
    is_training = when(
        col("is_located") & col("is_timed"), col("vehicle_timestamp") < cutoff
    )
    scored = score_report_groups(
        read_report_history(spark, data_dir), is_training.alias("is_past")
    )
    predictors.fit_viability(scored.where("is_past")).save(model_path)
    predictions = predictors.predict_viability(
        scored.where("NOT is_past"), HierarchicalMeans.load(spark, model_path)
    )
    return _aggregate_by_cell_hour(
        predictions,
        actual_viability="ev_viability_prob",
        predicted_viability="predicted_viability",
    )


def learn_cell_speed(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Return predicted and actual moving speed per cell and hour, to forecast next week's bottlenecks."""
    is_training = col("vehicle_timestamp") < cutoff
    speeds = materialize(
        predictors.moving_speeds(
            read_report_history(spark, data_dir), is_training.alias("is_past")
        )
    )
    model = predictors.fit_cell_speed(speeds.where("is_past"))
    predictions = predictors.predict_cell_speed(speeds.where("NOT is_past"), model)
    return _aggregate_by_cell_hour(
        predictions, actual_kmh="speed_kmh", predicted_kmh="predicted_kmh"
    )


def _aggregate_by_cell_hour(
    report_groups: DataFrame, **source_by_alias: str
) -> DataFrame:
    mean_exprs = [
        weighted_mean(source).alias(alias) for alias, source in source_by_alias.items()
    ]
    return report_groups.groupBy(*CELL_HOUR).agg(
        F.sum("copies").alias("report_count"), *mean_exprs
    )


def learn_stop_status(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Predict the probability that a vehicle is stopped for each report that is new or has no status."""
    reports = filter_located_and_timed(read_report_history(spark, data_dir))
    is_training = (col("vehicle_timestamp") < cutoff) & isnotnull("current_status")
    model = predictors.fit_stop_status(reports.where(is_training))
    return predictors.predict_stop_status(reports.where(~is_training), model).select(
        "vehicle_id",
        "vehicle_timestamp",
        "latitude",
        "longitude",
        predictors.is_stopped().alias("is_stopped"),
        "stop_probability",
    )


def forecast_grid_demand(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF, zone: str = FLEET_ZONE
) -> DataFrame:
    """Forecast one week of grid demand at 15-minute intervals, so charging can be planned ahead."""
    return forecasts.forecast_grid_demand(grid_demand(spark, data_dir), cutoff, zone)


def forecast_area_activity(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Forecast one week of fleet activity per area and hour of day, to anticipate charger load."""
    return forecasts.forecast_area_activity(
        read_report_history(spark, data_dir), cutoff
    )


def cluster_cell_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells into four groups by daily activity profile, to match charger types to sites."""
    return profiles.cluster_cell_profiles(read_report_history(spark, data_dir))


def detect_faulty_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle-day's most anomalous metric, flagging outliers against the fleet baseline."""
    return trackers.detect_faulty_trackers(read_report_history(spark, data_dir))
