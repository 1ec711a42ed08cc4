"""Models that predict viability, speed and stop status from report-level features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, floor, isnotnull, when

from fleetsite.functions.geo import AREA_COLUMNS, CELL_COLUMNS, geo_bin
from fleetsite.functions.scores import DEFAULT_WEIGHTS
from fleetsite.functions.speed import (
    has_plausible_speed,
    is_moving,
    is_standing,
    mean_speed,
    speed_totals,
)
from fleetsite.models.nested_means import HierarchicalMeans
from fleetsite.operators.reports import filter_located_and_timed

STOPPED_STATUS = "STOPPED_AT"


def _weighted_trust() -> Column:
    return col("trust_score") * DEFAULT_WEIGHTS.trust


def fit_viability(scored_reports: DataFrame) -> HierarchicalMeans:
    """Fit the residual of ``ev_viability_prob`` after subtracting the report's weighted trust score.

    The residual is constant within a cell-hour, so parent estimates matter only for unseen cell-hours.
    Those have little traffic, so cell-hours are weighted equally to keep busy depots from inflating the fallback.
    """
    residual = avg(col("ev_viability_prob") - _weighted_trust()).alias("place_part")
    cell_hours_df = scored_reports.groupBy(*CELL_COLUMNS, "hour_of_day").agg(residual)
    return HierarchicalMeans.fit(
        cell_hours_df, col("place_part"), [CELL_COLUMNS, ["hour_of_day"]], strength=0.01
    )


def predict_viability(reports: DataFrame, model: HierarchicalMeans) -> DataFrame:
    """Add ``predicted_viability``, clipped to [0, 1], without aggregating historical reports."""
    raw_score = col("predicted_viability") + _weighted_trust()
    clipped_score = (
        when(raw_score < 0, 0.0).when(raw_score > 1, 1.0).otherwise(raw_score)
    )
    return model.predict(reports, "predicted_viability").withColumn(
        "predicted_viability", clipped_score
    )


def moving_speeds(reports: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the mean moving ``speed_kmh`` and report count (``copies``) per area, cell and hour of day."""
    return (
        filter_located_and_timed(reports)
        .where(is_moving())
        .groupBy(*group_cols, *AREA_COLUMNS, *CELL_COLUMNS, "hour_of_day")
        .agg(*speed_totals())
        .withColumns({"speed_kmh": mean_speed(), "copies": col("speed_count")})
        .drop("speed_count", "speed_hundredths")
    )


def fit_cell_speed(speeds: DataFrame) -> tuple[HierarchicalMeans, HierarchicalMeans]:
    """Model the output of ``moving_speeds`` as a fleet-wide hourly baseline times a location factor.

    Rush hours slow the whole network, so even a cell observed only at noon gets a morning forecast.
    """
    speed = col("speed_kmh")
    hourly_model = HierarchicalMeans.fit(
        speeds, speed, [["hour_of_day"]], strength=20, weight="copies"
    )
    baseline_df = hourly_model.predict(speeds, "usual_kmh")
    location_factor = speed / col("usual_kmh")
    return hourly_model, HierarchicalMeans.fit(
        baseline_df,
        location_factor,
        [AREA_COLUMNS, CELL_COLUMNS],
        strength=10,
        weight="copies",
    )


def predict_cell_speed(
    df: DataFrame, model: tuple[HierarchicalMeans, HierarchicalMeans]
) -> DataFrame:
    """Add ``predicted_kmh`` to a DataFrame with area, cell and hour-of-day columns."""
    hourly_model, location_model = model
    return (
        location_model.predict(hourly_model.predict(df, "usual_kmh"), "predicted_kmh")
        .withColumn("predicted_kmh", col("predicted_kmh") * col("usual_kmh"))
        .drop("usual_kmh")
    )


def is_stopped() -> Column:
    """Return whether the reported vehicle status is stopped, or null if the status is missing."""
    return col("current_status") == STOPPED_STATUS


def _stop_features() -> dict[str, Column]:
    # 0 = stationary, 1 = moving, null = unknown.
    motion_state = when(is_standing(), 0).when(has_plausible_speed(), 1)
    # 0 = on a trip, 1 = between trips, 2 = no route assigned.
    duty_state = (
        when(isnotnull("trip_id"), 0).when(isnotnull("route_id"), 1).otherwise(2)
    )
    # A grid of about 30 m is fine enough to distinguish a stop from the adjacent road.
    grid_cols = {
        "spot_row": floor(geo_bin("latitude", 4) / 0.0003),
        "spot_column": floor(geo_bin("longitude", 4) / 0.0005),
    }
    return {"motion": motion_state, "duty": duty_state, **grid_cols}


def fit_stop_status(labelled_reports: DataFrame) -> HierarchicalMeans:
    """Fit stop probability on motion state, duty state and location. Location matters most when speed is missing."""
    hierarchy = [["motion", "duty"], CELL_COLUMNS, ["spot_row", "spot_column"]]
    features_df = labelled_reports.withColumns(_stop_features())
    return HierarchicalMeans.fit(
        features_df, is_stopped().cast("double"), hierarchy, strength=5
    )


def predict_stop_status(reports: DataFrame, model: HierarchicalMeans) -> DataFrame:
    """Add ``stop_probability`` to every report, including those with a missing speed or status."""
    features = _stop_features()
    return model.predict(reports.withColumns(features), "stop_probability").drop(
        *features
    )
