"""Streaming jobs that run over stored tables until all available data is processed.

Each query returns its job's output table. Point the job at a live source to run it continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsite.operators.density import cell_hour_density
from fleetsite.operators.grid import demand_readings
from fleetsite.operators.reports import annotate
from fleetsite.plans.inputs import restore_raw_vehicle_folder, read_report_history
from fleetsite.session import tuned_for_small_files
from fleetsite.sinks.landing import GRID, VEHICLES, LandingZone, cycle_outcomes
from fleetsite.sources.protobuf import vehicle_feed_layout
from fleetsite.sources.tables import read_table_stream
from fleetsite.streaming import aggregates, histories, intake
from fleetsite.streaming.control import await_all
from fleetsite.workspace import new_folder


def _read_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotate(read_table_stream(spark, data_dir, "vehicle_reports"))


def ingest_both_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest vehicle and grid polls concurrently, and return the outcome of each polling cycle."""
    output_dir = output or new_folder(spark, "stream")
    poll_streams = [
        read_table_stream(spark, data_dir, name)
        for name in ("feed_polls", "grid_polls")
    ]
    await_all(
        *intake.stream_both_feeds(*poll_streams, vehicle_feed_layout(), output_dir)
    )
    return cycle_outcomes(
        *(LandingZone.under(output_dir, feed).polls(spark) for feed in (VEHICLES, GRID))
    )


def stream_vehicle_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append to the flattened report table as snapshot files arrive."""
    output_dir = output or new_folder(spark, "stream")
    raw_dir = restore_raw_vehicle_folder(spark, data_dir, f"{output_dir}/raw")
    with tuned_for_small_files(spark):
        await_all(intake.stream_vehicle_positions(spark, raw_dir, output_dir))
    return intake.read_vehicle_positions(spark, output_dir)


def stream_grid_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append full grid responses to a table as they arrive."""
    output_dir = output or new_folder(spark, "stream")
    await_all(
        intake.stream_grid_demand(
            read_table_stream(spark, data_dir, "grid_polls"), output_dir
        )
    )
    return intake.read_grid_documents(spark, output_dir)


def stream_score_against_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming polls against historical densities."""
    output_dir = output or new_folder(spark, "stream")
    historical_density = cell_hour_density(read_report_history(spark, data_dir))
    polls = read_table_stream(spark, data_dir, "feed_polls")
    await_all(
        intake.stream_scores(
            polls, vehicle_feed_layout(), historical_density, output_dir
        )
    )
    return intake.read_scores(spark, output_dir)


def stream_refresh_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update densities, bottlenecks and hourly activity without rescanning the history."""
    output_dir = output or new_folder(spark, "stream")
    await_all(
        aggregates.stream_traffic_tables(
            _read_report_stream(spark, data_dir), output_dir
        )
    )
    return aggregates.stacked_traffic_tables(spark, output_dir)


def stream_site_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the ranking of the top twenty sites as reports arrive."""
    output_dir = output or new_folder(spark, "stream")
    await_all(
        aggregates.stream_site_ranking(_read_report_stream(spark, data_dir), output_dir)
    )
    return aggregates.live_table(spark, output_dir, "site_ranking").read()


def stream_fleet_grid_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine the fleet activity and grid demand streams into a timeline of 15-minute intervals."""
    output_dir = output or new_folder(spark, "stream")
    readings = demand_readings(read_table_stream(spark, data_dir, "grid_polls"))
    await_all(
        aggregates.stream_timeline(
            _read_report_stream(spark, data_dir), readings, output_dir
        )
    )
    return aggregates.live_table(spark, output_dir, "timeline").read()


def stream_distinct_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate vehicle positions that are repeated across snapshots."""
    output_dir = output or new_folder(spark, "stream")
    await_all(
        histories.stream_distinct_positions(
            _read_report_stream(spark, data_dir), output_dir
        )
    )
    return histories.stored_distinct_positions(spark, output_dir)


def stream_congestion_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain alerts for areas where moving vehicles average under 12 km/h over 15 minutes."""
    output_dir = output or new_folder(spark, "stream")
    await_all(
        histories.stream_congestion_alerts(
            _read_report_stream(spark, data_dir), output_dir
        )
    )
    return histories.stored_congestion_alerts(spark, output_dir)


def stream_vehicle_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each vehicle's on-duty sessions; the gaps between them are available for charging."""
    output_dir = output or new_folder(spark, "stream")
    await_all(
        histories.stream_vehicle_sessions(
            _read_report_stream(spark, data_dir), output_dir
        )
    )
    return histories.stored_vehicle_sessions(spark, output_dir)
