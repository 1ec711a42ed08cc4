"""Vehicle and grid feed ingestion: landing polls, reading snapshots and flattening them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    count,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
)

from fleetsite.functions import names
from fleetsite.functions.documents import extract_array, extract_integer, extract_string
from fleetsite.jobs import housekeeping
from fleetsite.operators import reports
from fleetsite.plans.inputs import read_payload_table, restore_raw_vehicle_folder
from fleetsite.sinks.landing import GRID, VEHICLES, LandingZone
from fleetsite.sources import snapshots
from fleetsite.sources.files import read_files
from fleetsite.sources.polls import check_grid_polls, check_vehicle_polls
from fleetsite.sources.protobuf import MessageLayout, vehicle_feed_layout
from fleetsite.sources.tables import read_table
from fleetsite.workspace import new_folder


def ingest_vehicle_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write vehicle polls to the landing zone as JSON snapshots, then read back and summarise each file."""
    landing_zone = LandingZone.under(output or new_folder(spark, "landing"), VEHICLES)
    landing_zone.land(
        check_vehicle_polls(
            read_payload_table(spark, data_dir, "feed_polls"), vehicle_feed_layout()
        )
    )
    return (
        snapshots.summarise_snapshots(
            snapshots.read_feed_json(spark, landing_zone.folder)
        )
        .join(landing_zone.origins(spark), "file_name")
        .select(
            "file_name", "poll_id", "feed_timestamp", "entity_count", "vehicle_count"
        )
    )


def ingest_grid_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write grid polls to the landing zone regardless of schema, then read back each document."""
    landing_zone = _land_grid_polls(spark, data_dir, output)
    return (
        snapshots.read_grid_demand(spark, landing_zone.folder)
        .join(landing_zone.origins(spark), "file_name")
        .select("file_name", "poll_id", "json_kind", "document")
    )


def read_grid_demand(
    spark: SparkSession,
    data_dir: str,
    status_path: str = "$.status",
    rows_path: str = "$.rows",
    first_time_path: str = "$.rows[0].time",
    error_code_path: str = "$.error.code",
) -> DataFrame:
    """Extract fields from the landed grid snapshots by JSON path, without assuming a schema."""
    return snapshots.read_grid_demand(
        spark, _land_grid_polls(spark, data_dir).folder
    ).select(
        "file_name",
        "captured_at",
        extract_string("value", status_path).alias("status_text"),
        array_size(extract_array("value", rows_path)).cast("long").alias("row_count"),
        extract_string("value", first_time_path).alias("first_time"),
        extract_integer("value", error_code_path).alias("error_code"),
    )


def _land_grid_polls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> LandingZone:
    landing_zone = LandingZone.under(output or new_folder(spark, "landing"), GRID)
    landing_zone.land(
        check_grid_polls(read_payload_table(spark, data_dir, "grid_polls"))
    )
    return landing_zone


def snapshot_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle and grid poll's candidate file name and the capture time it encodes."""

    def build_file_names(table: str, prefix: str) -> DataFrame:
        file_name = names.snapshot_name(prefix, "captured_at")
        return read_table(spark, data_dir, table).select(
            lit(table).alias("source"),
            "poll_id",
            file_name.alias("file_name"),
            names.parse_capture_time(prefix, file_name).alias("captured_at"),
        )

    return build_file_names("feed_polls", names.VEHICLE_PREFIX).union(
        build_file_names("grid_polls", names.GRID_PREFIX)
    )


def write_raw_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the ``feed_files`` snapshots as files, then read back each file's size and SHA-256 hash."""
    return read_files(
        spark, restore_raw_vehicle_folder(spark, data_dir, output), "*"
    ).select(
        "file_name",
        octet_length("body").cast("long").alias("size_bytes"),
        sha2("body", 256).alias("sha256"),
    )


def read_feed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw vehicle file with its capture time, status and size."""
    parsed = snapshots.read_feed_json(
        spark, restore_raw_vehicle_folder(spark, data_dir)
    )
    return snapshots.summarise_snapshots(parsed).drop("vehicle_count")


def decode_feed_protobuf(
    spark: SparkSession, data_dir: str, layout: MessageLayout | None = None
) -> DataFrame:
    """Decode raw reports from the archived protobuf polls, bypassing the landing zone."""
    polls = read_payload_table(spark, data_dir, "feed_polls")
    return reports.decode_feed_protobuf(polls, layout or vehicle_feed_layout())


def flatten_feed_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten a feed that lacks some optional fields into the standard report schema."""
    return reports.flatten_vehicle_positions(
        read_table(spark, data_dir, "lean_snapshots")
    )


def explode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and index of each ``lean_snapshots`` entity, for report lineage."""
    entities = reports.explode_entities(
        read_table(spark, data_dir, "lean_snapshots"), ["file_name"]
    )
    entity_id = reports.optional_field(entities.schema, "entity.id", "string")
    return entities.select(
        "file_name", "feed_timestamp", "entity_no", entity_id.alias("entity_id")
    )


def optional_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report field's presence in the ``lean_snapshots`` schema and its non-null count."""
    entities = reports.explode_entities(read_table(spark, data_dir, "lean_snapshots"))
    field_stats = [
        struct(
            lit(name).alias("field"),
            lit(reports.type_at(entities.schema, path) is not None).alias("in_schema"),
            count(name).alias("filled_count"),
            count("*").alias("entity_count"),
        )
        for name, path, _ in reports.ENTITY_FIELDS
    ]
    return (
        reports.flatten_entities(entities)
        .agg(array(*field_stats).alias("all"))
        .select(inline("all"))
    )


def quarantine_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid files and polls from both feeds, and list them with their rejection reasons."""
    quarantine_dir = output or new_folder(spark, "quarantine")
    inputs = [
        read_payload_table(spark, data_dir, name)
        for name in ("feed_files", "feed_polls", "grid_polls")
    ]
    housekeeping.quarantine_snapshots(
        *inputs, vehicle_feed_layout(), quarantine_dir, mode="errorifexists"
    )
    return housekeeping.read_rejected_inputs(spark, quarantine_dir).select(
        "source",
        "item",
        "reason",
        octet_length("content").cast("long").alias("size_bytes"),
    )
