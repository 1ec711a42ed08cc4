"""Flatten nested feed snapshots into vehicle reports and add shared derived columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnotnull, lit, posexplode_outer, when
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from fleetsite.functions.epochs import (
    epoch_to_timestamp,
    hour_of_day,
    is_plausible_epoch,
    utc_date,
)
from fleetsite.functions.geo import AREA_PLACES, CELL_PLACES, geo_bin, is_located
from fleetsite.functions.scores import TRUST_RULES, TrustRule, trust_score
from fleetsite.functions.speed import speed_kmh
from fleetsite.sources.polls import was_served
from fleetsite.sources.protobuf import MessageLayout, message_to_struct
from fleetsite.sources.snapshots import SNAPSHOT_SCHEMA

# The columns of a raw report: name, path within a GTFS-Realtime snapshot, and type.
ENTITY_FIELDS = (
    ("entity_id", "entity.id", "string"),
    ("trip_id", "entity.vehicle.trip.tripId", "string"),
    ("route_id", "entity.vehicle.trip.routeId", "string"),
    ("start_time_raw", "entity.vehicle.trip.startTime", "string"),
    ("start_date", "entity.vehicle.trip.startDate", "string"),
    ("latitude", "entity.vehicle.position.latitude", "double"),
    ("longitude", "entity.vehicle.position.longitude", "double"),
    ("bearing", "entity.vehicle.position.bearing", "double"),
    ("speed_mps", "entity.vehicle.position.speed", "double"),
    ("vehicle_id", "entity.vehicle.vehicle.id", "string"),
    ("vehicle_label", "entity.vehicle.vehicle.label", "string"),
    ("current_status", "entity.vehicle.currentStatus", "string"),
    ("vehicle_timestamp", "entity.vehicle.timestamp", "long"),
)
# Java parses hexadecimal and type-suffixed literals as numbers, but neither is a valid number in a feed.
_JAVA_NUMBER_PATTERN = r"[xX]|[0-9.][dDfF]"


def type_at(schema: StructType, path: str) -> DataType | None:
    """Return the data type at a case-sensitive dotted path of nested structs, or None if it is missing."""
    name, _, subpath = path.partition(".")
    if name not in schema.names:
        return None
    field_type = schema[name].dataType
    if not subpath:
        return field_type
    return type_at(field_type, subpath) if isinstance(field_type, StructType) else None


def optional_field(schema: StructType, path: str, sql_type: str) -> Column:
    """Cast the scalar at ``path`` to ``sql_type``, returning null if it is missing or the cast fails."""
    field_type = type_at(schema, path)
    is_scalar = field_type is not None and not isinstance(
        field_type, (StructType, ArrayType, MapType)
    )
    return _cast_field(
        path if is_scalar else None, sql_type, isinstance(field_type, StringType)
    )


def explode_entities(snapshots: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Explode snapshots into one row per entity, with its 1-based ``entity_no`` and ``feed_timestamp``."""
    schema = snapshots.schema
    has_entities = isinstance(type_at(schema, "entity"), ArrayType)
    # A non-outer explode lets the optimizer push down a size filter, which parses each document again.
    entities = posexplode_outer("entity" if has_entities else array())
    return (
        snapshots.select(
            *carry,
            optional_field(schema, "header.timestamp", "long").alias("feed_timestamp"),
            entities.alias("entity_no", "entity"),
        )
        .where(isnotnull("entity_no"))
        .withColumn("entity_no", col("entity_no") + 1)
    )


def flatten_entities(entities: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten exploded entities. The output schema is the same whichever fields a feed omits."""
    schema = entities.schema
    fields = [
        optional_field(schema, path, sql_type).alias(name)
        for name, path, sql_type in ENTITY_FIELDS
    ]
    return entities.select(*carry, "feed_timestamp", *fields)


def flatten_vehicle_positions(
    snapshots: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Flatten parsed snapshots into the 16-column report table, with timestamps and speed in km/h."""
    converted_cols = {
        "vehicle_datetime": epoch_to_timestamp("vehicle_timestamp"),
        "feed_datetime": epoch_to_timestamp("feed_timestamp"),
        "speed_kmh": _speed_column(),
    }
    reports = flatten_entities(explode_entities(snapshots, carry), carry)
    return reports.withColumns(converted_cols).drop("speed_mps")


def decode_feed_protobuf(polls: DataFrame, layout: MessageLayout) -> DataFrame:
    """Decode successful polls into raw reports keyed by ``poll_id`` and ``entity_no``, skipping malformed payloads."""
    snapshot = message_to_struct("payload", layout, SNAPSHOT_SCHEMA)
    parsed = polls.where(was_served()).select("poll_id", snapshot.alias("snapshot"))
    entities = explode_entities(parsed.select("poll_id", "snapshot.*"), ["poll_id"])
    return flatten_entities(entities, ["poll_id", "entity_no"])


def annotate(
    flat_reports: DataFrame,
    *,
    places: int = CELL_PLACES,
    zone: str = "UTC",
    rules: Sequence[TrustRule] = TRUST_RULES,
) -> DataFrame:
    """Add the derived columns that the analyses share. Spark prunes those a job does not use.

    Adds ``speed_kmh``, ``trust_score``, ``hour_of_day`` (in ``zone``), the cell ``cluster_lat`` and
    ``cluster_lon`` (with ``places`` decimals), the area ``area_lat`` and ``area_lon``, the UTC
    ``report_date`` and ``feed_date``, and the flags ``is_located`` and ``is_timed``.
    """
    if "speed_kmh" not in flat_reports.columns:
        flat_reports = flat_reports.withColumn("speed_kmh", _speed_column())
    return flat_reports.withColumns(_derived_columns(places, zone, tuple(rules)))


def located(reports: DataFrame) -> DataFrame:
    """Filter to reports with a valid position."""
    return reports.where("is_located")


def filter_located_and_timed(reports: DataFrame) -> DataFrame:
    """Filter to reports with a valid position and a plausible timestamp."""
    return reports.where("is_located AND is_timed")


def filter_tracked(reports: DataFrame) -> DataFrame:
    """Filter to reports with a valid position, a plausible timestamp and a non-null vehicle ID."""
    return reports.where("is_located AND is_timed AND vehicle_id IS NOT NULL")


# Building a column costs one JVM call per operator, so shared expressions are cached.
@cache
def _cast_field(path: str | None, sql_type: str, is_text: bool) -> Column:
    value = col(path) if path else lit(None)
    if is_text and sql_type == "double":
        value = when(~value.rlike(_JAVA_NUMBER_PATTERN), value)
    return value.try_cast(sql_type)


@cache
def _speed_column() -> Column:
    return speed_kmh("speed_mps")


@cache
def _derived_columns(
    places: int, zone: str, rules: tuple[TrustRule, ...]
) -> dict[str, Column]:
    return {
        "trust_score": trust_score(rules),
        "hour_of_day": hour_of_day("vehicle_timestamp", zone),
        "cluster_lat": geo_bin("latitude", places),
        "cluster_lon": geo_bin("longitude", places),
        "area_lat": geo_bin("latitude", AREA_PLACES),
        "area_lon": geo_bin("longitude", AREA_PLACES),
        "report_date": utc_date("vehicle_timestamp"),
        "feed_date": utc_date("feed_timestamp"),
        "is_located": is_located("latitude", "longitude"),
        "is_timed": is_plausible_epoch("vehicle_timestamp"),
    }
