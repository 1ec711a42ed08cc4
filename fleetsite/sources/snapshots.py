"""Read stored vehicle and grid feed snapshots: one JSON document per file, possibly multiline."""

from __future__ import annotations

import re
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from fleetsite.functions.documents import (
    STRICT_JSON,
    allow_duplicate_json_keys,
    json_kind,
    sentinel_value,
    wrap_with_sentinel,
    with_variant,
)
from fleetsite.functions.names import GRID_PREFIX, VEHICLE_PREFIX, parse_capture_time
from fleetsite.sources.files import read_files

# The GTFS-Realtime fields needed for a report. Leaves are read as strings and cast individually when
# flattening, so quoted and unquoted numbers parse alike and an invalid value affects only its own field.
SNAPSHOT_SCHEMA = """
    header STRUCT<timestamp STRING>,
    entity ARRAY<STRUCT<
        id STRING,
        vehicle STRUCT<
            trip STRUCT<tripId STRING, routeId STRING, startTime STRING, startDate STRING>,
            position STRUCT<latitude STRING, longitude STRING, bearing STRING, speed STRING>,
            vehicle STRUCT<id STRING, label STRING>,
            currentStatus STRING,
            timestamp STRING>>>
"""


def parse_snapshots(
    df: DataFrame, text: str = "body", schema: str = SNAPSHOT_SCHEMA
) -> DataFrame:
    """Parse the JSON in column ``text``, adding ``well_formed`` and the fields of ``schema``.

    Well formed means exactly one JSON object; for any other input the fields are null. Spark's JSON
    file source cannot check this: it reads an array as multiple documents and ignores trailing text.

    A document that matches the schema is parsed once. One that does not, e.g. with a number among its
    entities or an object as an id, is parsed again to null the mismatched value and keep the rest.
    """
    parsed, derived_columns = _parsing_columns(text, schema)
    allow_duplicate_json_keys(df.sparkSession)
    parsed_df = df.withColumn("_parsed", parsed).withColumns(derived_columns)
    return parsed_df.select(*df.columns, "well_formed", "_document.*")


@cache
def _parsing_columns(text: str, schema: str) -> tuple[Column, dict[str, Column]]:
    """Build the ``_parsed`` column and the ``well_formed`` and ``_document`` columns derived from it."""
    envelope_schema = f"_sealed ARRAY<STRUCT<{schema}, _seal BIGINT>>, _misfit STRING"
    parsed = from_json(
        concat(lit('{"_sealed":'), wrap_with_sentinel(text), lit("}")),
        envelope_schema,
        {**STRICT_JSON, "columnNameOfCorruptRecord": "_misfit"},
    )
    record = get("_parsed._sealed", 0)
    sentinel = get("_parsed._sealed", 1)
    matches_schema = (
        isnull("_parsed._misfit")
        & isnotnull(record)
        & sentinel["_seal"].eqNullSafe(sentinel_value(text))
    )
    struct_type = StructType.fromDDL(schema)
    matches_schema &= ~_has_nested_json(record, struct_type)
    is_object = json_kind(text).eqNullSafe("object")
    # Spark returns an object or array in a string field as raw JSON. Rename its key so it is ignored.
    key_pattern = "|".join(
        map(
            re.escape,
            sorted(
                _member_names(struct_type, True) - _member_names(struct_type, False)
            ),
        )
    )
    cleaned = regexp_replace(
        text, rf'"(?:{key_pattern})"(?=\s*:\s*[\[{{])', '"_ignored"'
    )
    fallback = coalesce(
        try_variant_get(try_parse_json(cleaned), "$", f"STRUCT<{schema}>"),
        from_json(cleaned, schema),
    )
    document = when(matches_schema, record.dropFields("_seal")).when(
        is_object, fallback
    )
    return parsed, {"well_formed": matches_schema | is_object, "_document": document}


def _has_nested_json(value: Column, data_type: DataType) -> Column:
    """Return whether any string in a parsed value may actually be a JSON object or array."""
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            [
                _has_nested_json(value[field.name], field.dataType)
                for field in data_type
            ],
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda element: _has_nested_json(element, data_type.elementType)
        ).eqNullSafe(True)
    return (
        lit(False)
        if data_type != StringType()
        else F.ascii(value).isin(*b"[{").eqNullSafe(True)
    )


def _member_names(data_type: DataType, is_string: bool) -> set[str]:
    """Recursively collect the names of string fields, or of non-string fields if ``is_string`` is false."""
    if isinstance(data_type, ArrayType):
        return _member_names(data_type.elementType, is_string)
    fields = data_type if isinstance(data_type, StructType) else ()
    names = {
        field.name for field in fields if (field.dataType == StringType()) == is_string
    }
    return names.union(*(_member_names(field.dataType, is_string) for field in fields))


def read_feed_json(
    spark: SparkSession, folder: str, schema: str = SNAPSHOT_SCHEMA
) -> DataFrame:
    """Read a raw vehicle folder as one parsed row per ``*.json`` file, including malformed files."""
    return parse_snapshots(read_files(spark, folder), schema=schema)


def entity_count() -> Column:
    """Return the number of entities in a parsed snapshot, or 0 if the array is missing."""
    return coalesce(array_size("entity"), lit(0)).cast("long")


def summarise_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Summarise each parsed vehicle file with its capture time and its entity and vehicle counts."""
    well_formed = col("well_formed")
    vehicle_count = array_size(array_compact("entity.vehicle.vehicle.id"))
    return snapshots_df.select(
        "file_name",
        parse_capture_time(VEHICLE_PREFIX, "file_name").alias("captured_at"),
        "well_formed",
        col("header.timestamp").try_cast("long").alias("feed_timestamp"),
        when(well_formed, entity_count()).alias("entity_count"),
        when(well_formed, coalesce(vehicle_count, lit(0)).cast("long")).alias(
            "vehicle_count"
        ),
    )


def read_grid_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Read a raw grid folder as one row per file, regardless of the file's schema.

    Each row holds the full text as ``document`` and the parsed variant as ``value``, from which the
    ``pick_*`` functions extract fields by path.
    """
    return with_variant(read_files(spark, folder), "body", "value").select(
        "file_name",
        parse_capture_time(GRID_PREFIX, "file_name").alias("captured_at"),
        json_kind("body").alias("json_kind"),
        col("body").alias("document"),
        "value",
    )
