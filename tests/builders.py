"""Builders for small synthetic test inputs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from google.protobuf import json_format
from pyspark.sql import DataFrame, SparkSession

from fleetsite.operators.reports import annotate
from fleetsite.sources.protobuf import vehicle_feed_layout

# Monday 2024-11-04 00:00 UTC.
MONDAY = 1_730_678_400
HOUR, DAY = 3_600, 86_400

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_POLL = {
    "poll_id": _LONG,
    "run_id": _LONG,
    "cycle_no": pa.int32(),
    "captured_at": pa.timestamp("us"),
    "http_status": pa.int32(),
}
_LEAN_VEHICLE = {
    "position": pa.struct(
        {"bearing": _LONG, "latitude": _DOUBLE, "longitude": _DOUBLE}
    ),
    "timestamp": _TEXT,
    "trip": pa.struct(
        dict.fromkeys(["routeId", "startDate", "startTime", "tripId"], _TEXT)
    ),
    "vehicle": pa.struct({"id": _TEXT}),
}
TABLE_SCHEMAS = {
    "vehicle_reports": {
        "feed_timestamp": _LONG,
        **dict.fromkeys(
            ["entity_id", "trip_id", "route_id", "start_time_raw", "start_date"], _TEXT
        ),
        **dict.fromkeys(["latitude", "longitude", "bearing", "speed_mps"], _DOUBLE),
        **dict.fromkeys(["vehicle_id", "vehicle_label", "current_status"], _TEXT),
        "vehicle_timestamp": _LONG,
    },
    "feed_files": {
        "file_name": _TEXT,
        "modified_at": pa.timestamp("us"),
        "body": _TEXT,
    },
    "lean_snapshots": {
        "file_name": _TEXT,
        "header": pa.struct({"timestamp": _TEXT}),
        "entity": pa.list_(
            pa.struct({"id": _TEXT, "vehicle": pa.struct(_LEAN_VEHICLE)})
        ),
    },
    "feed_polls": {**_POLL, "payload": pa.binary()},
    "grid_polls": {**_POLL, "body": _TEXT},
    "depot_chargers": {
        "charger_id": _LONG,
        **dict.fromkeys(["latitude", "longitude", "power_kw"], _DOUBLE),
    },
    "vehicle_specs": {
        "spec_id": _LONG,
        "vehicle_id": _TEXT,
        "battery_kwh": _DOUBLE,
        "kwh_per_km": _DOUBLE,
    },
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table_name]))


def with_serial_ids(table_name: str, *rows: tuple) -> list[dict]:
    """Convert tuples to row dicts, prepending a sequential ID as the table's first column."""
    return [
        dict(zip(TABLE_SCHEMAS[table_name], (row_id, *row)))
        for row_id, row in enumerate(rows)
    ]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    # Pass timestamps as strings: Spark reads Python rows in the system time zone and Arrow in the session's.
    table = make_arrow_table(table_name, rows)
    timestamp_cols = [
        field.name for field in table.schema if pa.types.is_timestamp(field.type)
    ]
    cast_schema = pa.schema(
        {f.name: _TEXT if f.name in timestamp_cols else f.type for f in table.schema}
    )
    df = spark.createDataFrame(table.cast(cast_schema))
    return df.withColumns(
        {name: df[name].cast("timestamp_ntz") for name in timestamp_cols}
    )


def make_annotated_reports(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return annotate(frame(spark, "vehicle_reports", rows))


def make_report(
    vehicle="bus", time=MONDAY, at=(53.35, -6.26), speed=5.0, **overrides
) -> dict:
    """Build a raw report with valid defaults and optional field overrides."""
    feed_timestamp = time + 10 if time is not None and abs(time) < 2**62 else None
    return {
        "feed_timestamp": feed_timestamp,
        "entity_id": "V1",
        "latitude": at[0],
        "longitude": at[1],
        "bearing": 90.0,
        "speed_mps": speed,
        "vehicle_id": vehicle,
        "vehicle_timestamp": time,
        **overrides,
    }


def entity(row: dict) -> dict:
    """Convert a raw report to a snapshot entity, omitting null fields."""

    def drop_nulls(**fields) -> dict | None:
        return {
            name: value for name, value in fields.items() if value is not None
        } or None

    time = row.get("vehicle_timestamp")
    vehicle = drop_nulls(
        trip=drop_nulls(
            tripId=row.get("trip_id"),
            routeId=row.get("route_id"),
            startTime=row.get("start_time_raw"),
            startDate=row.get("start_date"),
        ),
        position=drop_nulls(
            latitude=row.get("latitude"),
            longitude=row.get("longitude"),
            bearing=row.get("bearing"),
            speed=row.get("speed_mps"),
        ),
        vehicle=drop_nulls(id=row.get("vehicle_id"), label=row.get("vehicle_label")),
        currentStatus=row.get("current_status"),
        timestamp=None if time is None else str(time),
    )
    return drop_nulls(id=row.get("entity_id"), vehicle=vehicle) or {}


def snapshot(*rows: dict, time: int = MONDAY) -> dict:
    return {"header": {"timestamp": str(time)}, "entity": [entity(row) for row in rows]}


def epoch_to_datetime(epoch: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=epoch)


def file_name(epoch: float, prefix: str = "transit_vehicles") -> str:
    return f"{prefix}_{epoch_to_datetime(epoch):%Y%m%d_%H%M%S}.json"


def make_feed_file(name: str, body: dict | str, modified_at: int = MONDAY) -> dict:
    text = (
        body
        if isinstance(body, str)
        else json.dumps(body, indent=4, ensure_ascii=False)
    )
    return {
        "file_name": name,
        "modified_at": epoch_to_datetime(modified_at),
        "body": text,
    }


def _make_poll(poll_id: int, time: float, status: int | None, cycle: int) -> dict:
    return dict(zip(_POLL, (poll_id, 1, cycle, epoch_to_datetime(time), status)))


def make_vehicle_poll(
    poll_id: int, time: float, payload: dict | bytes | None, status=200, cycle=1
) -> dict:
    if isinstance(payload, dict):
        message = vehicle_feed_layout().message_class()()
        # Protobuf's JSON parser requires NaN and infinite values as strings.
        proto_dict = json.loads(json.dumps(payload), parse_constant=str)
        payload = json_format.ParseDict(proto_dict, message).SerializeToString()
    return {**_make_poll(poll_id, time, status, cycle), "payload": payload}


def make_grid_poll(
    poll_id: int, time: float, body: str | None, status=200, cycle=1
) -> dict:
    return {**_make_poll(poll_id, time, status, cycle), "body": body}


def make_grid_body(*readings: tuple[int, object]) -> str:
    rows = [
        {
            "time": f"{datetime.fromtimestamp(time, timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
            "demand_mw": value,
        }
        for time, value in readings
    ]
    return json.dumps({"status": "ok", "rows": rows})
