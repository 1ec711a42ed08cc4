"""Validate poll responses from the vehicle and grid feeds and extract their JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from fleetsite.functions.documents import json_kind
from fleetsite.functions.names import GRID_PREFIX, VEHICLE_PREFIX, snapshot_name
from fleetsite.sources.protobuf import MessageLayout, message_to_json

ACCEPTED = "accepted"
UNDECODABLE = "undecodable"


def was_served() -> Column:
    """Return whether the poll received a non-error HTTP status."""
    return col("http_status") < 400


def is_accepted() -> Column:
    """Return whether an input passed validation."""
    return col("outcome") == ACCEPTED


def check_vehicle_polls(polls_df: DataFrame, layout: MessageLayout) -> DataFrame:
    """Add each poll's ``outcome``, ``file_name`` and, if accepted, its decoded payload as ``document``."""
    document = message_to_json(when(was_served(), col("payload")), layout)
    return _with_outcome(polls_df.withColumn("document", document), VEHICLE_PREFIX)


def check_grid_polls(polls_df: DataFrame) -> DataFrame:
    """Add the ``check_vehicle_polls`` columns plus ``json_kind``. Any single JSON value is accepted unchanged."""
    checked_df = polls_df.withColumn("json_kind", when(was_served(), json_kind("body")))
    document = when(isnotnull("json_kind"), col("body"))
    return _with_outcome(checked_df.withColumn("document", document), GRID_PREFIX)


def _with_outcome(polls_df: DataFrame, prefix: str) -> DataFrame:
    outcome = (
        when(isnull("http_status"), "no_response")
        .when(col("http_status") == 401, "unauthorized")
        .when(~was_served(), "http_error")
        .when(isnull("document"), UNDECODABLE)
        .otherwise(ACCEPTED)
    )
    return polls_df.withColumns(
        {"outcome": outcome, "file_name": snapshot_name(prefix, "captured_at")}
    )
