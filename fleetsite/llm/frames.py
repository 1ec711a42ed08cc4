"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from fleetsite.operators.joins import broadcast_limit
from fleetsite.workspace import Staged, spool, stage


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing columns with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def stored(df: DataFrame, **metrics: Column) -> Staged:
    """Materialise ``df`` to shared storage and count its rows.

    Spark splits a skewed join key across tasks only if it shuffles both sides for that join.
    Materialising an aggregate before joining it back ensures that it does.
    """
    return stage(df, spool, **metrics)


def broadcast_if_small(table: Staged) -> DataFrame:
    """Add a broadcast hint to a staged table if its row count allows. Assumes a few fixed-width columns."""
    return (
        broadcast(table.frame) if table.rows <= broadcast_limit(table) else table.frame
    )
