"""Read the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 16 << 30
# A file stream ignores files older than maxFileAge relative to its newest file; the default is 7 days.
UNLIMITED_FILE_AGE = "36500d"

_POLL_COLUMNS = "poll_id BIGINT, run_id BIGINT, cycle_no INT, captured_at TIMESTAMP_NTZ, http_status INT"

# Tables not listed here, such as snapshots of another feed, are read with their stored schema.
SCHEMAS = {
    "vehicle_reports": (
        "feed_timestamp BIGINT, entity_id STRING, trip_id STRING, route_id STRING, "
        "start_time_raw STRING, start_date STRING, latitude DOUBLE, longitude DOUBLE, "
        "bearing DOUBLE, speed_mps DOUBLE, vehicle_id STRING, vehicle_label STRING, "
        "current_status STRING, vehicle_timestamp BIGINT"
    ),
    "feed_files": "file_name STRING, modified_at TIMESTAMP_NTZ, body STRING",
    "feed_polls": f"{_POLL_COLUMNS}, payload BINARY",
    "grid_polls": f"{_POLL_COLUMNS}, body STRING",
    "depot_chargers": "charger_id BIGINT, latitude DOUBLE, longitude DOUBLE, power_kw DOUBLE",
    "vehicle_specs": "spec_id BIGINT, vehicle_id STRING, battery_kwh DOUBLE, kwh_per_km DOUBLE",
}


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table as a batch DataFrame."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table's existing and new files in micro-batches of about ``batch_bytes``."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    # Use a glob pattern so the path can match either a single file or a folder.
    return reader.parquet(_path(data_dir, f"{{{name}}}"))


def ensure_parallelism(documents_df: DataFrame) -> DataFrame:
    """Repartition a table of raw documents to one partition per core if its scan yields far fewer.

    These tables compress so well that their size on disk understates the cost of parsing them. The
    first column is the partitioning key and must be unique.
    """
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    if documents_df.rdd.getNumPartitions() * 2 > parallelism:
        return documents_df
    return documents_df.repartition(parallelism, documents_df.columns[0])
