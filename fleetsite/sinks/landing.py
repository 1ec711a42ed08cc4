"""Landing zone for polled responses: a directory of raw snapshots and a log of every poll."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    from_json,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fleetsite.operators.joins import broadcast_limit
from fleetsite.sinks.files import write_raw_snapshots
from fleetsite.sinks.parquet import (
    empty_frame,
    read_or_empty,
    write_partitioned_parquet,
)
from fleetsite.sources.listing import exists
from fleetsite.sources.polls import ACCEPTED, is_accepted
from fleetsite.workspace import stage

log = logging.getLogger(__name__)

VEHICLES, GRID = "vehicles", "grid"
POLL_LOG_SCHEMA = (
    "poll_id BIGINT, run_id BIGINT, cycle_no INT, captured_at TIMESTAMP_NTZ, "
    "file_name STRING, outcome STRING, entity_count BIGINT"
)
# The poll log is partitioned by capture date.
_DATE_COLUMN = "capture_date"


@dataclass(frozen=True)
class LandingZone:
    """Landing paths for one feed: ``folder`` stores its snapshots and ``poll_log`` its poll outcomes."""

    folder: str
    poll_log: str

    @classmethod
    def under(cls, root: str, feed: str) -> LandingZone:
        """Return a landing zone with the standard layout: ``root/raw/<feed>`` and ``root/polls/<feed>``."""
        return cls(f"{root}/raw/{feed}", f"{root}/polls/{feed}")

    def land(self, validated_polls: DataFrame) -> dict[str, int]:
        """Write accepted polls as snapshots, log all polls, and return total, skipped and stored counts.

        Each file name keeps the accepted poll with the latest ``captured_at`` across current and
        previous batches, with ties broken by highest ``poll_id``. Out-of-order and replayed polls
        are therefore safe.
        """
        entities = from_json("document", "entity ARRAY<STRUCT<id STRING>>")["entity"]
        columns = {
            "entity_count": array_size(entities).cast("long"),
            _DATE_COLUMN: col("captured_at").cast("date"),
        }
        polls = stage(
            validated_polls.withColumns(columns).select(
                *StructType.fromDDL(POLL_LOG_SCHEMA).names, _DATE_COLUMN, "document"
            ),
            skipped=count_if(~is_accepted()),
            dates=collect_set(col(_DATE_COLUMN).cast("string")),
        )
        poll_metadata = polls.frame.drop("document")
        logged_polls = self._polls_on(
            validated_polls.sparkSession, polls.metrics["dates"]
        )
        # Find superseded polls using only their metadata to avoid shuffling the documents.
        sort_key = struct("captured_at", "poll_id")
        superseded_keys = (
            poll_metadata.unionByName(logged_polls, allowMissingColumns=True)
            .where(is_accepted())
            .withColumn("winner", F.max(sort_key).over(Window.partitionBy("file_name")))
            .where(isnotnull(_DATE_COLUMN) & (sort_key < col("winner")))
            .select("captured_at", "poll_id")
        )
        superseded_keys = (
            broadcast(superseded_keys)
            if polls.rows <= broadcast_limit(polls)
            else superseded_keys
        )
        latest_polls = polls.frame.where(is_accepted()).join(
            superseded_keys, superseded_keys.columns, "left_anti"
        )
        stored_count = write_raw_snapshots(
            latest_polls.withColumnRenamed("document", "body"), self.folder
        )
        write_partitioned_parquet(
            poll_metadata.join(logged_polls, ["poll_id", "file_name"], "left_anti"),
            self.poll_log,
            by=_DATE_COLUMN,
        )

        counts = {
            "polls": polls.rows,
            "skipped": polls.metrics["skipped"],
            "stored": stored_count,
        }
        log.log(
            logging.WARNING if counts["skipped"] else logging.INFO,
            "%s: %s",
            self.folder,
            counts,
        )
        return counts

    def polls(self, spark: SparkSession) -> DataFrame:
        """Read the poll log, which has one row per poll with its outcome."""
        return read_or_empty(spark, self.poll_log, POLL_LOG_SCHEMA).drop(_DATE_COLUMN)

    def _polls_on(self, spark: SparkSession, dates: list[str]) -> DataFrame:
        """Read the poll log partitions for ``dates`` without listing other partitions."""
        paths = (
            [f"{self.poll_log}/{_DATE_COLUMN}={date}" for date in dates]
            if exists(spark, self.poll_log)
            else []
        )
        existing_paths = [path for path in paths if exists(spark, path)]
        return (
            spark.read.schema(POLL_LOG_SCHEMA).parquet(*existing_paths)
            if existing_paths
            else empty_frame(spark, POLL_LOG_SCHEMA)
        )

    def origins(self, spark: SparkSession) -> DataFrame:
        """Return the source ``poll_id`` for each landed ``file_name``."""
        latest_poll_id = F.max(struct("captured_at", "poll_id"))["poll_id"]
        accepted_polls = self.polls(spark).where(is_accepted())
        return accepted_polls.groupBy("file_name").agg(latest_poll_id.alias("poll_id"))


def cycle_outcomes(vehicle_polls: DataFrame, grid_polls: DataFrame) -> DataFrame:
    """Summarise each polling cycle's outcome for both feeds from their poll logs.

    A feed's outcome is ``accepted`` if any attempt was accepted, ``missing`` if it was never
    polled, and otherwise the outcome of its last attempt.
    """
    polls = vehicle_polls.withColumn("feed", lit("vehicle")).unionByName(
        grid_polls.withColumns({"feed": lit("grid"), "entity_count": lit(0)})
    )

    def aggregate_outcome(feed: str) -> Column:
        matches_feed = col("feed") == feed
        last_outcome = max_by("outcome", when(matches_feed, col("poll_id")))
        accepted_outcome = when(bool_or(matches_feed & is_accepted()), ACCEPTED)
        return coalesce(accepted_outcome, last_outcome, lit("missing")).alias(
            f"{feed}_outcome"
        )

    return polls.groupBy("run_id", "cycle_no").agg(
        aggregate_outcome("vehicle"),
        aggregate_outcome("grid"),
        count("*").alias("poll_count"),
        coalesce(F.sum("entity_count"), lit(0)).alias("entity_count"),
    )
