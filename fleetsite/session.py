"""Recommended Spark session settings. They are optional and do not affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that can only be set at Spark startup.
STARTUP_SETTINGS = {
    "spark.app.name": "fleetsite",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation makes plan construction much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterations repeat the same plans, so cache generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# The remaining settings are defaults and never override values set by the deployment.
SMALL_FILE_SETTINGS = {
    # Snapshots are many small files, which are cheaper to open than Spark assumes.
    "spark.sql.files.openCostInBytes": "512k",
    # A file stream would otherwise run one task per new file, just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}
SQL_SETTINGS = {
    # Sketches and neighbour lists are small, so hold more groups in memory before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # The JVM does not JIT-compile larger methods; interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Reports are highly compressible, so even a small shuffle benefits from multiple cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with this module's defaults, overridden by ``settings``."""
    spark = SparkSession.builder.config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    ).getOrCreate()
    set_defaults(spark, {**SMALL_FILE_SETTINGS, **SQL_SETTINGS})
    return spark


@contextmanager
def tuned_for_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``SMALL_FILE_SETTINGS`` as session defaults; they cannot be set as reader options."""
    applied_keys = set_defaults(spark, SMALL_FILE_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> set[str]:
    """Apply the defaults that are not already set in the session, and return their keys."""
    missing_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
