"""Snapshot file names: the feed prefix, the UTC capture time to the second, and ``.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, substring, translate

from fleetsite.functions.epochs import parse_utc
from fleetsite.functions.numeric import as_column

# File name prefixes of the two feeds.
VEHICLE_PREFIX = "transit_vehicles_"
GRID_PREFIX = "grid_demand_"


def snapshot_name(prefix: str, captured_at: Column | str) -> Column:
    """Build the file name for a capture time (TIMESTAMP_NTZ in UTC), truncating fractional seconds."""
    # Avoid date_format: it converts through the session time zone and shifts times in a DST gap.
    timestamp_str = substring(as_column(captured_at).cast("string"), 1, 19)
    return concat(lit(prefix), translate(timestamp_str, " -:", "_"), lit(".json"))


def parse_capture_time(prefix: str, file_name: Column | str) -> Column:
    """Parse the timestamp in a snapshot file name. Return null for other names or invalid times."""
    timestamp_str = regexp_extract(
        file_name, rf"\A\Q{prefix}\E(\d{{8}}_\d{{6}})\.json\z", 1
    )
    return parse_utc(timestamp_str, "yyyyMMdd_HHmmss")
