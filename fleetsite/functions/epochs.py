"""Calendar arithmetic on epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

from fleetsite.functions.numeric import as_column

QUARTER_HOUR_S = 900
HOUR_S = 3_600
DAY_S = 86_400
WEEK_S = 7 * DAY_S

# The last second of the year 9999, and the first and last second of the years 2000 to 2099.
MAX_EPOCH = 253_402_300_799
PLAUSIBLE_EPOCH_RANGE = (946_684_800, 4_102_444_799)


def _null_if_out_of_range(epoch: Column | str) -> Column:
    epoch = as_column(epoch)
    return when(epoch.between(0, MAX_EPOCH), epoch)


def is_plausible_epoch(epoch: Column | str) -> Column:
    """Check that the epoch falls in 2000 to 2099, which rules out zeros and millisecond values."""
    return as_column(epoch).between(*PLAUSIBLE_EPOCH_RANGE)


def epoch_to_timestamp(epoch: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null if before 1970 or after 9999."""
    return timestamp_seconds(_null_if_out_of_range(epoch))


def to_local_epoch(epoch: Column | str, time_zone: str) -> Column:
    """Shift an epoch so that interpreting it as UTC gives the wall-clock time in ``time_zone``."""
    if time_zone == "UTC":
        return _null_if_out_of_range(epoch)
    return unix_seconds(from_utc_timestamp(epoch_to_timestamp(epoch), time_zone))


def hour_of_day(epoch: Column | str, time_zone: str = "UTC") -> Column:
    """Return the hour (0 to 23) in ``time_zone``, or null where ``epoch_to_timestamp`` is null."""
    return (pmod(to_local_epoch(epoch, time_zone), lit(DAY_S)) / HOUR_S).cast("int")


def epoch_day(epoch: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor(as_column(epoch) / DAY_S)


def day_of_week(epoch: Column | str) -> Column:
    """Return the ISO weekday in UTC, from 1 for Monday to 7 for Sunday."""
    return (pmod(epoch_day(epoch) + 3, lit(7)) + 1).cast("int")


def utc_date(epoch: Column | str) -> Column:
    """Return the UTC date, or null if the epoch is outside the plausible range."""
    return date_from_unix_date(
        when(is_plausible_epoch(epoch), epoch_day(epoch)).cast("int")
    )


def parse_utc(text: Column | str, pattern: str) -> Column:
    """Parse ``text`` as a UTC timestamp, or return null if it is malformed or not a valid time."""
    return try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
