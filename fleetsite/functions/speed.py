"""Speeds in km/h, and mean speeds that are independent of row order.

Speeds have two decimals, so they are summed as integer hundredths. The sum is stored in a
double, which is exact up to 2^53 and cannot overflow on a corrupt reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, rint, try_divide, when

from fleetsite.functions.numeric import as_column, is_finite, round_half_away

KMH_PER_MPS = 3.6


def speed_kmh(metres_per_second: Column | str) -> Column:
    """Convert m/s to km/h, rounded to two decimals. Null and non-finite values are unchanged."""
    return round_half_away(as_column(metres_per_second) * KMH_PER_MPS, 2)


def is_standing() -> Column:
    """Check that ``speed_kmh`` is zero."""
    return col("speed_kmh") == 0


def is_moving() -> Column:
    """Check that ``speed_kmh`` is finite and positive."""
    return is_finite("speed_kmh") & (col("speed_kmh") > 0)


def has_plausible_speed() -> Column:
    """Check that ``speed_kmh`` is finite and non-negative."""
    return is_finite("speed_kmh") & (col("speed_kmh") >= 0)


def speed_totals(condition: Column | None = None) -> list[Column]:
    """Return the additive aggregates ``speed_count`` and ``speed_hundredths``.

    Only rows matching ``condition`` are included, by default those with a finite speed.
    """
    condition = is_finite("speed_kmh") if condition is None else condition
    hundredths = when(condition, rint(col("speed_kmh") * 100)).otherwise(0.0)
    return [
        count_if(condition).alias("speed_count"),
        F.sum(hundredths).alias("speed_hundredths"),
    ]


def merged_speed_totals() -> list[Column]:
    """Return aggregates that roll up ``speed_totals`` rows to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("speed_count", "speed_hundredths")]


def mean_speed() -> Column:
    """Return the mean speed in km/h from a ``speed_totals`` row, or null if its count is zero."""
    return try_divide("speed_hundredths", "speed_count") / 100


def rounded_mean_speed() -> Column:
    """Return ``mean_speed`` rounded exactly to two decimals, with ties away from zero."""
    return F.round(try_divide("speed_hundredths", "speed_count")) / 100
