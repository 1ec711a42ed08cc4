"""Numeric helpers for rounding, finiteness checks and safe division."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, rint, try_divide, when


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def round_half_away(value: Column | str, places: int) -> Column:
    """Round the decimal representation of a double, with ties away from zero: -8.0025 gives -8.003.

    Equivalent to ``F.round``, which builds a BigDecimal per row and so is only used for values
    near a tie. All other values use floating-point arithmetic, which is several times faster.
    """
    value = as_column(value)
    scale = 10.0**places
    scaled = value * scale
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding zero normalizes -0.0 to 0.0.
    return when(use_fast_path, nearest / scale + 0.0).otherwise(F.round(value, places))


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
