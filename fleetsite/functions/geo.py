"""Spatial binning and great-circle distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, lit, nanvl, radians, rint, sin, sqrt

from fleetsite.functions.numeric import as_column, round_half_away

EARTH_RADIUS_M = 6_371_000.0

# A cell is a position rounded to three decimals (about 110 m), an area to two (about 1.1 km).
CELL_PLACES = 3
AREA_PLACES = 2
CELL_COLUMNS = ("cluster_lat", "cluster_lon")
AREA_COLUMNS = ("area_lat", "area_lon")
POSITION_COLUMNS = ("latitude", "longitude")


def is_located(latitude: Column | str, longitude: Column | str) -> Column:
    """Check that both coordinates are non-zero and in range. Never true if either is null."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    in_range = latitude.between(-90.0, 90.0) & longitude.between(-180.0, 180.0)
    return in_range & (latitude != 0.0) & (longitude != 0.0)


def geo_bin(coordinate: Column | str, places: int = CELL_PLACES) -> Column:
    """Snap a coordinate to the lattice by rounding it to ``places`` decimals."""
    return round_half_away(coordinate, places)


def lattice_index(binned: Column | str, places: int = CELL_PLACES) -> Column:
    """Convert a binned coordinate to an integer lattice index, for exact neighbour arithmetic."""
    return rint(as_column(binned) * 10.0**places).cast("long")


def lattice_width(places: int = CELL_PLACES) -> int:
    """Return the row stride of ``lattice_id``. Padding prevents wraparound at longitude 180."""
    return 400 * 10**places


def lattice_id(
    latitude: Column | str, longitude: Column | str, places: int = CELL_PLACES
) -> Column:
    """Encode a binned position as a unique non-negative id, ordered by latitude and then longitude."""
    row = lattice_index(latitude, places) + 90 * 10**places
    return (
        row * lattice_width(places)
        + lattice_index(longitude, places)
        + 180 * 10**places
    )


def lattice_position(
    cell_id: Column | str, places: int = CELL_PLACES
) -> tuple[Column, Column]:
    """Decode a ``lattice_id`` into latitude and longitude."""
    row, column = _row_and_column(cell_id, places)
    return (row - 90 * 10**places) / 10**places, (
        column - 180 * 10**places
    ) / 10**places


def lattice_position_columns(
    cell_id: Column | str, names: tuple[str, str], places: int
) -> list[Column]:
    """Return ``lattice_position`` as two columns aliased to ``names``."""
    return [
        value.alias(name)
        for value, name in zip(lattice_position(cell_id, places), names)
    ]


def lattice_tile_id(
    cell_id: Column | str, tile_size: int, places: int = CELL_PLACES
) -> Column:
    """Return the id of the enclosing tile of ``tile_size`` by ``tile_size`` lattice positions."""
    row, column = _row_and_column(cell_id, places)
    return floor(row / tile_size) * lattice_width(places) + floor(column / tile_size)


def _row_and_column(cell_id: Column | str, places: int) -> tuple[Column, Column]:
    cell_id = as_column(cell_id)
    width = lattice_width(places)
    return floor(cell_id / width), cell_id % width


def distance_m(
    from_lat: Column | str,
    from_lon: Column | str,
    to_lat: Column | str,
    to_lon: Column | str,
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = sin(radians(as_column(to_lat) - as_column(from_lat)) / 2)
    sin_half_dlon = sin(radians(as_column(to_lon) - as_column(from_lon)) / 2)
    cos_lat_product = cos(radians(from_lat)) * cos(radians(to_lat))
    half_angle = asin(
        sqrt(F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2))
    )
    # For antipodal points, rounding error can push the square root above 1, making asin return NaN.
    return nanvl(half_angle, lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def unit_vector(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert a position to ``x``, ``y`` and ``z`` on the unit sphere, avoiding coordinate wraparound."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }


def metres_to_chord(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(metres / (2 * EARTH_RADIUS_M), math.pi / 2))


def squared_chord_to_metres(squared_chord: Column | str) -> Column:
    """Convert a squared chord length on the unit sphere to a great-circle distance in metres."""
    return nanvl(asin(sqrt(squared_chord) / 2), lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)
