"""Simulate battery charge over the fleet's history to find gaps in charger coverage."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    exists,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fleetsite.functions.batches import slice_batch
from fleetsite.functions.epochs import HOUR_S, epoch_day
from fleetsite.functions.geo import (
    CELL_COLUMNS,
    POSITION_COLUMNS,
    distance_m,
    geo_bin,
    is_located,
    unit_vector,
)
from fleetsite.functions.numeric import is_finite
from fleetsite.operators.joins import broadcast_limit, join_lookup
from fleetsite.operators.movement import MAX_SPEED_KMH, consecutive_fixes
from fleetsite.operators.spatial import CUBE, containing_cube, explode_to_nearby_cubes
from fleetsite.workspace import Staged, spool, stage

CHARGER_RADIUS_M = 200
# Shortfalls below this threshold are treated as rounding error.
NEGLIGIBLE_KWH = 1e-6

# Padding on distance bounds, so that rounding never excludes a charger that is in range.
_TOLERANCE_M = 0.001
# Approximate number of steps a task simulates at a time.
_SLICE_STEPS = 16_384

_CLAMP_MAP_FIELDS = ("shift", "low", "high")
# Both schemas are prefixed with a ``vehicle_id`` column when used.
_SEGMENT_SCHEMA = (
    "battery_kwh DOUBLE, start BIGINT, shift DOUBLE, low DOUBLE, high DOUBLE, "
    "shifts ARRAY<DOUBLE>, latitudes ARRAY<DOUBLE>, longitudes ARRAY<DOUBLE>"
)
_SHORTFALL_LEG_SCHEMA = (
    "latitude DOUBLE, longitude DOUBLE, shortfall_kwh DOUBLE, ran_flat BOOLEAN"
)


def filter_usable_chargers(chargers: DataFrame) -> DataFrame:
    """Return the chargers that have a position and a finite, positive power."""
    return chargers.where(is_located(*POSITION_COLUMNS) & _is_positive("power_kw"))


def get_latest_specs(specs: DataFrame) -> DataFrame:
    """Return each vehicle's latest spec whose battery capacity and consumption are finite and positive."""
    valid_specs = specs.where(
        isnotnull("vehicle_id")
        & _is_positive("battery_kwh")
        & _is_positive("kwh_per_km")
    )
    latest_values = [
        max_by(name, "spec_id").alias(name) for name in ("battery_kwh", "kwh_per_km")
    ]
    return valid_specs.groupBy("vehicle_id").agg(*latest_values)


def locate_charging_gaps(
    reports: DataFrame,
    chargers: DataFrame,
    specs: DataFrame,
    radius_m: float = CHARGER_RADIUS_M,
) -> DataFrame:
    """Return the energy shortfall, vehicle count and battery depletion count for each cell with a shortfall.

    Batteries start full. Between two fixes within ``radius_m`` of the same charger, a battery charges at the
    highest power among such chargers. Any other leg drains it. Vehicles without a spec are excluded.

    Each step maps a charge to ``clamp(charge + shift, low, high)``. These maps compose, so segments of up to
    a day are simulated in parallel, and only one map per segment is chained through a vehicle's history.
    """
    vehicle_id_ddl = (
        f"vehicle_id {reports.schema['vehicle_id'].dataType.simpleString()}"
    )
    changes = _energy_changes(reports, chargers, specs, radius_m)
    segments = spool(
        changes.mapInArrow(_pack_segments, f"{vehicle_id_ddl}, {_SEGMENT_SCHEMA}")
    )
    initial_charges = (
        segments.groupBy("vehicle_id", "battery_kwh")
        .agg(
            sort_array(collect_list(struct("start", *_CLAMP_MAP_FIELDS))).alias(
                "stretches"
            )
        )
        .withColumn("so_far", _compose_clamp_maps("stretches"))
        .select(
            "vehicle_id", inline(_with_charge_before("stretches", col("battery_kwh")))
        )
        .select("vehicle_id", "start", col("before").alias("opening"))
    )
    return (
        segments.drop(*_CLAMP_MAP_FIELDS)
        .join(initial_charges, ["vehicle_id", "start"])
        .mapInArrow(_find_shortfall_legs, f"{vehicle_id_ddl}, {_SHORTFALL_LEG_SCHEMA}")
        .groupBy(
            *[
                geo_bin(axis).alias(name)
                for axis, name in zip(POSITION_COLUMNS, CELL_COLUMNS)
            ]
        )
        .agg(
            F.sum("shortfall_kwh").alias("shortfall_kwh"),
            count_distinct("vehicle_id").alias("distinct_vehicles"),
            count_if("ran_flat").alias("flat_count"),
        )
    )


def _is_positive(name: str) -> Column:
    return is_finite(name) & (col(name) > 0)


def _index_charger_banks(chargers: DataFrame, radius_m: float) -> Staged:
    """Build a spatial index from each cube to the ``banks`` that may be in range, sorted by descending power.

    A bank is a cluster of nearby ``chargers`` with the same power, plus their bounding circle.
    """
    points = filter_usable_chargers(chargers).withColumns(
        unit_vector(*POSITION_COLUMNS)
    )
    cluster_key = struct(*containing_cube(radius_m / 2).values()).alias("plot")
    distances = transform(
        "chargers",
        lambda charger: distance_m(
            *[charger[name] for name in POSITION_COLUMNS], *POSITION_COLUMNS
        ),
    )
    bank = struct(
        "power_kw",
        *POSITION_COLUMNS,
        array_max(distances).alias("radius_m"),
        "chargers",
    )
    cubes = stage(
        explode_to_nearby_cubes(points, 2 * radius_m, radius_m)
        .groupBy(*CUBE, cluster_key, "power_kw")
        .agg(
            collect_set(struct(*POSITION_COLUMNS)).alias("chargers"),
            *[avg(name).alias(name) for name in POSITION_COLUMNS],
        )
        .groupBy(*CUBE)
        .agg(sort_array(collect_list(bank), asc=False).alias("banks")),
        entries=F.sum(size("banks") + size(flatten("banks.chargers"))),
    )
    return replace(cubes, rows=cubes.metrics["entries"] or 0)


def _max_power_in_range(radius_m: float) -> Column:
    """Return the highest power of any charger in ``banks`` within range of both the current and previous fix."""

    def both_fixes_within(site: Column, max_distance_m: Column | float) -> Column:
        position = [site[name] for name in POSITION_COLUMNS]
        distances = distance_m(*position, *POSITION_COLUMNS), distance_m(
            *position, "previous.latitude", "previous.longitude"
        )
        return (distances[0] <= max_distance_m) & (distances[1] <= max_distance_m)

    # Prune distant banks by their bounding circle, and short-circuit on the first charger in range.
    def update_max_power(max_power: Column, bank: Column) -> Column:
        is_candidate = both_fixes_within(
            bank, bank["radius_m"] + (radius_m + _TOLERANCE_M)
        )
        has_charger_in_range = exists(
            bank["chargers"], lambda charger: both_fixes_within(charger, radius_m)
        )
        return coalesce(
            max_power, when(is_candidate & has_charger_in_range, bank["power_kw"])
        )

    is_short_leg = col("distance_m") <= 2 * radius_m + _TOLERANCE_M
    return when(
        is_short_leg, aggregate("banks", lit(None).cast("double"), update_max_power)
    )


def _energy_changes(
    reports: DataFrame, chargers: DataFrame, specs: DataFrame, radius_m: float
) -> DataFrame:
    """Compute ``shift``, the unclamped energy change since the previous fix, for vehicles with a spec.

    Rows for each vehicle and ``day`` are contiguous and sorted by timestamp.
    """
    latest_specs = stage(get_latest_specs(specs))
    banks = _index_charger_banks(chargers, radius_m)
    charged_kwh = _max_power_in_range(radius_m) * (col("gap_s") / HOUR_S)
    consumed_kwh = when(
        col("derived_kmh") <= MAX_SPEED_KMH,
        col("distance_m") / 1000 * col("kwh_per_km"),
    )
    pairs = join_lookup(consecutive_fixes(reports), latest_specs, ["vehicle_id"])
    pairs = pairs.where(isnotnull("battery_kwh")).withColumns(
        unit_vector(*POSITION_COLUMNS)
    )
    changes = join_lookup(
        pairs.withColumns(containing_cube(2 * radius_m)), banks, CUBE
    ).select(
        "vehicle_id",
        epoch_day("vehicle_timestamp").alias("day"),
        "vehicle_timestamp",
        col("previous.vehicle_timestamp").alias("since"),
        coalesce(charged_kwh, -consumed_kwh, lit(0.0)).alias("shift"),
        *[col(name).cast("double") for name in ("battery_kwh", *POSITION_COLUMNS)],
    )
    # Broadcast joins preserve the row order of the paired fixes, so no repartition or sort is needed.
    if max(latest_specs.rows, banks.rows) <= broadcast_limit(banks):
        return changes
    return changes.repartition("vehicle_id", "day").sortWithinPartitions(
        "vehicle_id", "day", "vehicle_timestamp"
    )


def _pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive fixes for the same vehicle and day into one segment row with their composed clamp map.

    Steps with no energy change are dropped. A segment can be split anywhere, such as at a batch boundary.
    """
    for batch in filter(len, batches):
        current, previous = batch.slice(1), batch.slice(0, len(batch) - 1)
        column_pairs = [
            ("vehicle_id", "vehicle_id"),
            ("day", "day"),
            ("since", "vehicle_timestamp"),
        ]
        is_consecutive = reduce(
            pc.and_,
            [pc.equal(current[left], previous[right]) for left, right in column_pairs],
        )
        segment_ids = np.append(
            0,
            np.cumsum(~is_consecutive.fill_null(False).to_numpy(zero_copy_only=False)),
        )
        has_change = batch["shift"].to_numpy() != 0
        steps = batch.filter(has_change)
        offsets = np.append(
            np.flatnonzero(np.diff(segment_ids[has_change], prepend=-1)), len(steps)
        ).astype(np.int32)
        maps = _segmented_scan(
            offsets, steps["shift"], np.zeros(len(steps)), steps["battery_kwh"]
        )
        first_steps = steps.take(offsets[:-1])
        yield pa.record_batch(
            {name: first_steps[name] for name in ("vehicle_id", "battery_kwh")}
            | {"start": first_steps["vehicle_timestamp"].cast(pa.int64())}
            | {
                name: values[offsets[1:] - 1]
                for name, values in zip(_CLAMP_MAP_FIELDS, maps)
            }
            | {
                f"{name}s": pa.ListArray.from_arrays(offsets, steps[name])
                for name in ("shift", *POSITION_COLUMNS)
            }
        )


def _find_shortfall_legs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Simulate each segment from its ``opening`` charge and yield the legs with an energy shortfall."""
    for batch in batches:
        for segments in slice_batch(
            batch, batch["shifts"].value_lengths(), _SLICE_STEPS
        ):
            offsets = _list_offsets(segments["shifts"])
            shifts = segments["shifts"].flatten().to_numpy()
            segment_idx = np.repeat(np.arange(len(segments)), np.diff(offsets))
            initial_charge, capacity = (
                segments[name].to_numpy()[segment_idx]
                for name in ("opening", "battery_kwh")
            )
            shift, low, high = _segmented_scan(
                offsets, shifts, np.zeros(len(shifts)), capacity
            )
            charge_before = np.roll(np.clip(initial_charge + shift, low, high), 1)
            charge_before[offsets[:-1]] = initial_charge[offsets[:-1]]
            shortfall = -shifts - charge_before
            shortfall_idx = np.flatnonzero(shortfall > NEGLIGIBLE_KWH)
            yield pa.record_batch(
                {"vehicle_id": segments["vehicle_id"].take(segment_idx[shortfall_idx])}
                | {
                    name: segments[f"{name}s"].flatten().take(shortfall_idx)
                    for name in POSITION_COLUMNS
                }
                | {
                    "shortfall_kwh": shortfall[shortfall_idx],
                    "ran_flat": charge_before[shortfall_idx] > 0,
                }
            )


def _with_charge_before(steps_col: str, start: Column) -> Column:
    """Add the charge ``before`` each step by applying the cumulative maps in ``so_far`` to the ``start`` charge."""

    def add_charge_before(step: Column, index: Column) -> Column:
        prefix_map = get("so_far", index - 1)
        charge = greatest(
            prefix_map["low"], least(prefix_map["high"], start + prefix_map["shift"])
        )
        return step.withField("before", coalesce(charge, start))

    return transform(steps_col, add_charge_before)


def _compose_clamp_maps(steps_col: str) -> Column:
    """Return the cumulative composition (inclusive prefix scan) of an array of clamp maps."""

    @arrow_udf(
        f"ARRAY<STRUCT<{', '.join(f'{name} DOUBLE' for name in _CLAMP_MAP_FIELDS)}>>"
    )
    def scan(*fields: pa.Array) -> pa.Array:
        offsets = _list_offsets(fields[0])
        maps = _segmented_scan(offsets, *[field.flatten() for field in fields])
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(maps, _CLAMP_MAP_FIELDS)
        )

    return scan(*[f"{steps_col}.{name}" for name in _CLAMP_MAP_FIELDS])


def _list_offsets(list_array: pa.Array) -> np.ndarray:
    return np.append(0, list_array.value_lengths().to_numpy().cumsum()).astype(np.int32)


def _segmented_scan(
    offsets: np.ndarray, *maps: pa.Array | np.ndarray
) -> list[np.ndarray]:
    """Compose each clamp map with all preceding maps in its segment. ``offsets`` marks the segment boundaries."""
    shift, low, high = (np.asarray(field).copy() for field in maps)
    position = np.arange(len(shift)) - np.repeat(offsets[:-1], np.diff(offsets))
    stride = 1
    # Each pass doubles the number of steps that each entry covers.
    while len(right := np.flatnonzero(position >= stride)):
        left = right - stride
        low[right], high[right] = np.clip(
            [low[left], high[left]] + shift[right], low[right], high[right]
        )
        shift[right] += shift[left]
        stride *= 2
    return [shift, low, high]
