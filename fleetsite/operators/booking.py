"""Allocate one day's 15-minute charging slots to any number of vehicles, at a bounded compute cost.

Vehicles with the same slot range, slot count and priority share a *request type*. The number of types per day
is bounded regardless of depot size, so requests are counted before the shuffle and tasks plan on those counts.
Each type's bookings are then assigned round-robin, which never gives a vehicle the same slot twice.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

_REQUEST_TYPE_COLUMNS = ("end_slot", "first_slot", "asked", "priority")
_ALLOCATION_FIELDS = ("slot", "vehicles", "dealt", "chargers_before")
_ALLOCATIONS_ARROW_TYPE = pa.list_(
    pa.list_(pa.struct(dict.fromkeys(_ALLOCATION_FIELDS, pa.int64())))
)
# A day's load is first allocated in about this many increments, then refined to single chargers.
_PORTIONS = 4_000


def book_slots(
    requests: DataFrame, offers: DataFrame, by: Sequence[str], charger_mw: float
) -> DataFrame:
    """Add ``bookings`` (``slot``, ``charger_no``) to each request for ``asked`` slots within a range.

    ``offers`` has one row per ``by`` group, with its number of ``chargers`` and an array of slot ``prices``.
    Each booked charger adds ``charger_mw`` to its slot's price. Each group is allocated as many slots as
    possible, serving higher ``priority`` requests first and choosing the slots that raise prices least.
    """

    @arrow_udf(
        f"ARRAY<ARRAY<STRUCT<{', '.join(f'{name} BIGINT' for name in _ALLOCATION_FIELDS)}>>>"
    )
    def plan_days(*columns: pa.Array) -> pa.Array:
        days = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array(
            [_plan_day(*day, charger_mw) for day in days], _ALLOCATIONS_ARROW_TYPE
        )

    allocations = (
        requests.where("asked > 0")
        .groupBy(*by, *_REQUEST_TYPE_COLUMNS)
        .count()
        .groupBy(*by)
        .agg(
            sort_array(collect_list(struct(*_REQUEST_TYPE_COLUMNS, "count"))).alias(
                "kinds"
            )
        )
        .join(offers, list(by))
        # Set the partition count explicitly, since the work per byte is far higher than Spark would assume.
        .repartition(requests.sparkSession.sparkContext.defaultParallelism, *by)
        .select(*by, "kinds", plan_days("kinds", "chargers", "prices").alias("shares"))
        .select(*by, inline(arrays_zip("kinds", "shares")))
        .select(*by, "kinds.*", "shares")
    )

    def get_offset(allocation: Column) -> Column:
        return pmod(col("turn") - allocation["dealt"], "count")

    vehicle_allocations = F.filter(
        "shares", lambda alloc: get_offset(alloc) < alloc["vehicles"]
    )
    bookings = transform(
        vehicle_allocations,
        lambda alloc: struct(
            alloc["slot"],
            (alloc["chargers_before"] + get_offset(alloc) + 1).alias("charger_no"),
        ),
    )
    round_robin_window = Window.partitionBy(*by, *_REQUEST_TYPE_COLUMNS).orderBy(
        xxhash64("vehicle_id"), "vehicle_id"
    )
    return (
        requests.withColumn("turn", row_number().over(round_robin_window) - 1)
        .join(allocations, [*by, *_REQUEST_TYPE_COLUMNS], "left")
        .select(*requests.columns, coalesce(bookings, array()).alias("bookings"))
    )


def _plan_day(
    request_types: list[dict], num_chargers: int, prices: list[float], charger_mw: float
) -> list[list[tuple]]:
    """Return, for each request type, one ``_ALLOCATION_FIELDS`` tuple per slot in which its vehicles charge."""
    end_slot, first_slot, slots_per_vehicle, priority, count = np.array(
        [list(row.values()) for row in request_types], np.int64
    ).T
    slots = np.arange(len(prices))[:, None]
    parked = count * ((first_slot <= slots) & (slots < end_slot))

    def allocate(*demand_tiers: np.ndarray) -> np.ndarray:
        charging = np.zeros_like(parked)
        for missing in demand_tiers:
            _fill_cheapest_slots(
                charging,
                parked,
                missing.copy(),
                num_chargers,
                prices,
                charger_mw,
                1 + missing.sum() // _PORTIONS,
            )
        return charging

    requested = count * slots_per_vehicle
    charging = allocate(requested)
    if charging.sum() < requested.sum():
        # Which requests are served and which slots are used can be chosen independently.
        granted = allocate(
            *[requested * (priority == level) for level in np.unique(priority)[::-1]]
        ).sum(axis=0)
        charging = allocate(granted)
    # No slot exceeds its optimal load by more than one step, so reallocate that much at half the step size (Hochbaum,
    # "Lower and Upper Bounds for the Allocation Problem and Other Nonlinear Optimization Problems", 1994).
    step_size = 1 + charging.sum() // _PORTIONS
    while step_size > 1:
        released = np.clip(step_size - charging.cumsum(axis=1) + charging, 0, charging)
        charging -= released
        step_size = (step_size + 1) // 2
        _fill_cheapest_slots(
            charging,
            parked,
            released.sum(axis=0),
            num_chargers,
            prices,
            charger_mw,
            step_size,
        )
    vehicle_offsets, charger_offsets = (
        charging.cumsum(axis=axis) - charging for axis in (0, 1)
    )
    allocations: list[list[tuple]] = [[] for _ in request_types]
    for slot, type_idx in np.argwhere(charging):
        allocations[type_idx].append(
            (
                slot,
                charging[slot, type_idx],
                vehicle_offsets[slot, type_idx],
                charger_offsets[slot, type_idx],
            )
        )
    return allocations


def _fill_cheapest_slots(
    charging: np.ndarray,
    parked: np.ndarray,
    missing: np.ndarray,
    num_chargers: int,
    prices: list[float],
    charger_mw: float,
    step_size: int,
) -> None:
    """Greedily add up to ``step_size`` vehicles at a time to the cheapest slot with spare capacity.

    Feasible loads form a polymatroid, so this books as many slots as possible, and a step size of 1 is optimal.
    """
    load = charging.sum(axis=1)
    queue = sorted(
        (prices[slot] + load[slot] * charger_mw, slot)
        for slot in np.flatnonzero(parked.any(axis=1))
    )
    while queue and missing.any():
        _, slot = heapq.heappop(queue)
        if load[slot] < num_chargers:
            if added := _add_to_slot(
                charging,
                parked,
                missing,
                slot,
                min(step_size, num_chargers - load[slot]),
            ):
                load[slot] += added
                heapq.heappush(queue, (prices[slot] + load[slot] * charger_mw, slot))


def _add_to_slot(
    charging: np.ndarray, parked: np.ndarray, missing: np.ndarray, slot: int, most: int
) -> int:
    """Assign up to ``most`` more vehicles to ``slot`` and return the number added.

    If no idle vehicle in the slot still needs charging, search breadth-first for an augmenting path
    that moves vehicles in from other slots to free capacity there.
    """
    paths, visited = [[slot]], {slot}
    for path in paths:
        idle = parked[path[-1]] - charging[path[-1]]
        if (eligible := np.minimum(idle, missing)).any():
            break
        neighbours = (
            set(np.flatnonzero(charging[:, idle > 0].any(axis=1)).tolist()) - visited
        )
        paths += [[*path, next_slot] for next_slot in sorted(neighbours)]
        visited |= neighbours
    else:
        return 0
    capacities = [
        *np.minimum(parked[path[:-1]] - charging[path[:-1]], charging[path[1:]]),
        eligible,
    ]
    flow = min(most, *(counts.sum() for counts in capacities))
    for target, source, counts in zip(
        path, [*(charging[next_slot] for next_slot in path[1:]), missing], capacities
    ):
        moved = np.clip(flow - counts.cumsum() + counts, 0, counts)
        charging[target] += moved
        source -= moved
    return flow
