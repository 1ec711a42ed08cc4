"""Schedule charging for parked vehicles so that the added load avoids peak grid demand."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from fleetsite.functions.epochs import DAY_S, QUARTER_HOUR_S
from fleetsite.functions.geo import AREA_COLUMNS, AREA_PLACES, geo_bin
from fleetsite.functions.numeric import floor_to
from fleetsite.operators.booking import book_slots
from fleetsite.operators.joins import join_lookup
from fleetsite.operators.movement import deduplicate_fixes, build_steps
from fleetsite.operators.stays import parkings
from fleetsite.workspace import Staged, materialize, spool, stage

SLOTS_PER_DAY = DAY_S // QUARTER_HOUR_S
SLOT_HOURS = QUARTER_HOUR_S / 3600

_PARKING_COLUMNS = (
    "vehicle_id",
    "parked_from",
    "parked_until",
    *AREA_COLUMNS,
    "site_chargers",
    "need_kwh",
    "beyond_battery_kwh",
)
_STATE_COLUMNS = (
    *_PARKING_COLUMNS,
    "slots_needed",
    "search_from",
    "slot_count",
    "promotions",
)
_SITE_DAY_KEY = (*AREA_COLUMNS, "day_start")
# Penalty price for slots with unknown demand, and a sentinel for an unlimited count or top priority.
_LAST_RESORT_MW, _UNLIMITED = 1e7, 1 << 40
# Stop retrying after this many consecutive attempts that do not reduce the shortfall.
_MAX_FAILED_ATTEMPTS = 3


@dataclass(frozen=True)
class ChargingSettings:
    """Vehicle and depot equipment settings. The defaults suit a battery-electric city bus."""

    kwh_per_km: float = 1.2
    battery_kwh: float = 400.0
    charger_kw: float = 100.0
    # A site gets one charger per this many arrivals on its busiest day.
    vehicles_per_charger: int = 3

    @property
    def slot_kwh(self) -> float:
        """Energy delivered by one charger in a 15-minute slot."""
        return self.charger_kw * SLOT_HOURS


def compute_charging_needs(reports: DataFrame, settings: ChargingSettings) -> DataFrame:
    """Return each parking session with its site (an area) and ``need_kwh``, the energy used since the previous one."""
    return parkings(build_steps(deduplicate_fixes(reports))).select(
        "vehicle_id",
        "parked_from",
        "parked_until",
        geo_bin("latitude", AREA_PLACES).alias("area_lat"),
        geo_bin("longitude", AREA_PLACES).alias("area_lon"),
        F.round(col("driven_m") / 1000 * settings.kwh_per_km, 3).alias("need_kwh"),
    )


def schedule_charging(
    needs: DataFrame, demand: DataFrame, settings: ChargingSettings
) -> DataFrame:
    """Book chargers for the output of ``compute_charging_needs``, with one row per parking session and booked slot.

    A session with no bookings has one row with a null slot. ``unmet_kwh`` is the session's energy shortfall.
    It includes ``beyond_battery_kwh``, which only en-route charging could supply.

    A slot's price is the grid demand plus the fleet's own load. Each session requests its cheapest slots
    across all the days it spans. Planning days run from noon to noon UTC. Each day is planned first for the
    whole fleet with unlimited chargers, then per site with its charger limit, given the load of all other
    sites. Rejected requests are retried on the session's other days until none has capacity left.
    Sessions that still have a shortfall then retry at a higher priority, displacing other sessions to
    their other days, for as long as this reduces the total shortfall.
    """
    sessions = materialize(_with_slots(needs, settings))
    sessions = join_lookup(
        sessions, stage(_estimate_site_chargers(sessions, settings)), AREA_COLUMNS
    )
    # Small enough to broadcast: at most one row per day of the century.
    grid_demand = broadcast(
        materialize(_daily_demand(sessions.select(inline("days")), demand))
    )
    per_slot_kwh = zeroifnull(
        try_divide(col("need_kwh") - col("beyond_battery_kwh"), "slots_needed")
    )
    return (
        _allocate_slots(sessions, grid_demand, settings.charger_kw / 1000)
        .select("*", inline_outer(F.filter("days", lambda day: day["granted"] > 0)))
        .select("*", inline_outer("bookings"))
        .join(grid_demand, "day_start", "left")
        .select(
            *_PARKING_COLUMNS,
            (col("beyond_battery_kwh") + per_slot_kwh * col("missing")).alias(
                "unmet_kwh"
            ),
            ((col("day_start") + col("slot")) * QUARTER_HOUR_S).alias("slot_start"),
            "charger_no",
            when(isnotnull("slot"), per_slot_kwh).otherwise(0.0).alias("energy_kwh"),
            get("demand_mw", col("slot").cast("int")).alias("grid_demand_mw"),
        )
    )


def _with_slots(needs: DataFrame, settings: ChargingSettings) -> DataFrame:
    """Add the number of slots each session needs, and its ``days`` with the range of whole slots on each."""
    first_slot = ceil(col("parked_from") / QUARTER_HOUR_S)
    end_slot = floor(col("parked_until") / QUARTER_HOUR_S)
    recharge_kwh = least("need_kwh", lit(settings.battery_kwh))
    slots_needed = ceil(recharge_kwh / settings.slot_kwh)

    def get_day_start(slot: Column) -> Column:
        return floor_to(slot - SLOTS_PER_DAY // 2, SLOTS_PER_DAY) + SLOTS_PER_DAY // 2

    def build_day_struct(day_start: Column) -> Column:
        return struct(
            day_start.alias("day_start"),
            greatest(first_slot - day_start, lit(0)).alias("first_slot"),
            least(end_slot - day_start, lit(SLOTS_PER_DAY)).alias("end_slot"),
            lit(0).alias("granted"),
            lit(False).alias("refused"),
        )

    day_starts = sequence(
        get_day_start(first_slot),
        get_day_start(greatest(end_slot - 1, first_slot)),
        lit(SLOTS_PER_DAY),
    )
    # Break price ties by starting each group of equivalent sessions at a hashed offset and staggering its vehicles.
    index_in_group = (
        row_number().over(
            Window.partitionBy(first_slot, end_slot, slots_needed).orderBy("vehicle_id")
        )
        - 1
    )
    return needs.withColumns(
        {
            "beyond_battery_kwh": col("need_kwh") - recharge_kwh,
            "slots_needed": slots_needed,
            "missing": slots_needed,
            "promotions": lit(0),
            "search_from": F.hash(first_slot, end_slot, slots_needed)
            + index_in_group * slots_needed,
            "slot_count": greatest(end_slot - first_slot, lit(1)),
            "days": transform(day_starts, build_day_struct),
        }
    )


def _estimate_site_chargers(
    sessions: DataFrame, settings: ChargingSettings
) -> DataFrame:
    arrivals = sessions.groupBy(*AREA_COLUMNS, col("days")[0]["day_start"]).count()
    return arrivals.groupBy(*AREA_COLUMNS).agg(
        ceil(F.max("count") / settings.vehicles_per_charger).alias("site_chargers")
    )


def _daily_demand(days: DataFrame, demand: DataFrame) -> DataFrame:
    """Return each planning day's per-slot ``demand_mw`` and ``prices``, filling gaps with the time-of-day average."""
    metered = materialize(
        demand.groupBy(
            floor(col("reading_timestamp") / QUARTER_HOUR_S).alias("number")
        ).agg(avg("demand_mw").alias("metered_mw"))
    )
    time_of_day = pmod("number", lit(SLOTS_PER_DAY)).alias("time_of_day")
    avg_demand = metered.groupBy(time_of_day).agg(
        F.round(avg("metered_mw"), 6).alias("usual_mw")
    )
    slot_demand = struct(
        "number", coalesce("metered_mw", "usual_mw").alias("demand_mw")
    )
    return (
        days.select("day_start")
        .distinct()
        .withColumn(
            "number",
            explode(sequence("day_start", col("day_start") + SLOTS_PER_DAY - 1)),
        )
        .join(metered, "number", "left")
        .select("*", time_of_day)
        .join(broadcast(avg_demand), "time_of_day", "left")
        .groupBy("day_start")
        .agg(sort_array(collect_list(slot_demand))["demand_mw"].alias("demand_mw"))
        .withColumn(
            "prices",
            transform("demand_mw", lambda value: coalesce(value, lit(_LAST_RESORT_MW))),
        )
    )


def _allocate_slots(
    sessions: DataFrame, grid_demand: DataFrame, charger_mw: float
) -> Staged:
    """Book slots iteratively until no session can request more or retries stop reducing the shortfall."""
    shortfalls = []
    for attempt in itertools.count():
        # Request exponentially more days each time to limit the attempts, even for long sessions at a full depot.
        requests = materialize(
            _build_slot_requests(sessions, grid_demand, days_at_once=3.0**attempt)
        )
        result = stage(
            _aggregate_by_parking(
                book_slots(
                    requests,
                    _site_capacity_and_prices(requests, grid_demand, charger_mw),
                    _SITE_DAY_KEY,
                    charger_mw,
                )
            ),
            # A checkpoint would retain the joins' size estimates, which compound across attempts.
            spool,
            untried=count_if(
                (col("missing") > 0)
                & (col("promotions") == 0)
                & exists("days", _has_available_slots)
            ),
            crowded_out=count_if(_needs_promotion()),
            missing=F.sum("missing"),
        )
        shortfalls.append(result.metrics["missing"])
        should_retry = (
            result.metrics["crowded_out"]
            and shortfalls.count(shortfalls[-1]) <= _MAX_FAILED_ATTEMPTS
        )
        if not result.metrics["untried"] and not should_retry:
            return result.frame
        sessions = _promote_rejected_parkings(result.frame)


def _promote_rejected_parkings(sessions: DataFrame) -> DataFrame:
    """Raise the priority of rejected sessions with no available days, and reset their ``refused`` flags for a retry."""
    should_promote = _needs_promotion() & ~exists("days", _has_available_slots)
    reset_days = transform("days", lambda day: day.withField("refused", lit(False)))
    return sessions.withColumns(
        {
            "days": when(should_promote, reset_days).otherwise(col("days")),
            "promotions": col("promotions") + should_promote.cast("int"),
        }
    )


def _build_slot_requests(
    sessions: DataFrame, grid_demand: DataFrame, days_at_once: float
) -> DataFrame:
    """Build one request per session and day. ``asked`` is the day's granted slots plus its share of the missing ones."""

    def build_candidate(slot: Column) -> Column:
        tiebreaker = pmod(col("day_start") + slot - col("search_from"), "slot_count")
        return struct(
            col("prices")[slot].alias("price"), tiebreaker.alias("tie"), "day_start"
        )

    missing = col("missing").cast("int")
    slots = array_remove(
        sequence("first_slot", greatest("first_slot", "end_slot")), col("end_slot")
    )
    candidates = F.slice(
        sort_array(transform(slots, build_candidate)),
        col("granted") + 1,
        col("per_day"),
    )
    days_to_request = least(
        size(F.filter("days", _has_available_slots)), lit(days_at_once)
    )
    per_day = ceil(try_divide(missing, days_to_request)).cast("int").alias("per_day")
    day = struct("day_start", "first_slot", "end_slot", "granted", "refused")
    has_no_fallback_day = col("open_days") <= (~col("refused")).cast("int")
    priority = 2 * col("promotions") + has_no_fallback_day.cast("int")
    new_slot_count = size(
        F.filter("chosen", lambda chosen_day: chosen_day == col("day_start"))
    )
    return (
        sessions.select("*", per_day)
        .select(*_STATE_COLUMNS, "missing", "per_day", inline("days"))
        .join(grid_demand, "day_start")
        .groupBy(*_STATE_COLUMNS, "missing")
        .agg(
            collect_list(day).alias("days"),
            flatten(collect_list(when(_has_available_slots(day), candidates))).alias(
                "options"
            ),
        )
        .withColumn("chosen", F.slice(sort_array("options"), 1, missing)["day_start"])
        .withColumn(
            "open_days", size(F.filter("days", lambda other_day: ~other_day["refused"]))
        )
        .withColumn("all_days", size("days"))
        .select(*_STATE_COLUMNS, "chosen", "open_days", "all_days", inline("days"))
        .withColumn("asked", col("granted") + new_slot_count)
        .withColumn(
            "priority", when(col("all_days") == 1, _UNLIMITED).otherwise(priority)
        )
        .drop("chosen", "open_days", "all_days", "granted")
    )


def _site_capacity_and_prices(
    requests: DataFrame, grid_demand: DataFrame, charger_mw: float
) -> DataFrame:
    """Return each site-day's charger count and slot prices, including the other sites' unconstrained load."""
    unconstrained = book_slots(
        requests,
        grid_demand.withColumn("chargers", lit(_UNLIMITED)),
        ["day_start"],
        charger_mw,
    )
    site_cols = [*_SITE_DAY_KEY, col("site_chargers").alias("chargers")]
    site_loads = materialize(
        unconstrained.select("*", explode("bookings.slot").alias("slot"))
        .groupBy(*site_cols, "slot")
        .count()
    )

    def collect_slot_map(counts: DataFrame, output_col: str, *keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(
            map_from_entries(collect_list(struct("slot", "count"))).alias(output_col)
        )

    def adjust_price(base_price: Column, slot: Column) -> Column:
        return (
            base_price
            + (zeroifnull(col("fleet")[slot]) - zeroifnull(col("own")[slot]))
            * charger_mw
        )

    fleet_loads = collect_slot_map(
        site_loads.groupBy("day_start", "slot").agg(F.sum("count").alias("count")),
        "fleet",
        "day_start",
    )
    offers = (
        collect_slot_map(site_loads, "own", *_SITE_DAY_KEY, "chargers")
        .join(broadcast(fleet_loads), "day_start")
        .join(grid_demand, "day_start")
    )
    return offers.select(
        *_SITE_DAY_KEY, "chargers", transform("prices", adjust_price).alias("prices")
    )


def _aggregate_by_parking(booked_requests: DataFrame) -> DataFrame:
    granted = size("bookings")
    refused = col("refused") | (granted < col("asked"))
    result_cols = granted.alias("granted"), refused.alias("refused"), "bookings"
    day = struct("day_start", "first_slot", "end_slot", *result_cols)
    return booked_requests.groupBy(*_STATE_COLUMNS).agg(
        collect_list(day).alias("days"),
        (col("slots_needed") - F.sum(granted)).alias("missing"),
    )


def _has_available_slots(day: Column) -> Column:
    return ~day["refused"] & (day["granted"] < day["end_slot"] - day["first_slot"])


def _needs_promotion() -> Column:
    return (
        (col("missing") > 0) & (size("days") > 1) & array_contains("days.refused", True)
    )
