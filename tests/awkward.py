"""A small edge-case dataset. All data is synthetic, including the malformed payloads."""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

from fleetsite.plans.inputs import CUTOFF
from tests.builders import (
    DAY,
    HOUR,
    entity,
    file_name,
    make_grid_body,
    make_grid_poll,
    with_serial_ids,
    make_report,
    snapshot,
    make_feed_file,
    make_vehicle_poll,
    write_tables,
)

ERROR_PAGE = "<html><body>Back soon</body></html>"

_PLACES = [
    *[
        (53.35, -6.26),
        (53.3504, -6.2596),
        (53.3505, -6.2605),
        (53.351, -6.261),
        (53.355, -6.265),
    ],
    *[(53.3649, -6.2749), (53.37, -6.29), (51.8985, -8.0025)],
]
_EDGE_CASE_PLACES = [
    *[
        (0.0, 0.0),
        (0.0002, 0.0003),
        (-0.0004, -0.0001),
        (0.0, -6.26),
        (None, 0.0),
        (None, None),
    ],
    *[
        (53.35, None),
        (91.0, 181.0),
        (90.0, 10.0),
        (90.0004, 10.0),
        (89.999, -170.0),
        (-6.26, 53.35),
    ],
    *[
        (12.0, 180.0),
        (12.0, -180.0),
        (12.0, 179.999),
        (math.nan, -6.26),
        (math.inf, 1e300),
    ],
]
_EDGE_CASE_VALUES = {
    "speed_mps": [
        None,
        -1.0,
        -0.001,
        0.0013,
        0.0125,
        70.8,
        math.nan,
        math.inf,
        -math.inf,
    ],
    "bearing": [None, 0.0, math.nan],
    "vehicle_id": [None, "", "  ", "a ", "\t", "Ä", "0"],
    "vehicle_label": ["", " pad ", "Linnéa №7 🚌", "x" * 2000],
    "vehicle_timestamp": [
        None,
        0,
        -5,
        946_684_800,
        4_102_444_799,
        CUTOFF * 1000,
        2**63 - 1,
        -(2**63),
    ],
    "feed_timestamp": [None, 0, CUTOFF, CUTOFF + 3 * DAY, 2**63 - 1, -(2**63)],
    "start_date": [None, "", "2024-11-10", "20241131", "0010", "a/b=c %"],
    "start_time_raw": [None, "25:15:00", "7:00:00", "07:60:00", "07:00:00\n"],
    "trip_id": [None, ""],
    "route_id": [None, "", "r1"],
    "current_status": [None, "stopped_at"],
}
# Time gaps on both sides of the leg, dwell, session and parking thresholds.
_GAPS = [0, 1, 60, 60, 60, 65, 65, 70, 120, 195, 196, 299, 300, 300, 301, 900, 901]
_LONG_GAPS = [4 * HOUR - 1, 4 * HOUR, 9 * HOUR, 2 * DAY]
_CHARGERS = [
    *[
        (53.35, -6.26, 7.4),
        (53.3525, -6.261, 22.0),
        (53.355, -6.265, 0.0),
        (53.37, -6.29, None),
    ],
    *[(None, -6.26, 50.0), (53.3649, -6.2749, math.nan)],
]
_SPECS = [
    *[(vehicle, 2.0, 1.5) for vehicle in "abcd"],
    *[
        ("a", 0.0, 1.0),
        ("b", 90.0, None),
        ("c", 1.0, 2.0),
        (None, 1.0, 1.0),
        ("never seen", 1.0, 1.0),
    ],
]


def reports(seed: int = 7) -> list[dict]:
    """Generate reports for vehicles moving and stopping around midnight, mixed with edge-case values."""
    rng = random.Random(seed)
    rows = []
    for vehicle in "abcdef":
        time = CUTOFF - rng.choice([0, 1, 3]) * DAY - 1500
        location = rng.choice(_PLACES)
        for step in range(90):
            time += rng.choice(_LONG_GAPS if step % 25 == 24 else _GAPS)
            if rng.random() < 0.25:
                location = rng.choice(_PLACES)
            row = make_report(
                vehicle,
                time,
                location,
                speed=rng.choice([0.0, 0.0, 1.25, 2.5, 3.3333, 9.0, 40.0]),
                trip_id=f"T{step // 12 % 5}",
                route_id=rng.choice(["R1", "R1", "R2"]),
                start_date="20241110",
                start_time_raw=f"{step // 12:02}:30:00",
                current_status=rng.choice(["STOPPED_AT", "IN_TRANSIT_TO"]),
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    base_rows = list(rows)
    for latitude, longitude in _EDGE_CASE_PLACES * 3:
        rows.append(
            {**rng.choice(base_rows), "latitude": latitude, "longitude": longitude}
        )
    for column, values in _EDGE_CASE_VALUES.items():
        rows += [{**rng.choice(base_rows), column: value} for value in values * 3]
    rows += [{}, {"entity_id": "V9"}]
    # A single dwell that crosses two day boundaries.
    rows += [
        make_report("sleeper", CUTOFF - DAY - 600 + 300 * n, (53.4, -6.3), 0.0)
        for n in range(295)
    ]
    # Put the busiest cell and hour at the invalid location (0, 0).
    rows += [make_report("lost", CUTOFF + n, (0.0, 0.0)) for n in range(120)]
    rng.shuffle(rows)
    return rows


def _is_encodable(row: dict) -> bool:
    float_values = [value for value in row.values() if isinstance(value, float)]
    in_range = (
        all(abs(number) < 1e30 for number in float_values)
        and (row.get("vehicle_timestamp") or 0) >= 0
    )
    return in_range and row.get("current_status") != "stopped_at"


def feed_files(rows: list[dict]) -> list[dict]:
    modified_times = [
        CUTOFF - 20 * DAY,
        CUTOFF - 10 * DAY,
        CUTOFF - 1,
        CUTOFF,
        CUTOFF + DAY,
    ]
    files = [
        make_feed_file(
            file_name(CUTOFF - n * HOUR), snapshot(*rows[n::20], time=CUTOFF + n), time
        )
        for n, time in enumerate(modified_times)
    ]
    valid_body = files[0]["body"]
    sparse_entity = {
        "id": "V1",
        "vehicle": {"timestamp": CUTOFF, "position": {"latitude": 53, "speed": "fast"}},
    }
    invalid_time_entities = [
        {"vehicle": {"timestamp": text}}
        for text in ("x", "", str(2**64 - 1), "253402300800")
    ]
    bodies = {
        "copy of it (1) 100%.json": valid_body,
        "unfinished.json.tmp": valid_body,
        "SHOUTING.JSON": valid_body,
        "transit_vehicles_20241131_000000.json": json.dumps(
            {"header": {"timestamp": 7}, "entity": [sparse_entity]}
        ),
        "transit_vehicles_20241110_240000.json": {
            "header": {"timestamp": "x"},
            "entity": invalid_time_entities,
        },
        "transit_vehicles_20241110_000060.json": {
            "entity": [None, {}, 5, {"id": "V2", "vehicle": 1}]
        },
        "transit_vehicles_20240310_023000.json": {
            "entity": [],
            "extra": {"deep": [[True, None], []]},
        },
        "no_entities.json": {"status": "ok", "entity": None},
        "cut_off.json": valid_body[:-40],
        "empty.json": "",
        "page.json": ERROR_PAGE,
        "twice.json": valid_body + valid_body,
        "listed.json": f"[{valid_body}]",
        "trailing.json": valid_body + ', "more": 1',
        "null.json": "null",
        "quotes.json": "{'entity': [{'id': 'V1'}]}",
    }
    return files + [make_feed_file(name, body) for name, body in bodies.items()]


def lean_snapshots(rows: list[dict]) -> list[dict]:
    entities = [
        entity({**row, "bearing": n % 3 or None}) for n, row in enumerate(rows[:80])
    ]
    return [
        {"file_name": "full", "header": {"timestamp": str(CUTOFF)}, "entity": entities},
        {
            "file_name": "holes",
            "header": None,
            "entity": [None, {}, {"vehicle": {"timestamp": "x"}}],
        },
        {"file_name": "empty", "header": {"timestamp": "x"}, "entity": []},
        {"file_name": "missing"},
    ]


def feed_polls(rows: list[dict]) -> list[dict]:
    valid_poll = make_vehicle_poll(1, CUTOFF - HOUR, snapshot(*rows[:30]))
    return [
        valid_poll,
        make_vehicle_poll(2, CUTOFF + 5.9, snapshot(*rows[30:40]), cycle=2),
        make_vehicle_poll(3, CUTOFF + 5.1, snapshot(*rows[40:60]), cycle=2),
        make_vehicle_poll(4, CUTOFF + 70, b"", cycle=3),
        make_vehicle_poll(5, CUTOFF, valid_poll["payload"][:-3], cycle=4),
        make_vehicle_poll(6, CUTOFF + 200, ERROR_PAGE.encode(), cycle=5),
        make_vehicle_poll(7, CUTOFF + 201, valid_poll["payload"], status=401, cycle=5),
        make_vehicle_poll(8, CUTOFF + 260, None, status=None, cycle=6),
        make_vehicle_poll(9, CUTOFF + 320, None, cycle=7),
        make_vehicle_poll(
            10, CUTOFF + 5.95, valid_poll["payload"], status=503, cycle=2
        ),
    ]


def grid_polls() -> list[dict]:
    rng = random.Random(3)
    times = [CUTOFF + 900 * n for n in range(-300, 300) if n % 97 > 5]
    readings = [(time, 3000 + 250 * rng.randrange(5)) for time in times]
    edge_case_values = [None, "n/a", "4100.5", "1e3", "NaN", True, [1], -0.0, "12d"]
    edge_case_times = [
        "2024-11-31T00:00:00Z",
        "2024-11-11T24:00:00Z",
        "2024-11-11 00:00:00Z",
        5,
        None,
    ]
    bodies = [
        make_grid_body(*readings),
        make_grid_body(
            *zip(times[280:], edge_case_values),
            (CUTOFF + 7000, 1.5),
            (CUTOFF + 7000, 2.5),
        ),
        json.dumps(
            {
                "rows": [{"time": time, "demand_mw": 1} for time in edge_case_times]
                + [7, None]
            }
        ),
        json.dumps({"status": 5, "error": {"code": 17}, "rows": None, "Rows": [1]}),
        json.dumps({"status": "", "error": {"code": "17"}, "rows": {"time": "x"}}),
        *[
            "[1, 2]",
            ' "no data"\n',
            "null",
            "true",
            "-1.5e3",
            "",
            " ",
            None,
            ERROR_PAGE,
        ],
        *[
            "{} {}",
            "1, 2",
            "1] x",
            "{'a': 1}",
            make_grid_body(*readings[:3])[:-2],
            make_grid_body((0, 9)) + "x",
        ],
    ]
    polls = [
        make_grid_poll(n, CUTOFF + 66 * n, body, cycle=n + 1)
        for n, body in enumerate(bodies)
    ]
    return polls + [
        make_grid_poll(
            100, CUTOFF - DAY, make_grid_body(*[(time, 1.0) for time in times[::7]])
        ),
        make_grid_poll(101, CUTOFF, make_grid_body((times[300], 9000.25))),
        make_grid_poll(
            102, CUTOFF + 0.5, make_grid_body((times[301], 1.0)), status=429
        ),
        make_grid_poll(
            103, CUTOFF + 9 * HOUR, make_grid_body((times[302], 1.0)), status=None
        ),
        # 02:30 on 2024-03-10 falls in the DST gap of the test session's time zone.
        make_grid_poll(104, 1_710_037_800.25, "{}", status=304),
    ]


def write(folder: Path, seed: int = 7) -> str:
    rows = reports(seed)
    encodable_rows = [row for row in rows if _is_encodable(row)]
    return write_tables(
        folder,
        vehicle_reports=rows,
        feed_files=feed_files(encodable_rows),
        lean_snapshots=lean_snapshots(encodable_rows),
        feed_polls=feed_polls(encodable_rows),
        grid_polls=grid_polls(),
        depot_chargers=with_serial_ids("depot_chargers", *_CHARGERS),
        vehicle_specs=with_serial_ids("vehicle_specs", *_SPECS),
    )
