"""Tests for decoding, landing and reading the vehicle and grid feeds. Malformed responses are synthetic."""

from __future__ import annotations

import json
import math
import random
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from google.protobuf import descriptor_pb2, json_format, message
from pyspark.sql.functions import lit

from fleetsite.jobs import housekeeping
from fleetsite.operators.reports import decode_feed_protobuf, flatten_vehicle_positions
from fleetsite.plans import feeds, grid, streams
from fleetsite.sinks.files import write_raw_snapshots
from fleetsite.sinks.landing import LandingZone
from fleetsite.sources.files import read_files
from fleetsite.sources.polls import check_grid_polls, check_vehicle_polls
from fleetsite.sources.protobuf import (
    MessageLayout,
    message_to_json,
    vehicle_feed_layout,
)
from fleetsite.sources.snapshots import (
    summarise_snapshots,
    parse_snapshots,
    read_grid_demand,
)
from tests.brute_force import select
from tests.builders import (
    MONDAY,
    file_name,
    frame,
    make_grid_body,
    make_grid_poll,
    make_report,
    snapshot,
    make_feed_file,
    make_vehicle_poll,
    write_tables,
)
from tests.compare import as_tuples, assert_same_rows

LAYOUT = vehicle_feed_layout()


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def decode_accepted_polls(data_dir):
    """Return accepted vehicle polls with their locally decoded documents, oldest first."""
    message_class = LAYOUT.message_class()
    accepted = []
    for poll in sorted(
        read_table_rows(data_dir, "feed_polls"),
        key=lambda p: (p["captured_at"], p["poll_id"]),
    ):
        if (poll["http_status"] or 400) < 400 and poll["payload"] is not None:
            try:
                document = json_format.MessageToDict(
                    message_class.FromString(poll["payload"])
                )
            except message.DecodeError:
                continue
            name = f"transit_vehicles_{poll['captured_at']:%Y%m%d_%H%M%S}.json"
            accepted.append({**poll, "file_name": name, "document": document})
    return accepted


def read_folder_contents(folder):
    return {
        path.name: path.read_text(encoding="utf-8") for path in Path(folder).iterdir()
    }


def nested(field_number, *parts):
    body = b"".join(parts)
    return bytes([field_number << 3 | 2, len(body)]) + body


def test_hand_encoded_message_lands_as_canonical_json(spark, tmp_path):
    position = b"\x0d" + struct.pack("<f", 53.3495) + b"\x2d" + struct.pack("<f", 0.0)
    unknown_field = b"\x48\x01"
    vehicle = [
        nested(1, nested(5, b"R1"), b"\x30\x01"),
        nested(2, position),
        b"\x20\x00",
        unknown_field,
    ]
    payload = nested(1, b"\x18\x07") + nested(2, nested(1, b""), nested(4, *vehicle))
    zone = LandingZone.under(str(tmp_path), "vehicles")
    polls = frame(spark, "feed_polls", [make_vehicle_poll(1, MONDAY + 0.9, payload)])
    zone.land(check_vehicle_polls(polls, LAYOUT))

    expected = {
        "trip": {"routeId": "R1", "directionId": 1},
        "position": {"latitude": 53.3495, "speed": 0.0},
        "currentStatus": "INCOMING_AT",
    }
    stored = json.loads(
        read_folder_contents(zone.folder)["transit_vehicles_20241104_000000.json"]
    )
    assert stored == {
        "header": {"timestamp": "7"},
        "entity": [{"id": "", "vehicle": expected}],
    }


def test_protobuf_round_trip(spark):
    rows = [
        make_report(
            at=(53.3495, -6.2605),
            trip_id="",
            vehicle_label="Linnéa 🚌",
            current_status="STOPPED_AT",
        ),
        make_report(time=0, at=(0.0, None), speed=math.nan, bearing=-math.inf),
        {"entity_id": "bare"},
    ]
    polls = [
        make_vehicle_poll(
            4, MONDAY, snapshot(*rows, make_report(time=2**64 - 1), time=7)
        )
    ]
    decoded = decode_feed_protobuf(frame(spark, "feed_polls", polls), LAYOUT)
    expected = [
        {**row, "poll_id": 4, "entity_no": entity_no, "feed_timestamp": 7}
        for entity_no, row in enumerate([*rows, make_report(time=None)], start=1)
    ]
    assert_same_rows(
        decoded, [[row.get(name) for name in decoded.columns] for row in expected]
    )


def test_decodes_with_custom_message_layout(spark):
    descriptor_set = descriptor_pb2.FileDescriptorSet.FromString(LAYOUT.descriptor_set)
    descriptor_set.file[0].message_type[0].field[1].number = 9
    custom_layout = MessageLayout(
        descriptor_set.SerializeToString(), LAYOUT.message_name
    )
    polls = frame(
        spark, "feed_polls", [make_vehicle_poll(1, MONDAY, nested(9, nested(1, b"V7")))]
    )
    assert [
        row.entity_id for row in decode_feed_protobuf(polls, custom_layout).collect()
    ] == ["V7"]
    assert decode_feed_protobuf(polls, LAYOUT).isEmpty()


def test_any_message_type_decodes_to_canonical_json(spark):
    # Protobuf's own descriptors cover field types that the vehicle feed does not use.
    descriptor_set = descriptor_pb2.FileDescriptorSet()
    descriptor_pb2.DESCRIPTOR.CopyToProto(descriptor_set.file.add())
    payload = descriptor_set.SerializeToString()
    layout = MessageLayout(payload, "google.protobuf.FileDescriptorSet")
    (text,) = spark.range(1).select(message_to_json(lit(payload), layout)).first()
    assert json.loads(text) == json_format.MessageToDict(descriptor_set)


def test_vehicle_feed_lands_latest_poll_per_second(spark, data_dir, tmp_path):
    latest_polls = {poll["file_name"]: poll for poll in decode_accepted_polls(data_dir)}
    expected = []
    for name, poll in latest_polls.items():
        header, entities = poll["document"].get("header", {}), poll["document"].get(
            "entity", []
        )
        vehicle_id_count = sum(
            "id" in entity.get("vehicle", {}).get("vehicle", {}) for entity in entities
        )
        feed_timestamp = int(header["timestamp"]) if "timestamp" in header else None
        expected.append(
            (name, poll["poll_id"], feed_timestamp, len(entities), vehicle_id_count)
        )
    assert_same_rows(
        feeds.ingest_vehicle_feed(spark, data_dir, str(tmp_path)), expected
    )
    stored = {
        name: json.loads(text)
        for name, text in read_folder_contents(tmp_path / "raw/vehicles").items()
    }
    assert stored == {name: poll["document"] for name, poll in latest_polls.items()}


def test_streaming_scores_use_historical_densities(spark, data_dir):
    history = {
        row[:3]: row[4]
        for row in select("FROM cell_hour_density", data_dir, "cell_hour_density")
    }
    max_density = max(history.values())
    scores = streams.stream_score_against_history(spark, data_dir).collect()
    entity_counts = [
        (p["poll_id"], len(p["document"].get("entity", [])))
        for p in decode_accepted_polls(data_dir)
    ]
    expected_keys = [
        (poll_id, n + 1) for poll_id, count in entity_counts for n in range(count)
    ]
    assert_same_rows([row[:2] for row in scores], expected_keys)
    for row in scores:
        assert row.density == history.get(
            (row.cluster_lat, row.cluster_lon, row.hour_of_day), 0
        )
        assert row.ev_viability_prob == pytest.approx(
            0.7 * row.density / max_density + 0.3 * row.trust_score
        )


def test_out_of_order_landing_keeps_latest_capture_and_unrelated_files(spark, tmp_path):
    zone = LandingZone.under(str(tmp_path), "grid")
    write_raw_snapshots(
        frame(spark, "feed_files", [make_feed_file("notes.txt", "keep")]), zone.folder
    )
    early = make_grid_poll(9, MONDAY + 0.1, '"early"')
    late = make_grid_poll(2, MONDAY + 0.7, '"late"')
    retry = make_grid_poll(3, MONDAY + 0.7, '"retry"')
    malformed = make_grid_poll(4, MONDAY + 0.9, "{")
    stored = []
    for polls in ([late], [early, malformed], [retry], [early, late, retry, malformed]):
        counts = zone.land(check_grid_polls(frame(spark, "grid_polls", polls)))
        stored.append(
            read_folder_contents(zone.folder)[file_name(MONDAY, "grid_demand")]
        )
    assert stored == ['"late"', '"late"', '"retry"', '"retry"']
    assert counts == {"polls": 4, "skipped": 1, "stored": 1}
    assert len(read_folder_contents(zone.folder)) == 2
    assert sorted(row.poll_id for row in zone.polls(spark).collect()) == [2, 3, 4, 9]
    assert read_grid_demand(spark, zone.folder).first().value.toPython() == "retry"


def test_each_cycle_has_an_outcome_for_both_feeds(spark, awkward_dir):
    cycles = sorted(as_tuples(streams.ingest_both_feeds(spark, awkward_dir)))
    assert [cycle[2:] for cycle in cycles[:8]] == [
        ("accepted", "accepted", 7, 30),
        ("accepted", "accepted", 4, 30),
        ("accepted", "accepted", 2, 0),
        ("undecodable", "accepted", 2, 0),
        ("unauthorized", "accepted", 3, 0),
        ("no_response", "accepted", 2, 0),
        ("undecodable", "accepted", 2, 0),
        ("missing", "accepted", 1, 0),
    ]
    assert {cycle[2:] for cycle in cycles[10:]} == {("missing", "undecodable", 1, 0)}


def test_quarantine_stores_rejected_inputs_with_reasons(spark, awkward_dir, tmp_path):
    rejected = feeds.quarantine_snapshots(spark, awkward_dir, str(tmp_path)).collect()
    bad_files = [
        "cut_off",
        "empty",
        "page",
        "twice",
        "listed",
        "trailing",
        "null",
        "quotes",
    ]
    assert {(row.source, row.item): row.reason for row in rejected} == {
        **{("feed_files", f"{name}.json"): "undecodable" for name in bad_files},
        **{("feed_polls", item): "undecodable" for item in "569"},
        ("feed_polls", "7"): "unauthorized",
        ("feed_polls", "8"): "no_response",
        ("feed_polls", "10"): "http_error",
        **{("grid_polls", str(item)): "undecodable" for item in range(10, 20)},
        ("grid_polls", "102"): "http_error",
        ("grid_polls", "103"): "no_response",
    }
    sizes = {(row.source, row.item): row.size_bytes for row in rejected}
    assert (sizes["feed_files", "empty.json"], sizes["feed_polls", "9"]) == (0, None)

    quarantined = housekeeping.read_rejected_inputs(spark, str(tmp_path)).drop("reason")
    all_polls = quarantined.union(
        housekeeping.read_accepted_inputs(spark, str(tmp_path))
    ).where("source = 'feed_polls'")
    originals = [
        (str(poll["poll_id"]), poll["payload"])
        for poll in read_table_rows(awkward_dir, "feed_polls")
    ]
    assert_same_rows(all_polls.select("item", "content"), originals)


def test_reads_files_spark_treats_as_hidden(spark, tmp_path):
    bodies = {
        "_first.json": "{}",
        ".second.json": "é",
        "third.json": "",
        "a [1].json": "1",
        "x.json.gz": "2",
    }
    bodies |= {"_a=b.json": "3", "08:15.json": "4", "x._COPYING_": "5"}
    files = frame(
        spark,
        "feed_files",
        [make_feed_file(name, body) for name, body in bodies.items()],
    )
    assert write_raw_snapshots(files, str(tmp_path)) == len(bodies)
    assert_same_rows(
        read_files(spark, str(tmp_path), "*").drop("modified_at"), list(bodies.items())
    )


def test_fuzzed_snapshot_validation_matches_strict_parser(spark):
    rng = random.Random(8)
    valid_json = json.dumps(
        snapshot(make_report(vehicle_label='a"\\'), make_report(route_id="R"))
    )
    files, expected = [], []
    # Simulate corruption by replacing a short or long substring with a JSON syntax fragment.
    for case_id in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        fragment = rng.choice([*'{}[]",:\\ 0x\n', "", "null", "],[", "}]}", '"":'])
        body = (
            valid_json[:start]
            + fragment
            + valid_json[start + rng.choice([0, 1, 2, 40, 999]) :]
        )
        files.append(make_feed_file(str(case_id), body))
        try:
            expected.append(
                (str(case_id), True, len(json.loads(body).get("entity", [])))
            )
        except (ValueError, AttributeError):
            expected.append((str(case_id), False, None))
    summaries = summarise_snapshots(parse_snapshots(frame(spark, "feed_files", files)))
    assert_same_rows(
        summaries.select("file_name", "well_formed", "entity_count"), expected
    )


def test_snapshot_tolerates_duplicate_json_keys(spark):
    files = [make_feed_file("a.json", '{"entity": [{"id": "old", "id": "new"}]}')]
    reports = flatten_vehicle_positions(
        parse_snapshots(frame(spark, "feed_files", files))
    )
    assert [row.entity_id for row in reports.collect()] == ["new"]


def test_grid_response_tolerates_duplicate_json_keys(spark, tmp_path):
    body = '{"note": 1, "note": 2, ' + make_grid_body((MONDAY, 4100))[1:]
    input_dir = write_tables(tmp_path, grid_polls=[make_grid_poll(1, MONDAY, body)])
    extracted = feeds.read_grid_demand(spark.newSession(), input_dir)
    series = grid.grid_demand_series(spark.newSession(), input_dir)
    assert_same_rows(
        extracted.drop("file_name", "captured_at"),
        [("ok", 1, "2024-11-04T00:00:00Z", None)],
    )
    assert_same_rows(series, [(MONDAY, 4100.0, 1, 1, 1)])


def test_message_with_invalid_utf8_is_undecodable(spark):
    polls = frame(
        spark,
        "feed_polls",
        [make_vehicle_poll(1, MONDAY, nested(2, nested(1, b"bus\xe9")))],
    )
    assert decode_feed_protobuf(polls, LAYOUT).isEmpty()
    assert check_vehicle_polls(polls, LAYOUT).first().outcome == "undecodable"


def test_type_mismatches_become_null(spark):
    position = {
        "latitude": "53.5",
        "longitude": "0x1p2",
        "bearing": "12d",
        "speed": [1],
    }
    vehicle = {
        "vehicle": {"id": {"a": 1}, "label": '{"id": [1]}'},
        "position": position,
    }
    files = frame(
        spark,
        "feed_files",
        [make_feed_file("a.json", {"entity": [{"id": ["x"], "vehicle": vehicle}]})],
    )
    row = flatten_vehicle_positions(parse_snapshots(files)).first().asDict()
    assert {name: value for name, value in row.items() if value} == {
        "latitude": 53.5,
        "vehicle_label": '{"id": [1]}',
    }


def test_reads_raw_folder_through_hadoop_filesystem(spark, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    (tmp_path / "empty.json").touch()
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.lake.link./raw", tmp_path.as_uri())
    files = read_files(session, "viewfs://lake/raw")
    assert_same_rows(files.drop("modified_at"), [("a.json", "{}"), ("empty.json", "")])


@pytest.mark.parametrize(
    ("vehicle", "filled"),
    [
        ("NULL", {}),
        (
            "NAMED_STRUCT('position', NAMED_STRUCT('Speed', 5, 'bearing', 90))",
            {"bearing": 90.0},
        ),
        (
            "NAMED_STRUCT('trip', 'text', 'vehicle', NAMED_STRUCT('id', 7, 'label', ARRAY(1)))",
            {"vehicle_id": "7"},
        ),
    ],
)
def test_any_field_subset_flattens_to_same_schema(spark, sample_dir, vehicle, filled):
    snapshots = spark.sql(f"SELECT ARRAY(NAMED_STRUCT('vehicle', {vehicle})) AS entity")
    reports = flatten_vehicle_positions(snapshots)
    assert reports.dtypes == feeds.flatten_feed_variant(spark, sample_dir).dtypes
    assert {
        name: value
        for name, value in reports.first().asDict().items()
        if value is not None
    } == filled
