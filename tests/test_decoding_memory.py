"""Test that peak Python memory during decoding does not scale with the number of polls per batch."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetsite.functions.batches import slice_batch
from fleetsite.operators.reports import decode_feed_protobuf
from fleetsite.plans import feeds, streams
from fleetsite.sources.protobuf import vehicle_feed_layout
from tests.builders import (
    MONDAY,
    frame,
    make_report,
    snapshot,
    make_vehicle_poll,
    write_tables,
)

POLL = make_vehicle_poll(
    1,
    MONDAY,
    snapshot(*[make_report(f"bus {n}", vehicle_label="x" * 200) for n in range(20)]),
)


@pytest.fixture
def memory_growth(monkeypatch):
    """Return a callable that measures the latest decoder UDF's peak memory ratio for 600 vs. 100 polls per batch."""
    decoders, arrow_udf = [], F.arrow_udf

    def arrow_udf_spy(return_type):
        return lambda func: decoders.append(func) or arrow_udf(return_type)(func)

    def measure_peak_memory(num_polls):
        batch = pa.array([POLL["payload"], None] * num_polls)
        tracemalloc.start()
        try:
            validity_masks = [chunk.is_valid() for chunk in decoders[-1](iter([batch]))]
            assert pa.concat_arrays(validity_masks) == batch.is_valid()
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(F, "arrow_udf", arrow_udf_spy)
    return lambda: measure_peak_memory(600) / measure_peak_memory(100)


def test_slice_batch_preserves_row_order_and_isolates_oversized_rows():
    sizes = pa.array([99, 4, None, 6, 25, 0, 9, 2]).slice(1)
    assert [chunk.to_pylist() for chunk in slice_batch(sizes, sizes, 10)] == [
        [4, None, 6],
        [25],
        [0, 9],
        [2],
    ]
    assert not list(slice_batch(sizes[:0], sizes[:0], 10))


def test_live_polls_are_scored_in_bounded_memory(spark, tmp_path, memory_growth):
    input_dir = write_tables(
        tmp_path, feed_polls=[POLL], vehicle_reports=[make_report()]
    )
    assert [
        row.density
        for row in streams.stream_score_against_history(spark, input_dir).collect()
    ] == [1] * 20
    assert memory_growth() < 1.5


def test_archived_polls_are_decoded_in_bounded_memory(spark, tmp_path, memory_growth):
    assert (
        feeds.decode_feed_protobuf(
            spark, write_tables(tmp_path, feed_polls=[POLL])
        ).count()
        == 20
    )
    assert memory_growth() < 1.5


def test_reports_keep_poll_id_across_slices(spark):
    lengths = [100_000, 10, None, 400_000, 100_000, 100_000, None, 100_000]
    polls = [
        make_vehicle_poll(
            poll_id,
            MONDAY,
            length and snapshot(make_report(str(poll_id), vehicle_label="x" * length)),
        )
        for poll_id, length in enumerate(lengths)
    ]
    decoded = decode_feed_protobuf(
        frame(spark, "feed_polls", polls).coalesce(1), vehicle_feed_layout()
    )
    actual = sorted(
        decoded.select("poll_id", "vehicle_id", F.length("vehicle_label")).collect()
    )
    assert actual == [
        (poll_id, str(poll_id), length)
        for poll_id, length in enumerate(lengths)
        if length
    ]


def make_fleet_poll(poll_id, num_vehicles):
    return make_vehicle_poll(
        poll_id,
        MONDAY,
        snapshot(*[make_report(f"bus {n}") for n in range(num_vehicles)]),
    )


def test_large_poll_is_not_fully_materialized_as_python_objects(spark, monkeypatch):
    decoders, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: decoders.append(func)
        or arrow_udf(return_type)(func),
    )
    decode_feed_protobuf(frame(spark, "feed_polls", [POLL]), vehicle_feed_layout())
    payload = make_fleet_poll(1, 20_000)["payload"]
    batch = pa.array([payload])
    tracemalloc.start()
    try:
        (decoded,) = decoders[-1](iter([batch]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(decoded[0]["entity"]) == 20_000
    assert peak_bytes < 4 * len(payload)


def test_large_poll_is_fully_decoded_in_order_or_dropped_if_corrupt(spark):
    large_poll = make_fleet_poll(1, 6_500)
    assert len(large_poll["payload"]) > 256 << 10
    # Synthetic corrupt payloads: one truncated, one with invalid UTF-8 in the last vehicle ID.
    corrupt_payloads = [
        large_poll["payload"][:-1],
        large_poll["payload"].replace(b"bus 6499", b"bus\xff6499"),
    ]
    polls = [
        large_poll,
        make_fleet_poll(2, 3),
        *(
            {**large_poll, "poll_id": 3, "payload": payload}
            for payload in corrupt_payloads
        ),
    ]
    rows = decode_feed_protobuf(
        frame(spark, "feed_polls", polls).coalesce(1), vehicle_feed_layout()
    ).collect()
    expected = [
        (poll_id, n + 1, f"bus {n}")
        for poll_id, num_vehicles in [(1, 6_500), (2, 3)]
        for n in range(num_vehicles)
    ]
    assert [(row.poll_id, row.entity_no, row.vehicle_id) for row in rows] == expected
    assert [row[1:] for row in rows[:3]] == [row[1:] for row in rows[-3:]]
