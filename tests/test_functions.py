"""Tests for column expressions."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from fleetsite.functions import documents, epochs, geo, names
from fleetsite.functions.numeric import round_half_away
from fleetsite.functions.scores import Weights, ev_viability_prob
from fleetsite.functions.speed import speed_kmh
from tests.compare import as_tuples


def evaluate(spark, column, values):
    """Evaluate ``column`` on a DataFrame whose ``value`` column holds ``values``."""
    result_df = spark.createDataFrame(pa.table({"value": values})).select(column)
    return [row[0] for row in as_tuples(result_df)]


ties = st.integers(-180_000, 180_000).map(
    lambda thousandths: (thousandths * 10 + 5) / 10_000
)
near_ties = ties | st.builds(
    math.nextafter, ties, st.sampled_from([-math.inf, math.inf])
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(near_ties | st.floats(-1e9, 1e9), min_size=100, max_size=200))
def test_rounding_matches_decimal_half_up(spark, values):
    expected = [
        float(Decimal(repr(value)).quantize(Decimal("0.001"), ROUND_HALF_UP))
        for value in values
    ]
    assert evaluate(spark, round_half_away("value", 3), values) == expected


def test_rounding_preserves_special_values_and_normalises_negative_zero(spark):
    actual = evaluate(
        spark,
        geo.geo_bin("value"),
        [None, math.nan, -math.inf, 1e300, -0.0001, -8.0025],
    )
    assert list(map(repr, actual)) == ["None", "nan", "-inf", "1e+300", "0.0", "-8.003"]


def test_speed_converts_to_kmh(spark):
    assert evaluate(spark, speed_kmh("value"), [10.0, -0.001, 6.9444447, None]) == [
        36.0,
        0.0,
        25.0,
        None,
    ]


def test_out_of_range_epochs_are_null(spark):
    values = [-1, 0, epochs.MAX_EPOCH, epochs.MAX_EPOCH + 1, 2**63 - 1]
    timestamps = [
        None,
        datetime(1970, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
        None,
        None,
    ]
    assert evaluate(spark, epochs.epoch_to_timestamp("value"), values) == timestamps
    assert evaluate(spark, epochs.hour_of_day("value"), values) == [
        None,
        0,
        23,
        None,
        None,
    ]


def test_local_hour_repeats_when_dst_ends(spark):
    dst_end = 1_729_990_800
    values = [dst_end - 1800, dst_end + 1800, dst_end + 5400]
    assert evaluate(spark, epochs.hour_of_day("value", "Europe/Dublin"), values) == [
        1,
        1,
        2,
    ]


def test_snapshot_names_use_utc_and_round_trip(spark):
    name = names.snapshot_name(names.GRID_PREFIX, col("value").cast("timestamp_ntz"))
    times = ["2024-03-10 02:30:59.999999"]
    assert evaluate(spark, name, times) == ["grid_demand_20240310_023059.json"]
    parsed_times = evaluate(
        spark, names.parse_capture_time(names.GRID_PREFIX, name), times
    )
    assert parsed_times == [datetime(2024, 3, 10, 2, 30, 59)]


def test_invalid_snapshot_names_have_null_capture_time(spark):
    invalid_suffixes = [
        "20230229_000000.json",
        "20240101_000060.json",
        "20240101_000000.json\n",
        "20240101.json",
    ]
    column = names.parse_capture_time(names.GRID_PREFIX, "value")
    assert evaluate(
        spark, column, [f"grid_demand_{suffix}" for suffix in invalid_suffixes]
    ) == [None] * len(invalid_suffixes)


def test_json_kind_accepts_exactly_one_value(spark):
    # The malformed inputs are synthetic.
    malformed = [
        None,
        "",
        "{",
        "{}{}",
        "{},{}",
        "1]",
        '1,{"_seal":0}]',
        "NaN",
        "{'a':1}",
        "[1,]",
        "01",
        '"\t"',
    ]
    valid = {
        '\n{"a":1,"a":2} ': "object",
        "[]": "array",
        '""': "string",
        "-0.1": "number",
    }
    valid |= {"false": "boolean", "null": "null"}
    actual = evaluate(spark, documents.json_kind("value"), [*malformed, *valid])
    assert actual == [None] * len(malformed) + list(valid.values())


def test_great_circle_distances(spark):
    coordinates = [[0.0, 1.0], [0.0, 180.0], [90.0, 77.0], [0.0, 0.0], [None, 0.0]]
    metres = geo.distance_m(lit(0.0), lit(0.0), col("value")[0], col("value")[1])
    degree_m = math.pi * geo.EARTH_RADIUS_M / 180
    assert evaluate(spark, metres, coordinates) == pytest.approx(
        [degree_m, 180 * degree_m, 90 * degree_m, 0, None]
    )


def test_lattice_ids_preserve_order_and_round_trip(spark):
    coordinates = [
        [-90.0, -180.0],
        [-0.001, 180.0],
        [0.0, -180.0],
        [53.349, -6.261],
        [90.0, 180.0],
    ]
    id_column = geo.lattice_id(col("value")[0], col("value")[1])
    lattice_ids = evaluate(spark, id_column, coordinates)
    assert lattice_ids == sorted(set(lattice_ids))
    assert (
        evaluate(spark, array(*geo.lattice_position(id_column)), coordinates)
        == coordinates
    )


def test_viability_is_capped_and_propagates_null(spark):
    column = ev_viability_prob("value", lit(1.0), Weights(density=0.9, trust=0.3))
    assert evaluate(spark, column, [0.5, 1.0, None]) == [0.75, 1.0, None]
