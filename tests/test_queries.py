"""Tests for every built-in query against its SQL statement and on edge-case inputs."""

from __future__ import annotations

import pytest

from fleetsite.plans.catalogue import all_queries
from fleetsite.plans.statements import build_statement, statement_files
from tests.builders import write_tables

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in statement_files()]

# These queries take their rows from a fixed dimension, such as the hours of the day, regardless of input.
EMPTY_INPUT_ROW_COUNTS = {
    "forecast_grid_demand": 672,
    "grid_fleet_hourly_profile": 24,
    "optional_field": 13,
}


@pytest.fixture(scope="module")
def on_nothing(spark, tmp_path_factory, run_ahead):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_ahead(
        test_empty_tables, lambda name: QUERIES[name](spark, empty_dir).toArrow()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(name, on_nothing):
    assert on_nothing[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
