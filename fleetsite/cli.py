"""The command line: land the feeds, rebuild the result tables, and list or run queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import groupby

from pyspark.sql import SparkSession

from fleetsite.functions.scores import TRUST_RULES, Weights
from fleetsite.jobs.results import WRITE_MODES, TableStore, transform_and_load
from fleetsite.operators.density import DEFAULT_SCORING, Scoring
from fleetsite.plans.catalogue import all_queries
from fleetsite.session import start_session
from fleetsite.sinks.jdbc import SETTINGS_PREFIX, configured_database
from fleetsite.sinks.landing import VEHICLES, LandingZone
from fleetsite.sinks.parquet import ParquetStore
from fleetsite.sources.protobuf import vehicle_feed_layout
from fleetsite.sources.tables import read_table_stream
from fleetsite.streaming.control import await_all
from fleetsite.streaming.intake import stream_both_feeds
from fleetsite.workspace import scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Exceptions propagate, so a scheduler sees a non-zero exit code on failure."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetsite").setLevel(logging.INFO)
    spark = spark or start_session()
    with scratch_scope(spark):
        arguments.run(spark, arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetsite", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")

    scoring_opts, lake_opts, target_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    scoring_opts.add_argument(
        "--zone", help="time zone of hour_of_day, such as Europe/Dublin; UTC by default"
    )
    scoring_opts.add_argument(
        "--places", type=int, help="decimals of a cell's coordinates; 3 by default"
    )
    rule_names = tuple(rule.name.upper() for rule in TRUST_RULES)
    scoring_opts.add_argument(
        "--penalties",
        type=float,
        nargs=len(rule_names),
        metavar=rule_names,
        help="trust lost per fault",
    )
    scoring_opts.add_argument(
        "--weights",
        type=float,
        nargs=2,
        metavar=("DENSITY", "TRUST"),
        help="parts of viability",
    )
    lake_opts.add_argument(
        "--data",
        required=True,
        help="folder with feed_polls.parquet/ and grid_polls.parquet/",
    )
    lake_opts.add_argument(
        "--lake",
        required=True,
        help="folder for raw/vehicles, raw/grid and the poll logs",
    )
    target_opts.add_argument("--mode", required=True, choices=WRITE_MODES)
    target_opts.add_argument(
        "--parquet", help=f"write here, and not to the database at {SETTINGS_PREFIX}url"
    )

    query_parser = subparsers.add_parser(
        "query", parents=[scoring_opts], help="run one query over a data folder"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    query_parser.add_argument(
        "--save", help="new Parquet folder for the result; without it, show some rows"
    )
    query_parser.add_argument(
        "--output", help="folder in which to keep the tables that the query stores"
    )
    query_parser.set_defaults(run=_run_query)

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[lake_opts], help="land the polls of both feeds that are new"
    )
    ingest_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, for example every '65 seconds'",
    )
    ingest_parser.set_defaults(run=_ingest)

    transform_parser = subparsers.add_parser(
        "transform",
        parents=[target_opts, scoring_opts],
        help="rebuild the three result tables",
    )
    transform_parser.add_argument(
        "--raw", required=True, help="folder of vehicle snapshots, *.json"
    )
    transform_parser.set_defaults(run=_transform)

    run_parser = subparsers.add_parser(
        "run",
        parents=[lake_opts, target_opts, scoring_opts],
        help="ingest, then transform the lake",
    )
    run_parser.set_defaults(run=_ingest_then_transform, every=None)
    return parser


def _scoring_from_args(arguments: argparse.Namespace) -> Scoring:
    penalties = arguments.penalties or [rule.penalty for rule in TRUST_RULES]
    overrides = {
        "zone": arguments.zone,
        "places": arguments.places,
        "rules": tuple(
            replace(rule, penalty=penalty)
            for rule, penalty in zip(TRUST_RULES, penalties)
        ),
        "weights": arguments.weights and Weights(*arguments.weights),
    }
    return Scoring(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _list_queries() -> None:
    for module, queries in groupby(
        all_queries().values(), key=lambda query: query.__module__
    ):
        print(f"\n{module}")
        for query in queries:
            print(f"  {query.__name__:<30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = all_queries()[arguments.name]
    options = {"output": arguments.output} if arguments.output else {}
    if (scoring := _scoring_from_args(arguments)) != DEFAULT_SCORING:
        options["scoring"] = scoring
    if unsupported := options.keys() - inspect.signature(query).parameters:
        raise SystemExit(
            f"{arguments.name} takes no {' and no '.join(sorted(unsupported))} options"
        )
    result_df = query(spark, arguments.data, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show()


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    poll_streams = [
        read_table_stream(spark, arguments.data, name)
        for name in ("feed_polls", "grid_polls")
    ]
    await_all(
        *stream_both_feeds(
            *poll_streams, vehicle_feed_layout(), arguments.lake, arguments.every
        )
    )


def _transform(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = transform_and_load(
        spark,
        arguments.raw,
        _create_table_store(spark, arguments),
        arguments.mode,
        _scoring_from_args(arguments),
    )
    for table, row_count in result.row_counts.items():
        print(f"{table}: {row_count} rows")


def _ingest_then_transform(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _create_table_store(spark, arguments)
    _ingest(spark, arguments)
    _transform(
        spark,
        argparse.Namespace(
            **vars(arguments), raw=LandingZone.under(arguments.lake, VEHICLES).folder
        ),
    )


def _create_table_store(
    spark: SparkSession, arguments: argparse.Namespace
) -> TableStore:
    store = (
        ParquetStore(arguments.parquet)
        if arguments.parquet
        else configured_database(spark)
    )
    if store is None:
        raise SystemExit(f"Give --parquet, or set {SETTINGS_PREFIX}url")
    return store
