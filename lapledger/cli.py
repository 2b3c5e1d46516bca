"""The command line: one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.analytics import queries as analytics
from lapledger.fantasy import queries as fantasy
from lapledger.models import queries as models
from lapledger.plans import queries as plans
from lapledger.plans.corrections import apply_corrections
from lapledger.plans.duplicates import MERGE_MAP_TABLE, merge_duplicate_drivers
from lapledger.plans.extract import (
    RAW_TABLE,
    append_raw,
    extract_round,
    extract_seasons,
)
from lapledger.plans.reports import REPORT_SEASONS
from lapledger.plans.warehouse import Warehouse
from lapledger.quality import queries as quality
from lapledger.quality import tracing
from lapledger.runtime.session import build_session
from lapledger.sources.landing import read_landed
from lapledger.sources.tables import SourceFolder
from lapledger.streaming import queries as streaming
from lapledger.streaming.feed import follow_feed
from lapledger.streaming.job import read_file_stream

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, tracing, analytics, fantasy, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _import(warehouse: Warehouse, options: Namespace) -> None:
    """Take over the tables of a source folder, and create the missing ones."""
    warehouse.import_tables(SourceFolder(warehouse.spark, options.source))


def _extract(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Append landed files to the raw table: scheduled seasons, one stamped round, or all there is."""
    landed = read_landed(
        warehouse.spark, options.landing, options.seasons or None, options.round
    )
    if not options.seasons:
        return append_raw(warehouse.raw, landed)
    if options.round is not None:
        return extract_round(warehouse.raw, landed, options.seasons, options.round)
    return extract_seasons(
        warehouse.raw, landed, warehouse.raw["event_schedule"], options.seasons
    )


def _load(warehouse: Warehouse, options: Namespace) -> None:
    """Add what is new in the raw table to the normalized tables."""
    warehouse.load_raw_table(options.only_new, options.run_name)


def _follow(warehouse: Warehouse, options: Namespace) -> None:
    """Keep the raw and the normalized tables current while raw Parquet files arrive in a folder."""
    arrivals = read_file_stream(warehouse.spark, RAW_TABLE, options.arrivals)
    job = follow_feed(arrivals, warehouse)
    job.start(warehouse.raw, options.checkpoint, options.every).awaitTermination()


def _correct(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Replace stored results by the feed's newest versions."""
    return apply_corrections(warehouse.oltp, warehouse.raw[RAW_TABLE])


def _merge(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Fold drivers of one nationality and nearly the same name into the one with the lowest id."""
    return merge_duplicate_drivers(warehouse.oltp)[MERGE_MAP_TABLE]


def _rebuild(warehouse: Warehouse, options: Namespace) -> None:
    """Rewrite the star and the report datasets."""
    warehouse.rebuild(
        tuple(options.report_seasons), options.drivers, options.incremental
    )


def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Load, then rebuild."""
    _load(warehouse, options)
    _rebuild(warehouse, options)


def _sql(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run Spark SQL on the raw, normalized and star tables, the views and the reports."""
    warehouse.attach()
    return warehouse.spark.sql(options.statement)


def _tidy(warehouse: Warehouse, options: Namespace) -> None:
    """Compact scattered tables, and list the folders that no table uses any more."""
    stores = (
        warehouse.raw,
        warehouse.oltp,
        warehouse.external,
        warehouse.olap,
        warehouse.reports,
    )
    for store in stores:
        tables = store.snapshot().tables
        if scattered := [
            name for name in tables if tables[name].fragments > options.folders
        ]:
            store.compact(scattered)
    warehouse.refile_results()
    for store in stores:
        for folder in store.unused_folders():
            print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lapledger", description="A motor-racing results warehouse."
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(job: Callable) -> ArgumentParser:
        subparser = commands.add_parser(job.__name__.lstrip("_"), help=job.__doc__)
        subparser.add_argument("warehouse", help="the warehouse's root folder")
        subparser.set_defaults(job=job)
        return subparser

    command(_import).add_argument("source", help="a folder of <table>.parquet")

    extract = command(_extract)
    extract.add_argument("landing", help="the folder of landed result files")
    extract.add_argument("seasons", type=int, nargs="*")
    extract.add_argument("--round", type=int)

    loading = command(_load)
    rebuilding = command(_rebuild)
    refresh = command(_refresh)
    for subparser in (loading, refresh):
        subparser.add_argument(
            "--run-name", help="resume a stopped load of the same name"
        )
        subparser.add_argument(
            "--only-new", action="store_true", help="skip loaded extracts"
        )
    for subparser in (rebuilding, refresh):
        subparser.add_argument(
            "--report-seasons", type=int, nargs=2, default=REPORT_SEASONS
        )
        subparser.add_argument(
            "--drivers", nargs="+", help="the names on the form chart"
        )
        subparser.add_argument(
            "--incremental",
            action="store_true",
            help="rewrite only the changed seasons of the fact",
        )

    follow = command(_follow)
    follow.add_argument("arrivals")
    follow.add_argument("checkpoint")
    follow.add_argument(
        "--every", help="such as '1 minute'; by default, catch up and stop"
    )

    command(_correct)
    command(_merge)
    command(_sql).add_argument("statement")
    command(_tidy).add_argument(
        "--folders", type=int, default=200, help="compact above this many"
    )

    query = commands.add_parser("query", help="Run a ready-made query.")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "source", help="a warehouse's root, or a folder of <table>.parquet"
    )
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand, and show or write its result if it has one."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("lapledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if options.command == "query":
        result = QUERIES[options.name](spark, options.source)
    else:
        result = options.job(Warehouse(spark, options.warehouse), options)

    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
