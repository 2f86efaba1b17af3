"""The command line: one subcommand per job, for any scheduler to call."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import database_jobs
from tallyhouse.jobs.catch_up import catch_up
from tallyhouse.jobs.daily_marts import BOTH_MARTS, publish_marts
from tallyhouse.jobs.database_jobs import DatabaseWarehouse, TableNames
from tallyhouse.jobs.export import export_in_time_order
from tallyhouse.jobs.fact_tables import FactTables, partition_facts, read_facts
from tallyhouse.jobs.file_load import load_dumps
from tallyhouse.jobs.hourly_load import load_hours, load_strict_lines
from tallyhouse.jobs.late_events import load_late_documents
from tallyhouse.jobs.retention import erase_dormant
from tallyhouse.jobs.sensor_refresh import refresh_sensor_tables
from tallyhouse.periods import HISTORY_START, Days, Hours
from tallyhouse.plans.events import FAILED
from tallyhouse.plans.facts import Facts
from tallyhouse.queries import all_queries
from tallyhouse.runtime.session import create_cluster_session
from tallyhouse.schemas import PULL_REQUEST, PUSH
from tallyhouse.sources import Source
from tallyhouse.sources.database import Database
from tallyhouse.sources.source import read_readings
from tallyhouse.streaming import Progress
from tallyhouse.streaming.documents import ingest_documents
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.tables import TARGET_FILE_BYTES

# The exit status of a load that finished but had to leave out some hours.
EXIT_PARTIAL_FAILURE = 3

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return (
        args.run(spark or create_cluster_session(f"tallyhouse {args.command}"), args)
        or 0
    )


def adopt(spark: SparkSession, args: Arguments) -> None:
    """Copy existing fact tables into the warehouse."""
    pushes = _build_source(args, args.pushes).read(spark, PUSH)
    pull_requests = _build_source(args, args.pull_requests).read(spark, PULL_REQUEST)
    partition_facts(Facts(pushes, pull_requests), _build_warehouse(spark, args))


def load(spark: SparkSession, args: Arguments) -> int:
    """Load hours of event documents into the fact tables."""
    warehouse = _build_warehouse(spark, args)
    hours = Hours(args.start, args.end)
    outcomes = (catch_up if args.resume else load_hours)(
        _build_source(args), warehouse, hours
    )
    if args.publish:
        publish_marts(read_facts(warehouse), warehouse, hours.days)
    return _exit_status(outcomes)


def load_files(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of JSON Lines dumps into the fact tables."""
    load_dumps(args.folder, _build_warehouse(spark, args))


def load_lines(spark: SparkSession, args: Arguments) -> int:
    """Load hours of raw JSON lines under the strict payload rules."""
    hours = Hours(args.start, args.end)
    return _exit_status(
        load_strict_lines(_build_source(args), _build_warehouse(spark, args), hours)
    )


def load_database(spark: SparkSession, args: Arguments) -> int:
    """Load hours of event documents into the fact tables of a relational database."""
    hours = Hours(args.start, args.end)
    return _exit_status(
        database_jobs.load_hours(
            _build_source(args), _build_database_warehouse(spark, args), hours
        )
    )


def publish_database(spark: SparkSession, args: Arguments) -> None:
    """Rebuild days of both marts in a relational database from its fact tables."""
    database_jobs.publish_marts(
        _build_database_warehouse(spark, args), _build_date_range(args)
    )


def sensors_database(spark: SparkSession, args: Arguments) -> None:
    """Refresh the cleaned readings and the extreme days in a relational database."""
    database_jobs.refresh_sensor_tables(_build_database_warehouse(spark, args))


def publish(spark: SparkSession, args: Arguments) -> None:
    """Rebuild days of both marts from the fact tables."""
    warehouse = _build_warehouse(spark, args)
    publish_marts(read_facts(warehouse), warehouse, _build_date_range(args))


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the files that hourly loads have left in days of the fact tables."""
    FactTables(_build_warehouse(spark, args)).compact(
        _build_date_range(args), args.file_bytes
    )


def erase(spark: SparkSession, args: Arguments) -> None:
    """Erase dormant accounts from the facts and both marts."""
    erase_dormant(_build_warehouse(spark, args), args.cutoff)


def absorb_late(spark: SparkSession, args: Arguments) -> None:
    """Fold late documents into the facts and rebuild the mart days they touch."""
    load_late_documents(_build_source(args), _build_warehouse(spark, args))


def stream(spark: SparkSession, args: Arguments) -> None:
    """Load the documents that have arrived since the last run."""
    progress = Progress(args.progress, args.every)
    marts = BOTH_MARTS if args.publish else ()
    ingest_documents(
        _build_source(args), _build_warehouse(spark, args), progress, marts
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Write push and pull request events in time order."""
    export_in_time_order(spark, _build_source(args), args.target)


def sensors(spark: SparkSession, args: Arguments) -> None:
    """Refresh the cleaned readings and each year's extreme days."""
    readings = read_readings(spark, _build_source(args), args.placement_column)
    refresh_sensor_tables(readings, _build_warehouse(spark, args))


def query(spark: SparkSession, args: Arguments) -> None:
    """Run one query on a data folder."""
    rows = all_queries()[args.query](spark, args.data)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    connector = argparse.ArgumentParser(add_help=False)
    connector.add_argument(
        "--format", default="parquet", help="file format or connector"
    )
    connector.add_argument(
        "--option", action="append", default=[], metavar="NAME=VALUE"
    )
    source = argparse.ArgumentParser(add_help=False, parents=[connector])
    source.add_argument(
        "--source", help="path or table of the input; a connector may need none"
    )
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    target.add_argument("--name", help="prefix of the warehouse's namespaces")
    database = argparse.ArgumentParser(add_help=False)
    database.add_argument(
        "--connection", type=Path, required=True, help='JSON file with a "url"'
    )
    database.add_argument("--table", action="append", default=[], metavar="ROLE=NAME")
    hours = argparse.ArgumentParser(add_help=False)
    hours.add_argument("--start", type=datetime.fromisoformat, default=HISTORY_START)
    hours.add_argument(
        "--end", type=datetime.fromisoformat, help="first hour not to load"
    )
    days = argparse.ArgumentParser(add_help=False)
    days.add_argument(
        "--first", type=date.fromisoformat, required=True, help="first day"
    )
    days.add_argument(
        "--last", type=date.fromisoformat, help="last day; by default the first"
    )

    parser = argparse.ArgumentParser(prog="tallyhouse")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = run.__name__.replace("_", "-")
        purpose = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(run=run)
        return added.add_argument

    argument = command(adopt, connector, target)
    argument("--pushes", required=True)
    argument("--pull-requests", required=True)

    argument = command(load, source, target, hours)
    argument(
        "--resume",
        action="store_true",
        help="keep a ledger and skip the hours it has done",
    )
    argument(
        "--publish", action="store_true", help="also publish the marts of these days"
    )

    argument = command(load_files, target)
    argument("--folder", required=True, help="folder of the dump files")

    command(load_lines, source, target, hours)
    command(publish, target, days)
    command(load_database, source, database, hours)
    command(publish_database, database, days)
    command(sensors_database, database)

    argument = command(compact, target, days)
    argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size of file to aim at",
    )

    argument = command(erase, target)
    argument(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="keep all active since then",
    )

    command(absorb_late, source, target)

    argument = command(stream, source, target)
    argument(
        "--progress",
        required=True,
        help="folder in which the stream saves its progress",
    )
    argument("--every", help="keep running and load at this interval, such as '1 hour'")
    argument("--publish", action="store_true", help="also keep both marts current")

    argument = command(export, source)
    argument("--target", required=True, help="folder for the files")

    argument = command(sensors, source, target)
    argument(
        "--placement-column", default="out_in", help="the column that says In or Out"
    )

    argument = command(query)
    argument(
        "query",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    argument("--data", required=True, help="folder with the input tables")
    argument(
        "--output", help="new folder for the result; by default its start is printed"
    )
    return parser


def _build_source(args: Arguments, path: str | None = None) -> Source:
    options = dict(option.split("=", 1) for option in args.option)
    return Source(path or args.source, args.format, options)


def _build_date_range(args: Arguments) -> Days:
    return Days(args.first, args.last or args.first)


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _build_database_warehouse(
    spark: SparkSession, args: Arguments
) -> DatabaseWarehouse:
    names = TableNames(**dict(table.split("=", 1) for table in args.table))
    return DatabaseWarehouse(
        spark, Database(**json.loads(args.connection.read_text())), names
    )


def _exit_status(outcomes: DataFrame) -> int:
    return (
        0
        if outcomes.filter(outcomes.status == FAILED).isEmpty()
        else EXIT_PARTIAL_FAILURE
    )
