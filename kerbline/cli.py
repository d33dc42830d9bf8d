"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from kerbline import schemas
from kerbline.errors import KerblineError
from kerbline.plans import landing, merges, reconcile, refresh, timetable
from kerbline.queries.catalog import all_queries
from kerbline.session import build_session
from kerbline.sources.lake import DEFAULT_NETWORK, Lake
from kerbline.sources.tables import Table
from kerbline.streaming import lake as lake_streams
from kerbline.streaming import live
from kerbline.streaming.running import TriggerConfig

log = logging.getLogger(__name__)

# Jobs whose only required argument is the lake.
_JOB_COMMANDS = {
    "positions": refresh.build_positions,
    "indicators": refresh.publish_indicators,
    "latest": refresh.publish_latest,
    "triage": landing.quarantine_documents,
    "compact": landing.compact_bronze,
    "restore": landing.restore_bronze,
    "reconcile": reconcile.reconcile_lake,
    "sign-history": merges.build_sign_history,
    "routes": timetable.load_routes,
    "stops": timetable.load_stops,
    "planned-service": timetable.build_planned_service,
    "check-timetable": timetable.check_timetable,
}

_DATED_JOB_COMMANDS = {"close-day": merges.close_day, "retire": landing.retire_bronze}

_STREAM_COMMANDS = {
    "polls": lake_streams.stream_polls,
    "positions": lake_streams.stream_positions,
    "indicators": lake_streams.stream_indicators,
    "vehicle-state": live.stream_vehicle_state,
    "new-fixes": live.stream_new_fixes,
    "sliding-fleet": live.stream_sliding_fleet,
    "vehicle-sessions": live.stream_vehicle_sessions,
    "terminal-traffic": lambda lake, trigger: live.stream_terminal_traffic(
        lake, timetable.read_timetable(lake).stops, trigger
    ),
    "next-arrivals": lambda lake, trigger: live.stream_next_arrivals(
        lake, timetable.read_timetable(lake), trigger
    ),
    "unserved-alerts": lambda lake, trigger: live.stream_unserved_alerts(
        lake, timetable.read_timetable(lake), trigger
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its counts as JSON and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{_get_doc_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    try:
        print(json.dumps(args.run(build_session(args.cores, args.memory), args)))
    except KerblineError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbline", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this many local cores, not on a cluster"
    )
    parser.add_argument(
        "--memory", default="4g", help="heap size of a local run (default: 4g)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_lake_command(
        name: str, handler: Callable, help_source: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=_get_doc_summary(help_source))
        subparser.add_argument("lake", help="root URI of the lake")
        subparser.add_argument(
            "--network", default=DEFAULT_NETWORK, help="name of its folders"
        )
        subparser.add_argument(
            "--gold-root", help="publish gold here, such as to a staging area"
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, handler, job in (
        ("refresh", _run_refresh, refresh.refresh_lake),
        ("summary", _run_summary, refresh.build_summary),
    ):
        subparser = add_lake_command(name, handler, job)
        subparser.add_argument(
            "--strict", action="store_true", help="fail on an unreadable time"
        )
    for name, job in (
        ("land", landing.land_polls),
        ("update", refresh.refresh_with_polls),
    ):
        add_lake_command(name, _ingest_polls, job).add_argument(
            "polls", help="Parquet table of polls"
        )
    for name, job in _JOB_COMMANDS.items():
        add_lake_command(name, _run_job, job)
    geocode_parser = add_lake_command(
        "addresses", _run_geocoding, timetable.geocode_stops
    )
    geocode_parser.add_argument("gazetteer", help="Parquet table of known places")
    for name, job in _DATED_JOB_COMMANDS.items():
        dated_parser = add_lake_command(name, _run_dated_job, job)
        dated_parser.add_argument(
            "date", type=datetime.date.fromisoformat, help="as yyyy-MM-dd"
        )

    stream_parser = add_lake_command("stream", _run_stream, _run_stream)
    stream_parser.add_argument("table", choices=_STREAM_COMMANDS)
    stream_parser.add_argument(
        "--drain", action="store_true", help="work off the backlog and stop"
    )
    stream_parser.add_argument(
        "--interval", default=TriggerConfig.interval, help="time between batches"
    )
    stream_parser.add_argument(
        "--max-files",
        type=int,
        default=TriggerConfig.max_files_per_batch,
        help="per batch",
    )

    query_parser = subparsers.add_parser("query", help=_get_doc_summary(_run_query))
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "data_dir", help="folder with the dataset's Parquet tables"
    )
    query_parser.add_argument(
        "--out", help="write the result to this new Parquet folder"
    )
    query_parser.set_defaults(run=_run_query)
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _create_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, args.network, args.gold_root)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> dict:
    return _JOB_COMMANDS[args.command](_create_lake(spark, args))


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    return refresh.refresh_lake(_create_lake(spark, args), strict=args.strict)


def _run_summary(spark: SparkSession, args: argparse.Namespace) -> dict:
    return refresh.build_summary(_create_lake(spark, args), strict=args.strict)


def _ingest_polls(spark: SparkSession, args: argparse.Namespace) -> dict:
    lake = _create_lake(spark, args)
    polls = Table(spark, args.polls, schemas.POLLS).read()
    if args.command == "land":
        return landing.land_polls(lake, polls).counts
    return refresh.refresh_with_polls(lake, polls)


def _run_geocoding(spark: SparkSession, args: argparse.Namespace) -> dict:
    gazetteer = Table(spark, args.gazetteer, schemas.GAZETTEER).read()
    return timetable.geocode_stops(_create_lake(spark, args), gazetteer)


def _run_dated_job(spark: SparkSession, args: argparse.Namespace) -> dict:
    return _DATED_JOB_COMMANDS[args.command](_create_lake(spark, args), args.date)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Stream new files into a table, resuming from the last checkpoint."""
    trigger = TriggerConfig(args.drain, args.interval, args.max_files)
    query = _STREAM_COMMANDS[args.table](_create_lake(spark, args), trigger)
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress.batchId}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a predefined query on a dataset directory and show or write the result."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()
    return {"query": args.name, "out": args.out}
