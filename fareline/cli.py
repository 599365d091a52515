"""The command line: ``python -m fareline <command>``, or the same through ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from fareline.filesystem import FileSystem
from fareline.operators.column_types import MisfitError
from fareline.operators.labels import build_default_labels
from fareline.plans.archive import archive_folder
from fareline.plans.compaction import compact_by_month, describe_layout
from fareline.plans.daily import RETRY_DELAY, RunInProgressError, run_daily_load
from fareline.plans.dashboard import refresh_dashboard, refresh_from_table
from fareline.plans.history import deduplicate_history
from fareline.plans.load import TripLoad
from fareline.registry import get_all_queries
from fareline.session import build_session, changed_settings
from fareline.sinks.catalog_table import CatalogTable
from fareline.sinks.datasets import publish_parquet
from fareline.sources.tables import TRIP_TABLE_SETTING, stream_trips
from fareline.sources.text_files import NoRawFilesError, measure_raw_files
from fareline.streaming import charts, live_demand
from fareline.streaming.ingest import drop_repeated_trips, ingest_new_files

_STREAMING_JOBS = {
    "revenue": lambda trips, *rest: charts.track_revenue(
        trips, build_default_labels(trips.sparkSession), *rest
    ),
    "daily-trips": charts.track_daily_trips,
    "distinct-trips": drop_repeated_trips,
    "sliding-demand": live_demand.track_sliding_demand,
    "busy-spells": live_demand.track_busy_spells,
}


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(arguments)
    try:
        options.command(options)
    except (NoRawFilesError, RunInProgressError, MisfitError, FileExistsError) as error:
        raise SystemExit(f"fareline: {error}") from error


def _check(options: argparse.Namespace) -> None:
    """List the raw files that a load would read, and fail if there are none."""
    for file in (
        measure_raw_files(build_session(), options.input)
        .orderBy("file_name")
        .toLocalIterator()
    ):
        print(json.dumps(file.asDict()))


def _load(options: argparse.Namespace) -> None:
    """Load all matching files into a Parquet dataset and a table."""
    print(json.dumps(_build_trip_load(options).run(options.run_id)._asdict()))


def _daily(options: argparse.Namespace) -> None:
    """Run the load for a day, one run at a time and with one retry."""
    report = run_daily_load(
        _build_trip_load(options),
        options.day,
        retry_delay=timedelta(seconds=options.retry_delay),
    )
    print(json.dumps(report._asdict()))


def _ingest(options: argparse.Namespace) -> None:
    """Load only the files that earlier calls have not seen."""
    stream = ingest_new_files(
        build_session(),
        options.folder,
        options.output,
        options.checkpoint,
        every=options.every,
    )
    stream.awaitTermination()


def _archive(options: argparse.Namespace) -> None:
    """Store a folder of raw files as the tables of files and lines that merges, gates and checks read."""
    archive_folder(build_session(), options.folder, options.output)


def _stream(options: argparse.Namespace) -> None:
    """Keep a chart or table current from the new files of stored trips."""
    trips = stream_trips(build_session(), _resolve_trips_path(options))
    _STREAMING_JOBS[options.job](
        trips, options.output, options.checkpoint, options.every
    ).awaitTermination()


def _repair(options: argparse.Namespace) -> None:
    """Write a copy of stored trips that has each trip once."""
    deduplicate_history(
        build_session().read.parquet(_resolve_trips_path(options)), options.output
    )


def _compact(options: argparse.Namespace) -> None:
    """Rewrite a trip history as few large files by pickup month."""
    spark = build_session()
    folder, _, name = FileSystem(spark).qualify(options.trips).rpartition("/")
    for month in (
        describe_layout(compact_by_month(spark, folder, name))
        .orderBy("month_start")
        .collect()
    ):
        print(json.dumps(month.asDict(), default=str))


def _dashboard(options: argparse.Namespace) -> None:
    """Rebuild the three chart tables from stored trips."""
    spark = build_session()
    labels = (
        spark.read.parquet(options.labels)
        if options.labels
        else build_default_labels(spark)
    )
    if options.table:
        refresh_from_table(_get_or_register_table(options).name, labels, options.output)
    else:
        refresh_dashboard(
            spark.read.parquet(_resolve_trips_path(options)), labels, options.output
        )


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder, or over a table of trips."""
    if not (options.data or options.table):
        raise SystemExit("fareline: give --data, --table or both")
    spark = build_session()
    with changed_settings(
        spark,
        (
            {TRIP_TABLE_SETTING: _get_or_register_table(options).name}
            if options.table
            else {}
        ),
    ):
        result = get_all_queries()[options.name](spark, options.data or ".")
    if options.output:
        publish_parquet(result, options.output)
    else:
        result.show(options.rows, truncate=False)


def _list(_: argparse.Namespace) -> None:
    """Name the ready-made queries."""
    for name, query in get_all_queries().items():
        print(f"{name:30} {inspect.getdoc(query)}")


def _get_or_register_table(options: argparse.Namespace) -> CatalogTable:
    """The table ``--table``. If the catalog has forgotten it, it is registered again from the files at ``--trips``."""
    table = CatalogTable(build_session(), options.table, options.trips)
    if not (
        table.attach() if options.trips else table.spark.catalog.tableExists(table.name)
    ):
        raise SystemExit(
            f"fareline: the catalog has no table {table.name}; say with --trips where its files are"
        )
    return table


def _resolve_trips_path(options: argparse.Namespace) -> str:
    """The folder of ``--table``, or else ``--trips``."""
    if not (options.table or options.trips):
        raise SystemExit("fareline: give --table, --trips or both")
    return (
        _get_or_register_table(options).stored_at() if options.table else options.trips
    )


def _build_trip_load(options: argparse.Namespace) -> TripLoad:
    return TripLoad(
        build_session(),
        options.input,
        options.output,
        options.table,
        options.table_location,
        detect_types=options.detect_types,
        debug_dump=not options.no_dump,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fareline", description="Load, clean, store and analyse cab trip records."
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Callable[[argparse.Namespace], None]) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        return added

    check, load, daily, ingest, archive = map(
        add, (_check, _load, _daily, _ingest, _archive)
    )
    stream, repair, compact, dashboard, query = map(
        add, (_stream, _repair, _compact, _dashboard, _query)
    )
    add(_list)

    for subparser in (check, load, daily):
        subparser.add_argument(
            "--input",
            required=True,
            help="glob of the raw files, such as 'landing/*.csv'",
        )
    for subparser in (load, daily):
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the dataset, the rejects and the dump",
        )
        subparser.add_argument(
            "--table", required=True, help="name of the table to append to"
        )
        subparser.add_argument(
            "--table-location",
            help="where the table is stored, by default inside the output",
        )
        subparser.add_argument(
            "--no-dump", action="store_true", help="skip the JSON dump of all records"
        )
    load.add_argument(
        "--keep-text",
        dest="detect_types",
        action="store_false",
        help="store times as text",
    )
    daily.add_argument(
        "--detect-types",
        action="store_true",
        help="store times as timestamps if all are valid",
    )
    load.add_argument(
        "--run-id", help="name of the run; repeat it to resume a run that stopped"
    )
    daily.add_argument(
        "--day",
        type=date.fromisoformat,
        default=date.today(),
        help="day of the run, by default today",
    )
    daily.add_argument(
        "--retry-delay",
        type=float,
        default=RETRY_DELAY.total_seconds(),
        help="in seconds",
    )

    ingest.add_argument(
        "--folder", required=True, help="folder in which the *.csv files land"
    )
    ingest.add_argument(
        "--output", required=True, help="folder for the records and the rejects"
    )
    archive.add_argument("--folder", required=True, help="folder of raw files")
    archive.add_argument(
        "--output", required=True, help="data folder for the two tables"
    )
    compact.add_argument(
        "--trips", required=True, help="Parquet folder of trips with their load_date"
    )
    stream.add_argument("job", choices=_STREAMING_JOBS)
    for subparser in (stream, repair, dashboard, query):
        subparser.add_argument(
            "--table",
            help="name of a table of trips, such as the one that the load fills",
        )
        subparser.add_argument(
            "--trips",
            help="Parquet folder of trips, or of a table that the catalog has forgotten",
        )
    for subparser in (stream, repair):
        subparser.add_argument("--output", required=True, help="folder for the result")
    for subparser in (ingest, stream):
        subparser.add_argument(
            "--checkpoint", required=True, help="folder that remembers the files seen"
        )
        subparser.add_argument(
            "--every",
            help="keep running and look for files at this interval, such as '5 minutes'",
        )

    dashboard.add_argument(
        "--labels",
        help="Parquet table of payment labels, by default the standard three",
    )
    dashboard.add_argument(
        "--output", required=True, help="folder for the chart tables"
    )

    query.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="name",
        help="see the list command",
    )
    query.add_argument(
        "--data",
        help="folder with the Parquet tables, of which --table replaces the trips",
    )
    query.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are printed",
    )
    query.add_argument("--rows", type=int, default=20, help="number of rows to print")
    return parser
