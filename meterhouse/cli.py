"""The command line: one command per kind of job. Each shows its result or writes it to ``--output``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.catalog import JOBS, STREAMS
from meterhouse.functions.clock import DateRange
from meterhouse.plans import landing, nightly, refresh
from meterhouse.plans.stored_fact import StoredTripFact
from meterhouse.quality import profile
from meterhouse.quality.assertions import reconcile_zone_months
from meterhouse.quality.join_evidence import profile_join
from meterhouse.queries.inputs import Inputs
from meterhouse.queries.status import agg_zone_occupancy_hourly
from meterhouse.session import create_session
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources.files import Files
from meterhouse.sources.inline import create_inline_table
from meterhouse.sources.merged_table import MergedTable
from meterhouse.sources.seeds import (
    parse_boroughs,
    parse_holidays,
    read_seeds,
    validate_bands,
)
from meterhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame]


def _load_settings(spark: SparkSession, args: Namespace) -> Settings:
    settings = replace(
        DEFAULTS,
        window=DateRange(*args.window),
        calendar=DateRange(*args.calendar),
        as_of=args.as_of,
        min_plausible_seconds=args.min_seconds,
        max_plausible_mph=args.max_mph,
        bands=(
            validate_bands(read_seeds(spark, args.seeds))
            if args.seeds
            else DEFAULTS.bands
        ),
        holidays=(
            parse_holidays(Files(spark).read_text(args.holidays))
            if args.holidays
            else DEFAULTS.holidays
        ),
        boroughs=(
            parse_boroughs(Files(spark).read_text(args.boroughs))
            if args.boroughs
            else DEFAULTS.boroughs
        ),
    )
    if years := settings.years_without_holidays():
        log.warning("no holidays are listed for %s; give yours with --holidays", years)
    return settings


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    merged = MergedTable(spark, path)
    return merged.read() if merged.exists else spark.read.parquet(path)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one job by name; `list` shows them."""
    job = JOBS[args.job]
    options = {
        "warehouse_dir": args.warehouse,
        "settings": _load_settings(spark, args),
        "seeds_dir": args.seeds,
        "checked_at": args.checked_at,
        "run_times": args.checked_at and [args.checked_at],
        "restate_from": args.restate_from,
    }
    accepted = inspect.signature(job).parameters
    return job(
        spark,
        args.source,
        **{
            name: value for name, value in options.items() if value and name in accepted
        },
    )


def _nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build and test every model, resuming a stopped run."""
    settings = _load_settings(spark, args)
    return nightly.warehouse_nightly_build(
        spark,
        args.source,
        args.warehouse,
        settings,
        args.skip_dependants,
        not args.rebuild,
        args.run_at,
    )


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the latest loads into the warehouse, and update only the models that they affect."""
    inputs = Inputs(spark, args.source)
    warehouse = Warehouse(spark, args.warehouse)
    loads = args.loaded_since, args.loaded_before
    results = refresh.run_night(
        inputs,
        warehouse,
        args.run_at,
        *loads,
        _load_settings(spark, args),
        args.full_refresh,
    )
    return refresh.control_figures(spark, results)


def _land_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land the publisher's trip files in bronze."""
    return landing.land_trips(
        spark, args.drop, args.load_name, args.loaded_at, args.warehouse
    )


def _land_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land the publisher's zone lookup and carry it through to gold."""
    return landing.land_zone_lookup(
        spark, args.drop, args.load_name, args.loaded_at, args.warehouse
    )


def _open_trip_fact(spark: SparkSession, args: Namespace) -> StoredTripFact:
    table = Warehouse(spark, args.warehouse).merged(args.table)
    return StoredTripFact(
        table, Inputs(spark, args.source), _load_settings(spark, args)
    )


def _load_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the trips newer than the newest stored one to the trip fact."""
    fact = _open_trip_fact(spark, args)
    fact.load_newer(fact.inputs.records(), args.full_refresh)
    return fact.table.read()


def _merge_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the latest loads into the trip fact by key."""
    fact = _open_trip_fact(spark, args)
    fact.merge(fact.inputs.records_loaded(args.loaded_since), args.batch)
    return fact.table.read()


def _backfill_weather(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the day's weather to all rows of a loaded or merged trip fact."""
    fact = _open_trip_fact(spark, args)
    fact.backfill_weather()
    return fact.table.read()


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the published monthly zone table with fresh hourly figures."""
    published = Warehouse(spark, args.warehouse).read("agg.agg_zone_monthly")
    return reconcile_zone_months(
        published,
        agg_zone_occupancy_hourly(spark, args.source),
        DateRange(*args.window),
    )


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a live table current from the files that arrive in an inbox."""
    raw = Inputs(spark, args.source)
    warehouse = Warehouse(spark, args.warehouse)
    job = STREAMS[args.table](
        raw,
        args.inbox,
        warehouse,
        args.files_per_batch,
        args.period,
        _load_settings(spark, args),
    )
    if args.every:
        job.start(args.every).awaitTermination()
    return job.catch_up()


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the columns of any Parquet table."""
    table = profile.filter_and_select(
        _read_table(spark, args.table), args.columns, args.where
    )
    if args.top:
        return profile.get_top_values(table, args.top)
    return (
        profile.profile_table_approx(table)
        if args.approximate
        else profile.profile_table(table)
    )


def _join_evidence(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure what joining two Parquet tables would do."""
    return profile_join(
        _read_table(spark, args.left),
        _read_table(spark, args.right),
        args.left_key,
        args.right_key,
        args.where,
    )


def _row_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a warehouse's tables with their row counts."""
    return Warehouse(spark, args.warehouse).row_counts()


def _superseded(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the folders that the tables no longer use, for a retention job to expire."""
    warehouse = Warehouse(spark, args.warehouse)
    unused = [
        (name, folder)
        for name in warehouse.tables()
        for folder in warehouse.merged(name).superseded_folders()
    ]
    return create_inline_table(spark, unused, "table_name string, folder string")


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL on a warehouse, whose tables are named like core_fct_trip."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in warehouse.tables():
        view = name.replace(".", "_")
        if view in args.statement.lower():
            warehouse.read(name).createOrReplaceTempView(view)
    return spark.sql(args.statement)


def _build_source_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    day = date.fromisoformat
    options.add_argument(
        "--source",
        required=True,
        help="folder of raw tables, or several separated by commas",
    )
    for name, days in (("window", DEFAULTS.window), ("calendar", DEFAULTS.calendar)):
        options.add_argument(
            f"--{name}",
            nargs=2,
            type=day,
            default=(days.start, days.end),
            metavar=("FROM", "BEFORE"),
        )
    options.add_argument(
        "--as-of",
        type=day,
        default=DEFAULTS.as_of,
        help="day for tenure and vehicle age",
    )
    options.add_argument(
        "--min-seconds",
        type=int,
        default=DEFAULTS.min_plausible_seconds,
        help="of a plausible trip",
    )
    options.add_argument(
        "--max-mph",
        type=float,
        default=DEFAULTS.max_plausible_mph,
        help="of a plausible trip",
    )
    options.add_argument("--seeds", help="folder with your own four band lists")
    options.add_argument(
        "--holidays", help="CSV file of holiday_date,holiday_name,holiday_class"
    )
    options.add_argument(
        "--boroughs", help="CSV file of borough_name,borough_code,is_core_market"
    )
    return options


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("meterhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the jobs that `run` takes.").set_defaults(
        command=None
    )

    def add(command: Command, *parents: ArgumentParser) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        options.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        options.add_argument(
            "--show", type=int, default=50, help="number of rows to show"
        )
        options.set_defaults(command=command)
        return options

    source = _build_source_parser()
    target = ArgumentParser(add_help=False)
    target.add_argument(
        "--warehouse", required=True, help="folder of the warehouse's tables"
    )

    options = add(_run, source)
    options.add_argument("job", choices=JOBS, metavar="JOB")
    options.add_argument(
        "--warehouse", help="where published tables go; without it they aren't kept"
    )
    options.add_argument(
        "--checked-at",
        type=datetime.fromisoformat,
        help="time of a freshness check or audit",
    )
    options.add_argument(
        "--restate-from",
        type=date.fromisoformat,
        help="start of a restatement's window",
    )

    timed = ArgumentParser(add_help=False)
    timed.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="time to log tests under",
    )

    options = add(_nightly, source, target, timed)
    options.add_argument(
        "--skip-dependants", action="store_true", help="of models that fail a test"
    )
    options.add_argument(
        "--rebuild",
        action="store_true",
        help="also the models that a stopped run finished",
    )

    options = add(_refresh, source, target, timed)
    options.add_argument(
        "--loaded-since",
        type=datetime.fromisoformat,
        help="by default all loads are merged again",
    )
    options.add_argument("--loaded-before", type=datetime.fromisoformat)
    options.add_argument("--full-refresh", action="store_true")

    for command in (_land_trips, _land_zones):
        options = add(command, target)
        options.add_argument(
            "--drop", required=True, help="folder of the publisher's files"
        )
        options.add_argument("--load-name", required=True)
        options.add_argument(
            "--loaded-at", type=datetime.fromisoformat, default=datetime.now()
        )

    options = add(_load_trips, source, target)
    options.add_argument("--table", default="core.fct_trip_incremental")
    options.add_argument("--full-refresh", action="store_true")

    options = add(_merge_trips, source, target)
    options.add_argument("--table", default="core.fct_trip_merged")
    options.add_argument(
        "--batch", type=int, required=True, help="number to stamp this batch with"
    )
    options.add_argument("--loaded-since", type=datetime.fromisoformat)

    add(_backfill_weather, source, target).add_argument(
        "--table", default="core.fct_trip_merged"
    )
    add(_reconcile, source, target)

    options = add(_stream, source, target)
    options.add_argument("table", choices=STREAMS)
    options.add_argument(
        "--inbox", required=True, help="folder with one subfolder per streamed table"
    )
    options.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; by default stop once caught up",
    )
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--period", default="month", help="length of a partition: day, week or month"
    )

    options = add(_profile)
    options.add_argument("table", help="path of the table")
    options.add_argument("--columns", nargs="+")
    options.add_argument("--where", help="SQL condition on the rows")
    options.add_argument(
        "--top", type=int, help="show this many frequent values per column instead"
    )
    options.add_argument(
        "--approximate",
        action="store_true",
        help="estimate distinct counts in one pass",
    )

    options = add(_join_evidence)
    for name in ("left", "right", "left_key", "right_key"):
        options.add_argument(name)
    options.add_argument("--where", help="SQL condition on the left rows")

    add(_row_counts, target)
    add(_superseded, target)
    add(_sql, target).add_argument("statement")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(arguments)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    result = args.command(create_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)
