"""Build, update and query a lakehouse of taxi trips, currency rates and GDP."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.analytics.dashboard import export_dashboard
from meterlake.analytics.estimates import build_route_sketches
from meterlake.jobs import JOBS, STORED_REPORTS, parse_parameters, run_stored_report
from meterlake.plans import (
    bronze,
    deliveries,
    dimensions,
    economy_mart,
    gold,
    history,
    incremental,
    layouts,
    rate_updates,
    refresh,
    silver,
    tables,
)
from meterlake.plans.run import DEFAULT_AS_OF, DEFAULT_CALENDAR, RunContext
from meterlake.plans.trip_rules import VALIDATED_COLUMNS
from meterlake.quality.reconciliation import reconcile
from meterlake.quality.trips import build_quarantine
from meterlake.session import build_session
from meterlake.sources import schemas
from meterlake.sources.lakehouse import DEFAULT_FORMAT, Lakehouse
from meterlake.sources.raw import RawInputs
from meterlake.streaming import rates as rate_streams
from meterlake.streaming import trips as trip_streams
from meterlake.streaming.arrivals import read_file_stream

_RUNS = {
    "refresh": refresh.run_full_refresh,
    "resume": refresh.resume_refresh,
    "update": incremental.run_incremental_load,
    "bronze": bronze.run_bronze,
    "silver": silver.run_silver,
    "gold": gold.run_gold,
}
_STEPS = {
    **{table.name: step for table, step in refresh.STEPS.items()},
    tables.SILVER_TRIPS_ALL.name: layouts.build_unified_trips,
    tables.QUARANTINE_TRIPS.name: build_quarantine,
    tables.FX_HISTORY.name: history.build_fx_history,
    tables.GDP_HISTORY.name: history.build_gdp_history,
    tables.DIM_ZONE.name: dimensions.build_dim_zone,
    tables.DIM_CURRENCY.name: dimensions.build_dim_currency,
    tables.DIM_GDP_COUNTRY.name: dimensions.build_dim_gdp_country,
    tables.FACT_GDP.name: economy_mart.build_gdp_fact,
    tables.FACT_FX.name: economy_mart.build_rate_fact,
    tables.ROUTE_SKETCHES.name: build_route_sketches,
}
# Maps each streaming target table to its source file schema and the function that starts its query.
_STREAMS = {
    trip_streams.LIVE_TRIPS.name: (schemas.TRIPS, trip_streams.start_silver_trips),
    trip_streams.LIVE_RECORDS.name: (
        schemas.TRIPS,
        trip_streams.start_distinct_records,
    ),
    trip_streams.LIVE_FACT.name: (schemas.TRIPS, trip_streams.start_daily_fact),
    trip_streams.LIVE_DEMAND.name: (schemas.TRIPS, trip_streams.start_zone_demand),
    trip_streams.LIVE_REVENUE.name: (schemas.TRIPS, trip_streams.start_hourly_revenue),
    rate_streams.LIVE_RATE_BOARD.name: (
        schemas.FX_DOWNLOADS,
        rate_streams.start_rate_board,
    ),
}

Command = Callable[[Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its result or write it to ``--output``. Exceptions propagate to the caller."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(options.log_level)
    result = options.command(options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)


def _build(options: Namespace) -> None:
    """Rebuild individual tables in the order given."""
    run = _create_run(options)
    for name in options.tables:
        _STEPS[name](run)


def _load_trips(options: Namespace) -> DataFrame:
    """Load monthly trip files through all layers. A redelivered file overwrites only its own rows."""
    run = _create_run(options)
    if options.any_vintage:
        trips = deliveries.read_trip_files(
            run.lake.spark, options.input, required=VALIDATED_COLUMNS
        )
    else:
        trips = run.inputs.trips_of(options.months)
    return deliveries.update_trips(run, trips, options.months)


def _restate(options: Namespace) -> DataFrame:
    """Replace a stored delivery with the corrected files in --input and show the fact table before and after."""
    return deliveries.restate_delivery(
        _create_run(options), options.input, options.month
    )


def _load_rates(options: Namespace) -> DataFrame:
    """Merge rate downloads into the stored rate tables, drop expired days, and list the days that changed."""
    return rate_updates.update_rates(_create_run(options), options.since)


def _tables(options: Namespace) -> DataFrame:
    """Report row counts for the stored tables and list any missing core tables."""
    expected_tables = [
        table
        for table in refresh.LAYER_BY_TABLE
        if table.name.startswith(options.prefix)
    ]
    return bronze.check_tables(
        _create_lakehouse(options), options.prefix, expected_tables
    )


def _reconcile(options: Namespace) -> DataFrame:
    """Reconcile monthly trip counts and revenue across the bronze, silver and gold layers."""
    return reconcile(_create_lakehouse(options)).orderBy("pickup_month")


def _sql(options: Namespace) -> DataFrame:
    """Run a SQL statement over the stored tables."""
    return _create_lakehouse(options).sql(options.statement, dict(options.param))


def _report(options: Namespace) -> DataFrame:
    """Run a report on the stored tables."""
    parameters = parse_parameters(STORED_REPORTS[options.name][0], dict(options.param))
    return run_stored_report(_create_lakehouse(options), options.name, **parameters)


def _dashboard(options: Namespace) -> DataFrame:
    """Export the dashboard datasets as CSV files."""
    return export_dashboard(_create_lakehouse(options), options.folder)


def _stream(options: Namespace) -> None:
    """Run a streaming query that updates a table from Parquet files arriving in a directory."""
    lake = _create_lakehouse(options)
    schema, start_query = _STREAMS[options.table]
    start_query(
        lake,
        read_file_stream(lake.spark, options.folder, schema),
        options.until_drained,
    ).awaitTermination()


def _job(options: Namespace) -> DataFrame:
    """Run a standalone job on an input directory without accessing any lakehouse."""
    job = JOBS[options.name]
    return job(
        _create_session(options),
        options.input,
        **parse_parameters(job, dict(options.param)),
    )


def _jobs(_: Namespace) -> None:
    """List the standalone jobs."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {_get_docstring_summary(job)}")


def _create_session(options: Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _create_lakehouse(options: Namespace) -> Lakehouse:
    return Lakehouse(
        _create_session(options),
        options.namespace,
        options.location,
        options.format,
        options.buckets,
    )


def _create_run(options: Namespace) -> RunContext:
    lake = _create_lakehouse(options)
    return RunContext(
        lake,
        RawInputs(lake.spark, options.input),
        options.as_of,
        tuple(options.calendar),
    )


def _build_parser() -> ArgumentParser:
    common, source, lake, period, params = _build_parent_parsers()
    parser = ArgumentParser(prog="meterlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Command,
        *parents: ArgumentParser,
        summary: str | None = None,
    ) -> ArgumentParser:
        summary = summary or _get_docstring_summary(command)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[*parents, common]
        )
        subparser.set_defaults(command=command)
        return subparser

    for name, pipeline in _RUNS.items():
        add_command(
            name,
            lambda options, pipeline=pipeline: pipeline(_create_run(options)),
            source,
            lake,
            period,
            summary=_get_docstring_summary(pipeline),
        )
    add_command("build", _build, source, lake, period).add_argument(
        "tables", nargs="+", choices=_STEPS
    )

    trips_parser = add_command("load-trips", _load_trips, source, lake, period)
    trips_parser.add_argument(
        "--months",
        nargs="+",
        type=_parse_month,
        metavar="YYYY-MM",
        help="the files to load; default: all",
    )
    trips_parser.add_argument(
        "--any-vintage",
        action="store_true",
        help="--input holds only trip files, of differing schemas",
    )

    add_command("restate", _restate, source, lake, period).add_argument(
        "month", type=_parse_month, metavar="YYYY-MM"
    )

    rates_parser = add_command("load-rates", _load_rates, source, lake, period)
    rates_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="skip downloads fetched before this time",
    )

    add_command("tables", _tables, lake).add_argument(
        "--prefix", default="", help="only tables whose name starts with this"
    )
    add_command("reconcile", _reconcile, lake)

    sql_parser = add_command("sql", _sql, lake, params)
    sql_parser.add_argument(
        "statement",
        help="may name the tables without their namespace, and hold :name markers",
    )

    report_parser = add_command("report", _report, lake, params)
    report_parser.add_argument(
        "name", choices=STORED_REPORTS, metavar="NAME", help="%(choices)s"
    )
    add_command("dashboard", _dashboard, lake).add_argument(
        "folder", help="a folder that holds no earlier export"
    )

    stream_parser = add_command("stream", _stream, lake)
    stream_parser.add_argument("table", choices=_STREAMS)
    stream_parser.add_argument("folder", help="where the files arrive")
    stream_parser.add_argument(
        "--until-drained",
        action="store_true",
        help="stop once all present files are consumed",
    )

    job_parser = add_command("job", _job, source, params)
    job_parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="as listed by 'meterlake jobs'"
    )
    add_command("jobs", _jobs)
    return parser


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    common, source, lake, period, params = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "--master",
        help="the Spark master; default: as given to spark-submit, else this machine",
    )
    common.add_argument(
        "--conf",
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common.add_argument(
        "--log-level", choices=["DEBUG", "INFO", "WARNING"], default="INFO"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    common.add_argument(
        "--output", help="write the whole result as Parquet to this new folder instead"
    )
    source.add_argument("--input", required=True, help="the folder of the raw inputs")
    lake.add_argument(
        "--namespace",
        default="meterlake",
        help="the catalog namespace; default: %(default)s",
    )
    lake.add_argument(
        "--location",
        help="the folder of the tables; default: below spark.sql.warehouse.dir",
    )
    lake.add_argument(
        "--format",
        default=DEFAULT_FORMAT,
        help="the storage format; default: %(default)s",
    )
    lake.add_argument(
        "--buckets",
        type=int,
        help="into how many groups a new lakehouse splits the currency pairs",
    )
    parse_date = date.fromisoformat
    period.add_argument(
        "--as-of",
        type=parse_date,
        default=DEFAULT_AS_OF,
        help="rates are kept from a year before this day",
    )
    period.add_argument(
        "--calendar",
        type=parse_date,
        nargs=2,
        default=DEFAULT_CALENDAR,
        metavar=("FIRST", "LAST"),
    )
    params.add_argument(
        "--param",
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="NAME=VALUE",
        help="a parameter",
    )
    return common, source, lake, period, params


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} has no '='")
    return key, value
