"""Bronze layer: ingest raw inputs into typed tables with an ingestion timestamp."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from meterlake.operators.dedup import get_latest_per_key
from meterlake.operators.frames import (
    create_arrow_dataframe,
    nan_to_null,
    count_rows_by_table,
)
from meterlake.plans.calendar import build_dim_date
from meterlake.plans.run import DEFAULT_AS_OF, RunContext, run_steps_concurrently
from meterlake.plans.tables import (
    BRONZE_FX,
    BRONZE_GDP,
    BRONZE_TRIPS,
    DIM_DATE,
    INGESTED_AT,
    RATE_KEY,
)
from meterlake.reporting import report
from meterlake.sources.fx_csv import LINE_ORDER, CURRENCY_PAIR, parse_fx_quotes
from meterlake.sources.gdp_json import parse_gdp_records
from meterlake.sources.lakehouse import Lakehouse, Table

TRAILING_YEAR = timedelta(days=365)


def get_recent_quotes(downloads: DataFrame, as_of: date) -> DataFrame:
    """Return the FX quotes dated no earlier than one year before ``as_of``."""
    return parse_fx_quotes(downloads).filter(col("date") >= as_of - TRAILING_YEAR)


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each currency pair and date, even if that quote withdraws the rate."""
    return get_latest_per_key(quotes, RATE_KEY, LINE_ORDER)


def get_recent_rates(downloads: DataFrame, as_of: date) -> DataFrame:
    """Return the trailing year's rates, deduplicated by currency pair and date, with their download metadata."""
    return get_latest_quotes(get_recent_quotes(downloads, as_of)).drop("line_no")


def load_trips(run: RunContext) -> int:
    """Load all raw trips, converting NaN to null. A schema mismatch fails the load before anything is written."""
    trips = run.stamp(nan_to_null(run.inputs.trips), INGESTED_AT)
    return run.publish(BRONZE_TRIPS, trips, sample=lambda df: df.limit(5))


def load_gdp(run: RunContext) -> int:
    """Load all GDP records, keeping the ordering columns needed to select the latest record downstream."""
    return run.publish(
        BRONZE_GDP, run.stamp(parse_gdp_records(run.inputs.gdp_responses), INGESTED_AT)
    )


def load_fx(run: RunContext) -> int:
    """Load the exchange rates for the trailing year."""
    rates = run.stamp(get_recent_rates(run.inputs.fx_downloads, run.as_of), INGESTED_AT)
    return run.publish(
        BRONZE_FX,
        rates,
        sample=lambda df: df.orderBy(desc("date"), *CURRENCY_PAIR).limit(5),
    )


STEPS = {BRONZE_TRIPS: load_trips, BRONZE_GDP: load_gdp, BRONZE_FX: load_fx}


def run_bronze(run: RunContext) -> DataFrame:
    """Load all three sources and return the source and target row counts for each table."""
    run_steps_concurrently(run, STEPS)
    sources = {
        BRONZE_TRIPS.name: run.inputs.trips,
        BRONZE_GDP.name: run.inputs.gdp_responses,
        BRONZE_FX.name: run.inputs.fx_downloads,
    }
    target_counts = count_rows_by_table(
        {table.name: run.lake.read(table) for table in STEPS}
    )
    return count_rows_by_table(sources, "source_rows").join(target_counts, "table_name")


def check_tables(lake: Lakehouse, prefix: str, expected: Iterable[Table]) -> DataFrame:
    """Count rows in the expected tables and those starting with ``prefix``. Report missing tables without raising."""
    names = sorted({*lake.table_names(prefix), *(table.name for table in expected)})
    counts = {name: _count_if_readable(lake, Table(name)) for name in names}
    rows = [
        (name, "missing" if count is None else "ok", count)
        for name, count in counts.items()
    ]
    return create_arrow_dataframe(
        lake.spark, rows, "table_name string, status string, row_count bigint"
    )


def bronze_trips_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the monthly trip files and return the bronze trips."""
    run = RunContext.open(spark, input_dir)
    load_trips(run)
    return run.lake.read(BRONZE_TRIPS).drop(INGESTED_AT)


def bronze_gdp_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse and load the statistics API responses, and return the bronze GDP records."""
    run = RunContext.open(spark, input_dir)
    load_gdp(run)
    return run.lake.read(BRONZE_GDP).select(
        "response_id", "fetched_at", "country_code", "year", "gdp_usd"
    )


def bronze_fx_load(
    spark: SparkSession, input_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Parse and load the FX downloads, and return the bronze exchange rates for the trailing year."""
    run = RunContext.open(spark, input_dir, as_of=as_of)
    load_fx(run)
    return run.lake.read(BRONZE_FX).select("date", "exchange_rate", *CURRENCY_PAIR)


def bronze_layer_run(
    spark: SparkSession,
    input_dir: str,
    namespace: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build all bronze tables and return the row count report."""
    return run_bronze(RunContext.open(spark, input_dir, namespace, as_of=as_of))


def bronze_table_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load trips, exchange rates and the date dimension, but not GDP, then check the bronze tables."""
    run = RunContext.open(spark, input_dir)
    run_steps_concurrently(
        run, {BRONZE_TRIPS: load_trips, BRONZE_FX: load_fx, DIM_DATE: build_dim_date}
    )
    return check_tables(run.lake, "bronze_", STEPS)


def _count_if_readable(lake: Lakehouse, table: Table) -> int | None:
    if not lake.exists(table):
        return None
    try:
        return lake.read(table).count()
    except (PySparkException, Py4JJavaError) as error:
        report(f"{table.name} cannot be read: {error}", logging.WARNING)
        return None
