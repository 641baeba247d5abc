"""Scheduled incremental load: processes only new arrivals through all layers, with the same result as a full refresh.

An arrival is a monthly trip delivery, a GDP response or an FX download. It is recorded in ``loaded_arrivals`` once all
its downstream tables are up to date. Every step is idempotent, so the next run retries the arrivals of a failed run.
Corrections to a loaded delivery are not detected as new; see :func:`meterlake.plans.deliveries.restate_delivery`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from meterlake.operators.frames import Workspace, materialize, union_all
from meterlake.operators.order_statistics import get_values_at_positions
from meterlake.plans import silver, tables
from meterlake.plans.deliveries import (
    list_delivery_months,
    filter_deliveries,
    exclude_deliveries,
    update_trips,
)
from meterlake.plans.rate_updates import merge_downloads
from meterlake.plans.run import RunContext, run_steps_concurrently
from meterlake.session import session_settings
from meterlake.sources.gdp_json import parse_gdp_records
from meterlake.sources.lakehouse import SMALL_SPLIT_SETTINGS, Lakehouse, Table

LOADED_ARRIVALS = Table("loaded_arrivals", partition="source")
# Maps each core table to the expression summed for its control total.
CONTROL_TOTAL_COLUMNS = {
    tables.BRONZE_TRIPS: "total_amount",
    tables.BRONZE_GDP: "gdp_usd",
    tables.BRONZE_FX: "exchange_rate",
    tables.SILVER_TRIPS: "total_amount",
    tables.SILVER_TRIPS_GEO: "total_amount",
    tables.SILVER_GDP: "gdp_usd",
    tables.SILVER_FX: "exchange_rate_filled",
    tables.DIM_DATE: "double(NULL)",
    tables.FACT_DAILY: "total_revenue",
    tables.FACT_ENRICHED: "total_revenue",
}


@dataclass(frozen=True)
class _Source:
    """A raw source table, its arrival key column, and the function that loads the rows for given arrival keys."""

    name: str
    arrival: str
    load: Callable[[RunContext, DataFrame, DataFrame], None]
    # The final downstream table. Sources never share a target table.
    table: Table
    # Whether its tables change as the run date advances, even without new data.
    expires: bool = False

    def step(self, rows: DataFrame, new: DataFrame) -> Callable[[RunContext], None]:
        return lambda run: self.load(run, rows, new)


def _load_trips(run: RunContext, trips: DataFrame, new: DataFrame) -> None:
    update_trips(run, trips, list_delivery_months(new))


def _load_geo_trips(run: RunContext, trips: DataFrame, new: DataFrame) -> None:
    months = list_delivery_months(new)

    def merge(existing: DataFrame, rows: DataFrame) -> DataFrame:
        return existing.filter(~col("file_month").isin(months)).unionByName(rows)

    run.lake.upsert(
        tables.SILVER_TRIPS_GEO,
        silver.to_silver_geo_trips(run, filter_deliveries(trips, months)),
        merge,
    )


def _load_responses(run: RunContext, responses: DataFrame, new: DataFrame) -> None:
    """Load new GDP responses, staging them once for downstream steps. An initial load treats all as new."""
    responses = responses.filter("response_id IS NOT NULL")
    with Workspace() as workspace:
        if run.lake.exists(tables.BRONZE_GDP):
            # A full refresh or a partially failed run may have already written these records.
            existing_ids = (
                run.lake.read(tables.BRONZE_GDP).select("response_id").distinct()
            )
            new = new.join(existing_ids, "response_id", "left_anti")
            responses = workspace.store(responses.join(new, "response_id", "left_semi"))
        run.lake.append(
            tables.BRONZE_GDP,
            run.stamp(parse_gdp_records(responses), tables.INGESTED_AT),
        )
    silver.build_gdp(run)


def _load_downloads(run: RunContext, downloads: DataFrame, new: DataFrame) -> None:
    """Stage and merge new FX downloads. Input splits are kept small because each task parses and sorts its split."""
    downloads = downloads.filter("download_id IS NOT NULL")
    with Workspace() as workspace, session_settings(
        run.lake.spark, SMALL_SPLIT_SETTINGS
    ):
        if run.lake.exists(tables.BRONZE_FX):
            downloads = workspace.store(downloads.join(new, "download_id", "left_semi"))
        merge_downloads(run, downloads)


_SOURCES = (
    _Source("trips", "file_month", _load_trips, tables.FACT_ENRICHED),
    _Source("geo_trips", "file_month", _load_geo_trips, tables.SILVER_TRIPS_GEO),
    _Source("gdp_responses", "response_id", _load_responses, tables.SILVER_GDP),
    _Source(
        "fx_downloads", "download_id", _load_downloads, tables.SILVER_FX, expires=True
    ),
)


def _find_new_arrivals(
    source: _Source, rows: DataFrame, loaded: DataFrame | None
) -> DataFrame:
    """Return the distinct arrival keys not in ``loaded``, with a string ``arrival`` column for load tracking."""
    arrivals = (
        rows.select(source.arrival)
        .distinct()
        .withColumn("arrival", col(source.arrival).cast("string"))
    )
    if loaded is None:
        return arrivals
    if source.arrival == "file_month":
        return exclude_deliveries(
            arrivals,
            list_delivery_months(loaded.selectExpr("date(arrival) AS file_month")),
        )
    return arrivals.join(loaded.hint("merge"), "arrival", "left_anti")


def run_incremental_load(
    run: RunContext, inputs: Sequence[DataFrame] | None = None
) -> DataFrame:
    """Load new arrivals and return each core table's row count and control total.

    Sources are loaded concurrently, and a failure in one does not block the others.
    ``inputs`` optionally overrides the run's trips, geo trips, GDP responses and FX downloads, in that order.
    """

    def record_loaded_arrivals(table: Table, _: int | None) -> None:
        if table in arrivals:
            lake.append(LOADED_ARRIVALS, arrivals[table])

    lake = run.lake
    # Opening an input validates its files, so open them all before writing anything.
    inputs = inputs or [getattr(run.inputs, source.name) for source in _SOURCES]
    is_initial_load = not all(map(lake.exists, CONTROL_TOTAL_COLUMNS))
    has_load_log = lake.exists(LOADED_ARRIVALS) and not is_initial_load
    steps, arrivals = {}, {}
    with Workspace() as workspace:
        for source, rows in zip(_SOURCES, inputs, strict=True):
            observation = Observation()
            new = _find_new_arrivals(
                source,
                rows,
                lake.read(LOADED_ARRIVALS, [source.name]) if has_load_log else None,
            )
            new = workspace.store(
                new.observe(observation, count("*").alias("arrivals"))
            )
            has_new_arrivals = observation.get["arrivals"] > 0
            if has_new_arrivals or is_initial_load or source.expires:
                steps[source.table] = source.step(rows, new.drop("arrival"))
            if has_new_arrivals:
                arrivals[source.table] = new.select(
                    "arrival", lit(source.name).alias("source")
                )
        run_steps_concurrently(run, steps, record_loaded_arrivals)
    return materialize(compute_table_control_totals(lake))


def compute_table_control_totals(lake: Lakehouse) -> DataFrame:
    """Return each core table's row count and the sum of its primary measure."""
    return union_all(
        lake.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"sum({measure}) AS control_total",
        )
        for table, measure in CONTROL_TOTAL_COLUMNS.items()
    )


def lakehouse_incremental_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the incremental load without the latest arrivals, then twice with them, and return each run's control totals.

    The latest arrivals are the last delivery of each trip layout and the last 10% of the responses and downloads.
    """

    def exclude_latest_arrivals(source: _Source) -> DataFrame:
        rows = getattr(initial_run.inputs, source.name)
        if source.arrival == "file_month":
            return filter_deliveries(rows, list_delivery_months(rows)[:-1])
        cutoff = get_values_at_positions(
            rows, [], source.arrival, [expr("group_rows * 9 DIV 10")]
        ).first()
        return (
            rows.filter(col(source.arrival) < cutoff[source.arrival])
            if cutoff
            else rows
        )

    initial_run = RunContext.open(spark, input_dir)
    reports = [
        run_incremental_load(
            initial_run, [exclude_latest_arrivals(source) for source in _SOURCES]
        )
    ]
    reports += [
        run_incremental_load(RunContext(initial_run.lake, initial_run.inputs))
        for _ in range(2)
    ]
    return union_all(
        report.select(lit(run_no).alias("run_no"), "*")
        for run_no, report in enumerate(reports, 1)
    )
