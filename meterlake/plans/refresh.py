"""Full refresh of all ten core tables from the raw inputs, with support for resuming an interrupted refresh.

Each table is recorded in ``refresh_log`` after its write succeeds. Resuming needs only that log and the stored
tables, so it can run in a different Spark application.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc

from meterlake.operators.dedup import get_latest_per_key
from meterlake.operators.frames import create_arrow_dataframe
from meterlake.plans import bronze, gold, silver, tables
from meterlake.plans.run import (
    DEFAULT_AS_OF,
    DEFAULT_CALENDAR,
    RunContext,
    run_steps_concurrently,
)
from meterlake.sources.lakehouse import DEFAULT_FORMAT, Lakehouse, Table

REFRESH_LOG = Table("refresh_log")
_LOG_SCHEMA = "refresh_no int, attempt int, settings string, layer string, table_name string, row_count bigint"

_LAYERS = {"bronze": bronze.STEPS, "silver": silver.STEPS, "gold": gold.STEPS}
LAYER_BY_TABLE = {table: layer for layer, steps in _LAYERS.items() for table in steps}
STEPS = bronze.STEPS | silver.STEPS | gold.STEPS
# Tables within a stage are independent of each other and depend only on tables from earlier stages.
_STAGES = (
    (tables.BRONZE_TRIPS, tables.BRONZE_GDP, tables.BRONZE_FX, tables.DIM_DATE),
    (tables.SILVER_TRIPS, tables.SILVER_TRIPS_GEO, tables.SILVER_GDP, tables.SILVER_FX),
    (tables.FACT_DAILY,),
    (tables.FACT_ENRICHED,),
)


@dataclass(frozen=True)
class _RefreshAttempt:
    run: RunContext
    refresh_no: int
    number: int
    settings: str

    def record(self, table: Table | None = None, row_count: int | None = None) -> None:
        """Log a completed table, or the start of the attempt if no table is given."""
        entry = (
            self.refresh_no,
            self.number,
            self.settings,
            LAYER_BY_TABLE.get(table),
            table and table.name,
            row_count,
        )
        self.run.lake.append(
            REFRESH_LOG,
            create_arrow_dataframe(self.run.lake.spark, [entry], _LOG_SCHEMA),
        )

    def build_all_but(self, completed: Mapping[str, int]) -> DataFrame:
        """Build the tables not in ``completed`` (table name to row count), report quality, and return a summary."""

        def on_table_built(table: Table, row_count: int) -> None:
            self.record(table, row_count)
            row_counts[table.name] = row_count

        row_counts = dict(completed)
        self.record()
        for stage in _STAGES:
            run_steps_concurrently(
                self.run,
                {table: STEPS[table] for table in stage if table.name not in completed},
                on_table_built,
            )
        silver.report_quality(self.run.lake, row_counts)
        gold.report_quality(self.run.lake)
        return _get_built_tables(self.run.lake, self.refresh_no)


def run_full_refresh(run: RunContext) -> DataFrame:
    """Rebuild every core table, and return its layer, the attempt that built it and its row count.

    A stage starts only after all earlier stages succeed, so no table is built from a failed or stale input.
    """
    last_attempt = _get_last_attempt(run.lake)
    return _RefreshAttempt(
        run,
        last_attempt.refresh_no + 1 if last_attempt else 1,
        1,
        _serialize_settings(run),
    ).build_all_but({})


def resume_refresh(run: RunContext) -> DataFrame:
    """Resume the latest refresh, skipping completed tables whose row counts still match the log.

    Raises ``ValueError`` if the parameters or input files have changed, since the tables would be inconsistent.
    """
    last_attempt = _get_last_attempt(run.lake)
    if last_attempt is None:
        return run_full_refresh(run)
    settings = _serialize_settings(run)
    if settings != last_attempt.settings:
        raise ValueError(
            f"Cannot resume a refresh of {last_attempt.settings} with {settings}; start a full refresh."
        )
    attempt = _RefreshAttempt(
        run, last_attempt.refresh_no, last_attempt.attempt + 1, settings
    )
    return attempt.build_all_but(
        _get_verified_row_counts(run.lake, last_attempt.refresh_no)
    )


def lakehouse_full_refresh(
    spark: SparkSession,
    input_dir: str,
    namespace: str | None = None,
    storage_format: str = DEFAULT_FORMAT,
    as_of: date = DEFAULT_AS_OF,
    calendar: tuple[date, date] = DEFAULT_CALENDAR,
) -> DataFrame:
    """Run the full pipeline from the raw inputs to the gold tables, and return each table's row count."""
    run = RunContext.open(spark, input_dir, namespace, storage_format, as_of, calendar)
    return run_full_refresh(run).drop("built_in_attempt")


def _serialize_settings(run: RunContext) -> str:
    settings = {
        "input": run.inputs.folder,
        "files": run.inputs.fingerprint(),
        "format": run.lake.storage_format,
        "as_of": run.as_of,
        "calendar": run.calendar,
    }
    return json.dumps(settings, default=str)


def _get_last_attempt(lake: Lakehouse) -> Row | None:
    if not lake.exists(REFRESH_LOG):
        return None
    return lake.read(REFRESH_LOG).orderBy(desc("refresh_no"), desc("attempt")).first()


def _get_built_tables(lake: Lakehouse, refresh_no: int) -> DataFrame:
    entries = lake.read(REFRESH_LOG).filter(
        f"refresh_no = {refresh_no} AND table_name IS NOT NULL"
    )
    latest_entries = get_latest_per_key(entries, ["layer", "table_name"], ["attempt"])
    return latest_entries.selectExpr(
        "layer", "table_name", "attempt AS built_in_attempt", "row_count"
    )


def _get_verified_row_counts(lake: Lakehouse, refresh_no: int) -> dict[str, int]:
    """Return the table row counts that still match the log.

    The counts are compared on the driver because a join would scan the log once per table.
    """
    logged_counts = dict(
        _get_built_tables(lake, refresh_no).select("table_name", "row_count").collect()
    )
    actual_counts = lake.sizes(
        table for table in LAYER_BY_TABLE if table.name in logged_counts
    )
    return {
        name: count
        for name, count in actual_counts.items()
        if count == logged_counts[name]
    }
