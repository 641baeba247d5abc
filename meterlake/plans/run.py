"""Shared context for a pipeline run, and concurrent execution of independent steps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterlake.reporting import report, report_rows
from meterlake.sources.lakehouse import DEFAULT_FORMAT, Lakehouse, Table
from meterlake.sources.raw import RawInputs

# Defaults for the reporting date and the range of the date dimension.
DEFAULT_AS_OF = date(2024, 12, 31)
DEFAULT_CALENDAR = (date(2019, 1, 1), date(2026, 12, 31))


@dataclass(frozen=True)
class RunContext:
    """A run's lakehouse, raw inputs and parameters, and the single timestamp used for all its audit columns."""

    lake: Lakehouse
    inputs: RawInputs
    as_of: date = DEFAULT_AS_OF
    calendar: tuple[date, date] = DEFAULT_CALENDAR
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        input_dir: str,
        namespace: str | None = None,
        storage_format: str = DEFAULT_FORMAT,
        as_of: date = DEFAULT_AS_OF,
        calendar: tuple[date, date] = DEFAULT_CALENDAR,
    ) -> RunContext:
        """Create a context for ``namespace``, defaulting to a new scratch namespace in the cluster's shared folder."""
        if namespace:
            lake = Lakehouse(spark, namespace, storage_format=storage_format)
        else:
            lake = Lakehouse.scratch(spark, storage_format)
        return cls(lake, RawInputs(spark, input_dir), as_of, calendar)

    def stamp(self, df: DataFrame, audit_column: str) -> DataFrame:
        return df.withColumn(audit_column, lit(self.started_at))

    def publish(
        self,
        table: Table,
        df: DataFrame,
        sample: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Overwrite a table, and log its row count and the stored rows selected by ``sample``.

        If ``sample`` is omitted, up to five arbitrary rows are logged at DEBUG level.
        """
        row_count = self.lake.replace(table, df)
        report(f"{table.name}: {row_count:,} rows stored")
        if sample:
            report_rows(f"{table.name}: sample", lambda: sample(self.lake.read(table)))
        else:
            report_rows(
                f"{table.name}: sample",
                lambda: self.lake.read(table),
                logging.DEBUG,
                most=5,
            )
        return row_count


Step = Callable[[RunContext], int]


def run_steps_concurrently(
    run: RunContext,
    steps: Mapping[Table, Step],
    on_success: Callable[[Table, int], None] | None = None,
) -> None:
    """Run independent steps concurrently, calling ``on_success`` with the table and row count as each succeeds.

    A failed step does not cancel the others. The first failure is raised after all steps have finished.
    """
    failures = []
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        # Wrap each step separately so it gets its own copy of the caller's job group and other local properties.
        table_by_future = {
            pool.submit(inheritable_thread_target(run.lake.spark)(step), run): table
            for table, step in steps.items()
        }
        for future in as_completed(table_by_future):
            if error := future.exception():
                report(
                    f"{table_by_future[future].name} was not built: {error}",
                    logging.ERROR,
                )
                failures.append(error)
            elif on_success:
                on_success(table_by_future[future], future.result())
    if failures:
        raise failures[0]
