"""Gold layer: a star schema of daily trip metrics and the date dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, row_number

from meterlake.functions.keys import date_and_code_key
from meterlake.functions.labels import CARD_PAYMENT, PAYMENT_DESCRIPTIONS, PAYMENT_NAMES
from meterlake.operators.frames import count_rows_by_table, union_all
from meterlake.plans import silver
from meterlake.plans.calendar import build_dim_date, with_calendar
from meterlake.plans.run import DEFAULT_CALENDAR, RunContext, run_steps_concurrently
from meterlake.plans.tables import (
    AGGREGATED_AT,
    DIM_DATE,
    FACT_DAILY,
    FACT_ENRICHED,
    FACT_GRAIN,
    SILVER_TRIPS,
)
from meterlake.reporting import report_rows
from meterlake.sources.lakehouse import Lakehouse
from meterlake.sources.schemas import PICKUP

# Subtotal name -> (aggregate function, input expression). Each function can be reapplied to its own output,
# so partial aggregates over any split of the trips merge into the overall result. Averages are derived last.
_SUBTOTAL_AGGREGATES = {
    "trip_count": ("sum", "1"),
    "total_passengers": ("sum", "passenger_count"),
    "total_distance_miles": ("sum", "trip_distance"),
    "total_fare_amount": ("sum", "fare_amount"),
    "total_tip_amount": ("sum", "tip_amount"),
    "total_tolls_amount": ("sum", "tolls_amount"),
    "total_revenue": ("sum", "total_amount"),
    "total_minutes": ("sum", "trip_duration_minutes"),
    "first_trip_time": ("min", PICKUP),
    "last_trip_time": ("max", PICKUP),
}

QUARTERLY_REVENUE_REPORT_SQL = """
    SELECT day.year, day.quarter, day.is_weekend,
           count(DISTINCT fact.pickup_date) AS active_days,
           sum(fact.trip_count) AS total_trips,
           sum(fact.total_revenue) AS total_revenue,
           sum(fact.total_revenue) / count(DISTINCT fact.pickup_date) AS revenue_per_day
    FROM fact_taxi_daily_enriched AS fact
    JOIN dim_date AS day ON fact.date_id = day.date_id
    WHERE fact.payment_type_name = :payment_name
    GROUP BY day.year, day.quarter, day.is_weekend
"""
CARD_PAYMENT_PARAMS = {"payment_name": PAYMENT_NAMES.known[CARD_PAYMENT]}


def compute_subtotals(trips: DataFrame, keys: Sequence[str] = FACT_GRAIN) -> DataFrame:
    """Aggregate silver trips into mergeable subtotals per key. Supports batch and streaming input."""
    return trips.groupBy(*keys).agg(
        *(
            F.expr(f"{func}({expr}) AS {name}")
            for name, (func, expr) in _SUBTOTAL_AGGREGATES.items()
        )
    )


def combine_subtotals(subtotals: DataFrame) -> DataFrame:
    """Roll up finer-grained :func:`compute_subtotals` output to one row per day and payment type."""
    agg_exprs = (
        F.expr(f"{func}({name}) AS {name}")
        for name, (func, _) in _SUBTOTAL_AGGREGATES.items()
    )
    return subtotals.groupBy(*FACT_GRAIN).agg(*agg_exprs)


def build_fact_rows(totals: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add averages, a surrogate key and the date key to the subtotals per day and payment type.

    Distance, total amount and duration are never null for valid trips, so each average is a sum divided by trip count.
    """
    measures = totals.selectExpr(
        *FACT_GRAIN,
        "trip_count",
        "total_passengers",
        "total_distance_miles",
        "total_distance_miles / trip_count AS avg_trip_distance",
        "total_fare_amount",
        "total_tip_amount",
        "total_tolls_amount",
        "total_revenue",
        "total_revenue / trip_count AS avg_revenue_per_trip",
        "total_minutes / trip_count AS avg_trip_duration_min",
        "first_trip_time",
        "last_trip_time",
    )
    return with_calendar(
        measures.withColumn("taxi_fact_key", date_and_code_key(*FACT_GRAIN)),
        dim_date,
        "date_id",
    )


def with_payment_labels(fact: DataFrame) -> DataFrame:
    """Add the payment type name and description columns."""
    labels = {
        "payment_type_name": PAYMENT_NAMES,
        "payment_description": PAYMENT_DESCRIPTIONS,
    }
    return fact.withColumns(
        {name: lookup.of("payment_type") for name, lookup in labels.items()}
    )


def aggregate_revenue_by_payment(enriched: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per payment type, ranked by descending revenue.

    Revenue is rounded to cents for ranking, so floating-point summation order cannot break a tie. The
    unpartitioned window only processes one row per payment code.
    """
    totals = enriched.groupBy("payment_type", "payment_type_name").agg(
        F.expr("sum(trip_count) AS total_trips"),
        F.expr("sum(total_revenue) AS total_revenue"),
    )
    revenue_window = Window.orderBy(
        F.round("total_revenue", 2).desc(), asc_nulls_last("payment_type")
    )
    return totals.withColumn("revenue_rank", row_number().over(revenue_window))


def publish_fact(run: RunContext, totals: DataFrame) -> int:
    """Overwrite the daily fact table with rows built from the given subtotals."""
    fact = run.stamp(build_fact_rows(totals, run.lake.read(DIM_DATE)), AGGREGATED_AT)
    return run.publish(
        FACT_DAILY, fact, sample=lambda df: df.orderBy(*FACT_GRAIN).limit(10)
    )


def build_fact(run: RunContext) -> int:
    """Rebuild the daily fact table from the silver trips table."""
    return publish_fact(run, compute_subtotals(run.lake.read(SILVER_TRIPS)))


def build_enriched_fact(run: RunContext) -> int:
    """Rebuild the enriched fact table by adding payment labels to the daily fact table."""
    return run.publish(FACT_ENRICHED, with_payment_labels(run.lake.read(FACT_DAILY)))


# Order matters: each step reads the previous step's output table.
STEPS = {
    DIM_DATE: build_dim_date,
    FACT_DAILY: build_fact,
    FACT_ENRICHED: build_enriched_fact,
}


def report_quality(lake: Lakehouse) -> None:
    """Report revenue per payment type to help detect incorrect labels or missing groups."""
    report_rows(
        "Revenue by payment type",
        lambda: aggregate_revenue_by_payment(lake.read(FACT_ENRICHED)),
    )


def compute_control_totals(lake: Lakehouse) -> DataFrame:
    """Return each gold table's row count, plus control totals that must match between the two fact tables."""
    fact_totals = (
        lake.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            "coalesce(sum(trip_count), 0) AS total_trips",
            "coalesce(sum(total_revenue), 0) AS total_revenue",
            "count(DISTINCT IF(date_id IS NULL, pickup_date, NULL)) AS unmatched_dates",
        )
        for table in (FACT_DAILY, FACT_ENRICHED)
    )
    return union_all(
        [count_rows_by_table({DIM_DATE.name: lake.read(DIM_DATE)}), *fact_totals]
    )


def run_gold(run: RunContext) -> DataFrame:
    """Build the star schema from the silver trips table and return its control totals.

    The run fails fast, so no table is built from a stale upstream table.
    """
    for step in STEPS.values():
        step(run)
    report_rows(
        f"{DIM_DATE.name}: the first week",
        lambda: run.lake.read(DIM_DATE).orderBy("date_id").limit(7),
    )
    report_quality(run.lake)
    return compute_control_totals(run.lake)


def build_from_files(run: RunContext) -> int:
    """Build silver trips directly from raw files, then the gold tables, for runs that skip the bronze layer."""
    run_steps_concurrently(
        run, {SILVER_TRIPS: silver.build_trips_from_files, DIM_DATE: build_dim_date}
    )
    build_fact(run)
    return build_enriched_fact(run)


def fact_daily_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate silver trips per day and payment type, then write and return the daily fact table."""
    run = RunContext.open(spark, input_dir)
    run_steps_concurrently(
        run, {SILVER_TRIPS: silver.build_trips_from_files, DIM_DATE: build_dim_date}
    )
    build_fact(run)
    return run.lake.read(FACT_DAILY).drop(AGGREGATED_AT)


def fact_daily_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and return the daily fact table enriched with payment labels."""
    return (
        _build_temp_star_schema(spark, input_dir)
        .read(FACT_ENRICHED)
        .drop(AGGREGATED_AT)
    )


def payment_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return trip counts and revenue per payment type from the enriched fact table."""
    return aggregate_revenue_by_payment(
        _build_temp_star_schema(spark, input_dir).read(FACT_ENRICHED)
    )


def gold_sql_report(
    spark: SparkSession,
    input_dir: str,
    statement: str = QUARTERLY_REVENUE_REPORT_SQL,
    parameters: Mapping[str, Any] = CARD_PAYMENT_PARAMS,
) -> DataFrame:
    """Run a parameterized SQL query against the star schema. Defaults to quarterly card revenue."""
    return _build_temp_star_schema(spark, input_dir).sql(statement, parameters)


def gold_layer_run(
    spark: SparkSession,
    input_dir: str,
    namespace: str | None = None,
    calendar: tuple[date, date] = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build the gold layer and return its control totals. The silver trips table is built first if missing."""
    run = RunContext.open(spark, input_dir, namespace, calendar=calendar)
    if not run.lake.exists(SILVER_TRIPS):
        silver.build_trips_from_files(run)
    return run_gold(run)


def _build_temp_star_schema(spark: SparkSession, input_dir: str) -> Lakehouse:
    run = RunContext.open(spark, input_dir)
    build_from_files(run)
    return run.lake
