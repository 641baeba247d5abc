"""Reconciliation checks for cross-layer consistency, calendar coverage and revenue accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from meterlake.functions.clock import month_start
from meterlake.operators.frames import union_all
from meterlake.operators.validation import combine_rules
from meterlake.plans import gold, views
from meterlake.plans.calendar import build_dim_date, generate_calendar
from meterlake.plans.deliveries import load_deliveries
from meterlake.plans.run import DEFAULT_CALENDAR, RunContext
from meterlake.plans.tables import BRONZE_TRIPS, FACT_DAILY, SILVER_TRIPS
from meterlake.plans.trip_rules import ZONE_LAYOUT
from meterlake.sources.lakehouse import Lakehouse
from meterlake.sources.raw import RawInputs
from meterlake.sources.schemas import PICKUP, TRIP_KEY

_METRIC_COLUMNS = (
    "bronze_rows",
    "silver_rows",
    "fact_trips",
    "silver_revenue",
    "fact_revenue",
)


def reconcile(lake: Lakehouse) -> DataFrame:
    """Compare trips and revenue across layers by pickup month, flagging whether fact and silver counts match."""
    layers = [
        lake.read(BRONZE_TRIPS).selectExpr(
            f"date({PICKUP}) AS pickup_date", "1 AS bronze_rows"
        ),
        lake.read(SILVER_TRIPS).selectExpr(
            "pickup_date", "1 AS silver_rows", "total_amount AS silver_revenue"
        ),
        lake.read(FACT_DAILY).selectExpr(
            "pickup_date", "trip_count AS fact_trips", "total_revenue AS fact_revenue"
        ),
    ]
    return (
        union_all(layers)
        .groupBy(month_start("pickup_date").alias("pickup_month"))
        .agg(*(zeroifnull(F.sum(metric)).alias(metric) for metric in _METRIC_COLUMNS))
        .withColumn("in_step", expr("silver_rows = fact_trips"))
    )


def compute_calendar_coverage(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Left join daily trip counts and revenue to the date dimension, filling days without data with 0."""
    daily_totals = fact.groupBy(col("pickup_date").alias("calendar_date")).agg(
        F.sum("trip_count").alias("trips"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    coverage = dim_date.join(daily_totals, "calendar_date", "left").fillna(
        {"trips": 0, "total_revenue": 0.0}
    )
    return coverage.select(*dim_date.columns, "trips", "total_revenue")


def build_revenue_bridge(raw_trips: DataFrame) -> DataFrame:
    """Build a bridge from silver revenue to net revenue for each pickup month.

    Valid records are deduplicated per trip, preferring the latest file and then the highest total. Negative records
    are refunds, counted once per distinct amount, that partially or fully reverse the trip's charge. Excess refunds
    and refunds with no valid trip are reported as ``unmatched_refunds``. ``net_trips`` excludes fully reversed trips.
    """
    distinct_amounts = (
        raw_trips.filter(f"total_amount < 0 OR ({combine_rules(ZONE_LAYOUT.rules)})")
        .groupBy(*TRIP_KEY, "total_amount")
        .agg(count("*").alias("copies"), F.max("file_month").alias("latest_file"))
    )
    trip_totals = distinct_amounts.groupBy(*TRIP_KEY).agg(
        expr("sum(copies * greatest(total_amount, 0)) AS recorded"),
        expr(
            "greatest(max((total_amount > 0, latest_file, total_amount)).total_amount, 0) AS charged"
        ),
        expr("sum(greatest(-total_amount, 0)) AS refunded"),
    )
    return trip_totals.groupBy(
        month_start(col(PICKUP).cast("date")).alias("pickup_month")
    ).agg(
        expr("sum(recorded) AS silver_revenue"),
        expr("sum(recorded - charged) AS repeated_revenue"),
        expr("sum(least(charged, refunded)) AS reversed_revenue"),
        expr("sum(greatest(charged - refunded, 0)) AS net_revenue"),
        expr("sum(greatest(refunded - charged, 0)) AS unmatched_refunds"),
        # Allow for floating-point error: refunds that fully reverse a charge may sum to slightly less than it.
        expr("count_if(charged > refunded * (1 + 1e-12)) AS net_trips"),
    )


def layer_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and reconcile a lakehouse where the latest delivery is loaded into silver but not the fact table."""
    run = RunContext.open(spark, input_dir)
    months = sorted(load_deliveries(run, run.inputs.trips))
    build_dim_date(run)
    gold.publish_fact(
        run, gold.compute_subtotals(run.lake.read(SILVER_TRIPS, months[:-1]))
    )
    return reconcile(run.lake)


def dim_date_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the date dimension with daily trip totals to identify days with missing data."""
    return compute_calendar_coverage(
        generate_calendar(spark, *DEFAULT_CALENDAR),
        views.daily_totals_view(spark, input_dir),
    )


def net_revenue_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much duplicates, corrections and reversals inflate monthly revenue in the fact table."""
    return build_revenue_bridge(RawInputs(spark, input_dir).trips)
