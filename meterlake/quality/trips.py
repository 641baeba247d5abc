"""Data quality checks for trip files: invalid rows, duplicates, reversals and late arrivals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
)

from meterlake.functions.clock import month_index
from meterlake.operators.dedup import get_latest_per_key
from meterlake.operators.frames import nan_to_null
from meterlake.operators.order_statistics import stratified_sample
from meterlake.operators.profile import (
    compute_distribution_drift,
    profile_numeric_columns,
)
from meterlake.operators.validation import (
    count_valid,
    filter_invalid,
    count_rule_failures,
    with_rejection_rate,
)
from meterlake.plans import views
from meterlake.plans.run import DEFAULT_CALENDAR, RunContext
from meterlake.plans.tables import QUARANTINE_TRIPS
from meterlake.plans.trip_rules import GEO_LAYOUT, ZONE_LAYOUT
from meterlake.sources.raw import RawInputs
from meterlake.sources.schemas import (
    CHARGE_COLUMNS,
    DROPOFF,
    PICKUP,
    ROUTE_COLUMNS,
    TRIP_KEY,
)

_AMOUNT_TOLERANCE = 0.005
_DRIFT_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
)
# Critical value coefficient for the two-sample Kolmogorov-Smirnov test at a significance level of 0.001.
_KS_CRITICAL_COEFFICIENT = 1.95


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate resent or corrected valid records to one per trip, with the record count in ``copies``.

    Prefer the latest file, then the highest total, the highest tip and the lowest payment type, with nulls last.
    """
    order_cols = ("file_month", "total_amount", "tip_amount")
    records = trips.selectExpr(
        *TRIP_KEY, *order_cols, "-bigint(payment_type) AS lowest_code", "payment_type"
    )
    # Spark sorts by the grouping keys here, which is fastest with the highest-cardinality key first.
    keys = [PICKUP, DROPOFF, "vendorid", *ROUTE_COLUMNS]
    deduplicated = get_latest_per_key(
        records, keys, [*order_cols, "lowest_code"], count("*").alias("copies")
    )
    return deduplicated.select(*TRIP_KEY, *order_cols, "payment_type", "copies")


def match_reversals(raw_trips: DataFrame) -> DataFrame:
    """Compute matched charges and cancelled revenue for each trip and amount with a reversal (negative record).

    Records with the same trip key and amount are interchangeable, so counting charges and reversals matches
    them without a self-join.
    """
    return (
        raw_trips.filter("total_amount != 0 AND NOT isnan(total_amount)")
        .groupBy(*TRIP_KEY, F.abs("total_amount").alias("amount"))
        .agg(
            expr("count_if(total_amount < 0) AS reversals"),
            expr("count_if(total_amount > 0) AS charges"),
        )
        .filter("reversals > 0")
        .withColumn("matched", least("reversals", "charges"))
        .withColumn("cancelled_revenue", expr("matched * amount"))
    )


def count_late_arrivals(
    trips: DataFrame, calendar: tuple[date, date] = DEFAULT_CALENDAR
) -> DataFrame:
    """Count valid trips by file month, vendor and lag in months between pickup and file month."""
    months_late = month_index("file_month") - month_index("pickup_date")
    return trips.groupBy(
        "file_month", "vendorid", months_late.alias("months_late")
    ).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("total_revenue"),
        count_distinct("pickup_date").alias("pickup_dates"),
        count_if(~col("pickup_date").between(*calendar)).alias("outside_calendar"),
    )


def summarize_charge_mismatches(trips: DataFrame) -> DataFrame:
    """Count valid trips whose total differs from their summed charges by a cent or more, per file month and vendor.

    Null charges are treated as zero, so a missing fare shows up in ``unexplained_amount``.
    """
    discrepancy = expr(
        f"total_amount - ({' + '.join(f'zeroifnull({charge})' for charge in CHARGE_COLUMNS)})"
    )
    is_mismatch = F.abs(discrepancy) > _AMOUNT_TOLERANCE
    return trips.groupBy("file_month", "vendorid").agg(
        count("*").alias("trips"),
        count_if(is_mismatch).alias("mismatched_trips"),
        F.sum(when(is_mismatch, discrepancy).otherwise(0)).alias("unexplained_amount"),
    )


def detect_file_drift(trips: DataFrame, least_shift: float = 0.05) -> DataFrame:
    """Compute month-over-month distribution drift in valid trips, per file month and measure.

    ``has_shifted`` is true if the Kolmogorov-Smirnov distance exceeds both ``least_shift`` and the critical value.
    """
    critical_value = _KS_CRITICAL_COEFFICIENT * expr(
        "sqrt(1 / numbers + try_divide(1, numbers_before))"
    )
    drift = compute_distribution_drift(trips, "file_month", _DRIFT_COLUMNS)
    return drift.withColumn(
        "has_shifted", col("distance") > greatest(critical_value, lit(least_shift))
    )


def sample_trips_for_inspection(
    trips: DataFrame, size: int = 50, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample stratified by file month and payment type; weights sum to the total trip count."""
    strata = ["file_month", "payment_type"]
    sample = stratified_sample(
        trips.select(*strata, *TRIP_KEY, "total_amount"), strata, size, seed
    )
    weight = col("stratum_trips") / least("stratum_trips", lit(size))
    return sample.withColumnRenamed("group_rows", "stratum_trips").withColumn(
        "sample_weight", weight
    )


def build_quarantine(run: RunContext) -> int:
    """Write raw trips rejected from silver to the quarantine table, along with their failed rules."""
    return run.publish(
        QUARANTINE_TRIPS,
        nan_to_null(filter_invalid(run.inputs.trips, ZONE_LAYOUT.rules)),
    )


def trip_rejection_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count and percentage of raw trips rejected by validation."""
    return with_rejection_rate(
        count_valid(RawInputs(spark, input_dir).trips, ZONE_LAYOUT.rules)
    )


def trip_rule_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count trips that fail each rule, and those that fail only that rule, per file month."""
    return count_rule_failures(
        RawInputs(spark, input_dir).trips, ZONE_LAYOUT.rules, ["file_month"]
    )


def trip_geo_rule_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count failures per rule and file month for the coordinate layout, including the city bounding box rules."""
    return count_rule_failures(
        RawInputs(spark, input_dir).geo_trips, GEO_LAYOUT.rules, ["file_month"]
    )


def trip_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quarantine invalid trips and return them with their failed rules."""
    run = RunContext.open(spark, input_dir)
    build_quarantine(run)
    return run.lake.read(QUARANTINE_TRIPS)


def trip_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate valid trips so that resent and corrected trips are counted once."""
    return deduplicate_trips(views.trips(spark, input_dir))


def trip_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile missing values and value ranges for every measure in each raw monthly file."""
    trips = RawInputs(spark, input_dir).trips
    return profile_numeric_columns(
        trips,
        ["file_month"],
        [name for name, dtype in trips.dtypes if dtype == "double"],
    )


def trip_file_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect drift between consecutive monthly files, e.g. after a tariff, unit or meter change."""
    return detect_file_drift(views.trips(spark, input_dir))


def trip_charge_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report mismatches between totals and itemized charges by vendor, with their revenue impact."""
    return summarize_charge_mismatches(views.trips(spark, input_dir))


def trip_late_arrivals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report late-arriving trips to show how far back each monthly load restates the fact table."""
    return count_late_arrivals(views.trips(spark, input_dir))


def trip_reversal_matching(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report revenue that is overstated because validation drops a reversal but keeps the original charge."""
    return match_reversals(RawInputs(spark, input_dir).trips)


def trip_stratified_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample up to 50 valid trips per file month and payment type for manual inspection."""
    return sample_trips_for_inspection(views.trips(spark, input_dir))
