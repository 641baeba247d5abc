"""Streaming tables that are updated incrementally from raw trips."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, unix_millis, window
from pyspark.sql.streaming import StreamingQuery

from meterlake.analytics.measures import total_passengers, total_revenue, trip_count
from meterlake.functions.clock import HOUR, floor_time
from meterlake.operators.frames import nan_to_null
from meterlake.plans import bronze, gold, silver, views
from meterlake.plans.calendar import build_dim_date
from meterlake.plans.run import RunContext
from meterlake.plans.tables import (
    AGGREGATED_AT,
    CLEANED_AT,
    DIM_DATE,
    FACT_ENRICHED,
    INGESTED_AT,
    SILVER_FX,
    SILVER_TRIPS,
)
from meterlake.sources.lakehouse import Lakehouse, Table
from meterlake.sources.schemas import PICKUP
from meterlake.streaming.arrivals import StreamStarter, replay
from meterlake.streaming.sinks import append_stream, update_stream

# Each stream must be the only writer of its table, so these are separate from the batch tables.
LIVE_TRIPS = replace(SILVER_TRIPS, name="live_silver_trips")
LIVE_FACT = replace(FACT_ENRICHED, name="live_fact_taxi_daily")
LIVE_RECORDS = Table("live_distinct_records", partition="first_seen_ms")
LIVE_DEMAND = Table(
    "live_zone_demand",
    key=("pulocationid", "window_start"),
    partition="week",
    partition_from="extract(YEAROFWEEK FROM window_start) * 100 + weekofyear(window_start)",
    small=True,
)
LIVE_REVENUE = Table(
    "live_hourly_revenue",
    key=("hour_start",),
    partition="pickup_year",
    partition_from="year(hour_start)",
    small=True,
)


def start_silver_trips(
    lake: Lakehouse, arrivals: DataFrame, until_drained: bool = False
) -> StreamingQuery:
    """Start a stream that enriches valid trips and appends each one exactly once."""
    audit_columns = (
        current_timestamp().alias(name) for name in (INGESTED_AT, CLEANED_AT)
    )
    trips_df = silver.clean_trips(arrivals).select(
        *silver.TRIP_COLUMNS, *audit_columns, "file_month"
    )
    return append_stream(lake, LIVE_TRIPS, trips_df, until_drained)


def start_distinct_records(
    lake: Lakehouse, arrivals: DataFrame, until_drained: bool = False
) -> StreamingQuery:
    """Start a stream that deduplicates raw records across monthly files, however late the duplicates arrive.

    ``dropDuplicates`` would send every duplicate of a record to one task, whereas an aggregation combines them
    before the shuffle. A record is new if all its occurrences share one batch timestamp. That timestamp is also
    the partition value and is stable across retries, so a retried batch overwrites only its own partition.
    """
    records_df = nan_to_null(arrivals.drop("file_month"))
    new_records_df = (
        records_df.withColumn("batch_ms", unix_millis(current_timestamp()))
        .groupBy(*records_df.columns)
        .agg(
            F.min("batch_ms").alias("first_seen_ms"),
            F.max("batch_ms").alias("last_seen_ms"),
        )
        .filter("first_seen_ms = last_seen_ms")
        .drop("last_seen_ms")
    )
    return update_stream(
        lake,
        LIVE_RECORDS,
        new_records_df,
        partial(lake.replace_partitions, LIVE_RECORDS),
        until_drained,
    )


def start_daily_fact(
    lake: Lakehouse, arrivals: DataFrame, until_drained: bool = False
) -> StreamingQuery:
    """Start a stream that upserts the enriched daily fact table.

    Requires ``dim_date``. The state has one row per day and payment type.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        lake.refresh(DIM_DATE)
        fact_df = gold.with_payment_labels(
            gold.build_fact_rows(batch_df, lake.read(DIM_DATE))
        )
        lake.upsert(LIVE_FACT, fact_df.withColumn(AGGREGATED_AT, current_timestamp()))

    return update_stream(
        lake,
        LIVE_FACT,
        gold.compute_subtotals(silver.clean_trips(arrivals)),
        upsert_batch,
        until_drained,
    )


def start_zone_demand(
    lake: Lakehouse, arrivals: DataFrame, until_drained: bool = False
) -> StreamingQuery:
    """Start a stream that aggregates pickups by zone over 60-minute windows sliding every 30 minutes.

    The state has one row per zone and window.
    """
    demand_df = (
        silver.clean_trips(arrivals)
        .groupBy("pulocationid", window(PICKUP, "60 minutes", "30 minutes"))
        .agg(trip_count(), total_passengers(), total_revenue())
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(
            "pulocationid",
            "window_start",
            "window_end",
            "trips",
            "total_passengers",
            "total_revenue",
        )
    )
    return update_stream(
        lake, LIVE_DEMAND, demand_df, partial(lake.upsert, LIVE_DEMAND), until_drained
    )


def start_hourly_revenue(
    lake: Lakehouse, arrivals: DataFrame, until_drained: bool = False
) -> StreamingQuery:
    """Start a stream that upserts hourly revenue in USD and EUR.

    Requires ``silver_fx``. The state has one row per hour.

    All trips in an hour share an exchange rate, so conversion happens after aggregation. Whenever more trips
    arrive for an hour, its total is converted again using the rate stored at that time.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        lake.refresh(SILVER_FX)
        rates_df = lake.read(SILVER_FX).filter(
            f"{views.USD_EUR_FILTER} AND exchange_rate_filled > 0"
        )
        converted_df = batch_df.join(
            rates_df, expr("date(hour_start) = date"), "left"
        ).selectExpr(
            *batch_df.columns,
            "IF(exchange_rate_filled IS NULL, trips, 0) AS trips_without_rate",
            "revenue_usd / exchange_rate_filled AS revenue_eur",
        )
        lake.upsert(LIVE_REVENUE, converted_df)

    trips_by_hour = silver.clean_trips(arrivals).groupBy(
        floor_time(PICKUP, HOUR).alias("hour_start")
    )
    totals_df = trips_by_hour.agg(
        trip_count(), F.sum("total_amount").alias("revenue_usd")
    )
    return update_stream(lake, LIVE_REVENUE, totals_df, upsert_batch, until_drained)


def stream_silver_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the trip files through the cleaning stream and return the silver table."""
    run = RunContext.open(spark, input_dir)
    return _replay_trips(run, start_silver_trips, LIVE_TRIPS).select(
        *silver.TRIP_COLUMNS
    )


def stream_trip_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the trip files through the deduplication stream and return the distinct records."""
    run = RunContext.open(spark, input_dir)
    return _replay_trips(run, start_distinct_records, LIVE_RECORDS).drop(
        LIVE_RECORDS.partition
    )


def stream_fact_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the trip files through the daily fact stream and return the fact table."""
    run = RunContext.open(spark, input_dir)
    build_dim_date(run)
    fact_df = _replay_trips(run, start_daily_fact, LIVE_FACT)
    return fact_df.drop("taxi_fact_key", AGGREGATED_AT)


def stream_zone_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the trip files through the sliding-window stream and return demand per zone and window."""
    run = RunContext.open(spark, input_dir)
    return _replay_trips(run, start_zone_demand, LIVE_DEMAND)


def stream_revenue_eur(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the daily exchange rates, replay the trip files and return hourly revenue in USD and EUR."""
    run = RunContext.open(spark, input_dir)
    bronze.load_fx(run)
    silver.build_fx(run)
    return _replay_trips(run, start_hourly_revenue, LIVE_REVENUE)


def _replay_trips(run: RunContext, start: StreamStarter, table: Table) -> DataFrame:
    return replay(
        run.lake, run.inputs.trips, run.inputs.path("taxi_trips"), start, table
    )
