"""Trip demand reports by time and pickup zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dayofweek, year

from meterlake.analytics.measures import pickup_month, total_revenue, trip_count
from meterlake.functions.clock import month_index
from meterlake.functions.numbers import growth_pct, percent
from meterlake.operators.frames import union_all
from meterlake.operators.intervals import compute_daily_peak_overlap
from meterlake.operators.order_statistics import compute_exact_quantiles
from meterlake.operators.series import (
    series_window,
    densify,
    lag_by_time,
    moving_average,
)
from meterlake.plans import views
from meterlake.plans.layouts import with_zones
from meterlake.plans.run import DEFAULT_CALENDAR
from meterlake.sources.raw import RawInputs
from meterlake.sources.schemas import DROPOFF, PICKUP

_ZONE_KEY = ["pulocationid"]


def compute_daily_demand_by_zone(
    trips: DataFrame, calendar: tuple[date, date] = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute daily trips, revenue and a 7-day moving average of trips per pickup zone, filling gaps with 0.

    Dates outside the calendar come from clock errors and are excluded because they could extend a series by years.
    """
    valid_trips = trips.filter(
        col("pulocationid").isNotNull() & col("pickup_date").between(*calendar)
    )
    daily_totals = valid_trips.groupBy(*_ZONE_KEY, "pickup_date").agg(
        trip_count(), total_revenue()
    )
    series = densify(daily_totals, _ZONE_KEY, "pickup_date").fillna(
        {"trips": 0, "total_revenue": 0.0}
    )
    return series.withColumn(
        "trips_7d_avg",
        moving_average("trips", series_window(_ZONE_KEY, "pickup_date"), 7),
    )


def compute_monthly_growth_by_zone(trips: DataFrame) -> DataFrame:
    """Compute monthly totals per pickup zone, with trip growth at lags of exactly 1 and 12 calendar months."""
    month_window = series_window(_ZONE_KEY, "month_no")
    return (
        trips.groupBy(*_ZONE_KEY, pickup_month())
        .agg(trip_count(), total_revenue())
        .withColumn("month_no", month_index("pickup_month"))
        .withColumns(
            {
                "mom_growth_pct": growth_pct(
                    col("trips"), lag_by_time("trips", month_window, 1)
                ),
                "yoy_growth_pct": growth_pct(
                    col("trips"), lag_by_time("trips", month_window, 12)
                ),
            }
        )
        .drop("month_no")
    )


def compute_yearly_shares_by_zone(trips: DataFrame) -> DataFrame:
    """Compute each pickup zone's share of yearly trips and its percentage-point change from the prior calendar year."""
    yearly_totals = trips.groupBy(
        *_ZONE_KEY, year("pickup_date").alias("pickup_year")
    ).agg(trip_count(), total_revenue())
    share = percent(
        col("trips"), F.sum("trips").over(Window.partitionBy("pickup_year"))
    )
    share_change = col("share_pct") - lag_by_time(
        "share_pct", series_window(_ZONE_KEY, "pickup_year"), 1
    )
    return yearly_totals.withColumn("share_pct", share).withColumn(
        "share_change_points", share_change
    )


def compute_demand_by_hour_of_week(trips: DataFrame) -> DataFrame:
    """Compute trips, revenue, trip share and mean duration for all 168 hours of the week, starting on Sunday."""
    hour_spine = trips.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "int(id DIV 24) + 1 AS day_of_week", "int(id % 24) AS pickup_hour"
    )
    hourly_stats = trips.groupBy(
        dayofweek("pickup_date").alias("day_of_week"), "pickup_hour"
    ).agg(
        trip_count(),
        total_revenue(),
        avg("trip_duration_minutes").alias("avg_trip_duration_min"),
    )
    filled_stats = hour_spine.join(hourly_stats, hour_spine.columns, "left").fillna(
        {"trips": 0, "total_revenue": 0.0}
    )
    share = percent(col("trips"), F.sum("trips").over(Window.partitionBy()))
    return filled_stats.select(
        *hour_spine.columns,
        "trips",
        "total_revenue",
        share.alias("share_pct"),
        "avg_trip_duration_min",
    )


def compute_duration_profile(trips: DataFrame) -> DataFrame:
    """Compute monthly shares of short, medium and long trips, with exact quantiles of duration and total amount."""
    # Unpivot the two measures into rows so they share a single scan.
    unpivoted = trips.select(
        pickup_month(),
        "trip_type",
        F.expr(
            "stack(2, true, trip_duration_minutes, false, total_amount) AS (is_minutes, value)"
        ),
    )
    group_cols = ["pickup_month", "trip_type", "is_minutes"]
    quantiles = compute_exact_quantiles(
        unpivoted, group_cols, "value", {"p50": 0.5, "p90": 0.9}
    )
    quantile_exprs = {
        "median_minutes": "max(p50) FILTER (WHERE is_minutes)",
        "p90_minutes": "max(p90) FILTER (WHERE is_minutes)",
        "median_total_amount": "max(p50) FILTER (WHERE NOT is_minutes)",
    }
    profile = quantiles.groupBy("pickup_month", "trip_type").agg(
        F.max("group_rows").alias("trips"),
        *(F.expr(expr).alias(name) for name, expr in quantile_exprs.items()),
    )
    share = percent(
        col("trips"), F.sum("trips").over(Window.partitionBy("pickup_month"))
    )
    return profile.select(
        "pickup_month", "trip_type", "trips", share.alias("share_pct"), *quantile_exprs
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent trips, measured at pickup times, and when it first occurs."""
    return compute_daily_peak_overlap(trips, PICKUP, DROPOFF).toDF(
        "pickup_date", "trips_started", "peak_trips", "peak_time"
    )


def zone_daily_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a gap-free daily demand series for each pickup zone."""
    return compute_daily_demand_by_zone(views.trips(spark, input_dir))


def zone_monthly_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly trips per pickup zone with month-over-month and year-over-year growth."""
    return compute_monthly_growth_by_zone(views.trips(spark, input_dir))


def zone_yearly_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each pickup zone's yearly trip share and its change, across both trip schemas."""
    legacy_trips = with_zones(
        views.geo_trips(spark, input_dir), RawInputs(spark, input_dir).zones
    )
    return compute_yearly_shares_by_zone(
        union_all([views.trips(spark, input_dir), legacy_trips])
    )


def weekday_hour_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return demand, revenue and trip duration for each hour of the week."""
    return compute_demand_by_hour_of_week(views.trips(spark, input_dir))


def trip_type_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize short, medium and long trips per month using medians, which are robust to outliers."""
    return compute_duration_profile(views.trips(spark, input_dir))


def peak_concurrent_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, which indicates the required fleet size."""
    return compute_daily_peak_concurrency(views.trips(spark, input_dir))
