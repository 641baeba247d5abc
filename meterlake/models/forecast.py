"""Forecast trip demand per zone for the coming weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    expr,
    lead,
    least,
    lit,
    nth_value,
    try_divide,
    when,
    zeroifnull,
)

from meterlake.operators.frames import materialize
from meterlake.plans import views

# Exponential decay half-lives, applied to the full history. Per-zone data is sparse, so the long-term level decays
# slowly. Citywide volume is high enough to estimate the trend reliably, so the trend favors the most recent weeks.
HALF_LIFE_WEEKS = {"usual": 8.0, "recent": 1.0}
# Prior weight of the citywide weekly seasonality, as a pseudo-count of trips, when estimating a zone's weekday level.
PATTERN_TRIPS = 8
# Transient spikes are capped at this multiple of the zone's third-highest daily count.
SPIKE_FACTOR = 2

_ZONE_COLUMN = "pulocationid"


def forecast_demand(trips: DataFrame, start: date, weeks: int = 2) -> DataFrame:
    """Forecast daily trips from ``start`` onward for each zone with history, using only pickups before ``start``.

    The forecast is the zone's long-term weekday level since its first trip, times the recent citywide trend. Zones
    with fewer trips are shrunk more toward the citywide weekly seasonality. The output also has ``actual_trips``,
    where available, and ``baseline_trips``, the count for the same weekday in the last week before ``start``.
    """
    pickups = trips.select(
        _ZONE_COLUMN, datediff("pickup_date", lit(start)).alias("ahead")
    ).dropna()
    daily_counts = materialize(
        pickups.filter(col("ahead") < 7 * weeks).groupBy(_ZONE_COLUMN, "ahead").count()
    )
    history = daily_counts.filter("ahead < 0").withColumn("day", expr("pmod(ahead, 7)"))
    last_week = history.filter("ahead >= -7").selectExpr(
        _ZONE_COLUMN, "day", "count AS baseline"
    )
    return (
        _forecast_by_weekday(
            materialize(_compute_weighted_weekday_totals(_dampen_spikes(history)))
        )
        .withColumn("ahead", expr(f"explode(sequence(day, {7 * weeks - 1}, 7))"))
        .join(daily_counts, [_ZONE_COLUMN, "ahead"], "left")
        .join(last_week, [_ZONE_COLUMN, "day"], "left")
        .select(
            _ZONE_COLUMN,
            date_add(lit(start), "ahead").alias("pickup_date"),
            zeroifnull("count").alias("actual_trips"),
            zeroifnull("baseline").alias("baseline_trips"),
            "forecast_trips",
        )
    )


def zone_demand_forecast(
    spark: SparkSession, input_dir: str, start: date = date(2024, 12, 18)
) -> DataFrame:
    """Return a two-week forecast of daily trips per pickup zone, alongside actuals."""
    return forecast_demand(views.trips(spark, input_dir), start)


def _dampen_spikes(history: DataFrame) -> DataFrame:
    """Cap daily counts so that one-off events or duplicate records do not inflate a zone's long-term demand.

    A zone's last two days with trips are left uncapped, since they may indicate a level shift.
    """
    zone_window = Window.partitionBy(_ZONE_COLUMN).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    third_highest = nth_value("count", 3).over(zone_window.orderBy(desc("count")))
    can_cap = (
        lead("count", 2)
        .over(Window.partitionBy(_ZONE_COLUMN).orderBy("ahead"))
        .isNotNull()
    )
    return history.withColumn(
        "count", least("count", when(can_cap, SPIKE_FACTOR * third_highest))
    )


def _compute_weighted_weekday_totals(history: DataFrame) -> DataFrame:
    """Compute exponentially weighted trip and day counts per zone, weekday and half-life, from the first trip on."""

    def build_weighted_sums(name: str, half_life: float) -> list[Column]:
        decay = lit(0.5 ** (1 / half_life))
        trips = F.sum(col("count") * decay ** expr("(day - ahead) DIV 7 - 1"))
        days = (1 - decay ** expr("(day - opened) DIV 7")) / (1 - decay)
        return [zeroifnull(trips).alias(f"{name}_trips"), days.alias(f"{name}_days")]

    zones = history.groupBy(_ZONE_COLUMN).agg(F.min("ahead").alias("opened"))
    return (
        zones.withColumn("day", expr("explode(sequence(0, 6))"))
        .join(history, [_ZONE_COLUMN, "day"], "left")
        .groupBy(_ZONE_COLUMN, "day", "opened")
        .agg(
            *(
                column
                for entry in HALF_LIFE_WEEKS.items()
                for column in build_weighted_sums(*entry)
            )
        )
    )


def _forecast_by_weekday(weekday_totals: DataFrame) -> DataFrame:
    citywide = weekday_totals.groupBy("day").agg(
        expr("try_divide(sum(usual_trips), max(usual_days)) AS volume")
    )
    # Impute unobserved weekdays with the mean volume.
    seasonality = citywide.select(
        "day", coalesce("volume", citywide.agg(avg("volume")).scalar()).alias("volume")
    )

    def estimate_level(name: str) -> Column:
        zone_window = Window.partitionBy(_ZONE_COLUMN)
        volume = col("volume")
        city_trips = F.sum(col(f"{name}_days") * volume).over(zone_window)
        return volume * try_divide(F.sum(f"{name}_trips").over(zone_window), city_trips)

    levels = weekday_totals.join(seasonality, "day").withColumns(
        {name: estimate_level(name) for name in HALF_LIFE_WEEKS}
    )
    smoothed_level = expr(
        f"usual * (usual_trips + {PATTERN_TRIPS}) / (usual * usual_days + {PATTERN_TRIPS})"
    )
    trend = levels.agg(expr("try_divide(sum(recent), sum(usual))")).scalar()
    return levels.select(
        _ZONE_COLUMN, "day", zeroifnull(smoothed_level * trend).alias("forecast_trips")
    )
