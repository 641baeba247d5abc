"""Estimate the effective tariff from metered fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.analytics.measures import pickup_month
from meterlake.functions.labels import METERED_TARIFF
from meterlake.models.duration import PLAUSIBLE_TRIP
from meterlake.operators.regression import fit_linear_regression
from meterlake.plans import views


def fit_monthly_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit each month's base fare, per-mile rate and per-minute rate by linear regression on plausible metered fares."""
    metered = trips.filter(
        f"ratecodeid = {METERED_TARIFF} AND fare_amount BETWEEN 1 AND 500 AND {PLAUSIBLE_TRIP}"
    )
    fits = fit_linear_regression(
        metered.select("*", pickup_month()),
        ["pickup_month"],
        "fare_amount",
        "trip_distance",
        "trip_duration_minutes",
    )
    return fits.filter(col("observations") >= min_trips).withColumnsRenamed(
        {
            "observations": "trips",
            "intercept": "base_fare",
            "first_slope": "per_mile",
            "second_slope": "per_minute",
        }
    )


def fare_model_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the effective tariff for each month to reveal price changes."""
    return fit_monthly_tariffs(views.trips(spark, input_dir))
