"""Predict trip duration from features known at pickup."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, least, lit, ln

from meterlake.models.features import DEFAULT_SPLIT, Features
from meterlake.plans import views
from meterlake.reporting import report_rows
from meterlake.sources.schemas import TRIP_KEY

SHORTEST_MINUTES = 1
LONGEST_MINUTES = 180
LONGEST_MILES = 100
PLAUSIBLE_TRIP = f"trip_duration_minutes BETWEEN {SHORTEST_MINUTES} AND {LONGEST_MINUTES} AND trip_distance <= {LONGEST_MILES}"

FEATURES = Features(
    categories=(
        # A zero distance means it was not measured, so treat it as null.
        "floor(3 * log1p(nullif(trip_distance, 0)))",
        "pickup_hour",
        "int(weekday(pickup_date) >= 5)",
        "pulocationid",
        "dolocationid",
    ),
    numbers=("log1p(trip_distance)",),
)


def predict_minutes(train_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Fit a duration model on ``train_df`` and add ``predicted_minutes`` to ``trips``.

    Rush hours and slow zones have a multiplicative effect, so the model is linear in log duration. Its
    predictions therefore approximate the median, which minimises the absolute error.
    """
    labeled_df = train_df.withColumn("log_minutes", ln("trip_duration_minutes"))
    score = FEATURES.fit(
        labeled_df, "log_minutes", LinearRegression(solver="normal"), shrinkage=5.0
    )
    minutes = (
        lit((SHORTEST_MINUTES * LONGEST_MINUTES) ** 0.5)
        if score is None
        else exp(score)
    )
    clamped_minutes = greatest(
        lit(SHORTEST_MINUTES), least(minutes, lit(LONGEST_MINUTES))
    )
    return trips.withColumn("predicted_minutes", clamped_minutes)


def evaluate_duration_predictions(
    train_df: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute the mean absolute error of the model and of a baseline that always predicts the training median."""
    # Plausible durations have fewer than 11,000 distinct values, which bounds the exact median's memory use.
    median = train_df.agg(F.median("trip_duration_minutes")).scalar()
    actual = col("trip_duration_minutes")
    return predictions.withColumn("baseline", median).agg(
        count("*").alias("scored_trips"),
        avg(F.abs(col("predicted_minutes") - actual)).alias("model_error"),
        avg(F.abs(col("baseline") - actual)).alias("baseline_error"),
    )


def trip_duration_model(
    spark: SparkSession, input_dir: str, split: date = DEFAULT_SPLIT
) -> DataFrame:
    """Train on plausible trips before ``split``, predict durations for the rest, and report the error."""
    trips = views.trips(spark, input_dir).filter(PLAUSIBLE_TRIP)
    is_train = col("pickup_date") < split
    predictions = predict_minutes(trips.filter(is_train), trips.filter(~is_train))
    report_rows(
        "Trip duration: mean absolute error in minutes",
        lambda: evaluate_duration_predictions(trips.filter(is_train), predictions),
    )
    return predictions.select(
        *TRIP_KEY, "trip_distance", "trip_duration_minutes", "predicted_minutes"
    )
