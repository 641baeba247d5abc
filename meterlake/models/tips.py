"""Predict tip probability for trips paid by card. Cash trips are excluded because cash tips are rarely recorded."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, floor, lit

from meterlake.functions.labels import CARD_PAYMENT
from meterlake.models.features import DEFAULT_SPLIT, Features
from meterlake.plans import views
from meterlake.reporting import report_rows
from meterlake.sources.schemas import TRIP_KEY

_ROC_STEPS = 10_000

# Tip and total amounts are excluded to avoid target leakage.
FEATURES = Features(
    categories=(
        "vendorid",
        "pickup_hour",
        "int(least(passenger_count, 7))",
        "floor(3 * log1p(fare_amount))",
        "pulocationid",
    ),
    numbers=("least(trip_duration_minutes, 120) / 30",),
)


def predict_tips(train_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Fit a logistic regression on the ``tipped`` label of ``train_df`` and add ``tip_probability`` to ``trips``."""
    log_odds = FEATURES.fit(
        train_df, "tipped", LogisticRegression(maxIter=40, tol=1e-4), shrinkage=4.0
    )
    return trips.withColumn(
        "tip_probability", lit(0.5) if log_odds is None else 1 / (1 + exp(-log_odds))
    )


def evaluate_tip_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC, the mean predicted probability and the observed share of tipped trips.

    Probabilities are grouped into 10,000 bins, so only that many rows need sorting.
    """
    bins = predictions.groupBy(
        floor(col("tip_probability") * _ROC_STEPS).alias("step")
    ).agg(
        expr("sum(tipped) AS hits"),
        expr("sum(1 - tipped) AS misses"),
        expr("sum(tip_probability) AS expected"),
    )
    return bins.withColumn(
        "misses_so_far", F.sum("misses").over(Window.orderBy("step"))
    ).selectExpr(
        "try_divide(sum(hits * (misses_so_far - misses / 2)), double(sum(hits)) * sum(misses)) AS roc_area",
        "sum(expected) / sum(hits + misses) AS mean_probability",
        "sum(hits) / sum(hits + misses) AS share_tipped",
    )


def tip_model(
    spark: SparkSession, input_dir: str, split: date = DEFAULT_SPLIT
) -> DataFrame:
    """Train the tip model on card trips before ``split``, score the rest, and report evaluation metrics."""
    card_trips = views.trips(spark, input_dir).filter(
        f"payment_type = {CARD_PAYMENT} AND tip_amount IS NOT NULL"
    )
    trips = card_trips.withColumn("tipped", expr("int(tip_amount > 0)"))
    is_train = col("pickup_date") < split
    predictions = predict_tips(trips.filter(is_train), trips.filter(~is_train))
    report_rows(
        "Tip model: accuracy on the scored trips",
        lambda: evaluate_tip_predictions(predictions),
    )
    return predictions.select(*TRIP_KEY, "tipped", "tip_probability")
