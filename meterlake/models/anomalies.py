"""Detect trips whose distance, duration and charges are individually plausible but jointly anomalous.

Normal trips in each tariff group are modeled as a multivariate Gaussian in log space. A trip's score is its
Mahalanobis distance from that distribution: the number of standard deviations from the mean, accounting for
the covariance between measures.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from meterlake.functions.labels import FLAT_AIRPORT_TARIFF, METERED_TARIFF
from meterlake.operators.frames import create_arrow_dataframe, materialize
from meterlake.plans import views
from meterlake.sources.schemas import TRIP_KEY

# A missing fare falls back to the total minus tip and tolls.
_MEASURES = {
    "distance": "trip_distance",
    "duration": "trip_duration_minutes",
    "fare": "coalesce(fare_amount, total_amount - zeroifnull(tip_amount) - zeroifnull(tolls_amount))",
    "total": "total_amount",
}
# How an error in each measure shifts the feature vector. A fare error also shifts the total, which is mostly fare.
_ERROR_DIRECTIONS = {
    "distance": {"distance": 1.0},
    "duration": {"duration": 1.0},
    "fare": {"fare": 1.0, "total": 0.75},
    "total": {"total": 1.0},
}
_TARIFF_GROUP_SQL = f"IF(ratecodeid IN ({METERED_TARIFF}, {FLAT_AIRPORT_TARIFF}), ratecodeid, 0) AS tariff"
# Differences below about 5% are negligible. Used as the training summary's bin width and minimum standard deviation.
_RESOLUTION = 0.05
# By chance, about 1 in 300 normal trips scores above 4, and 1 in 3 million scores above 6.
_NORMAL_SCORE = 4.0
ANOMALY_THRESHOLD = 6.0


def score_anomalies(trips: DataFrame, num_refits: int = 2) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly`` and ``oddest_measure`` columns to silver trips.

    Outliers inflate the covariance of a model fitted to all trips, which masks them. The model is therefore
    iteratively refitted to the current inliers.
    """
    log_exprs = (
        f"log1p(least(greatest({expr}, 0), 1e9)) AS {name}"
        for name, expr in _MEASURES.items()
    )
    features = trips.selectExpr("*", _TARIFF_GROUP_SQL, *log_exprs)
    bin_columns = (
        F.expr(f"rint({name} / {_RESOLUTION}) * {_RESOLUTION} AS {name}")
        for name in _MEASURES
    )
    summary = materialize(features.groupBy("tariff", *bin_columns).count())
    gaussians = _fit_gaussians(summary)
    for _ in range(num_refits):
        gaussians = _fit_gaussians(
            _with_mahalanobis_score(summary, gaussians).filter(
                col("anomaly_score") <= _NORMAL_SCORE
            )
        )

    measure_scores = (
        f"struct({_directional_score_sql(direction)} AS size, '{name}' AS measure)"
        for name, direction in _ERROR_DIRECTIONS.items()
    )
    return _with_mahalanobis_score(features, gaussians).selectExpr(
        *trips.columns,
        "anomaly_score",
        f"anomaly_score > {ANOMALY_THRESHOLD} AS is_anomaly",
        f"greatest({', '.join(measure_scores)}).measure AS oddest_measure",
    )


def trip_anomaly_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each valid trip by how anomalous its combination of distance, duration and charges is for its tariff."""
    columns = (
        "ratecodeid",
        "trip_distance",
        "trip_duration_minutes",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
    )
    return score_anomalies(
        views.trips(spark, input_dir).select(*TRIP_KEY, *columns, "total_amount")
    )


def _fit_gaussians(summary: DataFrame) -> DataFrame:
    """Return a row with the mean and inverse covariance matrix for each of the three tariff groups."""
    pairs = list(product(_MEASURES, repeat=2))
    terms = [*_MEASURES, *(f"{a} * {b}" for a, b in pairs)]
    moments = summary.groupBy("tariff").agg(
        *(F.expr(f"sum(count * {term}) / sum(count)") for term in terms)
    )
    dim, gaussians = len(_MEASURES), []
    for tariff, *values in moments.collect():
        mean = np.array(values[:dim])
        covariance = (
            np.reshape(values[dim:], (dim, dim))
            - np.outer(mean, mean)
            + _RESOLUTION**2 * np.eye(dim)
        )
        gaussians.append((tariff, *mean, *np.linalg.inv(covariance).flat))
    param_columns = [
        *(f"mean_{m}" for m in _MEASURES),
        *(f"weight_{a}_{b}" for a, b in pairs),
    ]
    return create_arrow_dataframe(
        summary.sparkSession,
        gaussians,
        ", ".join(["tariff int", *(f"{n} double" for n in param_columns)]),
    )


def _with_mahalanobis_score(features: DataFrame, gaussians: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and the ``pull_*`` columns (inverse covariance matrix times deviation from the mean)."""
    gradient_exprs = (
        " + ".join(f"weight_{a}_{b} * ({b} - mean_{b})" for b in _MEASURES)
        + f" AS pull_{a}"
        for a in _MEASURES
    )
    squared_distance = " + ".join(f"pull_{m} * ({m} - mean_{m})" for m in _MEASURES)
    with_gradients = features.join(broadcast(gaussians), "tariff").selectExpr(
        "*", *gradient_exprs
    )
    return with_gradients.selectExpr(
        "*", f"sqrt(greatest({squared_distance}, 0)) AS anomaly_score"
    )


def _directional_score_sql(direction: Mapping[str, float]) -> str:
    """Build SQL for the component of a row's anomaly score along the given error direction."""
    projection = " + ".join(
        f"{component}D * pull_{name}" for name, component in direction.items()
    )
    squared_norm = " + ".join(
        f"{direction[a] * direction[b]}D * weight_{a}_{b}"
        for a, b in product(direction, repeat=2)
    )
    return f"abs({projection}) / sqrt({squared_norm})"
