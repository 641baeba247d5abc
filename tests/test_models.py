"""Tests for model accuracy on held-out trips, target leakage and edge case inputs."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from meterlake.models import anomalies, duration, forecast, tariff, tips, waiting_points
from meterlake.plans import views
from meterlake.sources import schemas
from tests.builders import parse_datetime, make_clean_trips_df, make_geo_trip, make_trip
from tests.comparison import assert_same_rows, values

EDGE_CASE_TRIPS = [
    make_trip(
        vendorid=None,
        pulocationid=None,
        dolocationid=None,
        ratecodeid=None,
        fare_amount=None,
    ),
    make_trip(
        vendorid=2**62,
        pulocationid=-1,
        dolocationid=10**9,
        passenger_count=1e300,
        fare_amount=-5.0,
    ),
    make_trip(trip_distance=0.0, fare_amount=float("inf"), total_amount=float("inf")),
]


def test_duration_model_beats_the_median_baseline_on_held_out_trips(
    spark, larger_input, reports
):
    scored_pdf = duration.trip_duration_model(spark, larger_input).toArrow().to_pandas()
    plausible_df = views.trips(spark, larger_input).where(duration.PLAUSIBLE_TRIP)
    train_durations = values(
        plausible_df.where("pickup_date < DATE '2024-10-01'"), "trip_duration_minutes"
    )
    mae = (
        (scored_pdf.predicted_minutes - scored_pdf.trip_duration_minutes)
        .abs()
        .mean(skipna=False)
    )
    baseline_mae = (
        (np.median(train_durations) - scored_pdf.trip_duration_minutes).abs().mean()
    )
    assert len(scored_pdf) == plausible_df.count() - len(train_durations)
    assert mae <= 0.55 * baseline_mae
    assert [float(cell) for cell in reports.text.split()[-3:]] == pytest.approx(
        [len(scored_pdf), mae, baseline_mae]
    )


def test_tip_model_meets_the_auc_threshold_and_is_calibrated_on_held_out_trips(
    spark, larger_input, reports
):
    scored_pdf = tips.tip_model(spark, larger_input).toArrow().to_pandas()
    positive_scores, negative_scores = (
        scored_pdf.tip_probability[scored_pdf.tipped == label].to_numpy()
        for label in (1, 0)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.66
    assert scored_pdf.tip_probability.mean() == pytest.approx(
        scored_pdf.tipped.mean(), abs=0.03
    )
    assert float(reports.text.split()[-3]) == pytest.approx(roc_auc, abs=1e-3)


def test_duration_model_scores_edge_cases_using_only_features_known_at_pickup(spark):
    train_df = make_clean_trips_df(
        spark,
        [make_trip(seconds=300 * n, trip_distance=float(n)) for n in range(1, 9)]
        + EDGE_CASE_TRIPS,
    )
    feature_columns = [
        "pickup_date",
        "pickup_hour",
        "trip_distance",
        *schemas.ROUTE_COLUMNS,
    ]
    scored_df = duration.predict_minutes(
        train_df, make_clean_trips_df(spark, EDGE_CASE_TRIPS).select(*feature_columns)
    )
    assert [
        1 <= minutes <= 180 for minutes in values(scored_df, "predicted_minutes")
    ] == [True] * 3


@pytest.mark.parametrize("tipped", ["0", "1", "int(vendorid <=> 1)"])
def test_tip_model_scores_edge_cases_without_tip_or_total_columns(spark, tipped):
    train_df = make_clean_trips_df(
        spark, [make_trip()] * 5 + EDGE_CASE_TRIPS
    ).withColumn("tipped", expr(tipped))
    scored_df = tips.predict_tips(
        train_df,
        make_clean_trips_df(spark, EDGE_CASE_TRIPS).drop("tip_amount", "total_amount"),
    )
    assert [
        0 <= probability <= 1 for probability in values(scored_df, "tip_probability")
    ] == [True] * 3


def test_tariff_regression_recovers_exact_coefficients(spark):
    feature_grid = [
        (miles, minutes) for miles in range(1, 7) for minutes in range(5, 30, 5)
    ]
    trips = [
        make_trip(
            seconds=60 * t, trip_distance=float(d), fare_amount=3 + 2.5 * d + 0.5 * t
        )
        for d, t in feature_grid
    ]
    (fit,) = values(
        tariff.fit_monthly_tariffs(
            make_clean_trips_df(spark, [*trips, *[make_trip("2024-02-01")] * 29])
        )
    )
    assert fit[1:] == pytest.approx((30, 3.0, 2.5, 0.5, 0.0), abs=1e-6)


@pytest.mark.parametrize("source", ["larger_input", "odd_input"])
def test_clustering_assigns_pickups_to_the_nearest_centroid_with_low_inertia(
    spark, request, source
):
    input_dir = request.getfixturevalue(source)
    ids, longitudes, latitudes, trip_counts, squared_km = np.array(
        values(waiting_points.pickup_clusters(spark, input_dir))
    ).T
    km_per_degree = (84.3, 111.1)
    pickups = (
        np.array(
            values(
                views.geo_trips(spark, input_dir), "pickup_longitude", "pickup_latitude"
            )
        )
        * km_per_degree
    )
    squared_distances = (
        (pickups[:, None] - np.column_stack([longitudes, latitudes]) * km_per_degree)
        ** 2
    ).sum(axis=2)
    assert list(ids) == list(range(1, 13)) and list(longitudes) == sorted(longitudes)
    assert list(trip_counts) == list(np.bincount(squared_distances.argmin(axis=1)))
    assert squared_km == pytest.approx(
        np.bincount(squared_distances.argmin(axis=1), squared_distances.min(axis=1)),
        abs=1e-6,
    )
    assert squared_km.sum() <= 0.14 * len(pickups) * pickups.var(axis=0).sum()


@pytest.mark.parametrize(("places", "expected"), [(1, 1), (3, 3), (9, 4)])
def test_cluster_count_is_capped_by_distinct_pickup_locations(spark, places, expected):
    nearby_trips = [make_geo_trip(-73.98 + n * 1e-6) for n in range(places)] * 2
    clusters_df = waiting_points.cluster_pickups(
        make_clean_trips_df(spark, nearby_trips, schemas.GEO_TRIPS), count=4
    )
    cluster_sizes = values(clusters_df, "trips")
    assert (
        len(cluster_sizes) == expected
        and min(cluster_sizes) >= 1
        and sum(cluster_sizes) == 2 * places
    )


def test_forecast_beats_the_last_week_baseline_without_target_leakage(
    spark, larger_input
):
    forecast_df = forecast.zone_demand_forecast(spark, larger_input)
    actual, baseline, predicted = np.array(
        values(forecast_df, "actual_trips", "baseline_trips", "forecast_trips")
    ).T
    assert predicted.min() >= 0
    assert ((predicted - actual) ** 2).sum() <= 0.9 * ((baseline - actual) ** 2).sum()

    forecast_start = date(2024, 12, 18)
    history_df = views.trips(spark, larger_input).where(
        col("pickup_date") < forecast_start
    )
    assert_same_rows(
        forecast.forecast_demand(history_df, forecast_start).drop("actual_trips"),
        forecast_df.drop("actual_trips"),
    )


@pytest.mark.parametrize("weeks", [3, 20])
def test_forecast_continues_a_stable_weekly_pattern(spark, weeks):
    monday = parse_datetime("2024-06-03")
    weekly_trips = [
        make_trip(monday - timedelta(weeks=weeks_ago))
        for weeks_ago in range(1, weeks + 1)
        for _ in range(4)
    ]
    other_trips = [
        make_trip(monday),
        make_trip(monday, pulocationid=30),
        make_trip("2009-01-01", pulocationid=40),
        make_trip(pulocationid=None),
    ]
    forecast_df = forecast.forecast_demand(
        make_clean_trips_df(spark, weekly_trips + other_trips), monday.date()
    )
    assert values(forecast_df, "pulocationid") == [10] * 14 + [40] * 14
    assert (
        0 < sum(values(forecast_df.where("pulocationid = 40"), "forecast_trips")) < 1e-9
    )
    assert values(forecast_df.where("forecast_trips > 1e-9")) == [
        (10, date(2024, 6, 3), 1, 4, pytest.approx(4)),
        (10, date(2024, 6, 10), 0, 4, pytest.approx(4)),
    ]


@pytest.mark.parametrize(
    "demand",
    [
        lambda day: {10: 30, 20: 10} if day % 7 < 5 else {10: 10, 20: 30},
        lambda day: {10: 20, 20: 100 if day >= -2 else 0},
    ],
    ids=["opposite weeks", "a zone that has just opened"],
)
def test_forecast_is_accurate_for_zones_that_deviate_from_the_citywide_pattern(
    spark, demand
):
    monday = parse_datetime("2024-06-03")
    daily_counts = [
        (monday + timedelta(day), zone, count)
        for day in range(-56, 14)
        for zone, count in demand(day).items()
    ]
    trips = [
        make_trip(day, pulocationid=zone)
        for day, zone, count in daily_counts
        for _ in range(count)
    ]
    forecast_df = forecast.forecast_demand(
        make_clean_trips_df(spark, trips), monday.date()
    )
    actual, baseline, predicted = np.array(
        values(forecast_df, "actual_trips", "baseline_trips", "forecast_trips")
    ).T
    assert ((predicted - actual) ** 2).sum() <= max(
        0.5 * ((baseline - actual) ** 2).sum(), 0.01 * (actual**2).sum()
    )


def test_duration_model_applies_per_zone_effects_only_to_zones_seen_in_training(spark):
    train_trips = [
        make_trip(seconds=seconds, pulocationid=zone)
        for zone, seconds in {1: 300, 271: 1200}.items()
    ] * 200
    test_df = make_clean_trips_df(
        spark, [make_trip(pulocationid=zone) for zone in (1, 271, 541)]
    )
    scored_df = duration.predict_minutes(
        make_clean_trips_df(spark, train_trips), test_df
    )
    minutes_by_zone = dict(values(scored_df, "pulocationid", "predicted_minutes"))
    assert minutes_by_zone == pytest.approx({1: 5, 271: 20, 541: 10}, rel=0.05)


def test_forecast_is_robust_to_a_single_outlier_day(spark):
    monday = parse_datetime("2024-06-03")
    weekly_trips = [
        make_trip(monday - timedelta(weeks=weeks_ago))
        for weeks_ago in range(1, 17)
        for _ in range(4)
    ]
    outlier_trips = [make_trip(monday - timedelta(weeks=3))] * 5000
    forecast_df = forecast.forecast_demand(
        make_clean_trips_df(spark, weekly_trips + outlier_trips), monday.date()
    )
    assert 4 < max(values(forecast_df, "forecast_trips")) < 5


def test_injected_anomalies_are_flagged_with_their_most_anomalous_feature(spark):
    rng = random.Random(10)

    def make_random_trip(miles, vendorid=1, **overrides):
        fare = 3 + 3 * miles * rng.uniform(0.9, 1.1)
        defaults = {
            "trip_distance": miles,
            "fare_amount": fare,
            "total_amount": fare * rng.uniform(1.1, 1.4),
        }
        return make_trip(
            **{"seconds": 240 * miles * rng.uniform(0.7, 1.4), **defaults, **overrides},
            vendorid=vendorid
        )

    normal_trips = [make_random_trip(rng.lognormvariate(1, 0.6)) for _ in range(2000)]
    anomalous_trips = [
        make_random_trip(1.0, 7, trip_distance=15.0),
        make_random_trip(10.0, 8, seconds=30),
        make_random_trip(2.0, 9, total_amount=70.0),
    ]
    anomalous_trips.append(
        make_random_trip(4.0, 10, seconds=960, fare_amount=150.0, total_amount=165.0)
    )
    scored_df = anomalies.score_anomalies(
        make_clean_trips_df(spark, normal_trips + anomalous_trips * 10)
    )
    flagged = values(scored_df.where("is_anomaly"), "vendorid", "oddest_measure")
    assert flagged[-40:] == sorted(
        [(7, "distance"), (8, "duration"), (9, "total"), (10, "fare")] * 10
    )
    assert len(flagged) - 40 <= 0.005 * len(normal_trips)


def test_anomaly_scores_are_finite_for_edge_case_trips(spark):
    scores = values(
        anomalies.score_anomalies(make_clean_trips_df(spark, EDGE_CASE_TRIPS)),
        "anomaly_score",
    )
    assert list(map(math.isfinite, scores)) == [True] * 3
