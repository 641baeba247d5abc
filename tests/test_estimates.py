"""Tests for approximate trip aggregations and stratified sampling against exact results."""

from collections import Counter

import numpy as np
import pytest

from meterlake.analytics import estimates
from meterlake.plans.expected_sql import VALID_TRIPS_SQL
from meterlake.quality.trips import trip_stratified_sample
from meterlake.sources.schemas import PICKUP, ROUTE_COLUMNS
from tests.comparison import run_sql, values


@pytest.fixture(scope="module", params=["larger_input", "odd_input"])
def input_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trips(input_dir):
    return run_sql(VALID_TRIPS_SQL, input_dir).to_pylist()


def group_trips(trips, key_fn):
    groups = {}
    for trip in trips:
        groups.setdefault(key_fn(trip), []).append(trip)
    return groups


def get_route_key(trip):
    return tuple(trip[column] for column in ROUTE_COLUMNS)


def test_quantiles_are_observed_values_within_rank_error_bound(spark, input_dir, trips):
    groups = group_trips(
        trips, lambda trip: (trip["pulocationid"], trip["pickup_date"].year)
    )
    actual = values(estimates.approx_fare_quantiles(spark, input_dir))
    assert len(actual) == len(groups)
    for zone, year, count, *quantiles in actual:
        totals = np.sort([trip["total_amount"] for trip in groups[zone, year]])
        assert count == len(totals) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = np.flatnonzero(totals == estimate) + 1
            assert np.abs(ranks - probability * count).min() <= 0.001 * count + 1


def test_distinct_route_counts_are_within_five_percent_at_every_grain(
    spark, input_dir, trips
):
    trips_with_route = [trip for trip in trips if None not in get_route_key(trip)]
    trips_by_period = {
        **group_trips(trips_with_route, lambda trip: ("day", trip["pickup_date"])),
        **group_trips(trips_with_route, lambda trip: ("month", trip["pickup_month"])),
        **group_trips(
            trips_with_route,
            lambda trip: ("year", trip["pickup_month"].replace(month=1)),
        ),
    }
    assert values(estimates.approx_distinct_routes(spark, input_dir)) == [
        (
            *period,
            len(period_trips),
            pytest.approx(len(set(map(get_route_key, period_trips))), rel=0.05, abs=2),
        )
        for period, period_trips in sorted(trips_by_period.items())
    ]


def test_heavy_hitters_include_all_frequent_routes_and_exclude_rare_ones(
    spark, input_dir, trips
):
    counts = Counter(
        get_route_key(trip) for trip in trips if None not in get_route_key(trip)
    )
    error_bound = counts.total() / 1000
    actual = values(estimates.approx_heavy_routes(spark, input_dir))
    assert {row[:2] for row in actual} >= {
        route for route, count in counts.items() if count >= 2 * error_bound
    }
    for pickup_zone, dropoff_zone, estimate, total in actual:
        assert total == counts.total()
        assert (
            counts[pickup_zone, dropoff_zone]
            >= error_bound
            >= abs(estimate - counts[pickup_zone, dropoff_zone])
        )


def test_stratified_sample_covers_every_stratum_without_pickup_time_bias(
    spark, input_dir, trips
):
    def get_stratum_key(trip):
        return trip["file_month"], trip["payment_type"]

    strata = group_trips(trips, get_stratum_key)
    sample = group_trips(
        trip_stratified_sample(spark, input_dir).toArrow().to_pylist(), get_stratum_key
    )
    assert sample.keys() == strata.keys()
    deviations = []
    for key, stratum_trips in strata.items():
        assert len(sample[key]) == min(len(stratum_trips), 50)
        assert sum(trip["sample_weight"] for trip in sample[key]) == pytest.approx(
            len(stratum_trips)
        )
        pickups = sorted(trip[PICKUP] for trip in stratum_trips)
        median = pickups[len(pickups) // 2]
        if len(stratum_trips) > 50:
            deviations += [
                (trip[PICKUP] < median) - pickups.index(median) / len(pickups)
                for trip in sample[key]
            ]
    assert abs(np.mean(deviations)) <= 3 / len(deviations) ** 0.5
