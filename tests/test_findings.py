"""Tests for data quality and diagnostic reports, using small inputs with hand-computed results."""

from datetime import date

import pytest

from meterlake.analytics.demand import compute_yearly_shares_by_zone
from meterlake.jobs import run_stored_report
from meterlake.operators.frames import create_arrow_dataframe
from meterlake.plans import gold, history
from meterlake.plans.calendar import generate_calendar
from meterlake.plans.economy_mart import run_economy_mart
from meterlake.quality import feeds, reconciliation
from meterlake.quality import trips as trip_checks
from meterlake.sources import schemas
from meterlake.sources.fx_csv import parse_fx_quotes
from tests import builders
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_gdp_body,
    parse_datetime,
    make_clean_trips_df,
    make_fx_download,
    make_df,
    make_rates_csv,
    record,
    make_gdp_response,
    make_trip,
)
from tests.comparison import values


def test_revenue_bridge_applies_each_refund_once_capped_at_the_charge(spark):
    # Each case pairs one trip's record totals, in delivery order, with its expected silver, duplicate, reversed
    # and net revenue, unmatched refunds and net trips. Each trip falls in a separate month.
    cases = [
        ([10, -8], (10, 0, 8, 2, 0, 1)),
        ([10, 10, -8, -8], (20, 10, 8, 2, 0, 1)),
        ([10, -8, -2], (10, 0, 10, 0, 0, 0)),
        ([10, 12, -10], (22, 10, 10, 2, 0, 1)),
        ([12, 10, -12], (22, 12, 10, 0, 2, 0)),
        ([-7], (0, 0, 0, 0, 7, 0)),
    ]
    records = [
        make_trip(
            f"2023-0{month}-15",
            total_amount=float(total),
            file_month=date(2024, delivery_month, 1),
        )
        for month, (totals, _) in enumerate(cases, 1)
        for delivery_month, total in enumerate(totals, 1)
    ]
    bridge = [
        row[1:]
        for row in values(reconciliation.build_revenue_bridge(make_df(spark, records)))
    ]
    assert bridge == [expected for _, expected in cases]
    assert all(
        silver - duplicated - refunded == net
        for silver, duplicated, refunded, net, *_ in bridge
    )


def test_drift_detection_flags_only_the_doubled_fare(spark):
    multiplier_by_month = {JANUARY: 1.0, FEBRUARY: 1.0, MARCH: 2.0}
    trips = [
        make_trip(file_month=month, fare_amount=fare * multiplier)
        for month, multiplier in multiplier_by_month.items()
        for fare in (10, 20)
    ]
    drift_df = trip_checks.detect_file_drift(make_clean_trips_df(spark, trips * 100))
    assert values(
        drift_df.filter("has_shifted"), "file_month", "column_name", "distance"
    ) == [(MARCH, "fare_amount", 0.5)]
    assert set(values(drift_df.filter("NOT has_shifted"), "distance")) == {0.0}


def test_cross_rate_check_flags_only_usd_rates_inconsistent_with_eur_rates(spark):
    quotes = [
        ("USD", "EUR", 1.25),
        ("AAA", "EUR", 5.0),
        ("AAA", "USD", 4.0),
        ("BBB", "EUR", 5.0),
        ("BBB", "USD", 5.0),
    ]
    schema = (
        "base_currency string, target_currency string, exchange_rate double, date date"
    )
    rates_df = create_arrow_dataframe(
        spark, [(*quote, MARCH) for quote in quotes], schema
    )
    assert values(feeds.compute_cross_rate_deviations(rates_df)) == [
        ("AAA", MARCH, 1, 0, 0.0),
        ("BBB", MARCH, 1, 1, 25.0),
    ]


def test_unchanged_rate_is_not_reported_as_a_revision(spark):
    downloads = [
        make_fx_download(day, make_rates_csv(f"2024-01-02,{rate}"), f"2024-02-0{day}")
        for day, rate in enumerate("223-", 1)
    ]
    revisions_df = feeds.find_rate_revisions(
        parse_fx_quotes(make_df(spark, downloads, schemas.FX_DOWNLOADS))
    )
    assert values(
        revisions_df, "revised_at", "previous_rate", "exchange_rate", "change_pct"
    ) == [
        (parse_datetime("2024-02-03"), 2.0, 3.0, 50.0),
        (parse_datetime("2024-02-04"), 3.0, None, None),
    ]


def test_counts_totals_that_do_not_match_their_charges(spark):
    trips_df = make_clean_trips_df(
        spark, [make_trip(), make_trip(total_amount=12.5), make_trip(fare_amount=None)]
    )
    assert values(trip_checks.summarize_charge_mismatches(trips_df)) == [
        (JANUARY, 1, 3, 2, 10.5)
    ]


def test_trip_outside_the_city_fails_the_pickup_in_city_rule(spark, tmp_path):
    trips = [
        builders.make_geo_trip(),
        builders.make_geo_trip(0.0),
        builders.make_geo_trip(0.0, total_amount=0.0),
    ]
    failures_df = trip_checks.trip_geo_rule_failures(
        spark, builders.write_inputs(tmp_path, taxi_trips_geo=trips)
    )
    assert values(
        failures_df.filter("failed_rows > 0"),
        "rule_name",
        "failed_rows",
        "sole_failures",
    ) == [
        ("pickup_in_city", 2, 1),
        ("total_positive", 1, 0),
    ]


def test_zone_shares_include_year_over_year_change(spark):
    zones_by_day = {"2023-05-01": (10, 20), "2024-05-01": (10, 10, 10, 20)}
    trips_df = make_clean_trips_df(
        spark,
        [
            make_trip(day, pulocationid=zone)
            for day, zones in zones_by_day.items()
            for zone in zones
        ],
    )
    shares = values(
        compute_yearly_shares_by_zone(trips_df),
        "pulocationid",
        "pickup_year",
        "share_pct",
        "share_change_points",
    )
    assert shares == [
        (10, 2023, 50, None),
        (10, 2024, 75, 25),
        (20, 2023, 50, None),
        (20, 2024, 25, -25),
    ]


def test_calendar_coverage_includes_days_without_data(spark):
    calendar_df = generate_calendar(spark, date(2024, 1, 14), date(2024, 1, 15))
    coverage_df = reconciliation.compute_calendar_coverage(
        calendar_df,
        gold.compute_subtotals(
            make_clean_trips_df(spark, [make_trip(), make_trip(payment_type=2)])
        ),
    )
    assert values(coverage_df, "date_id", "trips", "total_revenue") == [
        (20240114, 0, 0.0),
        (20240115, 2, 20.0),
    ]


def test_stored_gdp_version_is_valid_from_its_fetch_until_just_before_the_next(
    new_run, lake
):
    first_response = make_gdp_response(
        1, make_gdp_body(record("A", 2020, 1e9), record("A", 2021, 2e9)), "2024-03-01"
    )
    history.build_gdp_history(
        new_run(
            gdp_responses=[
                first_response,
                make_gdp_response(
                    2, make_gdp_body(record("A", 2021, 3e9)), "2024-05-01"
                ),
            ]
        )
    )
    growth_by_timestamp = {
        "2024-02-29 23:59:59.999999": [],
        "2024-03-01": [100.0, None],
        "2024-04-30 23:59:59.999999": [100.0, None],
        "2024-05-01": [200.0, None],
    }
    for as_of, expected in growth_by_timestamp.items():
        assert (
            values(
                run_stored_report(
                    lake, "gdp_point_in_time", moment=parse_datetime(as_of)
                ),
                "yoy_growth_pct",
            )
            == expected
        )


def test_economy_report_uses_the_selected_economy_years_and_currency_pair(new_run):
    gdp_body = make_gdp_body(
        record("A", 2023, 1e6), record("A", 2024, 2e6), record("USA", 2024, 9e6)
    )
    downloads = [
        make_fx_download(
            1,
            make_rates_csv("2024-01-02,3", "2024-01-03,5", "2024-01-04,0"),
            pair="USD/AAA",
        )
    ]
    run = new_run(
        taxi_trips=[make_trip()],
        gdp_responses=[make_gdp_response(1, gdp_body)],
        fx_downloads=downloads,
    )
    assert values(
        run_economy_mart(run, ["A"], (2024, 2025), ("USD", "AAA")).drop("country_name")
    ) == [
        ("A", 2024, 2e6, 100.0, 10.0, 4.0, 5e5, 2.5, pytest.approx(5.0)),
        ("A", 2025, *[None] * 7),
    ]
