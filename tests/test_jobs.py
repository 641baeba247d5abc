"""Tests for every standalone job, on empty input and against reference SQL where results are exact."""

import pytest

from meterlake.analytics import expected_sql as analytics_sql
from meterlake.cli import main
from meterlake.jobs import JOBS, STORED_REPORTS, run_stored_report
from meterlake.models import expected_sql as models_sql
from meterlake.plans import expected_sql as plans_sql
from meterlake.quality import expected_sql as quality_sql
from meterlake.sources.lakehouse import Lakehouse
from meterlake.streaming import expected_sql as streaming_sql
from tests.comparison import assert_same_rows, run_sql, values

EXPECTED_SQL_BY_JOB = {
    "bronze_trips_load": plans_sql.BRONZE_TRIPS_SQL,
    "bronze_gdp_load": plans_sql.BRONZE_GDP_SQL,
    "bronze_fx_load": plans_sql.BRONZE_FX_SQL,
    "bronze_table_check": plans_sql.BRONZE_WITHOUT_GDP_SQL,
    "bronze_layer_run": plans_sql.BRONZE_REPORT_SQL,
    "silver_trips_clean": plans_sql.SILVER_TRIPS_SQL,
    "silver_trips_geo_clean": plans_sql.SILVER_GEO_TRIPS_SQL,
    "silver_gdp_growth": plans_sql.SILVER_GDP_SQL,
    "silver_fx_daily": plans_sql.SILVER_FX_SQL,
    "silver_layer_run": plans_sql.SILVER_REPORT_SQL,
    "fact_daily_build": plans_sql.DAILY_FACT_SQL,
    "fact_daily_enriched": plans_sql.ENRICHED_FACT_SQL,
    "payment_summary": plans_sql.PAYMENT_SUMMARY_SQL,
    "gold_sql_report": plans_sql.QUARTERLY_CARD_REVENUE_SQL,
    "gold_layer_run": plans_sql.GOLD_REPORT_SQL,
    "lakehouse_full_refresh": plans_sql.REFRESH_REPORT_SQL,
    "trips_monthly_load": plans_sql.DELIVERY_REPORT_SQL,
    "fact_daily_merge": plans_sql.MERGED_FACT_SQL,
    "fx_history_upsert": plans_sql.FX_HISTORY_SQL,
    "fx_series_repair": plans_sql.REPAIRED_DAYS_SQL,
    "fx_trailing_year_advance": plans_sql.ADVANCING_SERIES_SQL,
    "lakehouse_incremental_run": plans_sql.SCHEDULED_RUNS_SQL,
    "economy_mart_run": plans_sql.ECONOMY_REPORT_SQL,
    "gdp_revision_history": plans_sql.GDP_VERSIONS_SQL,
    "trips_unified_layouts": plans_sql.UNIFIED_TRIPS_SQL,
    "trips_geo_zone_backfill": plans_sql.GEO_TRIP_ZONES_SQL,
    "trip_rejection_rate": quality_sql.REJECTION_RATE_SQL,
    "trip_rule_failures": quality_sql.RULE_FAILURES_SQL,
    "trip_geo_rule_failures": quality_sql.GEO_RULE_FAILURES_SQL,
    "trip_quarantine": quality_sql.QUARANTINE_SQL,
    "trip_dedup": quality_sql.DISTINCT_TRIPS_SQL,
    "trip_column_profile": quality_sql.COLUMN_PROFILE_SQL,
    "trip_file_drift": quality_sql.FILE_DRIFT_SQL,
    "trip_charge_mismatches": quality_sql.CHARGE_MISMATCHES_SQL,
    "trip_late_arrivals": quality_sql.LATE_ARRIVALS_SQL,
    "trip_reversal_matching": quality_sql.REVERSALS_SQL,
    "gdp_response_audit": quality_sql.REQUEST_AUDIT_SQL,
    "gdp_latest_growth": quality_sql.LATEST_GROWTH_SQL,
    "fx_download_audit": quality_sql.DOWNLOAD_AUDIT_SQL,
    "fx_gap_report": quality_sql.RATE_GAPS_SQL,
    "fx_stale_runs": quality_sql.STALE_RUNS_SQL,
    "fx_rate_revisions": quality_sql.RATE_REVISIONS_SQL,
    "fx_cross_rate_check": quality_sql.CROSS_RATES_SQL,
    "layer_reconciliation": quality_sql.STALE_FACT_RECONCILIATION_SQL,
    "dim_date_coverage": quality_sql.CALENDAR_COVERAGE_SQL,
    "net_revenue_monthly": quality_sql.NET_REVENUE_SQL,
    "zone_daily_series": analytics_sql.ZONE_DAYS_SQL,
    "zone_monthly_growth": analytics_sql.ZONE_GROWTH_SQL,
    "zone_yearly_shares": analytics_sql.ZONE_SHARES_SQL,
    "weekday_hour_demand": analytics_sql.HOURS_OF_WEEK_SQL,
    "trip_type_profile": analytics_sql.DURATION_PROFILE_SQL,
    "peak_concurrent_trips": analytics_sql.DAILY_PEAKS_SQL,
    "revenue_calendar_rollup": analytics_sql.CALENDAR_ROLLUP_SQL,
    "payment_mix_monthly": analytics_sql.PAYMENT_MIX_SQL,
    "fare_long_series": analytics_sql.FARE_PER_MILE_SQL,
    "daily_revenue_eur": analytics_sql.REVENUE_IN_EUROS_SQL,
    "monthly_revenue_by_currency": analytics_sql.REVENUE_BY_CURRENCY_SQL,
    "top_routes_monthly": analytics_sql.BUSIEST_ROUTES_SQL,
    "borough_flows": analytics_sql.BOROUGH_FLOWS_SQL,
    "route_fare_outliers": analytics_sql.FARE_OUTLIERS_SQL,
    "zone_flow_rank": analytics_sql.ZONE_RANK_SQL,
    "pickup_hotspots": analytics_sql.HOTSPOTS_SQL,
    "fx_latest_rates": analytics_sql.LATEST_RATES_SQL,
    "fx_monthly_summary": analytics_sql.MONTHLY_RATES_SQL,
    "fx_exponential_smoothing": analytics_sql.SMOOTHED_RATES_SQL,
    "gdp_year_grid": analytics_sql.GDP_YEAR_GRID_SQL,
    "gdp_eur_ranking": analytics_sql.GDP_RANKING_SQL,
    "gdp_point_in_time": analytics_sql.GDP_AT_MIDYEAR_SQL,
    "annual_revenue_vs_gdp": analytics_sql.REVENUE_AGAINST_GDP_SQL,
    "stream_silver_trips": plans_sql.SILVER_TRIPS_SQL,
    "stream_trip_dedup": streaming_sql.DISTINCT_RECORDS_SQL,
    "stream_fact_daily": streaming_sql.LIVE_FACT_SQL,
    "stream_zone_demand": streaming_sql.SLIDING_DEMAND_SQL,
    "stream_revenue_eur": streaming_sql.HOURLY_REVENUE_SQL,
    "stream_fx_latest": streaming_sql.RATE_BOARD_SQL,
    "fare_model_monthly": models_sql.MONTHLY_TARIFFS_SQL,
}

# These jobs report on tables, days or hours that exist even for empty input. All other jobs return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "bronze_layer_run": 3,
    "bronze_table_check": 3,
    "silver_layer_run": 4,
    "gold_layer_run": 3,
    "lakehouse_full_refresh": 10,
    "lakehouse_incremental_run": 30,
    "trip_rejection_rate": 1,
    "dim_date_coverage": 2922,
    "weekday_hour_demand": 168,
    "dashboard_extracts": 6,
}


@pytest.mark.parametrize("name", EXPECTED_SQL_BY_JOB)
def test_job_matches_reference_sql_and_avoids_slow_operators(
    spark, odd_input, capsys, name
):
    result_df = JOBS[name](spark, odd_input)
    assert_same_rows(result_df, run_sql(EXPECTED_SQL_BY_JOB[name], odd_input))

    result_df.explain()
    plan = capsys.readouterr().out
    assert [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ] == []


@pytest.mark.parametrize(
    ("name", "key", "statement"),
    [
        ("dim_currency_build", "currency_key", plans_sql.CURRENCIES_SQL),
        ("dim_gdp_country_build", "country_key", plans_sql.ECONOMIES_SQL),
    ],
    ids=["currencies", "economies"],
)
def test_dimension_matches_reference_sql_and_has_stable_unique_keys(
    spark, odd_input, name, key, statement
):
    dimension_df = JOBS[name](spark, odd_input)
    assert_same_rows(dimension_df.drop(key), run_sql(statement, odd_input))
    assert len(set(values(dimension_df, key)) - {None}) == dimension_df.count()
    assert_same_rows(JOBS[name](spark, odd_input), dimension_df)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(spark, empty_input, name):
    assert len(JOBS[name](spark, empty_input).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.fixture(scope="module")
def stored_lake(spark, odd_input):
    lake = Lakehouse.scratch(spark)
    options = [
        "--input",
        odd_input,
        "--namespace",
        lake.namespace,
        "--log-level",
        "WARNING",
    ]
    main(["refresh", *options])
    main(
        [
            "build",
            "dim_zone",
            "fx_history",
            "silver_trips_all_layouts",
            "gdp_history",
            *options,
        ]
    )
    main(
        [
            "build",
            "dim_gdp_country",
            "dim_currency",
            "fact_gdp_yearly",
            "fact_fx_daily",
            *options,
        ]
    )
    main(["build", "route_sketches_daily", *options])
    return lake


@pytest.mark.parametrize(
    "name", [name for name in STORED_REPORTS if name != "approx_distinct_routes"]
)
def test_report_on_stored_tables_matches_reference_sql(stored_lake, odd_input, name):
    parameters = {"economies": None} if name == "economy_mart_run" else {}
    assert_same_rows(
        run_stored_report(stored_lake, name, **parameters),
        run_sql(EXPECTED_SQL_BY_JOB[name], odd_input),
    )


def test_stored_sketch_estimates_match_the_standalone_job(
    spark, stored_lake, odd_input
):
    name = "approx_distinct_routes"
    stored_df = run_stored_report(stored_lake, name)
    recomputed_df = JOBS[name](spark, odd_input)
    as_doubles = (
        df.withColumn("distinct_routes", df.distinct_routes * 1.0)
        for df in (stored_df, recomputed_df)
    )
    assert_same_rows(*as_doubles, tolerance=0.02)


def test_report_error_lists_missing_tables(lake):
    with pytest.raises(LookupError, match="silver_trips and dim_zone"):
        run_stored_report(lake, "borough_flows")
