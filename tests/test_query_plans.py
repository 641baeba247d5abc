"""Test the physical plan properties required to scale to large inputs."""

import re

import pytest

from meterlake.jobs import JOBS
from meterlake.operators.joins import Lookup, join_null_safe
from meterlake.plans import bronze, tables, views
from meterlake.sources.fx_csv import parse_fx_quotes
from meterlake.sources.gdp_json import parse_gdp_records
from meterlake.sources.raw import RawInputs
from tests.builders import FEBRUARY, make_trip
from tests.comparison import values


@pytest.fixture
def final_plan(spark, capsys):
    """Provide a function that executes a query and returns its final physical plan."""

    def explain(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.partition("Initial Plan")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_cleaning_pushes_down_filters_and_does_not_shuffle(
    spark, odd_input, final_plan
):
    plan = final_plan(views.trips(spark, odd_input))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert (
        "GreaterThan(total_amount,0.0)" in pushed_filters
        and "GreaterThan(passenger_count,0.0)" in pushed_filters
    )
    assert "Exchange" not in plan


def test_daily_fact_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, odd_input, final_plan
):
    plan = final_plan(views.daily_totals_view(spark, odd_input))
    assert "pulocationid" not in plan
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan.partition("Exchange")[2]


def test_reading_one_file_month_prunes_other_partitions(new_run, lake, final_plan):
    bronze.load_trips(new_run(taxi_trips=[make_trip(), make_trip(file_month=FEBRUARY)]))
    assert re.search(
        r"PartitionFilters: \[[^]]*2024-02-01",
        final_plan(lake.read(tables.BRONZE_TRIPS, [FEBRUARY])),
    )


def test_filters_do_not_reparse_response_bodies(spark, odd_input, final_plan):
    inputs = RawInputs(spark, odd_input)
    gdp_df = parse_gdp_records(inputs.gdp_responses)
    assert (
        final_plan(gdp_df.filter("year > 2000")).count("from_json")
        == final_plan(gdp_df).count("from_json")
        == 4
    )
    assert (
        final_plan(
            parse_fx_quotes(inputs.fx_downloads).filter("exchange_rate > 0")
        ).count("arrays_zip")
        == 1
    )


def test_forward_fill_and_smoothing_share_one_shuffle_by_currency_pair(
    spark, odd_input, final_plan
):
    plan = final_plan(views.daily_rates_view(spark, odd_input))
    assert (
        len(
            re.findall(
                r"hashpartitioning\(base_currency#\d+, target_currency#\d+, \d+\)", plan
            )
        )
        == 1
    )
    assert "SinglePartition" not in plan and "Join" not in plan


def test_top_routes_applies_window_group_limit_before_shuffle(
    spark, odd_input, final_plan
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        final_plan(JOBS["top_routes_monthly"](spark, odd_input)),
    )


@pytest.mark.parametrize(
    "name",
    ["fare_long_series", "trip_type_profile", "trip_column_profile", "trip_file_drift"],
)
def test_trips_are_scanned_once(spark, odd_input, final_plan, name):
    assert final_plan(JOBS[name](spark, odd_input)).count("FileScan") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_above_broadcast_threshold_uses_equivalent_salted_join(
    spark, final_plan, how
):
    df = spark.range(900, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, NULL, id % 20) AS code"
    )
    lookup_df = spark.range(10).selectExpr("nullif(id, 0) AS code", "id * 10 AS price")
    broadcast_df = Lookup(lookup_df, ["code"]).join(df, how)
    salted_df = Lookup(lookup_df, ["code"], broadcast_bytes=50).join(df, how)
    assert "BroadcastHashJoin" in final_plan(broadcast_df)
    assert re.search(r"hashpartitioning\(.*_salt", final_plan(salted_df))
    assert (
        values(broadcast_df)
        == values(salted_df)
        == values(join_null_safe(df, lookup_df, ["code"], how))
    )
