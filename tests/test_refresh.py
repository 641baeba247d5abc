"""Test running a full refresh and resuming it after a failure."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from meterlake.plans.refresh import (
    LAYER_BY_TABLE,
    run_full_refresh,
    lakehouse_full_refresh,
    resume_refresh,
)
from meterlake.plans.run import RunContext
from meterlake.plans.silver import compute_stored_rejection_rate
from meterlake.plans.tables import BRONZE_TRIPS, FACT_DAILY, FACT_ENRICHED, SILVER_TRIPS
from meterlake.sources.lakehouse import Lakehouse, Table
from meterlake.sources.raw import RawInputs
from tests.builders import (
    make_gdp_body,
    make_fx_download,
    make_geo_trip,
    make_rates_csv,
    record,
    make_gdp_response,
    make_trip,
    write_inputs,
)
from tests.comparison import values
from tests.executed_plans import executed_plans, rows_read

OTHER_SOURCES = {
    "taxi_trips_geo": [make_geo_trip()],
    "gdp_responses": [make_gdp_response(1, make_gdp_body(record("A", 2020, 1e9)))],
    "fx_downloads": [make_fx_download(1, make_rates_csv("2024-01-05,1"))],
}


class FailingFactLakehouse(Lakehouse):
    """Lakehouse that injects a task failure while writing the daily fact table."""

    def replace(self, table, df):
        if table == FACT_DAILY:
            df = df.withColumn(
                "trip_count",
                raise_error("disk failure made up for the test").cast("bigint"),
            )
        return super().replace(table, df)


def run_refresh_with_fact_failure(lake, input_dir):
    with pytest.raises(Exception, match="disk failure"):
        run_full_refresh(
            RunContext(
                FailingFactLakehouse(lake.spark, lake.namespace),
                RawInputs(lake.spark, input_dir),
            )
        )


def test_new_application_resumes_failed_refresh_from_persisted_state(
    spark, lake, new_run
):
    run_full_refresh(new_run(taxi_trips=[make_trip("2023-05-01")], **OTHER_SOURCES))
    input_dir = new_run(
        taxi_trips=[make_trip(), make_trip()], **OTHER_SOURCES
    ).inputs.folder
    run_refresh_with_fact_failure(lake, input_dir)
    completed_tables = [
        table for table in LAYER_BY_TABLE if table not in (FACT_DAILY, FACT_ENRICHED)
    ]
    files_before = [set(lake.read(table).inputFiles()) for table in completed_tables]

    reopened_lake = Lakehouse(spark, f"{lake.namespace}_reopened", lake.location)
    report_df = resume_refresh(RunContext(reopened_lake, RawInputs(spark, input_dir)))

    attempts = dict(values(report_df, "table_name", "built_in_attempt"))
    assert attempts == {
        table.name: 1 if table in completed_tables else 2 for table in LAYER_BY_TABLE
    }
    assert [
        set(reopened_lake.read(table).inputFiles()) for table in completed_tables
    ] == files_before
    assert values(reopened_lake.read(FACT_ENRICHED), "date_id", "trip_count") == [
        (20240115, 2)
    ]


def test_resume_rejects_changed_parameters_or_input_files(spark, lake, tmp_path):
    input_dir = write_inputs(tmp_path, taxi_trips=[make_trip()])
    run_refresh_with_fact_failure(lake, input_dir)
    run = RunContext(lake, RawInputs(spark, input_dir))
    with pytest.raises(ValueError, match="start a full refresh"):
        resume_refresh(replace(run, as_of=date(2025, 1, 1)))
    write_inputs(tmp_path, taxi_trips=[make_trip(), make_trip(vendorid=2)])
    with pytest.raises(ValueError, match="start a full refresh"):
        resume_refresh(run)


def test_refresh_uses_custom_namespace_format_and_date_ranges(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, taxi_trips=[make_trip("2024-03-10 02:30")], **OTHER_SOURCES
    )
    march = (date(2024, 3, 1), date(2024, 3, 31))
    report_df = lakehouse_full_refresh(
        spark, input_dir, "chosen", "orc", as_of=date(2026, 1, 1), calendar=march
    )
    row_counts = dict(values(report_df, "table_name", "row_count"))
    assert (
        row_counts["dim_date"],
        row_counts["silver_fx"],
        row_counts["fact_taxi_daily_enriched"],
    ) == (31, 0, 1)
    trips_df = spark.table(f"chosen.{SILVER_TRIPS.name}")
    assert trips_df.inputFiles()[0].endswith(".orc")
    assert values(trips_df.selectExpr("string(tpep_pickup_datetime) AS pickup")) == [
        "2024-03-10 02:30:00"
    ]


def test_resume_reports_rejection_rate_without_rescanning_trips(
    spark, new_run, reports
):
    run = new_run(
        taxi_trips=[make_trip(), make_trip(), make_trip(), make_trip(total_amount=None)]
        * 250,
        **OTHER_SOURCES,
    )
    run_full_refresh(run)
    reports.clear()

    assert 0 < rows_read(spark, lambda: resume_refresh(run)) < 200
    [rejection_report] = [
        message for message in reports.messages if message.startswith("Trips removed")
    ]
    assert rejection_report.splitlines()[-1].split() == ["1000", "750", "250", "25.0"]
    assert not any(
        "Join" in plan for plan in executed_plans(spark, lambda: resume_refresh(run))
    )


def test_resume_skips_empty_tables_and_rebuilds_table_with_missing_rows(
    lake, new_run, reports
):
    # The duplicate trip and null values are synthetic test data.
    trips = [
        make_trip(),
        make_trip(),
        make_trip(payment_type=None),
        make_trip(total_amount=None),
    ]
    run = new_run(
        taxi_trips=trips,
        gdp_responses=[make_gdp_response(1, None)],
        fx_downloads=[make_fx_download(1, None)] * 2,
    )
    run_full_refresh(run)
    lake.replace(SILVER_TRIPS, lake.read(SILVER_TRIPS).distinct())
    reports.clear()

    rebuilt_df = resume_refresh(run).filter("built_in_attempt = 2")
    assert values(rebuilt_df, "table_name", "row_count") == [(SILVER_TRIPS.name, 3)]
    [rejection_report] = [
        message for message in reports.messages if message.startswith("Trips removed")
    ]
    assert rejection_report.splitlines()[-1].split() == ["4", "3", "1", "25.0"]


@pytest.mark.parametrize("storage_format", ["parquet", "orc"])
def test_row_counts_exclude_emptied_partitions_and_missing_tables(
    spark, storage_format
):
    lake = Lakehouse.scratch(spark, storage_format)
    partitioned_table = Table("split", partition="part")
    empty_table = Table("empty", partition="part")
    df = spark.range(9).selectExpr("id", "int(id % 3) AS part")
    for table, predicate in (
        (partitioned_table, "true"),
        (partitioned_table, "part > 0"),
        (empty_table, "id < 0"),
    ):
        lake.replace(table, df.filter(predicate))
    assert lake.sizes([partitioned_table, empty_table, Table("missing")]) == {
        "split": 6,
        "empty": 0,
    }
    assert lake.sizes([Table("missing")]) == {}


def test_rejection_rate_handles_billions_of_trips(lake):
    row_counts = {BRONZE_TRIPS.name: 2 * 10**9, SILVER_TRIPS.name: 10**9}
    assert values(compute_stored_rejection_rate(lake, row_counts), "removed_pct") == [
        50.0
    ]
