"""Tests for the output tables, reporting and error handling of the bronze, silver and gold layers."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from meterlake.plans import bronze, gold, silver, tables
from meterlake.plans.calendar import generate_calendar
from meterlake.sources.lakehouse import Table
from meterlake.sources.parquet import SchemaMismatch
from tests.builders import (
    NAN,
    make_gdp_body,
    make_fx_download,
    make_geo_trip,
    make_rates_csv,
    record,
    make_gdp_response,
    make_trip,
)
from tests.comparison import values

ALL_SOURCES = {
    "taxi_trips": [make_trip(), make_trip(), make_trip(passenger_count=NAN)],
    "taxi_trips_geo": [
        make_geo_trip(-74.05, 40.90),
        make_geo_trip(-73.75, 40.58),
        make_geo_trip(-73.7499),
    ],
    "gdp_responses": [
        make_gdp_response(
            1,
            make_gdp_body(
                record("B", 2023, 3e9),
                record("B", 2020, 2e9),
                record("A", 2021, 1.005e9),
            ),
        )
    ],
    "fx_downloads": [
        make_fx_download(
            1, make_rates_csv("2024-01-08,2", "2024-01-05,1", "2023-12-31,9")
        )
    ],
}


def drop_trip_column(run, column_name):
    path = run.inputs.path("taxi_trips")
    pq.write_table(pq.read_table(path).drop_columns(column_name), path)


def list_table_files(lake, table):
    return sorted(Path(urlparse(uri).path) for uri in lake.read(table).inputFiles())


def test_reload_overwrites_bronze_trips(new_run, lake, reports):
    bronze.load_trips(new_run(taxi_trips=[make_trip(total_amount=99.0)]))
    run = new_run(taxi_trips=[make_trip(), make_trip(), make_trip(total_amount=NAN)])
    assert bronze.load_trips(run) == 3
    assert values(lake.read(tables.BRONZE_TRIPS), "total_amount") == [10.0, 10.0, None]
    assert (
        "bronze_trips: 3 rows stored" in reports.text
        and "2024-01-15 08:00:00" in reports.text
    )


def test_schema_mismatch_fails_the_layer_but_preserves_the_table_and_loads_other_sources(
    new_run, lake
):
    bronze.load_trips(new_run(taxi_trips=[make_trip(total_amount=99.0)]))
    run = new_run(**ALL_SOURCES)
    drop_trip_column(run, "airport_fee")
    with pytest.raises(SchemaMismatch, match="airport_fee"):
        bronze.run_bronze(run)
    assert values(lake.read(tables.BRONZE_TRIPS), "total_amount") == [99.0]
    assert (
        lake.read(tables.BRONZE_GDP).count(),
        lake.read(tables.BRONZE_FX).count(),
    ) == (3, 2)


def test_trailing_year_is_relative_to_the_as_of_date(new_run, lake):
    run = new_run(
        fx_downloads=[
            make_fx_download(
                1, make_rates_csv("2022-06-29,1", "2022-06-30,2", "2025-01-01,3")
            )
        ]
    )
    bronze.load_fx(replace(run, as_of=date(2023, 6, 30)))
    assert values(lake.read(tables.BRONZE_FX), "exchange_rate") == [2.0, 3.0]


def test_table_check_continues_after_missing_and_corrupt_tables(spark, lake):
    for name, row_count in {
        "bronze_damaged": 1,
        "bronze_empty": 0,
        "bronze_fine": 2,
        "bronzelike": 1,
    }.items():
        lake.replace(Table(name), spark.range(row_count, numPartitions=1))
    list_table_files(lake, Table("bronze_damaged"))[0].write_text(
        "damage made up for the test"
    )
    assert values(
        bronze.check_tables(
            lake, "bronze_", [Table("bronze_absent"), Table("bronze_fine")]
        )
    ) == [
        ("bronze_absent", "missing", None),
        ("bronze_damaged", "missing", None),
        ("bronze_empty", "ok", 0),
        ("bronze_fine", "ok", 2),
    ]


def test_silver_layer_is_built_from_stored_bronze_with_one_audit_timestamp_per_run(
    new_run, lake, reports
):
    bronze_run = new_run(**ALL_SOURCES)
    bronze.run_bronze(bronze_run)
    silver_run = new_run(taxi_trips_geo=ALL_SOURCES["taxi_trips_geo"])
    assert values(
        silver.run_silver(silver_run), "table_name", "rows_read", "row_count"
    ) == [
        ("silver_fx", 2, 4),
        ("silver_gdp", 3, 3),
        ("silver_trips", 3, 2),
        ("silver_trips_geo", 3, 2),
    ]
    for table in silver.STEPS:
        assert set(values(lake.read(table), tables.CLEANED_AT)) == {
            silver_run.started_at
        }
    for table in (*bronze.STEPS, tables.SILVER_TRIPS, tables.SILVER_GDP):
        assert set(values(lake.read(table), tables.INGESTED_AT)) == {
            bronze_run.started_at
        }
    assert values(
        lake.read(tables.SILVER_FX), "date", *silver.RATE_COLUMNS, tables.INGESTED_AT
    ) == [
        (date(2024, 1, 5), 1.0, 1.0, 1.0, bronze_run.started_at),
        (date(2024, 1, 6), None, 1.0, 1.0, None),
        (date(2024, 1, 7), None, 1.0, 1.0, None),
        (date(2024, 1, 8), 2.0, 2.0, 1.25, bronze_run.started_at),
    ]
    assert all(
        text in reports.text
        for text in ("33.3", "Latest GDP growth", "Days without a rate")
    )
    assert all(
        f"{table}: up to" in reports.text
        for table in ("silver_trips", "silver_gdp", "silver_fx")
    )


def test_silver_checks_are_stored_in_full_and_logged_as_previews(
    new_run, lake, reports
):
    gdp_body = make_gdp_body(
        *(record(f"E{i}", year, 1e9) for i in range(25) for year in (2020, 2021))
    )
    downloads = [
        make_fx_download(i, make_rates_csv("2024-01-02,1"), pair=f"C{i}/EUR")
        for i in range(30)
    ]
    run = new_run(
        gdp_responses=[make_gdp_response(1, gdp_body)], fx_downloads=downloads
    )
    bronze.run_bronze(run)
    silver.run_silver(run)
    assert (
        lake.read(tables.CHECK_GDP_GROWTH).count(),
        lake.read(tables.CHECK_FX_GAPS).count(),
    ) == (25, 30)
    assert (
        "preview: 20 of 25 rows" in reports.text
        and "preview: 20 of 30 rows" in reports.text
    )


@pytest.mark.parametrize("builds", [1, 2])
def test_silver_gdp_is_stored_sorted_with_growth_across_missing_years(
    new_run, lake, builds
):
    run = new_run(**ALL_SOURCES)
    bronze.load_gdp(run)
    for _ in range(builds):
        silver.build_gdp(run)
    columns = ["country_code", "year", "gdp_usd_billions", "yoy_growth_pct"]
    arrow_tables = [
        pq.read_table(path, columns=columns)
        for path in list_table_files(lake, tables.SILVER_GDP)
    ]
    stored_rows = [
        tuple(row.values())
        for arrow_table in arrow_tables
        for row in arrow_table.to_pylist()
    ]
    assert stored_rows == [
        ("A", 2021, 1.01, None),
        ("B", 2020, 2.0, None),
        ("B", 2023, 3.0, 50.0),
    ]


def test_gold_rerun_enriches_the_rebuilt_fact_and_keeps_keys_stable(
    new_run, lake, reports
):
    keys_by_run = []
    for trips in (
        [make_trip()],
        [make_trip(), make_trip(), make_trip("2008-12-31", payment_type=None)],
    ):
        run = new_run(taxi_trips=trips)
        silver.build_trips_from_files(run)
        totals_df = gold.run_gold(run)
        keys_by_run.append(
            set(values(lake.read(tables.FACT_ENRICHED), "taxi_fact_key"))
        )
    assert values(totals_df) == [
        ("dim_date", 2922, None, None, None),
        ("fact_taxi_daily", 2, 3, 30.0, 1),
        ("fact_taxi_daily_enriched", 2, 3, 30.0, 1),
    ]
    assert values(
        lake.read(tables.FACT_ENRICHED),
        "date_id",
        "payment_type_name",
        tables.AGGREGATED_AT,
    ) == [
        (20240115, "Credit Card", run.started_at),
        (None, "Other", run.started_at),
    ]
    assert keys_by_run[0] < keys_by_run[1]
    assert "Revenue by payment type" in reports.text
    assert "dim_date: the first week" in reports.text and "2019-01-07" in reports.text


def test_enrichment_is_skipped_when_the_fact_build_fails(new_run, lake):
    with pytest.raises(AnalysisException, match="silver_trips"):
        gold.run_gold(new_run())
    assert lake.table_names() == ["dim_date"]


def test_calendar_uses_iso_weeks_and_numbers_weekdays_from_sunday(spark):
    assert values(generate_calendar(spark, date(2021, 1, 1), date(2021, 1, 4))) == [
        (20210101, date(2021, 1, 1), 2021, 1, 1, 1, 6, 53, 1, "January", "Friday", 0),
        (20210102, date(2021, 1, 2), 2021, 1, 2, 1, 7, 53, 2, "January", "Saturday", 1),
        (20210103, date(2021, 1, 3), 2021, 1, 3, 1, 1, 53, 3, "January", "Sunday", 1),
        (20210104, date(2021, 1, 4), 2021, 1, 4, 1, 2, 1, 4, "January", "Monday", 0),
    ]


def test_calendar_rejects_an_end_date_before_the_start_date(spark):
    with pytest.raises(ValueError, match="before it starts"):
        generate_calendar(spark, date(2021, 1, 2), date(2021, 1, 1))
