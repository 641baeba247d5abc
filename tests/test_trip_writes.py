"""Trips are written directly to files without sorting, so per-task memory does not grow with row count."""

import re

import pyarrow.parquet as pq
import pytest

from meterlake.jobs import JOBS
from meterlake.session import session_settings, get_shared_folder
from meterlake.sources.files import glob_paths
from meterlake.sources.schemas import DROPOFF, TRIPS
from tests.builders import (
    FEBRUARY,
    JANUARY,
    RAW_SCHEMAS,
    make_arrow_table,
    make_geo_trip,
    make_trip,
    write_inputs,
)
from tests.executed_plans import executed_plans

TRIP_WRITING_JOBS = [
    "trips_unified_layouts",
    "dashboard_extracts",
    "fact_daily_build",
    "fact_daily_enriched",
    "gold_layer_run",
    "gold_sql_report",
    "payment_summary",
    "bronze_layer_run",
    "bronze_table_check",
    "bronze_trips_load",
    "layer_reconciliation",
    "silver_layer_run",
    "silver_trips_clean",
    "trips_monthly_load",
]
TRIP_SPLITTING_JOBS = [
    "dashboard_extracts",
    "fact_daily_build",
    "fact_daily_enriched",
    "gold_layer_run",
    "gold_sql_report",
    "payment_summary",
    "bronze_layer_run",
    "bronze_table_check",
    "bronze_trips_load",
    "layer_reconciliation",
    "silver_layer_run",
    "silver_trips_clean",
    "trips_monthly_load",
]
# Make Spark plan file scans as if there were a single core and every file were 32 MB.
SINGLE_CORE_LARGE_FILES_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.openCostInBytes": "32m",
}


def assert_writes_trips_without_sort(spark, input_dir, job):
    inputs = write_inputs(
        input_dir,
        taxi_trips=[make_trip(), make_trip(file_month=FEBRUARY), make_trip()],
        taxi_trips_geo=[make_geo_trip()],
    )
    plans = "".join(executed_plans(spark, lambda: job(spark, inputs)))
    assert set(re.findall(rf"\) (Sort|WriteFiles)\b.*\nInput .*{DROPOFF}#", plans)) == {
        "WriteFiles"
    }


@pytest.mark.parametrize("name", TRIP_WRITING_JOBS)
def test_trips_are_written_without_sorting(spark, tmp_path, name):
    assert_writes_trips_without_sort(spark, tmp_path, JOBS[name])


def assert_writes_one_large_file_per_task(spark, input_dir, job):
    for name, schema in RAW_SCHEMAS.items():
        if name != "taxi_trips":
            pq.write_table(make_arrow_table([], schema), input_dir / f"{name}.parquet")
    (trips_dir := input_dir / "taxi_trips.parquet").mkdir()
    for i, month in enumerate([JANUARY, FEBRUARY, FEBRUARY, FEBRUARY]):
        pq.write_table(
            make_arrow_table([make_trip(file_month=month)], TRIPS),
            trips_dir / f"{i}.parquet",
        )

    lakehouse_glob = f"{get_shared_folder(spark)}/*/lakehouse-*"
    existing_paths = glob_paths(spark, lakehouse_glob)
    with session_settings(spark, SINGLE_CORE_LARGE_FILES_CONF):
        job(spark, str(input_dir))
    [lakehouse_path] = set(glob_paths(spark, lakehouse_glob)).difference(existing_paths)
    output_files = glob_paths(spark, f"{lakehouse_path}/*_trips/*/*.parquet")
    trips_per_file = [
        pq.read_metadata(path.removeprefix("file:")).num_rows for path in output_files
    ]
    assert output_files and trips_per_file == [1, 1, 1, 1] * len(
        glob_paths(spark, f"{lakehouse_path}/*_trips")
    )


@pytest.mark.parametrize("name", TRIP_SPLITTING_JOBS)
def test_write_task_count_scales_with_trip_volume(spark, tmp_path, name):
    assert_writes_one_large_file_per_task(spark, tmp_path, JOBS[name])
