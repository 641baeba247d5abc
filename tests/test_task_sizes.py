"""Task count scales with FX and GDP data volume, so per-task memory stays bounded."""

import re
import uuid

import pyarrow.parquet as pq

from meterlake.jobs import JOBS
from meterlake.operators import frames
from meterlake.plans import bronze, silver
from meterlake.plans.run import RunContext
from meterlake.plans.tables import BRONZE_GDP, INGESTED_AT, SILVER_GDP
from meterlake.session import session_settings
from meterlake.sources.gdp_json import parse_gdp_records
from meterlake.sources.lakehouse import Table
from meterlake.sources.schemas import FX_DOWNLOADS
from tests.builders import (
    make_gdp_body,
    make_arrow_table,
    make_fx_download,
    make_rates_csv,
    record,
    make_gdp_response,
    make_trip,
    write_inputs,
)
from tests.executed_plans import executed_plans

# Simulate planning when all cores are saturated: partitions grow to their maximum size.
LOW_PARALLELISM_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.minPartitionNum": "1",
}
# Additionally treat every input file as 32 MB.
LARGE_FILES_CONF = LOW_PARALLELISM_CONF | {"spark.sql.files.openCostInBytes": "32m"}


def make_single_rate_downloads(num_pairs):
    return [
        make_fx_download(i, make_rates_csv("2024-03-01,1.5"), pair=f"C{i}/EUR")
        for i in range(num_pairs)
    ]


def get_shuffle_partition_counts(plans, *keys):
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    return set(
        map(
            int, re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", "".join(plans))
        )
    )


def get_max_stage_task_count(spark, job):
    """Run the job and return the maximum task count across its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def assert_fills_series_in_bounded_tasks(spark, input_dir, monkeypatch, job):
    monkeypatch.setattr(silver, "RATES_PER_TASK", 2)
    num_tasks = spark.sparkContext.defaultParallelism + 9
    inputs = write_inputs(
        input_dir,
        taxi_trips=[make_trip()],
        fx_downloads=make_single_rate_downloads(2 * num_tasks),
    )
    plans = executed_plans(spark, lambda: job(spark, inputs))
    assert get_shuffle_partition_counts(
        (plan for plan in plans if "_until#" in plan),
        "base_currency",
        "target_currency",
    ) == {num_tasks}


def test_series_fill_task_count_scales_with_rate_count(spark, tmp_path, monkeypatch):
    assert_fills_series_in_bounded_tasks(
        spark, tmp_path, monkeypatch, JOBS["dashboard_extracts"]
    )


def test_large_partition_is_sorted_by_multiple_tasks(spark, lake):
    table = Table("digests", key=("id",), partition="part", small=True)
    # About 32 MB of incompressible data.
    digest_exprs = ", ".join(
        f"unhex(sha2(concat(id, '-{salt}'), 512))" for salt in range(8)
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "int(id < 0) AS part", f"concat({digest_exprs}) AS digest"
    )
    with session_settings(spark, LOW_PARALLELISM_CONF):
        lake.upsert(table, df)
    rows_per_file = [
        row["count"]
        for row in lake.read(table).groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 60_000 and max(rows_per_file) <= 30_000


def test_parse_task_count_scales_with_download_volume(spark, tmp_path, monkeypatch):
    inputs = write_inputs(tmp_path, fx_downloads=make_single_rate_downloads(1000))
    min_tasks = spark.sparkContext.defaultParallelism + 9
    monkeypatch.setattr(
        frames,
        "TEXT_BYTES_PER_TASK",
        (tmp_path / "fx_downloads.parquet").stat().st_size // min_tasks,
    )
    [num_partitions] = get_shuffle_partition_counts(
        executed_plans(spark, lambda: JOBS["bronze_layer_run"](spark, inputs)),
        "download_id",
    )
    assert num_partitions >= min_tasks


def test_repartition_assumes_full_splits_when_input_size_is_unknown(spark):
    text_df = spark.sparkContext.parallelize([(1, "text")], 1).toDF(
        "id long, body string"
    )
    assert frames.repartition_small_input(text_df, "id").rdd.getNumPartitions() == max(
        spark.sparkContext.defaultParallelism, 16
    )


def test_downloads_over_shuffle_threshold_are_parsed_one_large_file_per_task(
    spark, tmp_path
):
    num_files = 8 * spark.sparkContext.defaultParallelism
    (downloads_dir := tmp_path / "fx_downloads.parquet").mkdir()
    for i, row in enumerate(make_single_rate_downloads(num_files)):
        pq.write_table(
            make_arrow_table([row], FX_DOWNLOADS), downloads_dir / f"{i}.parquet"
        )
    run = RunContext.open(spark, str(tmp_path))
    assert run.inputs.fx_downloads.count() == num_files
    with session_settings(spark, LARGE_FILES_CONF):
        assert get_max_stage_task_count(spark, lambda: bronze.load_fx(run)) == num_files


def test_gdp_records_are_sorted_one_large_file_per_task_on_build_and_rebuild(
    spark, new_run, lake
):
    num_files = spark.sparkContext.defaultParallelism + 9
    run = new_run(
        gdp_responses=[
            make_gdp_response(
                1, make_gdp_body(*(record(f"C{i}", 2020, 1) for i in range(num_files)))
            )
        ]
    )
    lake.replace(
        BRONZE_GDP,
        run.stamp(parse_gdp_records(run.inputs.gdp_responses), INGESTED_AT).repartition(
            num_files
        ),
    )
    with session_settings(spark, LARGE_FILES_CONF):
        assert [
            get_max_stage_task_count(spark, lambda: silver.build_gdp(run))
            for _ in range(2)
        ] == [num_files, num_files]
    assert lake.read(SILVER_GDP).count() == num_files
