"""Tests for writing, overwriting, upserting and discovering tables."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, raise_error

from meterlake.operators.frames import (
    create_arrow_dataframe,
    materialize,
    iterate_until_converged,
)
from meterlake.session import session_settings, get_shared_folder
from meterlake.sources.files import glob_paths, temporary_folder
from meterlake.sources.lakehouse import Lakehouse, Table
from tests.comparison import values

UNPARTITIONED_TABLE = Table("flat")
PARTITIONED_TABLE = Table("split", ("day", "code"), "week", "int(day DIV 7)")


def rows(lake, *records):
    return create_arrow_dataframe(
        lake.spark, records, "day int, code int, label string"
    )


def make_failing_df(lake):
    return (
        rows(lake, (1, 1, "x"), (8, 1, "y"))
        .repartition(2)
        .withColumn("label", raise_error("no").cast("string"))
    )


def test_replace_removes_existing_rows_and_partitions(lake):
    assert lake.replace(PARTITIONED_TABLE, rows(lake, (1, 1, "a"), (8, 1, "b"))) == 2
    assert lake.replace(PARTITIONED_TABLE, rows(lake, (2, 1, "c"))) == 1
    assert values(lake.read(PARTITIONED_TABLE)) == [(2, 1, "c")]


@pytest.mark.parametrize("storage_format", ["parquet", "orc"])
def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, storage_format
):
    lake = Lakehouse.scratch(spark, storage_format)
    lake.upsert(
        PARTITIONED_TABLE,
        rows(lake, (1, None, "old"), (1, 1, "kept"), (8, 1, "untouched")),
    )
    unaffected_files = {
        path for path in lake.read(PARTITIONED_TABLE).inputFiles() if "week=1" in path
    }
    for _ in range(2):
        lake.upsert(PARTITIONED_TABLE, rows(lake, (1, None, "new"), (20, 1, "added")))
        assert values(lake.read(PARTITIONED_TABLE), "label") == [
            "added",
            "kept",
            "new",
            "untouched",
        ]
    assert unaffected_files and unaffected_files < set(
        lake.read(PARTITIONED_TABLE).inputFiles()
    )


def test_failed_partition_overwrite_leaves_the_table_unchanged(lake):
    lake.replace(PARTITIONED_TABLE, rows(lake, (1, 1, "a")))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        lake.replace_partitions(PARTITIONED_TABLE, make_failing_df(lake))
    assert values(lake.read(PARTITIONED_TABLE)) == [(1, 1, "a")]


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_failed_replace_preserves_the_existing_table(lake, table):
    lake.replace(table, rows(lake, (1, 1, "a"), (20, 1, "b")))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        lake.replace(table, make_failing_df(lake))
    assert values(lake.read(table), "label") == ["a", "b"]


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_replace_accepts_empty_input_and_schema_changes(lake, table):
    lake.replace(table, rows(lake, (1, 1, "a")))
    assert lake.replace(table, rows(lake)) == lake.read(table).count() == 0
    assert (
        lake.replace(table, rows(lake, (8, 1, "b")).withColumn("code", lit("text")))
        == 1
    )
    assert values(lake.read(table)) == [(8, "text", "b")]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, lake):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor made up for the test")

    days_df = spark.range(600, numPartitions=2).selectExpr("int(id % 21) AS day")
    table = Table("retried", partition="week", partition_from="int(day DIV 7)")
    for _ in range(2):
        assert (
            lake.replace(
                table, days_df.mapInArrow(fail_on_first_attempt, days_df.schema)
            )
            == 600
        )
        assert values(lake.read(table)) == values(days_df)


def test_replace_partitions_clears_expected_partitions_without_new_rows(lake):
    lake.replace(PARTITIONED_TABLE, rows(lake, (1, 1, "a"), (8, 1, "b"), (15, 1, "c")))
    assert lake.replace_partitions(
        PARTITIONED_TABLE, rows(lake, (9, 1, "d")), expected=[0, 1]
    ) == [1]
    assert values(lake.read(PARTITIONED_TABLE), "label") == ["c", "d"]


def test_another_catalog_discovers_only_committed_tables(spark, tmp_path):
    first_lake = Lakehouse(spark, "first_application", tmp_path / "a lake")
    first_lake.replace(PARTITIONED_TABLE, rows(first_lake, (1, 1, "a")))
    first_lake.upsert(PARTITIONED_TABLE, rows(first_lake, (8, 1, "b")))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        first_lake.replace(UNPARTITIONED_TABLE, make_failing_df(first_lake))
    second_lake = Lakehouse(spark, "second_application", tmp_path / "a lake")
    assert first_lake.table_names() == second_lake.table_names() == ["split"]
    assert values(second_lake.read(PARTITIONED_TABLE)) == [(1, 1, "a"), (8, 1, "b")]


def test_upsert_merges_into_a_table_created_after_the_lakehouse_was_opened(spark, lake):
    other_lake = Lakehouse(spark, f"{lake.namespace}_other", lake.location)
    other_lake.replace(PARTITIONED_TABLE, rows(lake, (1, 1, "a")))
    rows(lake, (1, 1, "x")).write.csv(f"{lake.location}/not-a-table")
    lake.upsert(PARTITIONED_TABLE, rows(lake, (8, 1, "b")))
    assert values(lake.sql("SELECT label FROM split")) == ["a", "b"]


def test_namespace_location_cannot_change(spark, lake, tmp_path):
    assert Lakehouse(spark, lake.namespace).location == lake.location
    with pytest.raises(ValueError, match="already keeps its tables"):
        Lakehouse(spark, lake.namespace, tmp_path)


def test_namespace_must_be_a_valid_identifier(spark):
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        Lakehouse(spark, "two`words")


def test_sql_parameters_prevent_injection(lake):
    injection_payload = "x' OR '1' = '1"
    lake.replace(
        UNPARTITIONED_TABLE, rows(lake, (1, 1, "a"), (2, 1, injection_payload))
    )
    assert values(
        lake.sql(
            "SELECT day FROM flat WHERE label = :label", {"label": injection_payload}
        )
    ) == [2]
    assert lake.spark.catalog.currentDatabase() == "default"


def test_intermediate_data_is_written_to_the_checkpoint_dir(spark, lake):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in [lake.location, *materialize(spark.range(3)).inputFiles()]
    )


def test_temporary_folder_cleanup_preserves_other_data(spark):
    materialized_df = materialize(spark.range(3))
    with temporary_folder(spark) as folder:
        materialized_df.write.parquet(f"{folder}/copy")
    assert glob_paths(spark, folder) == [] and materialized_df.count() == 3


def test_iteration_keeps_one_state_at_a_time_and_cleans_up_intermediate_data(spark):
    def step(state_df):
        folder_counts.append(
            len(glob_paths(spark, f"{get_shared_folder(spark)}/*/working-*"))
        )
        return state_df.selectExpr("id + 1 AS id", "id < 2 AS changed")

    folder_counts = []
    assert values(
        iterate_until_converged(spark.range(1).withColumn("changed", lit(True)), step)
    ) == [3]
    assert folder_counts == [1, 1, 1] and not glob_paths(
        spark, f"{get_shared_folder(spark)}/*/working-*"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_a_checkpoint_dir_on_a_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_temporary_settings_do_not_override_explicit_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "0")


def test_temporary_setting_persists_until_the_last_overlapping_context_exits(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(session_settings(spark, {config_key: "5"}))
        first.close()
        assert spark.conf.get(config_key) == "5"
    assert spark.conf.get(config_key) == "0"


def test_task_writes_all_rows_when_partitions_exceed_the_open_file_limit(spark, lake):
    days_df = spark.range(600, numPartitions=1).selectExpr("id", "int(id % 60) AS day")
    table = Table("scattered", partition="day")
    assert lake.replace(table, days_df) == 600
    assert values(lake.read(table)) == values(days_df)
