"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import logging
import os
from pathlib import Path

import pytest

from meterlake.plans.run import RunContext
from meterlake.session import build_session
from meterlake.sources.lakehouse import Lakehouse
from meterlake.sources.raw import RawInputs
from tests.builders import read_inputs, write_inputs
from tests.odd_rows import make_edge_case_rows

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample inputs sf0.001, sf0.01 and sf0.1.",
            4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def larger_input(data_dir) -> str:
    """Return an input directory with enough trips to test the accuracy of models and estimates."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_input(data_dir, tmp_path_factory) -> str:
    """Create an input directory from the smallest sample, with edge-case rows appended to each table."""
    sample = read_inputs(data_dir / "sf0.001")
    tables = {name: sample[name] + rows for name, rows in make_edge_case_rows().items()}
    return write_inputs(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def empty_input(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark) -> Lakehouse:
    return Lakehouse.scratch(spark)


@pytest.fixture
def new_run(spark, lake, tmp_path_factory):
    """Return a factory for runs that share the test's lakehouse, each with its own directory of input rows."""

    def make_run(**tables) -> RunContext:
        return RunContext(
            lake,
            RawInputs(spark, write_inputs(tmp_path_factory.mktemp("input"), **tables)),
        )

    return make_run


@pytest.fixture
def reports(caplog):
    """Enable INFO logging and capture the job reports."""
    caplog.set_level(logging.INFO, logger="meterlake")
    return caplog
