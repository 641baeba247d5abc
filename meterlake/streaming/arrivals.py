"""File stream sources and utilities for replaying historical files through streaming jobs."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterlake.sources.files import temporary_folder
from meterlake.sources.lakehouse import Lakehouse, Table
from meterlake.sources.parquet import fail_on_missing_columns, with_sentinel_defaults

FILES_PER_BATCH = 1000
# By default, Spark skips files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"
_REPLAY_BATCHES = 3
# Below this row count, per-file overhead outweighs the extra parallelism.
_MIN_ROWS_PER_FILE = 40_000


class StreamStarter(Protocol):
    """Starts a streaming query that runs until stopped or, with ``until_drained``, until the backlog is processed."""

    def __call__(
        self, lake: Lakehouse, arrivals: DataFrame, until_drained: bool = False
    ) -> StreamingQuery: ...


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder or its partitions, optionally limited to the given ``names``.

    A file with a missing column fails its micro-batch before the batch is committed.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    if names is not None:
        escaped_names = (re.sub(r"\W", r"\\\g<0>", name) for name in names)
        reader = reader.option("pathGlobFilter", "{" + ",".join(escaped_names) + "}")
    return fail_on_missing_columns(
        reader.schema(with_sentinel_defaults(schema)).parquet(folder)
    )


def replay(
    lake: Lakehouse,
    source_df: DataFrame,
    source_path: str,
    start_stream: StreamStarter,
    table: Table,
) -> DataFrame:
    """Replay all rows at ``source_path`` through a streaming job and return its output table.

    Use this to test a job before deployment. The job processes the later files first, in two micro-batches, then
    stops and restarts from its checkpoint to process the rest. Files are read in place, unless the source has
    too few of them, in which case it is first copied into smaller files.
    """
    spark, schema = lake.spark, source_df.schema
    with temporary_folder(spark) as landing_dir:
        if len(file_names := _list_input_file_names(source_df)) < _REPLAY_BATCHES:
            _write_batch_files(source_df, landing_dir)
            source_path, file_names = landing_dir, _list_input_file_names(
                spark.read.schema(schema).parquet(landing_dir)
            )
        batch_size = min(max(len(file_names) // _REPLAY_BATCHES, 1), FILES_PER_BATCH)
        later_files_df = read_file_stream(
            spark,
            source_path,
            schema,
            files_per_batch=batch_size,
            names=file_names[-2 * batch_size :],
        )
        for stream_df in (later_files_df, read_file_stream(spark, source_path, schema)):
            start_stream(lake, stream_df, until_drained=True).awaitTermination()
    lake.refresh(table)
    return lake.read(table)


def _list_input_file_names(df: DataFrame) -> list[str]:
    return sorted(
        unquote(path.rpartition("/")[2])
        for path in df.inputFiles()
        if path.endswith(".parquet")
    )


def _write_batch_files(df: DataFrame, folder: str) -> None:
    """Write at least one file per micro-batch, or one per core per micro-batch if there are enough rows."""
    rows_per_batch = math.ceil(df.count() / _REPLAY_BATCHES)
    rows_per_core = rows_per_batch // df.sparkSession.sparkContext.defaultParallelism
    rows_per_file = min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder, mode="append")
