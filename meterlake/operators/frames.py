"""General DataFrame utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.session import make_scratch_path, session_settings, get_shared_folder
from meterlake.sources.files import temporary_folder

# Without this, Spark keeps shuffle files until their plan is garbage-collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# In a sort, parsed rows take over ten times the size of the stored text.
TEXT_BYTES_PER_TASK = 8 * 2**20
_DEFAULT_SPLIT_BYTES = 128 * 2**20


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every column. Spark sorts NaN above all numbers, and NaN propagates through sums."""
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("double", "float")]
    return rows.withColumns(
        {name: F.expr(f"IF(isnan(`{name}`), NULL, `{name}`)") for name in float_cols}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_by_table(
    tables: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Return the ``table_name`` and row count of each table, including empty ones."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias(count_col))
        for name, df in tables.items()
    )


def create_arrow_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from Python tuples via Arrow, which avoids starting a Python worker to read them."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the cluster's shared storage and read it back, so that it is computed only once.

    This truncates its lineage in a way that survives executor loss. It also replaces Spark's size estimate
    with the measured size, so a join broadcasts it only if it is actually below
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles it with adaptive skew handling.
    """
    return _write_and_reload(rows, make_scratch_path(rows.sparkSession, "frame"))


class Workspace(ExitStack):
    """Context manager that stores a computation's intermediate DataFrames and deletes them on exit."""

    def __init__(self):
        super().__init__()
        self._folders: dict[DataFrame, ExitStack] = {}

    def store(self, rows: DataFrame, superseding: DataFrame | None = None) -> DataFrame:
        """Like :func:`materialize`, but then eagerly delete upstream shuffle files and the files of ``superseding``."""
        cleanup_stack = self.enter_context(ExitStack())
        with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            stored = _write_and_reload(
                rows,
                f"{cleanup_stack.enter_context(temporary_folder(rows.sparkSession))}/rows",
            )
        self._folders[stored] = cleanup_stack
        if superseding in self._folders:
            self._folders.pop(superseding).close()
        return stored


def iterate_until_converged(
    state: DataFrame, step_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step_fn`` until no row has ``changed`` set to true, and return the final state without that column.

    Each state is written to shared storage, which keeps query plans short and limits recomputation after executor
    loss to the current iteration. It is deleted as soon as the next state has been written.
    """
    with Workspace() as workspace:
        stored = None
        while True:
            metrics = Observation()
            stored = workspace.store(
                state.observe(metrics, count_if("changed").alias("changes")),
                superseding=stored,
            )
            if not metrics.get["changes"]:
                return materialize(stored.drop("changed"))
            state = step_fn(stored)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning and ordering instead of measuring the size."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_folder(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so that downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions. It cannot do that with
    generator output, so the columns are wrapped in a generator that yields exactly one row.
    """
    return rows.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def repartition_small_input(rows: DataFrame, unique_id_col: str) -> DataFrame:
    """Repartition a small text scan evenly across cores, with bounded partition size. Larger inputs are not shuffled.

    Parsing costs far more per stored byte than Spark assumes when it sizes splits, and a small input may have
    a single row group, which leaves all but one of its splits empty.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = rows.rdd.getNumPartitions()
    if num_splits >= 2 * parallelism:
        return rows
    # Cap Spark's size estimate, which can be arbitrarily high for anything but a direct file scan.
    size_bytes = min(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes(),
        num_splits * _DEFAULT_SPLIT_BYTES,
    )
    return rows.repartition(
        max(parallelism, ceil(size_bytes / TEXT_BYTES_PER_TASK)), unique_id_col
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Repartition by key, scaling the partition count with the row count regardless of the session's shuffle setting.

    A window over the same keys needs no further shuffle. This triggers a count, so ``df`` should be materialized.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, ceil(df.count() / rows_per_task)), *keys)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
