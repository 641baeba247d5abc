"""Lakehouse table storage: a single catalog namespace whose tables share one root directory."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod

from meterlake.operators.frames import checkpoint_dataframe, count_rows_by_table
from meterlake.operators.joins import anti_join_null_safe
from meterlake.session import make_scratch_path, session_settings
from meterlake.sources.files import qualify_path, make_folder, glob_paths

DEFAULT_FORMAT = "parquet"
DEFAULT_BUCKETS = 8
# Formats without a transaction log, whose partitions must be registered in the catalog.
_PLAIN_FORMATS = ("parquet", "orc")
_COMMIT_MARKER_GLOB = "{_SUCCESS,_spark_metadata,_delta_log}"
# By default, a task buffers and sorts all its rows to write partitions sequentially. With concurrent writers, it
# only sorts the rows that remain after reaching this many partitions (four years of monthly deliveries).
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "48"}
# A task's write buffers and fallback sort grow with its input split. Trips take over ten times their on-disk size
# when sorted, so Spark's default of 128 MB is too large.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}
# The same applies to shuffle partitions, which Spark sizes by compressed bytes with a default target of 64 MB.
_SMALL_SHUFFLE_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"
}
_SMALL_TASK_SETTINGS = SMALL_SPLIT_SETTINGS | _SMALL_SHUFFLE_PARTITION_SETTINGS
# The V2 Parquet reader gets counts from file footers. Catalog tables use the V1 reader, which scans every row.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class Table:
    """A lakehouse table definition.

    ``key`` is the optional unique key. ``partition`` is the partition column, and ``partition_from`` is the SQL
    expression that derives it when it is not in the data. ``small`` marks a table with few rows, where an extra
    shuffle is worthwhile to keep frequent merges from producing many small files.
    ``bucket_by`` lists the columns hashed to split each derived partition into the lakehouse's buckets.
    """

    name: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    partition_from: str | None = None
    small: bool = False
    bucket_by: tuple[str, ...] = ()

    def without_partition(self, rows: DataFrame) -> DataFrame:
        return rows.drop(self.partition) if self.partition_from else rows


class Lakehouse:
    """Reads and writes the tables of one namespace.

    A new namespace is created at ``location``, which defaults to the session's warehouse directory. Tables
    written there by other applications are registered in this application's catalog on first use.

    More ``buckets`` means less data is rewritten when a few keys are updated. The count is fixed on first use.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        storage_format: str = DEFAULT_FORMAT,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self.location = _ensure_namespace(spark, namespace, location)
        self.storage_format = storage_format
        self._wanted_buckets = buckets

    @cached_property
    def buckets(self) -> int:
        """The bucket count, persisted for later applications in the name of an empty marker directory."""
        marker_prefix = f"{self.location}/_buckets-"
        stored_counts = [
            int(path.rpartition("-")[2])
            for path in glob_paths(self.spark, f"{marker_prefix}*")
        ]
        num_buckets = self._wanted_buckets or min(
            stored_counts, default=DEFAULT_BUCKETS
        )
        if stored_counts not in ([], [num_buckets]):
            raise ValueError(
                f"The tables in {self.location} have {stored_counts[0]} buckets, not {num_buckets}."
            )
        make_folder(self.spark, f"{marker_prefix}{num_buckets}")
        return num_buckets

    @classmethod
    def scratch(
        cls, spark: SparkSession, storage_format: str = DEFAULT_FORMAT
    ) -> Lakehouse:
        """Create an empty lakehouse in the cluster's shared directory that is dropped when the application exits."""
        namespace = f"meterlake_{uuid.uuid4().hex}"

        @atexit.register
        def drop_namespace() -> None:
            if SparkSession.getActiveSession() is spark:
                spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")

        return cls(
            spark, namespace, make_scratch_path(spark, "lakehouse"), storage_format
        )

    def full_name(self, table: Table) -> str:
        return f"`{self.namespace}`.`{table.name}`"

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def with_partition(self, table: Table, rows: DataFrame) -> DataFrame:
        if not table.partition_from:
            return rows
        partition_expr = expr(table.partition_from)
        if table.bucket_by:
            partition_expr = partition_expr * self.buckets + pmod(
                F.hash(*table.bucket_by), lit(self.buckets)
            )
        return rows.withColumn(table.partition, partition_expr)

    def partitions_of(self, table: Table, rows: DataFrame) -> list[Any]:
        """Return the distinct partition values for ``rows``."""
        return (
            self.with_partition(table, rows)
            .agg(collect_set(table.partition))
            .first()[0]
        )

    def exists(self, table: Table) -> bool:
        self._register(table)
        return self.spark.catalog.tableExists(self.full_name(table))

    def refresh(self, table: Table) -> None:
        """Refresh table metadata to pick up files and partitions written since this session last read it."""
        self._register(table)
        if table.partition and self.storage_format in _PLAIN_FORMATS:
            self.spark.catalog.recoverPartitions(self.full_name(table))
        self.spark.catalog.refreshTable(self.full_name(table))

    def table_names(self, prefix: str = "") -> list[str]:
        """Return the names of the stored tables that start with ``prefix``."""
        self._register_all()
        tables_df = self.spark.sql(
            f"SHOW TABLES IN `{self.namespace}` LIKE {{pattern}}", pattern=f"{prefix}*"
        )
        return sorted(
            row.tableName.lower() for row in tables_df.collect() if not row.isTemporary
        )

    def read(self, table: Table, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        self._register(table)
        df = self.spark.table(self.full_name(table))
        if partitions is not None:
            df = df.filter(col(table.partition).isin(list(partitions)))
        return table.without_partition(df)

    def sizes(self, tables: Iterable[Table]) -> dict[str, int]:
        """Return row counts by name for the tables that exist. For Parquet, cost scales only with the file count."""

        def read_for_count(table: Table) -> DataFrame:
            df = self.read(table)
            if self.storage_format == "parquet" and glob_paths(
                self.spark, self.path(table)
            ):
                return self.spark.read.schema(df.schema).parquet(self.path(table))
            return df

        existing_tables = list(filter(self.exists, tables))
        if not existing_tables:
            return {}
        with session_settings(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            counts = count_rows_by_table(
                {table.name: read_for_count(table) for table in existing_tables}
            ).collect()
        # The sum of footer counts is null for a table with no files.
        return {name: count or 0 for name, count in counts}

    def sql(self, text: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run SQL with this namespace as the current database, binding ``parameters`` to ``:name`` markers."""
        self._register_all()
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.namespace)
        try:
            return self.spark.sql(text, args=dict(parameters or {}))
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the entire table and return the row count observed during the write.

        If computing ``rows`` fails, the existing table is left unchanged.
        """
        observation = Observation()
        rows = self._packed(table, rows) if table.bucket_by else rows
        rows = self.with_partition(table, rows).observe(
            observation, F.count("*").alias("rows")
        )
        if self.storage_format not in _PLAIN_FORMATS or not self.exists(table):
            self._create(table, rows)
        elif table.partition and set(rows.dtypes) == set(
            self.spark.table(self.full_name(table)).dtypes
        ):
            self.replace_partitions(table, rows, expected=self._partitions(table))
        else:
            # Spark deletes the old files before running the query, so materialize the result first.
            with session_settings(rows.sparkSession, _SMALL_TASK_SETTINGS):
                self._create(table, checkpoint_dataframe(rows))
        return observation.get["rows"]

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        rows = self.with_partition(table, rows)
        if self.exists(table):
            with self._writer(table, rows) as writer:
                writer.saveAsTable(self.full_name(table), mode="append")
        else:
            self._create(table, rows)

    def replace_partitions(
        self, table: Table, rows: DataFrame, expected: Iterable[Any] = ()
    ) -> list[Any]:
        """Overwrite only the partitions present in ``rows`` and return their values.

        New files are staged and committed at the end, so a failed job changes nothing and ``rows`` may be
        derived from the table itself. Partitions in ``expected`` that receive no rows are truncated.
        """
        observation = Observation()
        rows = self.with_partition(table, rows).observe(
            observation, collect_set(table.partition).alias("partitions")
        )
        if not self.exists(table):
            self._create(table, rows)
            return list(observation.get["partitions"])

        with self._writer(table, rows) as writer:
            writer.save(
                self.path(table), mode="overwrite", partitionOverwriteMode="dynamic"
            )
        written_partitions = list(observation.get["partitions"])
        for partition in set(map(str, expected)).difference(
            map(str, written_partitions)
        ):
            self._empty_partition(table, partition, len(rows.columns) - 1)
        self._register_partitions(table, written_partitions)
        return written_partitions

    def upsert(
        self,
        table: Table,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        removed: DataFrame | None = None,
        remaining: Column | None = None,
    ) -> None:
        """Upsert into a partitioned table and delete the ``removed`` keys, rewriting only the affected partitions.

        ``merge_fn(existing_df, updates_df)`` returns the new contents of those partitions. By default, an update
        replaces the existing row with the same key, which makes the upsert idempotent.

        ``remaining`` is an optional predicate that matches every existing row except the removed ones.
        It filters those rows out during the scan, avoiding an anti join.
        """
        if not self.exists(table):
            self.replace_partitions(table, self._packed(table, updates_df))
            return
        updates_df = updates_df.persist()
        try:
            keys_df = (
                updates_df
                if removed is None
                else updates_df.select(*table.key).union(removed.select(*table.key))
            )
            if affected_partitions := self.partitions_of(table, keys_df):
                existing_df = self.read(table, affected_partitions)
                if remaining is not None:
                    existing_df = existing_df.filter(remaining)
                elif removed is not None:
                    existing_df = anti_join_null_safe(existing_df, removed, table.key)
                merged_df = (
                    merge_fn(existing_df, updates_df)
                    if merge_fn
                    else upsert_rows(existing_df, updates_df, table.key)
                )
                self.replace_partitions(
                    table, self._packed(table, merged_df), expected=affected_partitions
                )
        finally:
            updates_df.unpersist()

    def _create(self, table: Table, rows: DataFrame) -> None:
        """Create the table. The catalog entry and commit marker for other applications appear only on success."""
        with self._writer(table, rows) as writer:
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).saveAsTable(
                self.full_name(table),
                mode="overwrite",
                path=self.path(table),
                partitionOverwriteMode="static",
            )

    @contextmanager
    def _writer(self, table: Table, rows: DataFrame) -> Iterator[DataFrameWriter]:
        """Yield a configured writer. Rows are sorted by key only if the table is partitioned and has a key."""
        if not table.partition:
            with session_settings(rows.sparkSession, _SMALL_TASK_SETTINGS):
                yield rows.write.format(self.storage_format)
        elif table.key:
            sorted_df = rows.sortWithinPartitions(table.partition, *table.key)
            with session_settings(rows.sparkSession, _SMALL_TASK_SETTINGS):
                yield sorted_df.write.format(self.storage_format).partitionBy(
                    table.partition
                )
        else:
            with session_settings(
                rows.sparkSession, _CONCURRENT_WRITER_SETTINGS | SMALL_SPLIT_SETTINGS
            ):
                yield rows.write.format(self.storage_format).partitionBy(
                    table.partition
                )

    def _packed(self, table: Table, rows: DataFrame) -> DataFrame:
        """Shuffle a small table by its partition column. Unlike repartition, rebalance splits oversized partitions."""
        if not table.small:
            return rows
        rows = self.with_partition(table, rows)
        # The rebalance hint requires AQE, which is disabled in stateful streaming micro-batches.
        aqe_enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        return (
            rows.hint("rebalance", table.partition)
            if aqe_enabled
            else rows.repartition(table.partition)
        )

    def _register_partitions(self, table: Table, partitions: list[Any]) -> None:
        """Register newly written partitions in the catalog without listing the existing ones."""
        if partitions and self.storage_format in _PLAIN_FORMATS:
            sql_params = {
                f"p{index}": None if value is None else str(value)
                for index, value in enumerate(partitions)
            }
            partition_specs = " ".join(
                f"PARTITION (`{table.partition}` = {{{name}}})" for name in sql_params
            )
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD IF NOT EXISTS {partition_specs}",
                **sql_params,
            )
        self.spark.catalog.refreshTable(self.full_name(table))

    def _partitions(self, table: Table) -> list[str]:
        return [
            path.rpartition("=")[2]
            for path in glob_paths(self.spark, f"{self.path(table)}/*=*")
        ]

    def _empty_partition(
        self, table: Table, partition: str, num_data_columns: int
    ) -> None:
        empty_query = f"SELECT {', '.join(['NULL'] * num_data_columns)} WHERE false"
        target = f"{self.full_name(table)} PARTITION (`{table.partition}` = {{value}})"
        self.spark.sql(f"INSERT OVERWRITE {target} {empty_query}", value=partition)

    def _register(self, table: Table) -> None:
        """Register the table in the catalog if it has a commit marker and is not registered yet."""
        catalog = self.spark.catalog
        name = self.full_name(table)
        path = self.path(table)
        if catalog.tableExists(name) or not glob_paths(
            self.spark, f"{path}/{_COMMIT_MARKER_GLOB}"
        ):
            return
        try:
            catalog.createTable(name, path, self.storage_format)
        except AnalysisException as error:
            # An empty partitioned table has no data files to infer a schema from.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        if self.storage_format in _PLAIN_FORMATS and self._partitions(table):
            catalog.recoverPartitions(name)

    def _register_all(self) -> None:
        folder_names = (
            path.rpartition("/")[2]
            for path in glob_paths(self.spark, f"{self.location}/*")
        )
        for name in filter(str.isidentifier, folder_names):
            self._register(Table(name))


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, key_columns: Iterable[str]
) -> DataFrame:
    """Return the updates plus the existing rows with no matching update. Key comparison is null-safe."""
    return anti_join_null_safe(existing_df, updates_df, list(key_columns)).unionByName(
        updates_df
    )


def _ensure_namespace(spark: SparkSession, namespace: str, location: str | None) -> str:
    """Create the namespace if it does not exist and return its location."""
    if not namespace.isidentifier():
        raise ValueError(
            f"A namespace is made of letters, digits and underscores, unlike {namespace!r}."
        )
    requested_path = qualify_path(spark, location) if location else None
    location_clause = "LOCATION {folder}" if requested_path else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{namespace}` {location_clause}",
        folder=requested_path,
    )
    actual_path = qualify_path(
        spark, unquote(spark.catalog.getDatabase(namespace).locationUri)
    )
    if requested_path and requested_path != actual_path:
        raise ValueError(
            f"The namespace {namespace} already keeps its tables in {actual_path}, not in {requested_path}."
        )
    return actual_path
