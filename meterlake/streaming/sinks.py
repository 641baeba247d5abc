"""Streaming sinks that write to lakehouse tables without losing or duplicating data on restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterlake.session import session_settings
from meterlake.sources.lakehouse import Lakehouse, Table

# Without a watermark, state is never evicted, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_stream(
    lake: Lakehouse, table: Table, stream_df: DataFrame, until_drained: bool
) -> StreamingQuery:
    """Append a stream to a table. Readers only see files committed to the file sink's metadata log."""
    writer = _writer(
        lake, table, lake.with_partition(table, stream_df), until_drained
    ).format(lake.storage_format)
    return writer.toTable(
        lake.full_name(table), partitionBy=table.partition, path=lake.path(table)
    )


def update_stream(
    lake: Lakehouse,
    table: Table,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    until_drained: bool,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent to handle retries."""
    writer = _writer(lake, table, stream_df, until_drained).outputMode("update")
    with session_settings(lake.spark, _ROCKSDB_STATE_STORE_CONF):
        return writer.foreachBatch(lambda batch_df, _: write_batch(batch_df)).start()


def _writer(
    lake: Lakehouse, table: Table, stream_df: DataFrame, until_drained: bool
) -> DataStreamWriter:
    """Build a stream writer that checkpoints alongside the table, so anyone with table access can resume the stream."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{lake.location}/_checkpoints/{table.name}"
    )
    return writer.trigger(availableNow=True) if until_drained else writer
