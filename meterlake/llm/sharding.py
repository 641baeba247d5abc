"""Assign records to weighted shards using rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard is scored from a hash of the record key and shard ID, and the highest score wins. Scores are independent
across shards, so adding a shard only moves records into it, and removing one only reassigns its own records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    crc32,
    expr,
    length,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from meterlake.llm.corpus import (
    null_to_empty,
    read_table,
    with_shuffled_row_number,
    with_file_order_row_number,
)

DEFAULT_NUM_SHARDS = 8
_FRACTION_BITS = 52


def assign_shard(
    key: Column | str, shards: int | Mapping[int, float], seed: int = 0
) -> Column:
    """Return the shard ID for a key.

    ``shards`` is either a count of equally weighted shards, numbered from 0, or a mapping of shard ID to weight.
    A shard's expected share of the keys is proportional to its weight. Keys are hashed as strings, so widening the
    key type does not change assignments. Null is treated like any other key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and every weight must be positive and finite."
        )
    key = (col(key) if isinstance(key, str) else key).cast("string")
    shards_sql = ", ".join(
        f"({int(shard_id)} AS number, {float(weight)}D AS weight)"
        for shard_id, weight in weights.items()
    )

    def score_shard(shard: Column) -> Column:
        bits = shiftrightunsigned(
            xxhash64(lit(seed), key, shard["number"]), 64 - _FRACTION_BITS
        )
        uniform = (bits + 0.5) / 2**_FRACTION_BITS
        return struct(
            (shard["weight"] / -ln(uniform)).alias("score"),
            shard["number"].alias("number"),
        )

    return array_max(transform(expr(f"array({shards_sql})"), score_shard))["number"]


def with_shards(
    df: DataFrame,
    shards: int | Mapping[int, float] = DEFAULT_NUM_SHARDS,
    key_column: str = "doc_id",
    seed: int = 0,
    keep_order: bool = False,
) -> DataFrame:
    """Add ``shard`` (see :func:`assign_shard`) and ``slot``, a contiguous zero-based row number within the shard.

    Slots follow a seeded random order. With ``keep_order``, for rows read directly from files, they follow file order.

    Rows with equal keys, including null, share a shard, and every row gets a unique slot, even if it is a duplicate.
    Text does not affect the shard, whether long, empty or null. Existing columns with the output names are overwritten.
    """
    sharded_df = df.withColumn("shard", assign_shard(key_column, shards, seed))
    return (
        with_file_order_row_number(sharded_df, "shard", "slot")
        if keep_order
        else with_shuffled_row_number(sharded_df, "shard", "slot", seed)
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of :func:`with_shards` to a new directory, one Parquet file per ``shard=S/part=P`` partition.

    Part P holds consecutive slots, sorted and starting at ``P * rows_per_file``, so large shards are written in parallel.
    """
    parts_df = sharded_df.withColumn("part", expr(f"slot DIV {int(rows_per_file)}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's size and checksum, its shard and slot with eight shards, and its shard with nine."""
    content = null_to_empty("text").cast("binary")
    manifest_df = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return with_shards(manifest_df, DEFAULT_NUM_SHARDS).withColumn(
        "grown_shard", assign_shard("doc_id", DEFAULT_NUM_SHARDS + 1)
    )
