"""Shared helpers for the corpus operators, built on native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    input_file_block_start,
    input_file_name,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import AtomicType, IntegralType, VariantType

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
_BUCKETS_PER_PARTITION = 4


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation per array element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def has_unique_ids(df: DataFrame, id_column: str) -> bool:
    """Check whether ``id_column`` holds unique, non-null integers. Only that column is scanned."""
    is_integral = isinstance(df.select(id_column).schema[0].dataType, IntegralType)
    return is_integral and df.agg(count("*") == count_distinct(id_column)).first()[0]


def content_key(id_column: str, *content_columns: str) -> Column:
    """Hash the id and content into a long surrogate key, for ids that are null, duplicated or non-numeric."""
    return xxhash64(isnull(id_column), id_column, *content_columns)


def row_key(df: DataFrame, id_column: str, *content_columns: str) -> Column:
    """Return a long key for joining results back to rows: the id if ids are unique integers, else the content key."""
    return (
        col(id_column).cast("long")
        if has_unique_ids(df, id_column)
        else content_key(id_column, *content_columns)
    )


def hash_sample_predicate(df: DataFrame, column: str, sample_size: int) -> Column:
    """Return a deterministic filter on the hash of ``column`` that keeps about ``sample_size`` rows (all if fewer)."""
    return pmod(xxhash64(column), lit(max(df.count(), 1))) < sample_size


def with_shuffled_row_number(
    df: DataFrame, group_column: str, name: str, seed: int, size: Column | int = 1
) -> DataFrame:
    """Add a contiguous, zero-based row number per group, ordered by a seeded hash of the non-variant atomic columns.

    The hash range is bucketed to spread a skewed group across all tasks. Null forms its own group, and duplicate rows
    get consecutive numbers. Each row reserves ``size`` numbers and is assigned the first one.
    """
    atomic_columns = [
        df[index]
        for index, field in enumerate(df.schema)
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    row_hash = xxhash64(lit(seed), *atomic_columns)
    bucket_bits = (_BUCKETS_PER_PARTITION * get_shuffle_partitions(df)).bit_length()
    return _with_bucketed_row_number(
        df,
        group_column,
        name,
        shiftright(row_hash, 64 - bucket_bits),
        row_hash,
        lit(size),
    )


def with_file_order_row_number(
    df: DataFrame, group_column: str, name: str
) -> DataFrame:
    """Add a contiguous, zero-based row number per group, ordered by file name and position within the file.

    Each file split is a bucket, so ``df`` should come directly from a file scan. Otherwise all rows share one bucket.
    """
    file_split = struct(
        input_file_name().alias("file"), input_file_block_start().alias("offset")
    )
    return _with_bucketed_row_number(
        df, group_column, name, file_split, monotonically_increasing_id(), lit(1)
    )


def _with_bucketed_row_number(
    df: DataFrame,
    group_column: str,
    name: str,
    bucket: Column,
    sort_key: Column,
    size: Column,
) -> DataFrame:
    """Number rows by adding each bucket's cumulative offset in its group, so rows are only sorted within buckets."""
    order_column, bucket_column, offset_column = (
        unique_column_name(df, base) for base in ("order", "cell", "first")
    )
    bucketed = df.withColumns(
        {
            bucket_column: struct(
                col(group_column).alias("group"), bucket.alias("range")
            ),
            order_column: sort_key,
        }
    )
    group_window = Window.partitionBy(f"{bucket_column}.group").orderBy(
        f"{bucket_column}.range"
    )
    totals = bucketed.groupBy(bucket_column).agg(F.sum(size).alias("total"))
    offsets = totals.select(
        bucket_column,
        (F.sum("total").over(group_window) - col("total")).alias(offset_column),
    )
    bucket_window = (
        Window.partitionBy(bucket_column)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    row_number = col(offset_column) + F.sum(size).over(bucket_window) - size
    return (
        bucketed.join(offsets, bucket_column)
        .withColumn(name, row_number)
        .drop(order_column, bucket_column, offset_column)
    )
