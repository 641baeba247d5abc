"""Readers for raw API responses saved as one file per response.

They return the same rows as the Parquet tables of GDP responses and FX downloads. A file's modification time
is used as its fetch timestamp, and a hash of its path as its ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, split, xxhash64

from meterlake.functions.clock import to_utc_timestamp_ntz


def read_gdp_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one response per ``<folder>/<request>/*.json`` file. Pages of the same request share a subfolder."""
    return _read_whole_files(spark, folder, "*.json").select(
        xxhash64("path").alias("response_id"),
        xxhash64(element_at("path", -2)).alias("request_id"),
        "fetched_at",
        "body",
    )


def read_fx_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one download per ``<folder>/<currency>/<currency_denom>/*.csv`` file."""
    return _read_whole_files(spark, folder, "*.csv").select(
        xxhash64("path").alias("download_id"),
        "fetched_at",
        element_at("path", -3).alias("currency"),
        element_at("path", -2).alias("currency_denom"),
        "body",
    )


def _read_whole_files(spark: SparkSession, folder: str, glob_pattern: str) -> DataFrame:
    return spark.read.text(
        folder, wholetext=True, pathGlobFilter=glob_pattern, recursiveFileLookup=True
    ).select(
        split("_metadata.file_path", "/").alias("path"),
        to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
            "fetched_at"
        ),
        col("value").alias("body"),
    )
