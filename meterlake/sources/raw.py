"""Access to the lakehouse's raw input tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import StructType

from meterlake.sources import schemas
from meterlake.sources.files import glob_paths
from meterlake.sources.parquet import read_with_schema
from meterlake.sources.saved_files import read_fx_files, read_gdp_files


class RawInputs:
    """The raw tables in an input folder. Each table's files are validated against its schema on first use.

    A table is the Parquet file or folder ``<name>.parquet``. GDP responses and FX downloads may instead be plain
    files under ``<name>/``; see :mod:`meterlake.sources.saved_files`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def trips(self) -> DataFrame:
        return read_with_schema(self.spark, self.path("taxi_trips"), schemas.TRIPS)

    def trips_of(self, months: Sequence[date] | None) -> DataFrame:
        """Read trips for the given delivery months, or all trips if None. Only the matching files are validated."""
        if months is None:
            return self.trips
        return read_with_schema(
            self.spark,
            self.path("taxi_trips"),
            schemas.TRIPS,
            col("file_month").isin(list(months)),
        )

    @cached_property
    def geo_trips(self) -> DataFrame:
        return read_with_schema(
            self.spark, self.path("taxi_trips_geo"), schemas.GEO_TRIPS
        )

    @cached_property
    def zones(self) -> DataFrame:
        return read_with_schema(self.spark, self.path("taxi_zones"), schemas.ZONES)

    @cached_property
    def gdp_responses(self) -> DataFrame:
        return self._table_or_files(
            "gdp_responses", schemas.GDP_RESPONSES, read_gdp_files
        )

    @cached_property
    def fx_downloads(self) -> DataFrame:
        return self._table_or_files("fx_downloads", schemas.FX_DOWNLOADS, read_fx_files)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def fingerprint(self) -> int:
        """Hash the metadata of the trip, GDP and FX files to detect changes without reading their contents."""
        paths = glob_paths(
            self.spark, f"{self.folder}/{{taxi_trips,gdp_responses,fx_downloads}}*"
        )
        if not paths:
            raise FileNotFoundError(f"{self.folder} holds no raw inputs.")
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(paths)
        return (
            files_df.agg(
                bit_xor(xxhash64("path", "length", "modificationTime"))
            ).first()[0]
            or 0
        )

    def _table_or_files(
        self,
        name: str,
        schema: StructType,
        read_files: Callable[[SparkSession, str], DataFrame],
    ) -> DataFrame:
        if glob_paths(self.spark, self.path(name)):
            return read_with_schema(self.spark, self.path(name), schema)
        if glob_paths(self.spark, f"{self.folder}/{name}"):
            return read_files(self.spark, f"{self.folder}/{name}")
        raise FileNotFoundError(f"{self.folder} has neither {name}.parquet nor {name}/")
