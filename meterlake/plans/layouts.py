"""Harmonize legacy coordinate-layout trips with the newer zone-layout trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterlake.operators.frames import union_all
from meterlake.operators.spatial import PolygonIndex
from meterlake.plans.run import RunContext
from meterlake.plans.silver import TRIP_COLUMNS, clean_trips
from meterlake.plans.tables import CLEANED_AT, SILVER_TRIPS_ALL
from meterlake.plans.trip_rules import CITY_BOUNDS, detect_layout
from meterlake.sources.raw import RawInputs
from meterlake.sources.schemas import COORDINATE_COLUMNS, DROPOFF, PICKUP

UNIFIED_COLUMNS = ("layout", *TRIP_COLUMNS, *COORDINATE_COLUMNS)


def unify_layouts(*sources: DataFrame) -> DataFrame:
    """Union the valid trips from all sources, applying the rules for the ``layout`` detected from each schema."""
    return union_all(
        clean_trips(trips).withColumn("layout", lit(detect_layout(trips).name))
        for trips in sources
    )


def with_zones(geo_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff zone IDs. Points outside every zone get a null ID."""
    index = PolygonIndex(zones, "locationid", "boundary", CITY_BOUNDS)
    with_pickup_zone = index.locate(
        geo_trips, "pickup_longitude", "pickup_latitude", "pulocationid"
    )
    return index.locate(
        with_pickup_zone, "dropoff_longitude", "dropoff_latitude", "dolocationid"
    )


def build_unified_trips(run: RunContext) -> int:
    """Overwrite the unified trips table with the valid trips from both layouts."""
    trips = unify_layouts(run.inputs.trips, run.inputs.geo_trips).select(
        *UNIFIED_COLUMNS
    )
    return run.publish(SILVER_TRIPS_ALL, run.stamp(trips, CLEANED_AT))


def trips_unified_layouts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the valid trips from both layouts to a single table and return it."""
    run = RunContext.open(spark, input_dir)
    build_unified_trips(run)
    return run.lake.read(SILVER_TRIPS_ALL).select(*UNIFIED_COLUMNS)


def trips_geo_zone_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the valid coordinate-layout trips with pickup and dropoff zone IDs backfilled."""
    inputs = RawInputs(spark, input_dir)
    trips = clean_trips(inputs.geo_trips).select(
        "vendorid", PICKUP, DROPOFF, *COORDINATE_COLUMNS, "total_amount"
    )
    return with_zones(trips, inputs.zones)
