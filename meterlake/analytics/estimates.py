"""Approximate aggregations that use bounded-size sketches where exact results would need a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
    year,
)

from meterlake.analytics.measures import HAS_ROUTE, trip_count
from meterlake.operators.sketches import find_heavy_hitters
from meterlake.plans import views
from meterlake.plans.run import RunContext
from meterlake.plans.silver import clean_trips
from meterlake.plans.tables import ROUTE_SKETCHES
from meterlake.sources.schemas import ROUTE_COLUMNS

_QUANTILES = {"p50_total": 0.5, "p90_total": 0.9, "p99_total": 0.99}
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000
# 2^14 HyperLogLog registers: 8 KB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_total_amount_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of ``total_amount`` per pickup zone and year, with a rank error within 0.1%."""
    quantiles = percentile_approx(
        "total_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return trips.groupBy("pulocationid", year("pickup_date").alias("pickup_year")).agg(
        trip_count(), *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES))
    )


def compute_daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute a daily trip count and HyperLogLog sketch of distinct routes, excluding trips without a route."""
    route_sketch = hll_sketch_agg(xxhash64(*ROUTE_COLUMNS), _SKETCH_BITS)
    return (
        trips.filter(HAS_ROUTE)
        .groupBy("pickup_date")
        .agg(trip_count(), route_sketch.alias("routes"))
    )


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct route counts per day, month and year by merging the daily sketches."""
    periods_expr = "stack(3, 'day', pickup_date, 'month', trunc(pickup_date, 'month'), 'year', trunc(pickup_date, 'year'))"
    return (
        sketches.selectExpr(
            f"{periods_expr} AS (grain, period_start)", "trips", "routes"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes"),
        )
    )


def find_heavy_hitter_routes(
    trips: DataFrame, share: float = 0.002, tolerance: float = 0.001
) -> DataFrame:
    """Find routes with at least ``share`` of all routed trips. Count error is at most ``tolerance`` of that total."""
    route_key = concat_ws(" ", *ROUTE_COLUMNS)
    return find_heavy_hitters(
        trips.filter(HAS_ROUTE), route_key, share, tolerance
    ).selectExpr(
        *(
            f"bigint(split(item, ' ')[{i}]) AS {zone_col}"
            for i, zone_col in enumerate(ROUTE_COLUMNS)
        ),
        "estimate AS estimated_trips",
        "total AS all_trips",
    )


def build_route_sketches(run: RunContext) -> int:
    """Rebuild and overwrite the daily route sketches table."""
    return run.publish(
        ROUTE_SKETCHES, compute_daily_route_sketches(clean_trips(run.inputs.trips))
    )


def approx_fare_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 trip totals per pickup zone and year."""
    return estimate_total_amount_quantiles(views.trips(spark, input_dir))


def approx_distinct_routes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write daily route sketches and use them to estimate distinct route counts per day, month and year."""
    run = RunContext.open(spark, input_dir)
    build_route_sketches(run)
    return distinct_routes(run.lake.read(ROUTE_SKETCHES))


def approx_heavy_routes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2% of all routed trips, with estimated counts."""
    return find_heavy_hitter_routes(views.trips(spark, input_dir))
