"""Route analytics: busiest routes, fare outliers and graph metrics over the zone network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, when

from meterlake.analytics.measures import (
    HAS_ROUTE,
    total_passengers,
    pickup_month,
    total_revenue,
    trip_count,
)
from meterlake.functions.clock import seconds_between
from meterlake.functions.numbers import percent
from meterlake.operators.frames import materialize
from meterlake.operators.graph import compute_pagerank, shortest_paths
from meterlake.operators.joins import Lookup
from meterlake.operators.order_statistics import compute_lower_median
from meterlake.operators.ranking import get_top_n_per_group
from meterlake.plans import views
from meterlake.sources.raw import RawInputs
from meterlake.sources.schemas import DROPOFF, PICKUP, ROUTE_COLUMNS, TRIP_KEY


def find_busiest_routes(
    trips: DataFrame, zones: DataFrame, count: int = 10
) -> DataFrame:
    """Return each month's top routes by trip count, with zone names. Ties are broken by ascending zone ID."""
    routes = (
        trips.filter(HAS_ROUTE)
        .groupBy(pickup_month(), *ROUTE_COLUMNS)
        .agg(trip_count(), total_revenue())
    )
    top_routes = get_top_n_per_group(
        routes,
        ["pickup_month"],
        [desc("trips"), *map(asc, ROUTE_COLUMNS)],
        count,
        "route_rank",
    )
    enriched = _join_zone_attribute(
        top_routes, zones, "zone_name", "pickup_zone", "dropoff_zone"
    )
    return enriched.select(
        "pickup_month",
        "route_rank",
        *ROUTE_COLUMNS,
        "pickup_zone",
        "dropoff_zone",
        "trips",
        "total_revenue",
    )


def compute_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips by borough pair, with each pair's share of its origin. Unmatched zones count as ``Unknown``."""
    borough_cols = ["pickup_borough", "dropoff_borough"]
    routes = trips.groupBy(*ROUTE_COLUMNS).agg(
        trip_count(), total_passengers(), total_revenue()
    )
    flows = (
        _join_zone_attribute(routes, zones, "borough", *borough_cols)
        .fillna("Unknown", borough_cols)
        .groupBy(*borough_cols)
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("trips", "total_passengers", "total_revenue")
            )
        )
    )
    origin_total = F.sum("trips").over(Window.partitionBy("pickup_borough"))
    return flows.withColumn("origin_share_pct", percent(col("trips"), origin_total))


def find_fare_outliers(
    trips: DataFrame, factor: float = 2.0, min_trips: int = 5
) -> DataFrame:
    """Return trips whose total is above ``median * factor`` or below ``median / factor`` for their route.

    Routes with fewer than ``min_trips`` trips are excluded.
    """
    routed_trips = trips.filter(HAS_ROUTE).select(
        *TRIP_KEY, "trip_distance", "total_amount"
    )
    medians = compute_lower_median(routed_trips, ROUTE_COLUMNS, "total_amount").filter(
        col("group_rows") >= min_trips
    )
    median_lookup = Lookup(
        medians.withColumnsRenamed(
            {"group_rows": "route_trips", "median": "route_median"}
        ),
        ROUTE_COLUMNS,
    )
    total = col("total_amount")
    median = col("route_median")
    direction = when(total > median * factor, "high").when(
        total < median / factor, "low"
    )
    flagged = median_lookup.join(routed_trips).withColumn("direction", direction)
    return flagged.filter("direction IS NOT NULL").select(
        *routed_trips.columns, "route_trips", "route_median", "direction"
    )


def rank_zones(
    trips: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each zone with PageRank over the route graph, weighting edges by trip count."""
    edges = (
        trips.filter(HAS_ROUTE)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )
    ranked = compute_pagerank(edges, iterations, damping)
    return ranked.selectExpr(
        "node AS locationid",
        "weight_out AS trips_out",
        "weight_in AS trips_in",
        "score",
    )


def compute_shortest_travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest travel times for all reachable zone pairs, using median route durations as edge weights."""
    durations = trips.filter("pulocationid != dolocationid").withColumn(
        "seconds", seconds_between(PICKUP, DROPOFF)
    )
    medians = compute_lower_median(durations, ROUTE_COLUMNS, "seconds").filter(
        col("group_rows") >= min_trips
    )
    edges = materialize(
        medians.select(*ROUTE_COLUMNS, "median").toDF("source", "target", "length")
    )
    direct_times = edges.withColumnRenamed("length", "direct_seconds")
    return (
        shortest_paths(edges)
        .join(direct_times, ["source", "target"], "left")
        .withColumnsRenamed(
            {"source": "from_zone", "target": "to_zone", "length": "best_seconds"}
        )
    )


def top_routes_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten busiest routes for each month."""
    return find_busiest_routes(
        views.trips(spark, input_dir), RawInputs(spark, input_dir).zones
    )


def borough_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the borough-level origin-destination matrix."""
    return compute_borough_flows(
        views.trips(spark, input_dir), RawInputs(spark, input_dir).zones
    )


def route_fare_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return valid trips that cost more than twice, or less than half, their route's median."""
    return find_fare_outliers(views.trips(spark, input_dir))


def zone_flow_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank zones by PageRank over trip flows to guide fleet positioning."""
    return rank_zones(views.trips(spark, input_dir))


def zone_travel_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the zone-to-zone travel time matrix, including pairs with few or no direct trips."""
    return compute_shortest_travel_times(views.trips(spark, input_dir))


def _join_zone_attribute(
    routes: DataFrame,
    zones: DataFrame,
    attribute: str,
    pickup_col: str,
    dropoff_col: str,
) -> DataFrame:
    """Left-join a zone attribute for each route's pickup and dropoff zones. Unmatched zone IDs yield null."""
    for join_key, output_col in zip(
        ROUTE_COLUMNS, (pickup_col, dropoff_col), strict=True
    ):
        routes = routes.join(
            zones.select("locationid", attribute).toDF(join_key, output_col),
            join_key,
            "left",
        )
    return routes
