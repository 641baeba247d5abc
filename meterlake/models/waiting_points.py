"""K-means clustering of pickup locations, to find the taxi waiting points closest to demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, desc, floor

from meterlake.operators.frames import create_arrow_dataframe, materialize
from meterlake.plans import views

# Kilometres per degree at the city's latitude.
KM_PER_LONGITUDE, KM_PER_LATITUDE = 84.3, 111.1
_CELL_KM = 0.1

Point = tuple[float, float]


def assign_nearest_centroid(
    geo_trips: DataFrame, centroids: Sequence[Point]
) -> DataFrame:
    """Add the index (``place``) and squared distance (``squared_km``) of the nearest centroid, the first on ties."""
    distance_exprs = []
    for longitude, latitude in centroids:
        dx_km = f"((pickup_longitude - {longitude!r}D) * {KM_PER_LONGITUDE}D)"
        dy_km = f"((pickup_latitude - {latitude!r}D) * {KM_PER_LATITUDE}D)"
        distance_exprs.append(f"{dx_km} * {dx_km} + {dy_km} * {dy_km}")
    return (
        geo_trips.selectExpr("*", f"array({', '.join(distance_exprs)}) AS squares")
        .selectExpr("*", "array_min(squares) AS squared_km")
        .selectExpr("*", "int(array_position(squares, squared_km)) - 1 AS place")
        .drop("squares")
    )


def cluster_pickups(geo_trips: DataFrame, count: int = 12, seed: int = 42) -> DataFrame:
    """Return ``count`` k-means centroids, numbered from west to east, with pickup totals for each cluster.

    No cluster is empty. Fewer clusters are returned only if there are fewer distinct pickup locations.
    """
    centroids, cluster_stats = _fit_kmeans_on_grid(geo_trips, count, seed), {}
    while centroids:
        assigned = assign_nearest_centroid(geo_trips, centroids)
        totals = (
            assigned.groupBy("place").agg(F.count("*"), F.sum("squared_km")).collect()
        )
        cluster_stats = {
            centroids[index]: (trips, squared_km) for index, trips, squared_km in totals
        }
        if len(cluster_stats) == count or not any(
            squared_km for _, squared_km in cluster_stats.values()
        ):
            break
        # k-means left a cluster empty. Reseed it at the pickup farthest from any centroid, where the error is largest.
        farthest = assigned.orderBy(
            desc("squared_km"), "pickup_longitude", "pickup_latitude"
        ).first()
        centroids = sorted(
            [*cluster_stats, (farthest.pickup_longitude, farthest.pickup_latitude)]
        )
    return create_arrow_dataframe(
        geo_trips.sparkSession,
        [
            (i, *centroid, *cluster_stats[centroid])
            for i, centroid in enumerate(sorted(cluster_stats), start=1)
        ],
        "cluster_id int, center_longitude double, center_latitude double, trips bigint, squared_km double",
    )


def pickup_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster pickup locations into twelve taxi waiting points."""
    return cluster_pickups(views.geo_trips(spark, input_dir))


def _fit_kmeans_on_grid(geo_trips: DataFrame, count: int, seed: int) -> list[Point]:
    """Fit k-means on grid cell centroids weighted by trip count, to avoid rescanning the trips in each iteration."""
    x = col("pickup_longitude") * KM_PER_LONGITUDE
    y = col("pickup_latitude") * KM_PER_LATITUDE
    cells = geo_trips.groupBy(
        floor(x / _CELL_KM).alias("column"), floor(y / _CELL_KM).alias("row")
    ).agg(
        array_to_vector(array(avg(x), avg(y))).alias("features"),
        F.count("*").alias("trips"),
    )
    # Sort so that the seeded centroid initialization is reproducible.
    cells = materialize(cells.sortWithinPartitions("column", "row"))
    centroids = [cell.features for cell in cells.take(count + 1)]
    if len(centroids) > count:
        kmeans = KMeans(
            k=count, weightCol="trips", seed=seed, maxIter=30, tol=_CELL_KM / 2
        )
        centroids = kmeans.fit(cells).clusterCenters()
    return sorted(
        {
            (float(x) / KM_PER_LONGITUDE, float(y) / KM_PER_LATITUDE)
            for x, y in centroids
        }
    )
