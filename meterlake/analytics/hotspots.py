"""Pickup hotspot detection using grid-based clustering."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from meterlake.analytics.measures import trip_count
from meterlake.operators.frames import materialize
from meterlake.operators.graph import connected_components
from meterlake.plans import views

CELLS_PER_DEGREE = 256


def find_hotspots(
    geo_trips: DataFrame, most_cells: int = 2000, min_trips: int = 2
) -> DataFrame:
    """Cluster adjacent dense grid cells, including diagonal neighbours, into hotspots of arbitrary shape.

    A cell is dense if it has at least ``min_trips`` pickups and ``1 / most_cells`` of the total, so at most
    ``most_cells`` cells qualify. Each is returned with its hotspot, identified by the hotspot's lowest (x, y) cell.
    """
    cell_counts = geo_trips.groupBy(
        floor(col("pickup_longitude") * CELLS_PER_DEGREE).cast("int").alias("x"),
        floor(col("pickup_latitude") * CELLS_PER_DEGREE).cast("int").alias("y"),
    ).agg(trip_count())
    total_trips = cell_counts.agg(F.sum("trips")).scalar()
    dense_cells = cell_counts.filter(
        (col("trips") >= min_trips) & (col("trips") * most_cells >= total_trips)
    )
    nodes = materialize(dense_cells.selectExpr("struct(x, y) AS node", "trips"))

    neighbours_expr = ", ".join(
        f"struct(node.x + {dx} AS x, node.y + {dy} AS y)"
        for dx, dy in product((-1, 0, 1), repeat=2)
    )
    candidate_edges = nodes.selectExpr(
        "node AS source", f"explode(array({neighbours_expr})) AS target"
    )
    edges = candidate_edges.join(
        nodes.selectExpr("node AS target"), "target", "left_semi"
    )
    hotspot_window = Window.partitionBy("component")
    return nodes.join(connected_components(edges), "node").select(
        col("node.x").alias("cell_x"),
        col("node.y").alias("cell_y"),
        "trips",
        col("component.x").alias("hotspot_x"),
        col("component.y").alias("hotspot_y"),
        count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum("trips").over(hotspot_window).alias("hotspot_trips"),
    )


def pickup_hotspots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return pickup hotspots as arbitrarily shaped clusters of adjacent dense grid cells."""
    return find_hotspots(views.geo_trips(spark, input_dir))
