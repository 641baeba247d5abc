"""Point-in-polygon lookup on planar longitude/latitude coordinates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr

from meterlake.operators.joins import Lookup


@dataclass(frozen=True)
class BoundingBox:
    """A longitude/latitude bounding box with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def contains(self, longitude: str, latitude: str) -> str:
        """Return a SQL predicate that matches points inside the box. Null and NaN coordinates never match."""
        return f"{longitude} BETWEEN {self.west} AND {self.east} AND {latitude} BETWEEN {self.south} AND {self.north}"


class PolygonIndex:
    """A spatial grid index that maps each cell to the candidate polygons that may intersect it.

    Each point joins to the single row for its cell and is tested against the candidates within that row, which
    avoids join fan-out and re-aggregation. The outermost cells are unbounded, so the bounding box affects only
    lookup performance, not the result.

    ``boundary`` names an array column of ``(lon, lat)`` vertices forming an implicitly closed ring. Polygons with
    fewer than three vertices, or with a null or NaN coordinate, match no points.
    """

    def __init__(
        self,
        polygons: DataFrame,
        id_col: str,
        boundary: str,
        area: BoundingBox,
        cells_per_side: int = 64,
    ):
        self.area = area
        self.cells_per_side = cells_per_side
        boundaries = polygons.select(
            col(id_col).alias("id"), col(boundary).alias("corners")
        )
        self.cells = Lookup(self._candidates_by_cell(boundaries), ["_cell"])

    def locate(
        self, points: DataFrame, longitude: str, latitude: str, output_col: str
    ) -> DataFrame:
        """Add the lowest ID of the polygons containing each point (even-odd rule), or null if there is no match."""
        # Ray casting: count the edges crossed by a ray running due east from the point.
        spans_lat = f"{latitude} >= e.south AND {latitude} < e.north"
        crosses_ray = (
            f"{spans_lat} AND {longitude} < e.x + e.slope * ({latitude} - e.south)"
        )
        matches = f"filter(_candidates, polygon -> size(filter(polygon.edges, e -> {crosses_ray})) % 2 = 1)"
        indexed = points.withColumn(
            "_cell", expr(self._cell(self._column(longitude), self._row(latitude)))
        )
        return self.cells.join(indexed, "left").selectExpr(
            *points.columns, f"array_min({matches}.id) AS {output_col}"
        )

    def _candidates_by_cell(self, boundaries: DataFrame) -> DataFrame:
        """For each cell, collect the polygons starting in or west of it, with the edges an eastward ray can cross."""
        is_valid = "size(corners) >= 3 AND forall(corners, c -> nanvl(c.lon + c.lat, NULL) IS NOT NULL)"
        segments = "transform(corners, (c, i) -> struct(c AS p, corners[(i + 1) % size(corners)] AS q))"
        edge = "struct(a.lat AS south, b.lat AS north, a.lon AS x, try_divide(b.lon - a.lon, b.lat - a.lat) AS slope)"
        grid_rows = f"sequence({self._row('a.lat')}, {self._row('b.lat')})"
        grid_columns = f"sequence({self._column('west')}, {self._column('greatest(a.lon, b.lon)')})"
        return (
            boundaries.filter(is_valid)
            .selectExpr("id", "array_min(corners.lon) AS west", f"inline({segments})")
            .filter("p.lat != q.lat")
            .selectExpr(
                "id",
                "west",
                "IF(p.lat < q.lat, p, q) AS a",
                "IF(p.lat < q.lat, q, p) AS b",
            )
            .selectExpr("*", f"explode({grid_rows}) AS row_no")
            .selectExpr(
                "id",
                f"{edge} AS edge",
                "row_no",
                f"explode({grid_columns}) AS column_no",
            )
            .repartition("row_no")
            .groupBy("row_no", "column_no", "id")
            .agg(collect_list("edge").alias("edges"))
            .groupBy("row_no", "column_no")
            .agg(expr("collect_list(struct(id, edges)) AS _candidates"))
            .selectExpr(f"{self._cell('column_no', 'row_no')} AS _cell", "_candidates")
        )

    def _cell(self, column: str, row: str) -> str:
        return f"{row} * {self.cells_per_side} + {column}"

    def _column(self, longitude: str) -> str:
        return self._slot(longitude, self.area.west, self.area.east)

    def _row(self, latitude: str) -> str:
        return self._slot(latitude, self.area.south, self.area.north)

    def _slot(self, coordinate: str, low: float, high: float) -> str:
        grid_index = (
            f"floor(({coordinate} - {low}D) * {self.cells_per_side / (high - low)}D)"
        )
        return f"greatest(0, least({grid_index}, {self.cells_per_side - 1}))"
