"""Trip validation rules for the two file layouts.

The rules reject NaN explicitly, so they can be applied directly to raw columns, where Spark pushes the predicates
down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterlake.operators.spatial import BoundingBox
from meterlake.operators.validation import Rules
from meterlake.sources.schemas import COORDINATE_COLUMNS, DROPOFF, PICKUP, ROUTE_COLUMNS

# The city's bounding box, in degrees.
CITY_BOUNDS = BoundingBox(west=-74.05, east=-73.75, south=40.58, north=40.90)

_COMMON_RULES = {
    "pickup_present": f"{PICKUP} IS NOT NULL",
    "dropoff_present": f"{DROPOFF} IS NOT NULL",
    "pickup_before_dropoff": f"{PICKUP} < {DROPOFF}",
    "total_positive": "total_amount > 0 AND NOT isnan(total_amount)",
    "passengers_positive": "passenger_count > 0 AND NOT isnan(passenger_count)",
}
# If a zone-layout file lacks any of these columns, all of its trips fail validation.
VALIDATED_COLUMNS = (
    PICKUP,
    DROPOFF,
    "total_amount",
    "passenger_count",
    "trip_distance",
)


@dataclass(frozen=True)
class TripLayout:
    """A trip file layout, defined by its location columns and validation rules."""

    name: str
    place_columns: tuple[str, ...]
    rules: Rules


ZONE_LAYOUT = TripLayout(
    "zone",
    ROUTE_COLUMNS,
    {
        **_COMMON_RULES,
        "distance_not_negative": "trip_distance >= 0 AND NOT isnan(trip_distance)",
    },
)
GEO_LAYOUT = TripLayout(
    "geo",
    COORDINATE_COLUMNS,
    {
        **_COMMON_RULES,
        "pickup_in_city": CITY_BOUNDS.contains("pickup_longitude", "pickup_latitude"),
        "dropoff_in_city": CITY_BOUNDS.contains(
            "dropoff_longitude", "dropoff_latitude"
        ),
    },
)


def detect_layout(trips: DataFrame) -> TripLayout:
    """Detect the layout from the column names. Raises ``ValueError`` unless exactly one layout matches."""
    columns = {name.lower() for name in trips.columns}
    matches = [
        layout
        for layout in (ZONE_LAYOUT, GEO_LAYOUT)
        if columns.issuperset(layout.place_columns)
    ]
    if len(matches) != 1:
        raise ValueError(
            f"Unknown trip layout: expected either {ROUTE_COLUMNS} or {COORDINATE_COLUMNS} among {trips.columns}."
        )
    return matches[0]
