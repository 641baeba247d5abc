"""Schema definitions for the raw inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_COLUMNS = ("pulocationid", "dolocationid")
COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
# The components of total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
# Trip records have no ID, so these columns form a trip's natural key.
TRIP_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE_COLUMNS)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


TRIPS = _build_schema(
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=DoubleType(),
    trip_distance=DoubleType(),
    ratecodeid=IntegerType(),
    store_and_fwd_flag=StringType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=IntegerType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
    file_month=DateType(),
)

# Older files have coordinates instead of zone IDs and predate two of the surcharges.
GEO_TRIPS = StructType(
    [
        field
        for field in TRIPS
        if field.name not in (*ROUTE_COLUMNS, "congestion_surcharge", "airport_fee")
    ]
    + [StructField(name, DoubleType()) for name in COORDINATE_COLUMNS]
)

ZONES = _build_schema(
    locationid=LongType(),
    borough=StringType(),
    zone_name=StringType(),
    service_zone=StringType(),
    boundary=ArrayType(_build_schema(lon=DoubleType(), lat=DoubleType())),
)

GDP_RESPONSES = _build_schema(
    response_id=LongType(),
    request_id=LongType(),
    fetched_at=TimestampNTZType(),
    body=StringType(),
)

# One record in a response body. All fields are read as strings because the API mixes numbers, strings and objects.
GDP_RECORD = _build_schema(
    countryiso3code=StringType(),
    date=StringType(),
    value=StringType(),
    country=StringType(),
)

FX_DOWNLOADS = _build_schema(
    download_id=LongType(),
    fetched_at=TimestampNTZType(),
    currency=StringType(),
    currency_denom=StringType(),
    body=StringType(),
)
