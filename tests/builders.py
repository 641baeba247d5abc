"""Builders for synthetic test data. Each row builder returns a simple, valid row by default."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.plans.silver import clean_trips
from meterlake.sources import schemas

RAW_SCHEMAS = {
    "taxi_trips": schemas.TRIPS,
    "taxi_trips_geo": schemas.GEO_TRIPS,
    "taxi_zones": schemas.ZONES,
    "gdp_responses": schemas.GDP_RESPONSES,
    "fx_downloads": schemas.FX_DOWNLOADS,
}
NAN = float("nan")
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))

parse_datetime = datetime.fromisoformat


def make_trip(
    pickup: str | datetime = "2024-01-15 08:00", seconds: float = 600, **overrides
) -> dict:
    pickup_time = parse_datetime(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 8.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 10.0,
        "file_month": JANUARY,
        **overrides,
    }


def make_geo_trip(
    longitude: float | None = -73.98, latitude: float | None = 40.75, **overrides
) -> dict:
    coordinates = dict(
        zip(
            schemas.COORDINATE_COLUMNS,
            (longitude, latitude, -73.95, 40.78),
            strict=True,
        )
    )
    return make_trip(**{**coordinates, **overrides})


def make_zone(locationid: int, vertices: Sequence[tuple] | None, **attributes) -> dict:
    boundary = vertices and [{"lon": lon, "lat": lat} for lon, lat in vertices]
    return {"locationid": locationid, "boundary": boundary, **attributes}


def record(
    country_code: str | None, year: int | str | None, value, name: str = "Exampleland"
) -> dict:
    return {
        "country": {"value": name},
        "countryiso3code": country_code,
        "date": year and str(year),
        "value": value,
    }


def make_gdp_body(
    *records, page: int = 1, pages: int = 1, total: int | None = None
) -> str:
    return json.dumps(
        [
            {
                "page": page,
                "pages": pages,
                "total": len(records) if total is None else total,
            },
            records,
        ]
    )


def make_gdp_response(
    response_id: int,
    body: str | None,
    fetched: str = "2024-06-01",
    request_id: int | None = None,
) -> dict:
    request_id = response_id if request_id is None else request_id
    return {
        "response_id": response_id,
        "request_id": request_id,
        "fetched_at": parse_datetime(fetched),
        "body": body,
    }


def make_rates_csv(*lines: str) -> str:
    return "\n".join(["TIME_PERIOD,OBS_VALUE", *lines])


def make_fx_download(
    download_id: int,
    body: str | None,
    fetched: str = "2024-06-01",
    pair: str = "USD/EUR",
) -> dict:
    currency, currency_denom = pair.split("/")
    currency_fields = {"currency": currency, "currency_denom": currency_denom}
    return {
        "download_id": download_id,
        "fetched_at": parse_datetime(fetched),
        **currency_fields,
        "body": body,
    }


def make_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType = schemas.TRIPS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_clean_trips_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType = schemas.TRIPS
) -> DataFrame:
    return clean_trips(make_df(spark, rows, schema))


def write_inputs(folder: Path, **tables: Sequence[dict]) -> str:
    """Write the raw tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, rows in {**dict.fromkeys(RAW_SCHEMAS, ()), **tables}.items():
        pq.write_table(
            make_arrow_table(rows, RAW_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def read_inputs(folder: Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        for name in RAW_SCHEMAS
    }
