"""Column expressions and aggregates shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from meterlake.functions.clock import month_start

HAS_ROUTE = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"


def pickup_month() -> Column:
    return month_start("pickup_date").alias("pickup_month")


def trip_count() -> Column:
    return expr("count(*) AS trips")


def total_passengers() -> Column:
    return expr("sum(passenger_count) AS total_passengers")


def total_revenue() -> Column:
    return expr("sum(total_amount) AS total_revenue")
