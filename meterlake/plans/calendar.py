"""The date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    day,
    dayofweek,
    dayofyear,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from meterlake.functions.keys import date_key
from meterlake.plans.run import RunContext
from meterlake.plans.tables import DIM_DATE

_SATURDAY = 5


def generate_calendar(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Generate one row per day from ``start_date`` to ``end_date`` inclusive, with date attributes for reporting.

    ``day_of_week`` starts at 1 for Sunday, and ``week_of_year`` is the ISO week.
    """
    if end_date < start_date:
        raise ValueError(
            f"The calendar ends on {end_date}, before it starts on {start_date}."
        )
    date_col = "calendar_date"
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias(date_col)
    ).select(
        date_key(date_col).alias("date_id"),
        date_col,
        year(date_col).alias("year"),
        month(date_col).alias("month"),
        day(date_col).alias("day"),
        quarter(date_col).alias("quarter"),
        dayofweek(date_col).alias("day_of_week"),
        weekofyear(date_col).alias("week_of_year"),
        dayofyear(date_col).alias("day_of_year"),
        date_format(date_col, "MMMM").alias("month_name"),
        date_format(date_col, "EEEE").alias("day_name"),
        (weekday(date_col) >= _SATURDAY).cast("int").alias("is_weekend"),
    )


def with_calendar(df: DataFrame, dim_date: DataFrame, *attributes: str) -> DataFrame:
    """Left join date attributes on ``pickup_date``. They are null for dates missing from ``dim_date``."""
    lookup = dim_date.select(col("calendar_date").alias("pickup_date"), *attributes)
    return df.join(lookup, "pickup_date", "left")


def build_dim_date(run: RunContext) -> int:
    """Rebuild ``dim_date`` for the run's date range."""
    return run.publish(DIM_DATE, generate_calendar(run.lake.spark, *run.calendar))
