"""Parse FX rate downloads: CSV payloads whose columns vary between downloads.

Spark's CSV reader applies one column order to all its input, so the date and rate columns are instead
located using each download's own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, arrays_zip, col, when

from meterlake.functions.text import (
    DECIMAL_PATTERN,
    ISO_DATE_PATTERN,
    extract_csv_column,
    parse_csv_header,
    to_finite_double,
)
from meterlake.operators.frames import with_columns_no_pushdown, repartition_small_input

# CSV header names for the date and rate columns.
DATE_HEADER = "TIME_PERIOD"
RATE_HEADER = "OBS_VALUE"

# Rates are units of base_currency per unit of target_currency, e.g. (USD, EUR) is dollars per euro.
CURRENCY_PAIR = ("base_currency", "target_currency")
# Deduplication order for lines with the same currency pair and date; the highest-sorting line is the latest.
DOWNLOAD_ORDER = ("fetched_at", "download_id")
LINE_ORDER = (*DOWNLOAD_ORDER, "line_no")


def with_lines(downloads: DataFrame) -> DataFrame:
    """Add a ``lines`` array of each download's data lines for :func:`parse_line_date` and :func:`parse_line_rate`.

    The array is null unless the header contains both the date and rate columns.
    """
    body = col("body")
    with_header = with_columns_no_pushdown(
        repartition_small_input(downloads, "download_id"), header=parse_csv_header(body)
    )
    date_pos, rate_pos = (
        array_position("header", name) for name in (DATE_HEADER, RATE_HEADER)
    )
    lines = arrays_zip(
        extract_csv_column(body, date_pos, ISO_DATE_PATTERN).alias("date"),
        extract_csv_column(body, rate_pos, DECIMAL_PATTERN).alias("rate"),
    )
    return with_header.withColumn("lines", when((date_pos > 0) & (rate_pos > 0), lines))


def parse_line_date(line: Column) -> Column:
    """Parse the line's date, returning null unless it is a valid ``yyyy-MM-dd`` date."""
    return _null_if_empty(line["date"]).try_cast("date")


def parse_line_rate(line: Column) -> Column:
    """Parse the line's rate, returning null unless it is a finite decimal number."""
    return to_finite_double(_null_if_empty(line["rate"]))


def parse_fx_quotes(downloads: DataFrame) -> DataFrame:
    """Return one row per line with a valid date. Rates may be null, and dates are not deduplicated."""
    return (
        with_lines(downloads)
        .selectExpr("*", "posexplode_outer(lines) AS (line_no, line)")
        .select(
            col("currency").alias("base_currency"),
            col("currency_denom").alias("target_currency"),
            parse_line_date(col("line")).alias("date"),
            parse_line_rate(col("line")).alias("exchange_rate"),
            *LINE_ORDER,
        )
        .filter("date IS NOT NULL")
    )


def _null_if_empty(text: Column) -> Column:
    # A failed cast throws a costly exception inside Spark, so convert empty strings to null before casting.
    return when(text != "", text)
