"""Operators for time series with at most one row per key and calendar step (day, month or year).

The calendar bounds the length of such a series regardless of source data volume, so each fits in one window
partition. All functions here use the same partitioning and share a single shuffle. For series without that
bound, see :mod:`meterlake.operators.long_series`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    last,
    lead,
    least,
    posexplode,
    row_number,
    sequence,
    when,
)


def series_window(keys: Sequence[str], time_col: str | Column) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``time_col``."""
    return Window.partitionBy(*keys).orderBy(time_col)


def forward_fill(value_col: str | Column, window: WindowSpec) -> Column:
    """Return the latest non-null value at or before each row, or null if there is none."""
    return last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def moving_average(value_col: str, window: WindowSpec, length: int) -> Column:
    """Return the mean of the non-null values in the trailing ``length`` rows, or fewer at the start of a series."""
    return avg(value_col).over(window.rowsBetween(1 - length, Window.currentRow))


def lag_by_time(value_col: str, window: WindowSpec, steps: int) -> Column:
    """Return the value exactly ``steps`` earlier on an integer time axis. Unlike ``lag``, a missing step gives null."""
    return F.max(value_col).over(window.rangeBetween(-steps, -steps))


def explode_time_steps(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Repeat each row for every ``_step`` until the next row of its series; ``_offset`` is 0 on the original step."""
    last_step = coalesce(
        lead(time_col).over(series_window(keys, time_col)) - 1, col(time_col)
    )
    steps = posexplode(sequence(time_col, "_until")).alias("_offset", "_step")
    return df.withColumn("_until", last_step).select(*df.columns, steps)


def densify(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Insert the missing time steps between each series' first and last row, with null in all other columns.

    This is equivalent to a left join from a date spine, but avoids the join's second scan and shuffle.
    """
    is_original = col("_offset") == 0
    values = (
        when(is_original, col(name)).alias(name)
        for name in df.columns
        if name not in (*keys, time_col)
    )
    return explode_time_steps(df, keys, time_col).select(
        *keys, col("_step").alias(time_col), *values
    )


def summarize_gaps(
    dense_df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return the date range and the number of days with a missing value for each dense daily series."""
    return dense_df.groupBy(*keys).agg(
        count("*").alias("total_days"),
        count_if(col(value_col).isNull()).alias("missing_original"),
        F.min(date_col).alias("date_from"),
        F.max(date_col).alias("date_to"),
    )


def find_null_runs(
    dense_df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return each run of consecutive nulls in a dense daily series, with the values before and after it."""
    missing_date = when(col(value_col).isNull(), col(date_col))
    return (
        # Gaps and islands: an observation and the null days after it share the same running non-null count.
        dense_df.withColumn(
            "_run", count(value_col).over(series_window(keys, date_col))
        )
        .groupBy(*keys, "_run")
        .agg(
            F.min(missing_date).alias("date_from"),
            F.max(missing_date).alias("date_to"),
            count(missing_date).cast("int").alias("gap_days"),
            F.max(value_col).alias("value_before"),
        )
        .withColumn(
            "value_after", lead("value_before").over(series_window(keys, "_run"))
        )
        .filter("gap_days > 0")
        .drop("_run")
    )


def smooth_exponentially(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    alpha: float,
    output_col: str,
) -> DataFrame:
    """Add the exponential moving average ``alpha * value + (1 - alpha) * previous``, starting from the first value.

    A window cannot reference its own result, so the recurrence is unrolled by recursive doubling: each pass adds
    the partial sum that ends ``offset`` rows earlier, doubling the history that a row covers. Iteration stops
    when the decay factor underflows to zero. Values must not be null.
    """
    if not 0 < alpha <= 1:
        raise ValueError(f"The weight must be above 0 and at most 1, unlike {alpha}.")
    window = series_window(keys, time_col)
    weight = when(row_number().over(window) == 1, 1.0).otherwise(alpha)
    ema_df = df.withColumns(
        {
            output_col: weight * col(value_col),
            "_low": F.min(value_col).over(window),
            "_high": F.max(value_col).over(window),
        }
    )
    offset = 1
    while (decay := (1 - alpha) ** offset) > 0:
        ema_df = ema_df.withColumn(
            output_col,
            col(output_col) + decay * lag(output_col, offset, 0.0).over(window),
        )
        offset *= 2
    # Clamp to the input range, which a weighted mean can only leave through floating-point error.
    return ema_df.withColumn(
        output_col, greatest("_low", least("_high", output_col))
    ).drop("_low", "_high")
