"""Column profiling and distribution drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    get,
    lit,
    posexplode,
    trunc,
    try_divide,
)

from meterlake.functions.numbers import log_scale_bucket


def profile_numeric_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Profile double columns per group: null, NaN, negative and exact distinct counts, plus min, max and mean.

    All statistics are derived from one table of value counts, which is built in a single pass. Partial
    aggregation collapses repeated values before the shuffle.
    """
    value_counts = (
        df.select(*keys, posexplode(array(*columns)).alias("place", "value"))
        .groupBy(*keys, "place", "value")
        .agg(count("*").alias("times"))
        .withColumn("number", expr("nanvl(value, NULL)"))
    )
    return value_counts.groupBy(
        *keys, get(lit(list(columns)), "place").alias("column_name")
    ).agg(
        F.sum("times").alias("row_count"),
        expr("sum(IF(value IS NULL, times, 0))").alias("null_count"),
        expr("sum(IF(isnan(value), times, 0))").alias("nan_count"),
        expr("sum(IF(number < 0, times, 0))").alias("negative_count"),
        count("number").alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        expr(
            "sum(number * times) / sum(times) FILTER (WHERE number IS NOT NULL)"
        ).alias("mean_value"),
    )


def compute_distribution_drift(
    df: DataFrame, month_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the month-over-month distribution drift of each double column.

    ``distance`` is the Kolmogorov-Smirnov distance: the maximum difference between the two months' empirical
    CDFs. It is computed from histograms of bounded size, so it can underestimate the exact distance by up to
    the fraction of values in one bin. It is null if the previous month has no values other than null or NaN.
    """
    histograms = (
        df.select(
            trunc(month_col, "month").alias(month_col),
            posexplode(array(*columns)).alias("place", "value"),
        )
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy(month_col, "place", log_scale_bucket("value").alias("bin"))
        .count()
    )
    # Emit each histogram twice: for its own month, and as the baseline for the next month.
    stack_expr = f"stack(2, {month_col}, count, 0L, add_months({month_col}, 1), 0L, count) AS ({month_col}, now, before)"
    window = Window.partitionBy(month_col, "place")
    current_cdf, previous_cdf = (
        try_divide(F.sum(name).over(window.orderBy("bin")), F.sum(name).over(window))
        for name in ("now", "before")
    )
    return (
        histograms.selectExpr("place", "bin", stack_expr)
        .withColumn("gap", F.abs(current_cdf - previous_cdf))
        .groupBy(month_col, "place")
        .agg(
            F.sum("now").alias("numbers"),
            F.sum("before").alias("numbers_before"),
            F.max("gap").alias("distance"),
        )
        .filter("numbers > 0")
        .withColumn("place", get(lit(list(columns)), "place"))
        .withColumnRenamed("place", "column_name")
    )
