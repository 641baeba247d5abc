"""Approximate counting with fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

# The error of a frequent-items sketch that tracks k items is at most this factor times n / k, in any row order.
_SKETCH_ERROR_FACTOR = 3.5
# Per-task sketches are merged in this many groups first, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def find_heavy_hitters(
    df: DataFrame, item_col: Column, share: float, tolerance: float
) -> DataFrame:
    """Find the non-null items with a relative frequency of at least ``share``, in one pass with bounded memory.

    Returns each ``item`` with its count ``estimate`` and the exact ``total`` of non-null items. No item below
    ``share - tolerance`` is reported, and the error of each estimate is at most ``tolerance`` times the total.
    """
    if not 0 < tolerance < share:
        raise ValueError("The tolerance must lie between zero and the share.")
    error_bound = tolerance / 2
    max_results = math.ceil(1 / (share - tolerance))
    sketch_size = max(math.ceil(_SKETCH_ERROR_FACTOR / error_bound), max_results)
    return (
        df.select(item_col.alias("item"))
        .filter("item IS NOT NULL")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(item, {sketch_size})").alias("sketch"),
            count("*").alias("total"),
        )
        # Combining zero sketches raises an error. Grouping by a constant avoids this on empty partitions.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results})) AS (item, estimate)",
            "total",
        )
        .filter(col("estimate") >= (share - error_bound) * col("total"))
    )
