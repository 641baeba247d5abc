"""Deduplication and versioning of records by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the last row per key by ``order_cols`` (nulls first), with ``agg_exprs`` computed over the whole group.

    The remaining columns break ties, so the result is independent of input order. Using an aggregate instead
    of a window reduces a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_winner"), *agg_exprs
    )
    return latest.select("*", "_winner.*").drop("_winner")


def build_scd2_versions(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Build SCD Type 2 versions from observations that are unique per key and timestamp.

    A new version starts whenever the value differs from the previous one, using a null-safe comparison.
    Consecutive duplicates are first dropped within each day, so for a frequently polled key the full-history
    window only processes its changes plus one row per day.
    """
    history_window = Window.partitionBy(*keys).orderBy(time_col)
    changes = df.select(*keys, time_col, value_col)
    for window in (
        Window.partitionBy(*keys, col(time_col).cast("date")).orderBy(time_col),
        history_window,
    ):
        is_change = lag(time_col).over(window).isNull() | ~col(value_col).eqNullSafe(
            lag(value_col).over(window)
        )
        changes = changes.withColumn("_differs", is_change).filter("_differs")
    return changes.select(
        *keys,
        row_number().over(history_window).alias("version_no"),
        value_col,
        col(time_col).alias("valid_from"),
        lead(time_col).over(history_window).alias("valid_to"),
    ).withColumn("is_current", col("valid_to").isNull())
