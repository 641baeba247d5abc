"""Numeric expressions for percentages, growth rates and log-scale bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log1p, signum, try_divide

_BUCKETS_PER_LOG_UNIT = 64


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is null or zero."""
    return try_divide(numerator * 100.0, denominator)


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``, or null if ``previous`` is null or zero."""
    return try_divide(current - previous, previous) * 100


def log_scale_bucket(column: str) -> Column:
    """Map a value to an order-preserving log-scale bucket index. Each bucket is about 1.6% wide.

    All finite doubles fit into fewer than 100,000 buckets, so a table with one row per bucket stays small
    regardless of the value distribution.
    """
    return floor(signum(column) * log1p(F.abs(column)) * _BUCKETS_PER_LOG_UNIT)
