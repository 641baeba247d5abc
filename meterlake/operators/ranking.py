"""Ranking within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from meterlake.functions.numbers import log_scale_bucket
from meterlake.operators.joins import join_null_safe
from meterlake.operators.long_series import add_running_totals


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so no task receives all rows of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's descending rank within its group, as in SQL ``RANK``, without sorting a group in one task.

    Null values get a null rank. ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    df = df.withColumn("_negated", -col(value_col))
    counts = (
        df.filter("_negated IS NOT NULL")
        .groupBy(*keys, "_negated")
        .agg(count("*").alias("_ties"))
    )
    cumulative = add_running_totals(
        counts, keys, "_negated", {"_so_far": "_ties"}, [log_scale_bucket("_negated")]
    )
    ranks = cumulative.select(
        *keys, "_negated", expr("_so_far - _ties + 1").alias(rank_col)
    )
    return join_null_safe(df, ranks, [*keys, "_negated"], "left").drop("_negated")
