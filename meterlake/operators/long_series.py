"""Window calculations over series too large for a single task.

The series is split into blocks of consecutive rows. The state that a block needs from earlier blocks is
computed on a small summary with a few rows per block, and prepended to the block as lookback rows. Standard
window functions then run on all blocks in parallel and give the same result as a single global window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lag,
    lit,
    row_number,
    struct,
)

from meterlake.operators.frames import union_all
from meterlake.operators.series import series_window, forward_fill, moving_average


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    totals: Mapping[str, str],
    blocks: Sequence[Column],
) -> DataFrame:
    """Add running totals per key; ``totals`` maps each output column to the input column that it sums.

    ``order_col`` must be non-null and unique within a key. ``blocks`` are non-decreasing functions of it, from
    fine to coarse. Block sums are accumulated recursively at each coarser level, so the top-level window only
    processes one row per coarsest block.
    """
    if not blocks:
        return _add_cumulative_sums(df, keys, order_col, totals)
    block, *coarser_blocks = blocks
    blocked_df = df.withColumn("_block", block)
    block_sums = blocked_df.groupBy(*keys, "_block").agg(
        F.min(order_col).alias(order_col),
        *(F.sum(value).alias(value) for value in totals.values()),
    )
    block_offsets = add_running_totals(
        block_sums.drop("_block"), keys, order_col, totals, coarser_blocks
    ).select(
        *keys,
        block.alias("_block"),
        *((col(total) - col(value)).alias(value) for total, value in totals.items()),
    )
    # Offset rows have a null order column, so they sort first in their block.
    cumulative = _add_cumulative_sums(
        union_all([blocked_df, block_offsets]), [*keys, "_block"], order_col, totals
    )
    return cumulative.filter(col(order_col).isNotNull()).drop("_block")


def forward_fill_with_moving_average(
    df: DataFrame,
    time: str,
    value: str,
    block: Column,
    length: int,
    filled: str,
    average: str,
) -> DataFrame:
    """Forward-fill ``value`` into ``filled`` for a single series, and add its moving average over ``length`` rows.

    ``time`` must be unique and non-null, and ``block`` a non-decreasing function of it. Blocks may be of any
    size, and may contain only null values.
    """
    blocked_df = df.withColumn("_block", block)
    lookback_rows = _get_block_lookback_rows(
        blocked_df, time, value, max(length - 1, 1)
    )
    block_window = series_window(["_block"], time)
    return (
        union_all([blocked_df.withColumn("_own", lit(True)), lookback_rows])
        .withColumn(filled, forward_fill(value, block_window))
        .withColumn(average, moving_average(filled, block_window, length))
        .filter("_own")
        .drop("_block", "_own")
    )


def _add_cumulative_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, totals: Mapping[str, str]
) -> DataFrame:
    running_window = series_window(keys, order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {total: F.sum(value).over(running_window) for total, value in totals.items()}
    )


def _get_block_lookback_rows(
    blocked_df: DataFrame, time: str, value: str, num_rows: int
) -> DataFrame:
    """Return copies of the ``num_rows`` rows preceding each block, with their values already forward-filled."""
    # A block's last null and last non-null rows cover both its trailing rows and the values needed to fill them.
    # The summary therefore has at most 2 * num_rows rows per block, regardless of the data.
    desc_window = Window.partitionBy("_block", col(value).isNull()).orderBy(desc(time))
    tails = blocked_df.withColumn("_from_end", row_number().over(desc_window)).filter(
        col("_from_end") <= num_rows
    )
    summary_window = Window.orderBy(time)
    row_struct = struct(*(name for name in blocked_df.columns if name != "_block"))
    return (
        tails.withColumn(value, forward_fill(value, summary_window))
        .select(
            "_block",
            lag("_block").over(summary_window).alias("_previous_block"),
            collect_list(row_struct)
            .over(summary_window.rowsBetween(-num_rows, -1))
            .alias("_before"),
        )
        .filter("_block != _previous_block")
        .select("_block", inline("_before"))
    )
