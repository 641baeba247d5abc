"""Exact quantiles and sampling, by selecting rows at given sort positions without sorting the whole group.

Values are bucketed into ordered blocks. Row counts per block identify the blocks that contain the target
positions, and only those are sorted. Duplicates are pre-aggregated into one row with a count, so neither a
hot group nor a hot value ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from meterlake.functions.numbers import log_scale_bucket
from meterlake.operators.joins import Lookup, join_null_safe

_SAMPLE_BLOCK_BITS = 12


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's non-null count (``group_rows``) and one column per named quantile.

    Quantile p is at zero-based position ``(n - 1) * p``, linearly interpolated between adjacent values.
    """
    positions = {name: (col("group_rows") - 1) * p for name, p in quantiles.items()}

    def interpolate(pos: Column) -> Column:
        lower, upper = (
            F.max(when(col("_position") == bound(pos), col(value_col)))
            for bound in (floor, ceil)
        )
        return when(upper == lower, lower).otherwise(
            lower + (upper - lower) * (pos - floor(pos))
        )

    values = get_values_at_positions(
        df,
        keys,
        value_col,
        [bound(pos) for pos in positions.values() for bound in (floor, ceil)],
    )
    return values.groupBy(*keys, "group_rows").agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )


def compute_lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's non-null count (``group_rows``) and ``median``, the lower middle value for even counts."""
    medians = get_values_at_positions(
        df, keys, value_col, [expr("(group_rows - 1) DIV 2")]
    )
    return medians.select(*keys, "group_rows", col(value_col).alias("median"))


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum, or all rows of a smaller one, and add its size as ``group_rows``.

    Uses systematic sampling: rows are ordered by a seeded hash of their content and picked at evenly spaced
    positions from a random offset. Every row, including each duplicate, is equally likely, and the sample is
    independent of input order, file layout and partitioning. The input is scanned twice, but only the few
    blocks that contain a sampled row are shuffled.
    """
    hashed = df.withColumn("_hash", xxhash64(lit(seed), *df.columns)).withColumns(
        {"_block": shiftright("_hash", 64 - _SAMPLE_BLOCK_BITS), "_count": lit(1)}
    )
    # Draw i is at position (offset + i * n) DIV k. Solving for i gives the range of draws in each block.
    start_draw, end_draw = (
        f"({bound} * _draws - _offset + group_rows - 1) DIV group_rows"
        for bound in ("_start", "_end")
    )
    positions = (
        _compute_block_ranges(hashed, strata)
        .withColumn("_draws", least("group_rows", lit(sample_size)))
        .withColumn("_offset", pmod(xxhash64(lit(seed), *strata), col("group_rows")))
        .filter(f"{start_draw} < {end_draw}")
        .selectExpr("*", f"explode(sequence({start_draw}, {end_draw} - 1)) AS _draw")
        .selectExpr(
            *strata,
            "_block",
            "group_rows",
            "_start",
            "(_offset + _draw * group_rows) DIV _draws AS _position",
        )
    )
    position_lookup = Lookup(positions, [*strata, "_block"])
    # Aggregate duplicates before joining to the positions, as a heavily duplicated row may span dozens of them.
    candidates = position_lookup.join(hashed, "left_semi")
    counts = candidates.groupBy("_hash", "_block", *df.columns).agg(
        count("*").alias("_count")
    )
    sampled = _get_rows_at_positions(
        counts, position_lookup.table, strata, ["_hash", *df.columns]
    )
    return sampled.select(*df.columns, "group_rows")


def get_values_at_positions(
    df: DataFrame, keys: Sequence[str], value_col: str, positions: Sequence[Column]
) -> DataFrame:
    """Return the value at each sorted ``_position`` per group. ``positions`` are expressions over ``group_rows``."""
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_count"))
        .withColumn("_block", log_scale_bucket(value_col))
    )
    targets = (
        _compute_block_ranges(histogram, keys)
        .withColumn("_position", explode(array_distinct(array(*positions))))
        .filter("_start <= _position AND _position < _end")
    )
    return _get_rows_at_positions(histogram, targets, keys, [value_col])


def _compute_block_ranges(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``group_rows`` and the position range ``[_start, _end)`` for each group and ``_block``."""
    window = Window.partitionBy(*keys)
    block_sizes = counts.groupBy(*keys, "_block").agg(F.sum("_count").alias("_size"))
    totals = {
        "group_rows": F.sum("_size").over(window),
        "_end": F.sum("_size").over(window.orderBy("_block")),
    }
    return block_sizes.withColumns(totals).withColumn("_start", expr("_end - _size"))


def _get_rows_at_positions(
    counts: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """For each target ``_position``, return the row in its block whose cumulative count range contains it."""
    window = (
        Window.partitionBy(*keys, "_position")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(counts, targets, [*keys, "_block"])
        .withColumn("_end", col("_start") + F.sum("_count").over(window))
        .filter("_end - _count <= _position AND _position < _end")
    )
