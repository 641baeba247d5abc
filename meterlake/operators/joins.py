"""Skew-tolerant, null-safe and as-of join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)

from meterlake.operators.frames import materialize
from meterlake.operators.series import explode_time_steps

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
_NUM_SALT_BUCKETS = 64


class Lookup:
    """A lookup table for joining to a large DataFrame whose join keys may be skewed.

    The table is materialized and measured in one pass. Up to ``broadcast_bytes`` it is broadcast to avoid a
    shuffle. Above that, a salted join replicates it per salt bucket and spreads each key's rows across the buckets.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        metrics = Observation()
        # JSON size approximates in-memory size, whereas the size on disk may be a hundred times smaller.
        json_bytes = zeroifnull(F.sum(octet_length(to_json(struct(*table.columns)))))
        self.table = materialize(table.observe(metrics, json_bytes.alias("bytes")))
        self.keys = keys
        self.is_small = metrics.get["bytes"] <= broadcast_bytes

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join scanned rows to the lookup table with a null-safe inner, left or semi join."""
        if self.is_small:
            return join_null_safe(df, broadcast(self.table), self.keys, how)
        # Salt by input partition ID, which spreads even exact duplicates and is stable across task retries.
        salted = df.withColumn("_salt", spark_partition_id() % _NUM_SALT_BUCKETS)
        replicated = self.table.withColumn(
            "_salt", explode(lit(list(range(_NUM_SALT_BUCKETS))))
        )
        return join_null_safe(
            salted, replicated.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on keys that have the same name on both sides."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no null-safe key match in ``right``, which may be arbitrarily large.

    Keys compress so well on disk that Spark would treat millions of them as a small table and collect them on the
    driver for a broadcast. A sort-merge join keeps them distributed and can spill to disk.
    """
    return join_null_safe(left, right.select(*keys).hint("merge"), keys, "left_anti")


def join_as_of(
    df: DataFrame,
    date_col: str,
    series: DataFrame,
    keys: Sequence[str],
    series_date_col: str,
) -> DataFrame:
    """Join each row to the latest observation on or before its date, or to nulls if there is none.

    ``series`` must be a single series, identified by ``keys``, with at most one row per day. Each observation is
    exploded over the days on which it is effective, and later lookup dates are clamped to the last one, so
    this is an equi-join with one match per row instead of a range join.
    """
    daily_series = explode_time_steps(series, keys, series_date_col).drop(
        *keys, "_offset"
    )
    max_date = series.agg(F.max(series_date_col)).scalar()
    with_join_key = df.withColumn(
        "_step", when(col(date_col).isNotNull(), least(col(date_col), max_date))
    )
    return with_join_key.join(daily_series, "_step", "left").drop("_step")
