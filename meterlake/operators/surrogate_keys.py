"""Hash-based surrogate keys for dimension tables, generated without a global sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import raise_error, row_number, when, xxhash64


def with_surrogate_key(
    df: DataFrame, natural_key: str, key_col: str, tie_bits: int = 4
) -> DataFrame:
    """Prepend a unique, deterministic bigint surrogate key named ``key_col``. ``natural_key`` must be unique.

    The high bits are a hash of the natural key, so keys are stable as other rows are added or removed. A few hash
    collisions are expected across billions of values; the low ``tie_bits`` rank colliding rows by natural key.
    """
    capacity = 2**tie_bits
    key_hash = xxhash64(natural_key).bitwiseAND(-capacity)
    rank = row_number().over(Window.partitionBy(key_hash).orderBy(natural_key)) - 1
    overflow_error = raise_error(
        f"More than {capacity} values of {natural_key} share a hash."
    )
    return df.select(
        when(rank < capacity, key_hash + rank).otherwise(overflow_error).alias(key_col),
        *df.columns,
    )
