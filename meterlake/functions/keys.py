"""Deterministic surrogate keys, derived only from natural keys so they are stable across reruns, retries and merges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    lit,
    month,
    pmod,
    unix_date,
    year,
)

_INT_VALUES = 2**32


def date_key(date_col: str) -> Column:
    """Encode a date as a ``yyyyMMdd`` integer."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def date_and_code_key(date_col: str, code_col: str) -> Column:
    """Pack a date and a nullable int into a collision-free bigint key."""
    code_offset = coalesce(pmod(col(code_col), lit(_INT_VALUES)), lit(_INT_VALUES))
    return unix_date(date_col) * (2 * _INT_VALUES) + code_offset
