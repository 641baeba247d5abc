"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone.

Spark's ``date_trunc`` and ``timestampdiff`` convert ``timestamp_ntz`` values through the session time zone,
which shifts any that fall in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    month,
    pmod,
    rint,
    timestamp_add,
    trunc,
    unix_micros,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(ts_col: str) -> Column:
    """Return the seconds since the Unix epoch, rounded down to a whole second."""
    # unix_timestamp truncates towards zero, which would round a pre-1970 timestamp up to the next second.
    return expr(
        f"unix_timestamp(IF(`{ts_col}` < {_EPOCH}, `{ts_col}` - INTERVAL '0.999999' SECOND, `{ts_col}`))"
    )


def floor_time(ts_col: str, seconds: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    elapsed = epoch_seconds(ts_col)
    return timestamp_add("SECOND", elapsed - pmod(elapsed, lit(seconds)), expr(_EPOCH))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal. ``lit`` would interpret it in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds from ``start_col`` to ``end_col``, after rounding each down to a whole second."""
    return epoch_seconds(end_col) - epoch_seconds(start_col)


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return :func:`seconds_between` in minutes, rounded to two decimal places."""
    # Whole seconds never fall halfway between two hundredths of a minute, so rint gives the same result
    # as round without allocating a BigDecimal for every row.
    return rint(seconds_between(start_col, end_col) * (100 / MINUTE)) / 100


def month_start(date_col: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: str) -> Column:
    """Return a sequential month index. Consecutive months differ by one, including across year boundaries."""
    return year(date_col) * 12 + month(date_col)
