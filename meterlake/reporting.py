"""Logging helpers for job row counts, samples and check results.

Reports go to the ``meterlake`` logger, falling back to stderr if the application has not configured logging.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

_log = logging.getLogger("meterlake")


def report(message: str, level: int = logging.INFO) -> None:
    if _log.hasHandlers():
        _log.log(level, message)
    elif _is_level_enabled(level):
        sys.stderr.write(f"{message}\n")


def report_rows(
    title: str,
    query: Callable[[], DataFrame],
    level: int = logging.INFO,
    most: int = 20,
) -> None:
    """Log up to ``most`` rows of a query, plus the total row count if the output is truncated.

    This triggers a Spark job, so the query is skipped when the log level is disabled.
    """
    if not _is_level_enabled(level):
        return
    df = query()
    rows = (
        df.limit(most + 1)
        .selectExpr(*(f"coalesce(string(`{name}`), 'null')" for name in df.columns))
        .collect()
    )
    if len(rows) > most:
        title += f" (preview: {most} of {df.count():,} rows)"
    table = [df.columns, *rows[:most]]
    widths = [max(map(len, column)) for column in zip(*table, strict=True)]
    report(
        "\n".join([title, *("  ".join(map(str.rjust, row, widths)) for row in table)]),
        level,
    )


def _is_level_enabled(level: int) -> bool:
    return (
        _log.isEnabledFor(level)
        if _log.hasHandlers()
        else level >= (_log.level or logging.INFO)
    )
