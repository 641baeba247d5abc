"""Sweep-line counting of overlapping time intervals, without pairwise comparisons.

The number of open intervals at any time is the cumulative count of starts minus that of ends. Counts per short
time slot give upper and lower bounds on that number, which prunes most of a day. Only the start and end events
in the remaining slots are shuffled and sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from meterlake.functions.clock import HOUR, MINUTE, epoch_seconds
from meterlake.operators.joins import Lookup
from meterlake.operators.long_series import add_running_totals

_SLOT_SECONDS = 5 * MINUTE
_SLOTS_PER_DAY = 24 * HOUR // _SLOT_SECONDS
_CUMULATIVE_COLUMNS = {"started": "starts", "ended": "ends"}


def compute_daily_peak_overlap(
    df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return, per ``day``, the number of ``starts``, the ``peak`` overlap at any start, and its earliest ``moment``.

    Intervals are half-open, ``[start, end)``, in wall-clock time. They must have a positive duration and may span days.
    """
    events = df.selectExpr(
        f"stack(2, {start_col}, 1, 0, {end_col}, 0, 1) AS (moment, starts, ends)"
    )
    slotted_events = events.withColumn(
        "slot", floor(epoch_seconds("moment") / _SLOT_SECONDS)
    )
    event_counts = (
        Lookup(_find_candidate_peak_slots(slotted_events), ["slot"])
        .join(slotted_events)
        .groupBy("slot", "open_before", "day_starts", "moment")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
    cumulative = add_running_totals(
        event_counts, ["slot"], "moment", _CUMULATIVE_COLUMNS, [epoch_seconds("moment")]
    )
    return (
        cumulative.filter("starts > 0")
        .groupBy(col("moment").cast("date").alias("day"), "day_starts")
        .agg(
            expr(
                "min(struct(-(open_before + started - ended) AS negated, moment)) AS best"
            )
        )
        .selectExpr(
            "day", "day_starts AS starts", "-best.negated AS peak", "best.moment"
        )
    )


def _find_candidate_peak_slots(slotted_events: DataFrame) -> DataFrame:
    """Return the slots that may contain their day's peak, with their ``open_before`` and ``day_starts`` counts.

    The overlap in a slot is at most the number of intervals open before it plus those that start in it. The
    overlap at its last start is at least the number still open after the slot.
    """
    day = floor(col("slot") / _SLOTS_PER_DAY)
    day_window = Window.partitionBy(day)
    slot_counts = slotted_events.groupBy("slot").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    return (
        add_running_totals(slot_counts, [], "slot", _CUMULATIVE_COLUMNS, [day])
        .filter("starts > 0")
        .withColumns(
            {
                "open_before": expr("(started - starts) - (ended - ends)"),
                "day_starts": F.sum("starts").over(day_window),
                "least_peak": F.max(expr("started - ended")).over(day_window),
            }
        )
        .filter("open_before + starts >= least_peak")
        .select("slot", "open_before", "day_starts")
    )
