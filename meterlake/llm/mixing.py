"""Interleave sources at target weights by proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is shuffled and split into blocks, and the mix is a sequence of slots holding one block each. Block k of a
source with weight w is released at slot floor(k / w) and is due before slot ceil((k + 1) / w). Each slot is assigned
to the released block with the earliest deadline. After any t slots, each source's block count differs from w * t by
less than one.

Weights are rounded to an integer number of slots per cycle, which makes the schedule periodic. Only one cycle is
computed regardless of corpus size, and each block's slot is derived from it arithmetically.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from meterlake.llm.corpus import (
    unique_column_name,
    let,
    read_table,
    with_shuffled_row_number,
)
from meterlake.operators.frames import Workspace
from meterlake.operators.joins import Lookup

# Divisible by 200 and by every integer up to ten, so common weights need no rounding.
CYCLE_SLOTS = 12_600


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    block_size: int = 4,
    dry_weight: float = 0.01,
    source_column: str = "source",
    seed: int = 0,
    cycle_slots: int = CYCLE_SLOTS,
    size_column: str | None = None,
) -> DataFrame:
    """Assign each row a position in a mix that maintains the target source weights throughout.

    Without ``weights``, each source is weighted by its row count raised to ``exponent``, which downweights large
    sources. The weights of the sources present are rounded to integer shares of ``cycle_slots``, with a minimum of one
    slot; having more sources than slots raises ``ValueError``. The added columns are the effective ``weight``, the
    row's ``block`` of ``block_size`` rows within its source, that block's ``release``, ``deadline`` and ``slot``, and
    the row's ``position`` in the mix.

    Rows are sampled without replacement, so the mix ends once exhausted sources exceed ``dry_weight`` of the total
    weight; until then their slots stay empty. Rows before the end are marked ``selected``. A source's last block may
    be partial.

    With a ``size_column``, such as a token count, weights, blocks and positions use its units instead of rows. Sizes
    that are null or below 1 count as 1. Rows are never split: each is positioned at its start offset and consumes the
    blocks it spans, so a source can also exceed its target by the remainder of one row.

    Null is treated as its own source. Sources without a positive weight are not selected and get no position.
    Duplicate rows are positioned individually, and text content (null, empty or long) does not affect the weights.
    Existing columns with the output names are overwritten.
    """
    if block_size < 1 or not 0 <= dry_weight < 1:
        raise ValueError(
            "A block has at least one row, and dry_weight lies from 0 to below 1."
        )
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("Weights must be finite and not negative.")
    weight_cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in (weights or {}).items()
    )
    target_weight = (
        F.pow("size", exponent)
        if weights is None
        else coalesce(*weight_cases, lit(0.0))
    )
    row_size = (
        greatest(col(size_column).cast("long"), lit(1)) if size_column else lit(1)
    )

    rank_column, schedule_column = (
        unique_column_name(docs, name) for name in ("rank", "plan")
    )
    with Workspace() as workspace:
        source_sizes = docs.groupBy(col(source_column).alias("source")).agg(
            F.sum(row_size).alias("size")
        )
        sources = workspace.store(
            source_sizes.withColumn("target", target_weight).filter("target > 0")
        )
        source_count, total_weight = sources.agg(F.count("*"), F.sum("target")).first()
        if source_count > cycle_slots:
            raise ValueError(
                f"{source_count} sources do not fit a cycle of {cycle_slots} slots. Group them, or lengthen it."
            )
        shares = sources.select(
            "source",
            greatest(
                F.round(col("target") / lit(total_weight) * cycle_slots).cast("long"),
                lit(1),
            ).alias("share"),
            ceil(col("size") / block_size).alias("blocks"),
        )
        schedule_lookup = Lookup(
            _with_end_slot(_build_cycle_schedule(shares), dry_weight).toDF(
                source_column, schedule_column
            ),
            [source_column],
        )

    scheduled = schedule_lookup.join(
        with_shuffled_row_number(docs, source_column, rank_column, seed, row_size),
        "left",
    )
    block = _int_div(col(rank_column), lit(block_size))
    schedule = col(schedule_column)
    slot = _slot(block, schedule)
    output_columns = {
        "weight": schedule["share"] / schedule["period"],
        "block": block,
        "release": _release_slot(block, schedule["share"], schedule["period"]),
        "deadline": _deadline_slot(block, schedule["share"], schedule["period"]),
        "slot": slot,
        "position": slot * block_size + col(rank_column) % block_size,
        "selected": coalesce(slot < schedule["end"], lit(False)),
    }
    return scheduled.withColumns(output_columns).drop(rank_column, schedule_column)


def _build_cycle_schedule(shares: DataFrame) -> DataFrame:
    """Return the cycle ``period`` and each source's ``slots`` in one cycle, scheduled earliest-deadline-first."""
    period = col("period")
    sources = col("sources")

    def assign_slot(state: Column, slot: Column) -> Column:
        def deadline_if_released(source: Column, block: Column) -> Column:
            return when(
                _release_slot(block, source["share"], period) <= slot,
                _deadline_slot(block, source["share"], period),
            )

        def update_state(source_index: Column) -> Column:
            block_counts = transform(
                state["served"],
                lambda count, i: count + (i == source_index).cast("long"),
            )
            return struct(
                block_counts.alias("served"),
                concat(state["winners"], array(source_index)).alias("winners"),
            )

        deadlines = zip_with(sources, state["served"], deadline_if_released)
        return let(
            let(
                deadlines, lambda values: array_position(values, array_min(values)) - 1
            ),
            update_state,
        )

    initial_state = struct(
        array_repeat(lit(0).cast("long"), size(sources)).alias("served"),
        array().cast("array<long>").alias("winners"),
    )
    assignments = aggregate(
        sequence(lit(0), period - 1),
        initial_state,
        assign_slot,
        lambda state: state["winners"],
    )
    return (
        shares.agg(
            sort_array(collect_list(struct("source", "share", "blocks"))).alias(
                "sources"
            ),
            F.sum("share").alias("period"),
        )
        .select("*", posexplode_outer(assignments).alias("slot", "winner"))
        .groupBy(sources[col("winner").cast("int")].alias("own"), "period")
        .agg(sort_array(collect_list("slot")).alias("slots"))
        .select("own.*", "period", "slots")
        .filter("period IS NOT NULL")
    )


def _with_end_slot(schedules: DataFrame, dry_weight: float) -> DataFrame:
    """Return a struct per source with its schedule and the mix's end slot. The windows process one row per source."""
    schedule = struct("share", "period", "slots")
    exceeds_exhaustion_limit = (
        F.sum("share").over(Window.partitionBy("period").orderBy("dry_at"))
        > col("period") * dry_weight
    )
    return (
        schedules.withColumn("dry_at", _slot(col("blocks"), schedule))
        .withColumn("end", when(exceeds_exhaustion_limit, col("dry_at")))
        .select(
            "source",
            schedule.withField("end", F.min("end").over(Window.partitionBy("period"))),
        )
    )


def _slot(block: Column, schedule: Column) -> Column:
    index_in_cycle = (block % schedule["share"]).cast("int")
    return (
        _int_div(block, schedule["share"]) * schedule["period"]
        + schedule["slots"][index_in_cycle]
    )


def _release_slot(block: Column, share: Column, period: Column) -> Column:
    return _int_div(block * period, share)


def _deadline_slot(block: Column, share: Column, period: Column) -> Column:
    return _int_div((block + 1) * period + share - 1, share)


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def document_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's position in a mix that weights sources by the square root of their document count."""
    return mix_sources(
        read_table(spark, input_dir, "documents").select("doc_id", "source")
    )
