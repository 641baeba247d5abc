"""Test time series operators against hand-computed examples and Python reference implementations."""

import random
from datetime import date, timedelta
from itertools import accumulate
from statistics import fmean

import pytest
from pyspark.sql.functions import col, count, floor

from meterlake.operators.dedup import get_latest_per_key, build_scd2_versions
from meterlake.operators.frames import create_arrow_dataframe
from meterlake.operators.intervals import compute_daily_peak_overlap
from meterlake.operators.joins import join_as_of
from meterlake.operators.long_series import (
    forward_fill_with_moving_average,
    add_running_totals,
)
from meterlake.operators.series import densify, find_null_runs, smooth_exponentially
from tests.builders import parse_datetime
from tests.comparison import values

SERIES_SCHEMA = "key string, step int, value double"


def test_densify_fills_gaps_only_within_each_series_range(spark):
    df = create_arrow_dataframe(
        spark,
        [("a", 4, 2.0), ("a", 1, None), ("a", 2, 1.0), (None, 9, 5.0)],
        SERIES_SCHEMA,
    )
    expected = [
        ("a", 1, None),
        ("a", 2, 1.0),
        ("a", 3, None),
        ("a", 4, 2.0),
        (None, 9, 5.0),
    ]
    assert values(densify(df, ["key"], "step")) == expected


def test_null_runs_include_leading_and_trailing_nulls(spark):
    observed = [None, None, 0.0, None, 2.0, 3.0, None]
    df = create_arrow_dataframe(
        spark,
        [("a", step, value) for step, value in enumerate(observed)],
        SERIES_SCHEMA,
    )
    expected = [
        ("a", 0, 1, 2, None, 0.0),
        ("a", 3, 3, 1, 0.0, 2.0),
        ("a", 6, 6, 1, 3.0, None),
    ]
    assert values(find_null_runs(df, ["key"], "step", "value")) == expected


@pytest.mark.parametrize("weight", [0.25, 0.02, 1.0])
def test_exponential_smoothing_matches_recurrence(spark, weight):
    rng = random.Random(2)
    series = {
        "long": [rng.uniform(1, 2) for _ in range(6000)],
        "one": [3.0],
        "spike": [1e100] + [1.0] * 900,
    }
    expected = [
        smoothed
        for observed in series.values()
        for smoothed in accumulate(
            observed, lambda acc, value: weight * value + (1 - weight) * acc
        )
    ]
    rows = [
        (key, 3 * step, value)
        for key, observed in series.items()
        for step, value in enumerate(observed)
    ]
    result_df = smooth_exponentially(
        create_arrow_dataframe(spark, rows, SERIES_SCHEMA),
        ["key"],
        "step",
        "value",
        weight,
        "smoothed",
    )
    assert [
        row[-1] for row in values(result_df, "key", "step", "smoothed")
    ] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("block_size", [1, 5, 40, 10_000])
def test_blockwise_forward_fill_matches_single_pass(spark, block_size):
    rng = random.Random(3)
    steps = sorted(rng.sample(range(900), 400))
    observed = [
        rng.random() if step % 300 > 120 and rng.random() < 0.4 else None
        for step in steps
    ]
    filled = list(
        accumulate(observed, lambda acc, value: acc if value is None else value)
    )
    windows = [
        [value for value in filled[max(end - 7, 0) : end] if value is not None]
        for end in range(1, 401)
    ]

    df = create_arrow_dataframe(
        spark, list(zip(steps, observed, strict=True)), "step int, value double"
    )
    result_df = forward_fill_with_moving_average(
        df, "step", "value", floor(col("step") / block_size), 7, "filled", "mean"
    )
    actual_steps, actual_values, actual_filled, actual_means = map(
        list, zip(*values(result_df), strict=True)
    )
    assert (actual_steps, actual_values, actual_filled) == (steps, observed, filled)
    assert actual_means == pytest.approx(
        [fmean(window) if window else None for window in windows]
    )


@pytest.mark.parametrize("block_sizes", [(), (7,), (4, 64)], ids=str)
def test_blockwise_running_totals_match_single_pass(spark, block_sizes):
    rng = random.Random(4)
    rows = [
        (key, step, rng.randint(-5, 5))
        for key in ("a", None)
        for step in rng.sample(range(-300, 300), 150)
    ]
    blocks = [floor(col("step") / size) for size in block_sizes]
    result_df = add_running_totals(
        create_arrow_dataframe(spark, rows, SERIES_SCHEMA),
        ["key"],
        "step",
        {"total": "value"},
        blocks,
    )
    expected = {
        (key, step, sum(v for k, s, v in rows if k == key and s <= step))
        for key, step, _ in rows
    }
    actual = values(result_df, "key", "step", "total")
    assert len(actual) == len(rows) and set(actual) == expected


def test_daily_peak_overlap_matches_brute_force_count(spark):
    rng = random.Random(11)
    starts = [
        parse_datetime("2024-03-09") + timedelta(seconds=30 * rng.randrange(3 * 2880))
        for _ in range(1200)
    ]
    burst = [
        parse_datetime("2024-03-10 02:30") + timedelta(microseconds=n)
        for n in range(40)
    ]
    intervals = [
        (start, start + timedelta(seconds=rng.choice([30, 60, 900, 900, 7200])))
        for start in starts
    ]
    intervals += [(start, start + timedelta(microseconds=25)) for start in burst * 3]
    intervals += [
        (parse_datetime("2024-03-01"), parse_datetime("2024-03-21")),
        (parse_datetime("2024-03-20"), parse_datetime("2024-03-20 00:00:01")),
    ]

    overlaps_by_day = {}
    for start, _ in intervals:
        overlaps_by_day.setdefault(start.date(), []).append(
            (-sum(a <= start < b for a, b in intervals), start)
        )
    expected = [
        (day, len(counts), -min(counts)[0], min(counts)[1])
        for day, counts in sorted(overlaps_by_day.items())
    ]
    df = create_arrow_dataframe(spark, intervals, "a timestamp_ntz, b timestamp_ntz")
    assert values(compute_daily_peak_overlap(df, "a", "b")) == expected


def test_as_of_join_has_no_lookahead_and_unbounded_lookback(spark):
    days = [(date(2024, 1, day),) for day in (1, 2, 4, 5)] + [
        (date(2099, 1, 1),),
        (None,),
    ]
    observed = [("a", date(2024, 1, 2), 1.0), ("a", date(2024, 1, 5), 2.0)]
    series_df = create_arrow_dataframe(
        spark, observed, "key string, since date, value double"
    )
    joined_df = join_as_of(
        create_arrow_dataframe(spark, days, "day date"),
        "day",
        series_df,
        ["key"],
        "since",
    )
    assert [value for _, value in values(joined_df, "day", "value")] == [
        None,
        1.0,
        1.0,
        2.0,
        2.0,
        None,
    ]


def test_deduplication_keeps_latest_row_even_if_value_is_null(spark):
    df = create_arrow_dataframe(
        spark,
        [("a", 1, 9.0), ("a", 2, None), (None, None, 9.0), (None, 0, 1.0)],
        SERIES_SCHEMA,
    )
    assert values(
        get_latest_per_key(df, ["key"], ["step"], count("*").alias("copies")),
        *df.columns,
        "copies",
    ) == [
        ("a", 2, None, 2),
        (None, 0, 1.0, 2),
    ]


def test_scd2_versions_start_on_value_change_within_or_across_days(spark):
    times = [
        parse_datetime(f"2024-01-0{day} 0{hour}:00")
        for day in (1, 2)
        for hour in (1, 2, 3)
    ]
    snapshots = [
        ("a", time, value)
        for time, value in zip(times, [1.0, 1.0, None, None, 1.0, 1.0], strict=True)
    ]
    df = create_arrow_dataframe(
        spark, snapshots[::-1], "key string, time timestamp_ntz, value double"
    )
    assert values(build_scd2_versions(df, ["key"], "time", "value")) == [
        ("a", 1, 1.0, times[0], times[2], False),
        ("a", 2, None, times[2], times[4], False),
        ("a", 3, 1.0, times[4], None, True),
    ]
