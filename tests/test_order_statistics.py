"""Test quantiles, ranks, sampling and heavy hitters against Python reference implementations."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr, lit

from meterlake.operators.frames import create_arrow_dataframe
from meterlake.operators.order_statistics import (
    compute_exact_quantiles,
    compute_lower_median,
    stratified_sample,
)
from meterlake.operators.ranking import rank_descending
from meterlake.operators.sketches import find_heavy_hitters
from meterlake.session import session_settings
from tests.comparison import values

_rng = random.Random(5)
GROUPS = {
    "hot value": [7.0] * 900 + [_rng.uniform(6.9, 7.1) for _ in range(300)],
    "wide": [_rng.choice([-1, 1]) * _rng.lognormvariate(0, 8) for _ in range(501)],
    "one": [0.0],
    "two": [1.0, 1000.0],
    None: [float(_rng.randrange(5)) for _ in range(40)],
}


@pytest.fixture
def grouped(spark):
    rows = [
        (key, value)
        for key, group_values in GROUPS.items()
        for value in [*group_values, None]
    ]
    return create_arrow_dataframe(spark, rows, "key string, value double")


def test_quantiles_match_numpy_interpolation(grouped):
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    actual = {
        key: stats
        for key, *stats in values(
            compute_exact_quantiles(grouped, ["key"], "value", quantiles)
        )
    }
    assert actual == {
        key: pytest.approx(
            [len(group_values), *np.quantile(group_values, list(quantiles.values()))]
        )
        for key, group_values in GROUPS.items()
    }


def test_lower_median_matches_statistics_median_low(grouped):
    expected = Counter(
        (key, len(group_values), statistics.median_low(group_values))
        for key, group_values in GROUPS.items()
    )
    assert Counter(values(compute_lower_median(grouped, ["key"], "value"))) == expected


def test_ties_share_rank_and_nulls_are_unranked(grouped):
    expected = Counter((key, None, None) for key in GROUPS)
    for key, group_values in GROUPS.items():
        expected.update(
            (key, value, 1 + sum(other > value for other in group_values))
            for value in group_values
        )
    assert (
        Counter(
            values(
                rank_descending(grouped, ["key"], "value", "rank"),
                "key",
                "value",
                "rank",
            )
        )
        == expected
    )


def test_stratified_sample_draws_from_every_stratum_without_replacement(grouped):
    sample_df = stratified_sample(grouped, ["key"], 50, seed=1)
    sizes = Counter(values(grouped, "key"))
    assert Counter(values(sample_df, "key", "group_rows")) == {
        (key, size): min(size, 50) for key, size in sizes.items()
    }
    assert Counter(values(sample_df, "key", "value")) <= Counter(values(grouped))


def test_stratified_sample_depends_on_seed_but_not_partitioning(grouped):
    baseline = values(stratified_sample(grouped, ["key"], 50, seed=1))
    assert (
        values(stratified_sample(grouped.repartition(5, "value"), ["key"], 50, seed=1))
        == baseline
    )
    assert values(stratified_sample(grouped, ["key"], 50, seed=2)) != baseline


def test_stratified_sample_is_uniform_with_duplicate_rows(spark):
    num_strata = 2000
    population = [0, 0, 0, 0, 0, 0, 1, 1, 2, 3]
    df = spark.range(num_strata).withColumn("value", explode(lit(population)))
    counts = Counter(values(stratified_sample(df, ["id"], 3, seed=1), "value"))
    assert counts == {
        value: pytest.approx(num_strata * 0.3 * n, rel=0.12)
        for value, n in Counter(population).items()
    }


@pytest.mark.parametrize("order", ["id", "-id", "xxhash64(id)"])
def test_heavy_hitters_stay_within_error_bounds_on_sketch_overflow(spark, order):
    counts = {"big": 30_000, "just enough": 1000, "too few": 499}
    total = 100_000
    item_sql = "CASE WHEN id < 30000 THEN 'big' WHEN id < 31000 THEN 'just enough' WHEN id < 31499 THEN 'too few' END"
    df = spark.range(total, numPartitions=3).sortWithinPartitions(expr(order))
    # With AQE partition coalescing disabled, most merge tasks receive no sketch.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = values(
            find_heavy_hitters(
                df,
                expr(f"coalesce({item_sql}, string(id))"),
                share=0.01,
                tolerance=0.005,
            )
        )
    assert actual == [
        (name, pytest.approx(counts[name], abs=500), total)
        for name in ("big", "just enough")
    ]
