"""Tests for source mixing, verified against a sequential earliest-deadline-first scheduler."""

import math
from collections import Counter
from fractions import Fraction
from itertools import count

import pytest

from meterlake.llm.mixing import mix_sources
from meterlake.operators.frames import create_arrow_dataframe
from tests.comparison import values
from tests.llm import corpora


def make_corpus_df(spark, doc_counts):
    return create_arrow_dataframe(
        spark,
        list(enumerate(Counter(doc_counts).elements())),
        "doc_id long, source string",
    )


def generate_reference_schedule(weights, block_counts):
    scheduled = dict.fromkeys(weights, 0)
    for slot in count():
        eligible = [
            source
            for source in weights
            if math.floor(scheduled[source] / weights[source]) <= slot
        ]
        next_source = min(
            eligible,
            key=lambda source: (
                math.ceil((scheduled[source] + 1) / weights[source]),
                source,
            ),
        )
        if scheduled[next_source] == block_counts[next_source]:
            return
        scheduled[next_source] += 1
        yield next_source


def test_every_prefix_is_within_one_block_of_target_weights(spark):
    # With this many low-weight sources, ordering by deadline alone would put the high-weight one several blocks ahead.
    raw_weights = {"a": 25, "b": 7, **dict.fromkeys("cdefghij", 1)}
    weights = {
        source: Fraction(raw_weight, 40) for source, raw_weight in raw_weights.items()
    }
    doc_counts = {"a": 600, "b": 100, **dict.fromkeys("cdefghij", 20)}
    mixed_rows = mix_sources(
        make_corpus_df(spark, doc_counts), raw_weights, block_size=2, cycle_slots=120
    ).collect()
    selected_rows = sorted(
        (row for row in mixed_rows if row.selected), key=lambda row: row.position
    )

    assert len(mixed_rows) == sum(doc_counts.values())
    assert [row.position for row in selected_rows] == list(range(len(selected_rows)))
    assert all(row.release <= row.slot < row.deadline for row in mixed_rows)
    schedule = [row.source for row in selected_rows[::2]]
    assert schedule == list(
        generate_reference_schedule(
            weights, {source: size // 2 for source, size in doc_counts.items()}
        )
    )
    assert len(schedule) > 2 * 120
    for slots in range(len(schedule) + 1):
        assert all(
            abs(schedule[:slots].count(source) - weight * slots) < 1
            for source, weight in weights.items()
        )


def test_default_weights_downsample_dominant_source_and_continue_past_tiny_source(
    spark,
):
    mixed_df = mix_sources(
        make_corpus_df(spark, {"hot": 6400, "other": 1600, "tiny": 1})
    )
    selected_counts = dict(
        mixed_df.filter("selected").groupBy("source").count().collect()
    )
    assert selected_counts == {
        "hot": pytest.approx(3200, abs=12),
        "other": 1600,
        "tiny": 1,
    }
    corpora.assert_no_python_udfs(mixed_df)


def test_handles_null_unweighted_and_missing_sources_and_duplicate_rows(spark):
    rows = (
        [(None, None, None)] * 3
        + [(1, "a", "")] * 3
        + [(2, "unweighted", "x" * 100_000), (3, "zero", "x")]
    )
    docs_df = corpora.with_conflicting_columns(
        create_arrow_dataframe(spark, rows, "doc_id long, source string, text string"),
        "slot",
    )
    mixed_df = mix_sources(
        docs_df, {None: 1, "a": 1, "zero": 0, "absent": 5}, block_size=1, cycle_slots=10
    )
    assert values(mixed_df, "slot", "source", "weight", "selected") == [
        *((slot, source, 0.5, True) for slot, source in enumerate([None, "a"] * 3)),
        (None, "unweighted", None, False),
        (None, "zero", None, False),
    ]
    corpora.assert_conflicting_columns_preserved(mixed_df)


def test_token_based_mix_follows_weights_regardless_of_document_length(spark):
    weights = {"books": 0.25, "posts": 0.75}
    block_size = 16
    lengths = {"books": [40, 55, 90] * 20, "posts": [3, 7, 11, None, 0] * 300}
    rows = [
        (doc_id, source, num_tokens)
        for source in lengths
        for doc_id, num_tokens in enumerate(lengths[source])
    ]
    docs_df = create_arrow_dataframe(
        spark, rows, "doc_id long, source string, size long"
    )
    mixed_df = mix_sources(
        docs_df, weights, block_size=block_size, cycle_slots=4, size_column="size"
    )

    scheduled_tokens = dict.fromkeys(weights, 0)
    for position, source, num_tokens in values(
        mixed_df.filter("selected"), "position", "source", "size"
    ):
        assert abs(scheduled_tokens[source] - weights[source] * position) < block_size
        scheduled_tokens[source] += num_tokens or 1
    assert scheduled_tokens == {
        "posts": 23 * 300,
        "books": pytest.approx(23 * 100, abs=90 + block_size),
    }
    corpora.assert_no_python_udfs(mixed_df)


@pytest.mark.parametrize(
    "arguments", [{"cycle_slots": 1}, {"block_size": 0}, {"weights": {"a": -1}}]
)
def test_rejects_invalid_parameters(spark, arguments):
    with pytest.raises(ValueError):
        mix_sources(make_corpus_df(spark, {"a": 1, "b": 1}), **arguments)
