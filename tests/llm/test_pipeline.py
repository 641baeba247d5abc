"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterlake.operators.frames import create_arrow_dataframe, materialize
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, generate_words

JUNK, COPY, NEAR_COPY, LEAK = range(1000, 1004)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by name in pipeline order."""
    rng = random.Random(8)
    work_dir = str(tmp_path_factory.mktemp("pipeline"))
    texts = [generate_words(rng, 100) for _ in range(124)] + [
        generate_words(rng, 30_000)
    ]
    benchmark_item = generate_words(rng, 20)
    rows = [
        (doc_id or None, text, "hot" if doc_id < 100 else None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[3],
        (COPY, texts[1], "hot"),
        (NEAR_COPY, apply_random_edits(rng, texts[2], 1), "hot"),
    ]
    rows.append((LEAK, generate_words(rng, 50) + benchmark_item, "hot"))
    rows = [(doc_id, " ".join(text), source) for doc_id, text, source in rows] + [
        (JUNK, text, "hot") for text in EDGE_CASE_TEXTS
    ]
    create_arrow_dataframe(
        spark, [(0, " ".join(benchmark_item))], "item_id long, text string"
    ).write.parquet(f"{work_dir}/benchmark.parquet")

    docs_df = create_arrow_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    results = {
        "input": corpora.with_conflicting_columns(
            docs_df, "kept", "matches", "selected", "slot"
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, [*results.values()][-1], work_dir))
    return results


def test_each_filter_drops_only_expected_rows(stages):
    input_ids, filtered_ids, deduplicated_ids, decontaminated_ids, *_ = (
        Counter(row.doc_id for row in df.collect()) for df in stages.values()
    )
    assert input_ids - filtered_ids == {JUNK: len(EDGE_CASE_TEXTS)}
    assert filtered_ids - deduplicated_ids == {3: 1, COPY: 1, NEAR_COPY: 1}
    assert deduplicated_ids - decontaminated_ids == {LEAK: 1}


def test_downsamples_dominant_source_and_shards_all_remaining_rows(stages):
    rows = stages["sharding"].collect()
    assert Counter(row.source for row in rows) == {
        None: 25,
        "hot": pytest.approx(56, abs=8),
    }
    assert (
        len({(row.shard, row.slot) for row in rows})
        == len(rows)
        == stages["source_mixing"].count()
    )


def test_sources_are_stored_interleaved_and_shards_preserve_order(stages):
    files = sorted(stages["source_mixing"].inputFiles())
    stored_rows = [
        row
        for file in files
        for row in pq.read_table(file, columns=["doc_id", "source"]).to_pylist()
    ]
    is_hot_source = [row["source"] == "hot" for row in stored_rows]
    # Sources of 100 and 25 rows are weighted 2:1. Blocks have four rows, and the smaller source's last block is partial.
    assert all(
        abs(sum(is_hot_source[:length]) - length * 2 / 3) < 4
        for length in range(len(is_hot_source) - 8)
    )
    position_by_id = {
        row["doc_id"]: position for position, row in enumerate(stored_rows)
    }
    assignments = [
        (row.shard, row.slot, position_by_id[row.doc_id])
        for row in stages["sharding"].collect()
    ]
    assert sorted(assignments) == sorted(
        assignments, key=lambda assignment: (assignment[0], assignment[2])
    )


def test_columns_pass_through_unchanged(stages):
    *upstream_dfs, final_df = stages.values()
    assert all(df.dtypes == stages["input"].dtypes for df in upstream_dfs)
    corpora.assert_conflicting_columns_preserved(final_df)


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert result_df.isEmpty()


def test_cli_writes_deduplicated_shards_with_contiguous_slots(
    spark, odd_corpus, tmp_path
):
    output_dir = str(tmp_path / "shards")
    corpus_pipeline.main(["--input", odd_corpus, "--output", output_dir])
    rows = spark.read.parquet(output_dir).collect()
    assert 0 < len(rows) == len({row.text for row in rows})
    for shard in range(8):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
