"""Tests for rendezvous sharding: balance, minimal reassignment and slot numbering."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from meterlake.llm.sharding import assign_shard, with_shards, write_shards
from meterlake.session import session_settings
from tests.comparison import values
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def test_shard_sizes_match_weights_and_resharding_moves_minimal_keys(spark):
    weights = {0: 1, 1: 2, 5: 5}
    layouts = weights, weights | {6: 2}, {0: 1, 5: 5}, weights | {0: 3}
    rows = (
        spark.range(20_000)
        .select(*(assign_shard("id", layout) for layout in layouts))
        .collect()
    )
    for index, layout in enumerate(layouts):
        shares = {
            shard: size / len(rows)
            for shard, size in Counter(row[index] for row in rows).items()
        }
        assert shares == pytest.approx(
            {shard: weight / sum(layout.values()) for shard, weight in layout.items()},
            abs=0.01,
        )
    for before, after_add, after_remove, after_reweight in rows:
        assert (
            after_add in (before, 6)
            and after_reweight in (before, 0)
            and (after_remove == before or before == 1)
        )


def test_shard_assignment_is_stable_across_key_types(spark):
    assert (
        spark.range(200)
        .filter(assign_shard("id", 8) != assign_shard(col("id").cast("int"), 8))
        .isEmpty()
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 200_000] * 30
    docs_df = make_documents_df(
        spark, texts, [None if i % 3 == 0 else i // 2 for i in range(len(texts))]
    )
    sharded_df = with_shards(
        corpora.with_conflicting_columns(docs_df, "shard", "slot"), 3
    )
    assignments = values(sharded_df, "shard", "slot")
    assert assignments == [
        (shard, slot)
        for shard, size in Counter(row[0] for row in assignments).items()
        for slot in range(size)
    ]
    assert len(assignments) == len(texts)
    assert len(set(values(sharded_df.filter("doc_id IS NULL"), "shard"))) == 1
    assert values(with_shards(docs_df.coalesce(1), 3)) == values(
        with_shards(docs_df.repartition(7), 3)
    )
    corpora.assert_conflicting_columns_preserved(sharded_df)
    corpora.assert_no_python_udfs(sharded_df)


def test_keep_order_preserves_row_order_across_files_and_splits(spark, tmp_path):
    # The second file is larger, so Spark reads it first.
    for name, numbers in (("a", range(300)), ("b", range(300, 2000))):
        table = pa.table(
            {
                "number": numbers,
                "doc_id": [number if number % 3 else None for number in numbers],
            }
        )
        pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=100)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        docs_df = corpora.with_conflicting_columns(
            spark.read.parquet(str(tmp_path)), "slot"
        )
        sharded_df = with_shards(docs_df, 3, keep_order=True)
        assignments = values(sharded_df, "shard", "number", "slot")
    assert [slot for *_, slot in assignments] == [
        slot
        for size in Counter(row[0] for row in assignments).values()
        for slot in range(size)
    ]
    assert len(assignments) == 2000
    corpora.assert_conflicting_columns_preserved(sharded_df)


def test_keep_order_preserves_row_order_for_non_file_sources(spark):
    docs_df = spark.range(50, numPartitions=3).toDF("doc_id")
    assert values(with_shards(docs_df, 1, keep_order=True), "doc_id", "slot") == [
        (i, i) for i in range(50)
    ]


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        with_shards(make_documents_df(spark, ["text"] * 100), 2),
        str(tmp_path / "out"),
        rows_per_file=16,
    )
    files_by_shard = [
        sorted(tmp_path.glob(f"out/shard={shard}/part=*/*.parquet"))
        for shard in range(2)
    ]
    slots_by_shard = [
        [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        for files in files_by_shard
    ]
    assert sum(map(len, slots_by_shard)) == 100
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ValueError):
        assign_shard("id", shards)
