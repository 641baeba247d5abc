"""Remove duplicate substrings, using fixed-size blocks as anchors to find them.

Each text is split into non-overlapping blocks of half the minimum match length, so every occurrence of a duplicate
contains a full block. The blocks are indexed, and every sliding window of the same length probes the index. Candidate
matches are then extended in both directions for as long as their surrounding words match those of another candidate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    regexp_extract_all,
    sha2,
    size,
    struct,
    when,
    zip_with,
)

from meterlake.llm.batches import TokenizedBatch
from meterlake.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    unique_column_name,
    null_to_empty,
    read_table,
    row_key,
    split_words,
)
from meterlake.llm.window_join import NgramJoin, NgramWindows, estimate_bucket_count
from meterlake.operators.frames import Workspace, with_columns_no_pushdown, materialize


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs at another position in any document.

    Duplicates are detected on the input, and all occurrences are removed, including the first. Each row is returned
    with its remaining text, the original ``n_words``, ``n_removed`` and ``removed_spans``: maximal ``[start, end)``
    ranges of word positions. Remaining words keep their trailing whitespace.

    Null, empty and short texts are unchanged. Long texts are processed whole, using tens of times their size in memory.
    IDs may be null or duplicated; a duplicate row counts as a second occurrence. Existing columns with the output
    names are overwritten.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word.")
    join_key, spans_column, words_column = (
        unique_column_name(docs, name) for name in ("key", "found", "pieces")
    )
    keyed_df = docs.withColumn(join_key, row_key(docs, id_column, text_column))
    duplicates_df = _find_duplicate_spans(
        keyed_df.select(
            col(join_key).alias("doc"), null_to_empty(text_column).alias("text")
        ),
        min_words,
    )

    joined_df = keyed_df.join(
        duplicates_df.toDF(join_key, spans_column), join_key, "left"
    )
    words = regexp_extract_all(
        null_to_empty(text_column), lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
    )
    spans = coalesce(spans_column, array())
    retained_segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], size(words_column)),
        lambda start, end: F.slice(words_column, start + 1, end - start),
    )
    output_columns = {
        text_column: when(isnull(spans_column), col(text_column)).otherwise(
            array_join(flatten(retained_segments), "")
        ),
        "n_words": size(words_column).cast("long"),
        "n_removed": aggregate(
            spans,
            lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        ),
        "removed_spans": spans,
    }
    return (
        with_columns_no_pushdown(joined_df, **{words_column: words})
        .withColumns(output_columns)
        .drop(join_key, spans_column, words_column)
    )


def _find_duplicate_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the duplicate ``spans`` for each ``doc`` that has any."""
    block_size = (min_words + 1) // 2

    def build_probe_windows(batch: pa.RecordBatch) -> NgramWindows:
        words = TokenizedBatch(batch["text"])
        starts = np.flatnonzero(words.remaining() >= block_size)
        return NgramWindows(
            words, starts, block_size, indexed=words.position[starts] % block_size == 0
        )

    def build_extended_windows(batch: pa.RecordBatch) -> NgramWindows:
        words = TokenizedBatch(batch["text"])
        starts = np.flatnonzero(
            _build_span_mask(words, batch["spans"]) & (words.remaining() >= min_words)
        )
        return NgramWindows(words, starts, min_words)

    num_buckets = estimate_bucket_count(docs)
    with Workspace() as workspace:
        # The extension step discards false positives, so 32-bit hashes are enough for the high-volume probes.
        anchors_df = NgramJoin(
            build_probe_windows, num_buckets, positions=True, hash_type=np.int32
        ).matches(docs)
        candidates_df = workspace.store(
            _merge_matches_into_spans(
                anchors_df, before=min_words - block_size, after=1
            )
        )
        # Pairwise comparison would be quadratic in the number of copies of a passage. Instead, extend each match to
        # every possible full-length window and join equal windows. Overlapping windows merge into maximal spans.
        duplicates_df = NgramJoin(
            build_extended_windows, num_buckets, positions=True
        ).matches(docs.join(candidates_df, "doc"))
        return materialize(
            _merge_matches_into_spans(duplicates_df, before=0, after=min_words)
        )


def _merge_matches_into_spans(
    matches_df: DataFrame, before: int, after: int
) -> DataFrame:
    """Expand each matched position p to ``[p - before, p + after)`` and merge overlapping or adjacent spans."""

    def find_span_boundaries(direction: int) -> Column:
        def is_boundary(position: Column, index: Column) -> Column:
            return coalesce(
                F.abs(get("matched", index + direction) - position) > before + after,
                lit(True),
            )

        return F.filter("matched", is_boundary)

    spans = zip_with(
        find_span_boundaries(-1),
        find_span_boundaries(1),
        lambda first, last: struct(
            greatest(first - before, lit(0)).alias("start"), (last + after).alias("end")
        ),
    )
    return matches_df.filter(size("matched") > 0).select("doc", spans.alias("spans"))


def _build_span_mask(words: TokenizedBatch, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words that fall within one of their text's spans."""
    offsets = words.starts[pc.list_parent_indices(spans).to_numpy()]
    flat_spans = spans.flatten()
    start_counts, end_counts = (
        np.bincount(
            offsets + flat_spans.field(bound).to_numpy(), minlength=len(words.row) + 1
        )
        for bound in ("start", "end")
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def documents_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate spans of 35+ words, and a digest of the remaining words."""
    deduplicated_df = remove_duplicate_substrings(
        read_table(spark, input_dir, "documents").select("doc_id", "text"), min_words=35
    )
    digest = sha2(array_join(split_words("text"), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
