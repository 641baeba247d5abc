"""Tests for the n-gram self-join and its underlying batch slicing and coalescing."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.batches import TokenizedBatch, slice_by_bytes, coalesce_batches
from meterlake.llm.window_join import NgramJoin, NgramWindows
from meterlake.session import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, words

TEXTS = st.lists(st.none() | st.text("aé \t\n\x0b\x1c\xa0", max_size=12))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 30))
def test_slices_contain_every_word_once_in_order(texts, batch_bytes):
    array = pa.array(texts, pa.string())
    batches = [
        TokenizedBatch(array[batch_slice])
        for batch_slice in slice_by_bytes(array, batch_bytes)
    ]
    actual_words = [
        word
        for batch in batches
        for word in batch.vocabulary.take(batch.codes).to_pylist()
    ]
    assert actual_words == [word for text in texts for word in words(text)]
    assert [count for batch in batches for count in batch.counts] == [
        len(words(text)) for text in texts
    ]


def test_small_batches_are_coalesced_without_data_loss():
    batches = [
        {"value": values} for values in np.split(np.arange(12), [1, 1, 3, 9, 10])
    ]
    assert [batch["value"].tolist() for batch in coalesce_batches(batches, 3)] == [
        [0, 1, 2],
        [3, 4, 5, 6, 7, 8],
        [9, 10, 11],
    ]
    assert not list(coalesce_batches([], 3))


@pytest.mark.parametrize("buckets", [1, 5, 1_000_000])
def test_matches_are_independent_of_bucket_count(spark, buckets):
    def extract_trigrams(batch):
        tokenized = TokenizedBatch(batch["text"])
        return NgramWindows(tokenized, np.flatnonzero(tokenized.remaining() >= 3), 3)

    rng = random.Random(5)
    texts = [
        " ".join(rng.choices("abcdefg", k=12)) for _ in range(40)
    ] + EDGE_CASE_TEXTS
    ngrams_by_doc = [
        [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
        for tokens in map(words, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        matches_df = NgramJoin(extract_trigrams, buckets, positions=True).matches(
            make_documents_df(spark, texts).toDF("doc", "text")
        )
        rows = sorted(matches_df.collect())
    assert [row.matched for row in rows] == [
        [position for position, ngram in enumerate(ngrams) if counts[ngram] > 1]
        for ngrams in ngrams_by_doc
    ]
    assert [row.windows for row in rows] == list(map(len, ngrams_by_doc))
