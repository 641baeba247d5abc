"""Tests for substring deduplication against a brute-force n-gram count."""

import random
from collections import Counter

import pytest

from meterlake.llm.substrings import remove_duplicate_substrings
from tests.comparison import values
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words, words


def remove_repeated_spans(texts, length):
    tokens_by_doc = [words(text) for text in texts]
    ngrams_by_doc = [
        [
            tuple(tokens[start : start + length])
            for start in range(len(tokens) - length + 1)
        ]
        for tokens in tokens_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for tokens, ngrams in zip(tokens_by_doc, ngrams_by_doc, strict=True):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(length)
        }
        yield [
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        ]


@pytest.mark.parametrize("length", [1, 8, 35])
def test_removes_exactly_the_words_in_repeated_ngrams(spark, length):
    rng, word_lists = random.Random(length), []
    # Cover passages just below, at and above the minimum length, at every offset from a block boundary.
    for offset in range(length + 1):
        for passage in (generate_words(rng, length + delta) for delta in (-1, 0, 3)):
            word_lists += [
                generate_words(rng, prefix_length)
                + passage
                + generate_words(rng, rng.randrange(3))
                for prefix_length in (offset, 2 * offset + 1)
            ]
    shared_passage = generate_words(rng, 60)
    repeated_passage = generate_words(rng, length)
    word_lists += [
        generate_words(rng, rng.randrange(40)) + shared_passage for _ in range(100)
    ]
    word_lists += [rng.choices("ab", k=40) for _ in range(10)]
    word_lists += [
        ["x"] * length,
        ["y"] * (length + 1),
        repeated_passage + ["z"] + repeated_passage,
        generate_words(rng, 40_000) + shared_passage + ["end"],
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(text) for text in word_lists
    ] + EDGE_CASE_TEXTS

    actual = values(
        remove_duplicate_substrings(make_documents_df(spark, texts), length),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    for (_, cleaned_text, n_words, n_removed), text, expected_words in zip(
        actual, texts, remove_repeated_spans(texts, length), strict=True
    ):
        assert (words(cleaned_text), n_words, n_words - n_removed) == (
            expected_words,
            len(words(text)),
            len(expected_words),
        )
        assert n_removed or cleaned_text == text


def test_spans_are_maximal_regardless_of_ids_and_extra_columns(spark):
    texts = ["p\nq a b c d e r\n\ns", "a b c d e", "u v w", "u v w", "k l m", None]
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, texts, [1, None, 2, 2, 2, None]), "n_words"
    )
    cleaned_df = remove_duplicate_substrings(docs_df, min_words=3)
    actual = [
        (row.doc_id, row.text, tuple(map(tuple, row.removed_spans)))
        for row in cleaned_df.collect()
    ]
    expected = [
        (1, "p\nq r\n\ns", ((2, 7),)),
        (None, "", ((0, 5),)),
        (2, "k l m", ()),
        (None, None, ()),
    ]
    assert Counter(actual) == Counter(expected + [(2, "", ((0, 3),))] * 2)
    corpora.assert_conflicting_columns_preserved(cleaned_df)


def test_corpus_without_words_is_unchanged(spark):
    assert values(
        remove_duplicate_substrings(make_documents_df(spark, [None, "", " "])),
        "text",
        "n_removed",
    ) == [
        ("", 0),
        (" ", 0),
        (None, 0),
    ]
