"""Tests for the Jaccard similarity join, verified against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import greatest, least

from meterlake.llm import jaccard
from meterlake.llm.jaccard import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.comparison import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    words,
)


def make_shingles(text, n):
    tokens = [word.encode().lower() for word in words(text)]
    return frozenset(
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, 1))
        if tokens
    )


def all_links(shingle_sets, threshold):
    pairs = combinations(enumerate(shingle_sets), 2)
    similarities = (
        (a, b, Fraction(len(x & y), len(x | y))) for (a, x), (b, y) in pairs if x
    )
    return [edge for edge in similarities if edge[2] >= threshold]


def find_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b, _ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts():
    """Generate incrementally edited near-duplicates with shared boilerplate, small-vocabulary texts and edge cases."""
    rng = random.Random(1)
    boilerplate, corpus = generate_words(rng, 25), []
    for _ in range(25):
        variants = [
            generate_words(rng, rng.randrange(5, 90)) + boilerplate * rng.randrange(2)
        ]
        for _ in range(rng.randrange(16)):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(5))
            )
        corpus += variants
    corpus += [rng.choices("abc", k=rng.randrange(1, 22)) for _ in range(150)]
    long_doc = generate_words(rng, 30_000)
    corpus = (
        [
            " ".join(tokens)
            for tokens in (*corpus, long_doc, apply_random_edits(rng, long_doc, 500))
        ]
        + EDGE_CASE_TEXTS * 2
        + ["É", "é"]
    )
    rng.shuffle(corpus)
    return corpus


def test_similar_groups_match_brute_force(spark, texts):
    shingle_sets = [make_shingles(text, 3) for text in texts]
    labels = find_connected_components(
        len(texts), all_links(shingle_sets, Fraction(7, 10))
    )
    groups_df = find_similar_groups(
        with_conflicting_columns(make_documents_df(spark, texts), "component_id"),
        n=3,
        threshold=0.7,
    )
    assert values(groups_df) == list(
        zip(range(len(texts)), map(len, shingle_sets), labels, strict=True)
    )


def test_finds_all_similar_class_pairs_across_tiles(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE", 4)
    shingle_sets = [make_shingles(text, 2) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    expected = [
        (a, b, s)
        for a, b, s in all_links(shingle_sets, Fraction(4, 5))
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert any(similarity == Fraction(4, 5) for *_, similarity in expected)

    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, texts), n=2, threshold=0.8
    )
    assert values(pairs_df) == [
        (a, b, float(similarity)) for a, b, similarity in expected
    ]
    assert values(members_df, "doc_id", "class_id") == list(enumerate(class_ids))


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, verified_pairs = random.Random(2), []
    original = generate_words(rng, 150)
    near_duplicates = [
        " ".join(apply_random_edits(rng, original, i % 3)) for i in range(1500)
    ]
    original_verify = jaccard._JaccardJoin._verified

    def verify_spy(self, pairs, sets):
        verified_pairs.extend(
            pairs.select(least("a", "b"), greatest("a", "b")).collect()
        )
        return original_verify(self, pairs, sets)

    monkeypatch.setattr(jaccard._JaccardJoin, "_verified", verify_spy)
    assert values(
        drop_near_duplicates(
            make_documents_df(spark, [*near_duplicates, "another text"])
        ),
        "doc_id",
    ) == [0, 1500]
    assert len(set(verified_pairs)) == len(verified_pairs) < 3 * len(near_duplicates)


def test_treats_rows_with_null_or_duplicate_ids_as_separate_documents(spark):
    rows = [
        (7, "a b"),
        (7, "a b"),
        (7, "c d"),
        (3, "c d"),
        (None, "a b"),
        (None, "e"),
        (5, None),
        (5, None),
    ]
    ids, texts = zip(*rows, strict=True)
    assert values(
        find_similar_groups(make_documents_df(spark, texts, ids)),
        "doc_id",
        "component_id",
    ) == [
        *[(3, 3), (5, 5), (5, 5), (7, 3), (7, 7), (7, 7)],
        *[(None, 7), (None, None)],
    ]


@pytest.mark.parametrize("arguments", [{"n": 0}, {"threshold": 0}, {"threshold": 1.5}])
def test_rejects_invalid_parameters(spark, arguments):
    with pytest.raises(ValueError):
        find_similar_groups(make_documents_df(spark, []), **arguments)
