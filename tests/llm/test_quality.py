"""Tests for quality metrics, filter rules and rule ordering in the cascade."""

import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, repeat, sha2

from meterlake.llm.quality import QualityRule, evaluate_quality, order_rules
from tests.comparison import values
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words, words


def count_words_in_repeated_ngrams(text):
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )


def test_repeated_word_count_matches_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=length)) for length in range(80)] + [
        "x " * 8,
        "x " * 9,
        *EDGE_CASE_TEXTS,
    ]
    texts.append(" ".join(rng.choices("abcd", k=30_000)))
    evaluated_df = evaluate_quality(
        make_documents_df(spark, texts), rules=(), shown=["n_repeat_words"]
    )
    assert values(evaluated_df.filter("kept"), "doc_id", "n_repeat_words") == list(
        enumerate(map(count_words_in_repeated_ngrams, texts))
    )


def test_each_rule_rejects_expected_documents(spark):
    clean_words = generate_words(random.Random(6), 60)
    cases = [
        (None, " ".join(clean_words)),
        (None, " ".join(clean_words[:20])),
        (None, " ".join(clean_words[:51] + clean_words[:9])),
        ("too_short", " ".join(clean_words[:19])),
        ("too_short", ""),
        ("too_short", None),
        ("repeated_passages", " ".join(clean_words[:50] + clean_words[:10])),
        ("repeated_lines", "\n".join(f"{word}\nhome\nhome" for word in clean_words)),
        ("symbols", "## ".join(clean_words)),
        ("odd_word_length", " ".join(word * 4 for word in clean_words)),
        ("mostly_digits", " ".join(map(str, range(100, 160)))),
        ("mostly_capitals", " ".join(clean_words).upper()),
        ("exclamations", "! ".join(clean_words)),
    ] * 2
    docs_df = make_documents_df(spark, [text for _, text in cases], [None] * len(cases))
    evaluated_df = evaluate_quality(
        corpora.with_conflicting_columns(docs_df, "kept", "n_words"), shown=["n_words"]
    )
    actual = [(row.rejected_by, row.text, row.kept) for row in evaluated_df.collect()]
    assert Counter(actual) == Counter(
        (rule, text, rule is None) for rule, text in cases
    )
    corpora.assert_conflicting_columns_preserved(evaluated_df)
    corpora.assert_no_python_udfs(evaluated_df)


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost(spark):
    def slow_predicate(doc):
        return F.length(sha2(repeat(doc["id"].cast("string"), 200_000), 512)) > 0

    rules = [
        QualityRule("idle", lambda doc: slow_predicate(doc) & (doc["id"] < 0)),
        QualityRule("dear", lambda doc: slow_predicate(doc) & (doc["id"] < 150)),
        QualityRule("cheap", lambda doc: doc["id"] < 100),
    ]
    cascade = order_rules(spark.range(200, numPartitions=1), rules, {"id": col("id")})
    assert [(step.rule.name, step.rejection_rate) for step in cascade] == [
        ("cheap", 0.5),
        ("dear", 0.5),
        ("idle", 0),
    ]


def test_rejection_short_circuits_later_rules(spark):
    rules = [
        QualityRule("all", lambda doc: doc["n_words"] >= 0),
        QualityRule("fails", lambda doc: raise_error(doc["text"]) > 0),
    ]
    assert values(
        evaluate_quality(make_documents_df(spark, ["a", "b"]), rules, sample_rows=0),
        "rejected_by",
    ) == ["all", "all"]
