"""Finding benchmark questions, as they are and with other values. The questions are made up for the test."""

import random
from functools import partial

import pytest

from meterlake.llm.decontamination import with_contamination
from meterlake.operators.frames import create_arrow_dataframe
from meterlake.operators.joins import Lookup
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market and buys {4} apples for {2}. Then {1} walks another {4} {6} to the station. "
    "How many {6} is that in total?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", "Mara", "Jon", 3, 12, "miles", "miles"
)
NUMERIC_QUESTION = "Continue: 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610, 987"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, NUMERIC_QUESTION),
    (3, "Why is that so?"),
    (4, None),
    (None, ""),
]
FILLER = " ".join(generate_words(random.Random(4), 40))
PERTURBED_QUESTION = QUESTION_TEMPLATE.format(
    "Ilse", "Ilse", "Omar", "7.5", "four", "km", "km"
)
CASES = {
    "as it is": (f"{FILLER} {ORIGINAL_QUESTION} {FILLER}", ["verbatim"]),
    "in lower case and wrapped": (
        ORIGINAL_QUESTION.lower().replace(" ", "\n"),
        ["verbatim"],
    ),
    "in capitals": (ORIGINAL_QUESTION.upper(), ["verbatim"]),
    "at the end of a long text": (f"{FILLER} " * 800 + ORIGINAL_QUESTION, ["verbatim"]),
    "with a word put in": (ORIGINAL_QUESTION.replace("Then", "And then"), ["verbatim"]),
    "only its first half": (
        ORIGINAL_QUESTION[: ORIGINAL_QUESTION.index("another")],
        ["verbatim"],
    ),
    "with other values": (f"{FILLER}. {PERTURBED_QUESTION}", ["reparameterised"]),
    "twice with different values": (
        f"{PERTURBED_QUESTION} {ORIGINAL_QUESTION}",
        ["reparameterised", "verbatim"],
    ),
    "with one name mistyped": (
        QUESTION_TEMPLATE.format("Mara", "Mary", "Jon", 3, 12, "miles", "miles"),
        ["edited"],
    ),
    "with one name split in two": (
        QUESTION_TEMPLATE.format("Ilse", "Ravi", "Omar", 5, 6, "km", "km"),
        ["lookalike"],
    ),
    "with two names made one": (
        QUESTION_TEMPLATE.format("Ilse", "Ilse", "Ilse", 5, 6, "km", "km"),
        ["lookalike"],
    ),
    "with units that disagree": (
        QUESTION_TEMPLATE.format("Ilse", "Ilse", "Omar", 5, 6, "km", "hours"),
        ["lookalike"],
    ),
    "a common phrase of it": (
        f"{FILLER} to the station. How many miles is that {FILLER}",
        [],
    ),
    "the same figures": (f"{FILLER} {NUMERIC_QUESTION}", ["verbatim"]),
    "other figures": ("Continue: " + ", ".join(map(str, range(40))), []),
    "a short item alone": ("why is that so", ["verbatim"]),
    "a short item within a text": (f"{FILLER} Why is that so?", []),
    **{f"odd text {i}": (text, []) for i, text in enumerate(EDGE_CASE_TEXTS)},
}


@pytest.fixture(scope="module")
def checked(spark):
    """Run contamination detection on two copies of every case, with null and duplicate IDs."""
    texts = [text for text, _ in CASES.values()]
    ids = [None if i % 2 else 1 for i in range(len(texts))]
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, texts * 2, ids * 2), "matches", "contaminated"
    )
    return with_contamination(
        docs_df,
        create_arrow_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string"),
    )


@pytest.fixture(scope="module")
def rows(checked):
    return checked.collect()


@pytest.mark.parametrize("case", CASES)
def test_classifies_match_kind(rows, case):
    text, expected_kinds = CASES[case]
    actual = [
        ([match.kind for match in row.matches], row.contaminated)
        for row in rows
        if row.text == text
    ]
    assert actual == [(expected_kinds, bool(set(expected_kinds) - {"lookalike"}))] * 2


def test_match_reports_item_span_and_coverage(rows):
    match = next(row.matches[0] for row in rows if row.text == CASES["as it is"][0])
    assert (match.item_id, match.start, match.end, match.coverage) == (
        1,
        40,
        40 + len(ORIGINAL_QUESTION.split()),
        1.0,
    )


def test_preserves_input_columns_and_uses_no_python_udfs(checked):
    corpora.assert_conflicting_columns_preserved(checked)
    corpora.assert_no_python_udfs(checked)


def test_matches_are_unchanged_when_only_benchmark_hashes_are_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "meterlake.llm.decontamination.Lookup", partial(Lookup, broadcast_bytes=5000)
    )
    docs_df = make_documents_df(spark, [text for text, _ in CASES.values()])
    result_df = with_contamination(
        docs_df,
        create_arrow_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string"),
    )
    actual = sorted(result_df.select("doc_id", "matches.kind").collect())
    assert [kinds for _, kinds in actual] == [kinds for _, kinds in CASES.values()]
