"""Builders and assertions for small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from meterlake.operators.frames import create_arrow_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Émile émile \x00 \x1c 日本語 🙂",
    "  two\twords\n",
]
# Column names that the operators use internally and that could collide with a caller's columns.
CONFLICTING_COLUMNS = "key found pieces doc words verdict order cell first rank plan count row hash tokens features size".split()
_SYLLABLES = [consonant + vowel for consonant in "bdfglmnprstv" for vowel in "aeiou"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with random word substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = generate_words(rng, rng.randrange(3))
    return edited


def make_documents_df(
    spark, texts: Sequence[str | None], ids: Sequence[int | None] | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_arrow_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    conflicting_df = df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )
    return conflicting_df.withColumn("a.map", expr("map(1, 2)"))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert len(set(df.columns)) == len(df.columns)
    assert "a.map" in df.columns
    assert {
        value for row in df.select(*CONFLICTING_COLUMNS).collect() for value in row
    } == {"mine"}


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )
