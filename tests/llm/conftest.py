"""Fixtures that create input directories for the corpus tables."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS

TABLES = ("documents", "pages", "benchmark", "labels", "conversations")


@pytest.fixture(scope="session")
def odd_corpus(data_dir, tmp_path_factory) -> str:
    """Create a copy of the smallest sample corpus with edge-case texts and duplicate pages appended."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": -1 - i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        "pages": [
            {"page_id": -1 - i, "html": text}
            for i, text in enumerate([*EDGE_CASE_TEXTS, "é" * 50] * 3)
        ],
    }
    for name in TABLES:
        sample_table = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), sample_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(data_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("no-corpus")
    for filename in (f"{name}.parquet" for name in TABLES):
        pq.write_table(
            pq.read_schema(data_dir / "sf0.001" / filename).empty_table(),
            corpus_dir / filename,
        )
    return str(corpus_dir)
