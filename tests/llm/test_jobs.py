"""End-to-end tests for the corpus jobs on sample tables with edge-case rows and on empty tables."""

import os
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from meterlake.llm import expected_sql
from meterlake.llm.chats import format_chats
from meterlake.llm.corpus import read_table
from meterlake.llm.decontamination import document_contamination
from meterlake.llm.jaccard import document_groups
from meterlake.llm.mixing import document_mix
from meterlake.llm.quality import document_quality
from meterlake.llm.sharding import document_shards
from meterlake.llm.substrings import documents_without_repeats
from meterlake.llm.token_counts import document_token_counts
from meterlake.llm.toxicity import document_toxicity
from meterlake.llm.warc import archived_pages
from tests.comparison import assert_same_rows, values

EXPECTED_SQL_BY_JOB = {
    document_groups: expected_sql.SIMILAR_GROUPS_SQL,
    document_quality: expected_sql.QUALITY_VERDICTS_SQL,
    archived_pages: expected_sql.ARCHIVE_RECORDS_SQL,
    documents_without_repeats: expected_sql.WORDS_OUTSIDE_REPEATS_SQL,
}
JOBS = [
    *EXPECTED_SQL_BY_JOB,
    document_token_counts,
    document_contamination,
    document_mix,
    document_shards,
    document_toxicity,
]


def read_texts(input_dir, table_name):
    keys, texts = (
        pq.read_table(f"{input_dir}/{table_name}.parquet")
        .select([0, 1])
        .to_pydict()
        .values()
    )
    return {key: text or "" for key, text in sorted(zip(keys, texts, strict=True))}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, odd_corpus, job):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{odd_corpus}/{name}.parquet'"
            )
        assert_same_rows(
            job(spark, odd_corpus),
            connection.sql(EXPECTED_SQL_BY_JOB[job]).to_arrow_table(),
        )


def test_token_counts_match_tokenizers_library(spark, odd_corpus):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = read_texts(odd_corpus, "documents")
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 1024)
        for doc_id, text in texts.items()
    ]
    assert values(document_token_counts(spark, odd_corpus)) == expected


def test_contaminated_documents_match_substring_search(spark, odd_corpus):
    items = [
        " ".join(item.split()) for item in read_texts(odd_corpus, "benchmark").values()
    ]
    texts = {
        doc_id: " ".join(text.split())
        for doc_id, text in read_texts(odd_corpus, "documents").items()
    }
    contaminated_ids = [
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    ]
    assert contaminated_ids
    assert (
        values(
            document_contamination(spark, odd_corpus).filter("contaminated"), "doc_id"
        )
        == contaminated_ids
    )


def test_shard_manifest_covers_every_document(spark, odd_corpus):
    manifest_df = document_shards(spark, odd_corpus)
    contents = {
        doc_id: text.encode()
        for doc_id, text in read_texts(odd_corpus, "documents").items()
    }
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in contents.items()
    ]
    assert values(manifest_df, "doc_id", "size", "text_crc32") == expected
    assert set(values(manifest_df.filter("shard != grown_shard"), "grown_shard")) == {8}


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_produces_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_empty_conversations_table_produces_no_chats(spark, empty_corpus):
    assert (
        format_chats(read_table(spark, empty_corpus, "conversations")).collect() == []
    )
