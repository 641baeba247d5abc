"""Tests for token counts against the tokenizer's encoding of each full text."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterlake.llm.batches import slice_by_bytes
from meterlake.llm.token_counts import with_token_counts
from tests.comparison import values
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words

# Special cases for pre-tokenizer split patterns: whitespace variants, contractions, digits and special tokens.
FRAGMENTS = [
    *" " * 5,
    *"\n\n\t\r\x0b\x1c\x85   　᠎éßà日🙂'.,1",
    "'s",
    "'ll",
    "word",
    "42",
]
FRAGMENTS += ["<|endoftext|>", "<s>", "▁"]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_encoding(spark, name):
    rng = random.Random(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(300))) for _ in range(400)]
    texts += [
        " ".join(generate_words(rng, 4000)),
        "x" * 20_000,
        " " * 500,
        *EDGE_CASE_TEXTS * 2,
    ]
    non_null_texts = [text or "" for text in texts]
    if name.endswith(".json"):
        encoded = Tokenizer.from_file(path).encode_batch(
            non_null_texts, add_special_tokens=False
        )
    else:
        encoded = SentencePieceProcessor(model_file=path).encode(non_null_texts)

    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, texts), "n_tokens"
    )
    counts_df = with_token_counts(docs_df, path, piece_chars=100)
    assert values(counts_df, "doc_id", "n_tokens") == list(enumerate(map(len, encoded)))
    corpora.assert_conflicting_columns_preserved(counts_df)


def test_batches_are_balanced_by_bytes_not_by_rows():
    texts = pa.array(["x" * 99] * 10 + ["x" * 9] * 100 + ["x" * 4999, None])
    bounds = [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in slice_by_bytes(texts, 1001)
    ]
    assert bounds == [(0, 11), (11, 111), (111, 112)]
    assert not list(slice_by_bytes(pa.array([], pa.string())))


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="vocabulary.txt"):
        with_token_counts(make_documents_df(spark, []), "vocabulary.txt")
