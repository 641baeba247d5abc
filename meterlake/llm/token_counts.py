"""Count tokens with a given tokenizer, using an Arrow UDF that returns only the counts to Spark.

Texts are split into chunks at boundaries that no token crosses, and the chunks are encoded in batches sized by bytes.
This keeps tokenizer memory usage independent of both the number of rows in a batch and the longest text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length

from meterlake.llm.batches import (
    slice_by_bytes,
    get_bytes_and_offsets,
    sizes_to_offsets,
)
from meterlake.llm.corpus import null_to_empty, read_table

CONTEXT_TOKENS = 1024
# Batch sizes in bytes for splitting text into chunks and for encoding uncached chunks.
_SPLIT_BATCH_BYTES = 4 * 2**20
_ENCODE_BATCH_BYTES = 256 * 2**10
_MAX_CACHE_BYTES = 16 * 2**20
_WORD_BOUNDARY_PATTERN = re.compile(r"(?<=\S)[ \n](?=\S)")
# Number of characters encoded on each side of a candidate boundary to verify it.
_BOUNDARY_CONTEXT_CHARS = 200
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

EncodeFn = Callable[[list[str]], list[list[int]]]


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    piece_chars: int = 16_384,
) -> DataFrame:
    """Add ``n_tokens``, the number of token IDs the tokenizer produces for the full text.

    ``tokenizer_file`` is a ``.json`` file for the tokenizers library or a ``.model`` file for SentencePiece. It is read
    locally by the application and sent to the executors. No BOS or EOS tokens are added, truncation and padding are
    disabled, and special token strings within a text follow the library's default behaviour.

    Null and empty texts have 0 tokens. Long texts are split about every ``piece_chars`` characters or more often; a
    segment with no safe boundary is encoded whole. Rows are processed independently, so duplicates and nulls elsewhere
    have no effect. An existing ``n_tokens`` column is overwritten.
    """
    path = Path(tokenizer_file)
    loaders = {".json": _load_tokenizers, ".model": _load_sentencepiece}
    if path.suffix not in loaders:
        raise ValueError(
            f"A tokenizer file ends in .json or .model, unlike {path.name}."
        )
    load_encoder = loaders[path.suffix]
    model = path.read_bytes()
    split_by_word = path.suffix == ".json" and _can_split_at_word_boundaries(
        json.loads(model)
    )

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder(model)
        token_counter = _CachedTokenCounter(encode)

        def count_batch_tokens(texts: pa.Array) -> np.ndarray:
            chunks, offsets = (
                _split_at_word_boundaries(texts)
                if split_by_word
                else _split_at_verified_boundaries(texts, encode, piece_chars)
            )
            return np.diff(sizes_to_offsets(token_counter.of(chunks))[offsets])

        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        count_batch_tokens(texts[batch_slice])
                        for batch_slice in slice_by_bytes(texts, _SPLIT_BATCH_BYTES)
                    ]
                )
            )

    return docs.withColumn("n_tokens", count_tokens(null_to_empty(text_column)))


class _CachedTokenCounter:
    """Encodes each distinct chunk once and keeps token counts in a size-limited cache for the rest of the task."""

    def __init__(self, encode: EncodeFn):
        self.encode = encode
        self.known = pa.array([], pa.large_string())
        self.lengths = np.zeros(0, np.int64)

    def of(self, chunks: pa.Array) -> np.ndarray:
        dict_array = chunks.dictionary_encode()
        cache_indices = (
            pc.index_in(dict_array.dictionary, self.known)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        uncached = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(len(uncached))
        batches = (
            uncached[batch_slice].to_pylist()
            for batch_slice in slice_by_bytes(uncached, _ENCODE_BATCH_BYTES)
        )
        lengths = np.concatenate(
            [self.lengths, *(list(map(len, self.encode(batch))) for batch in batches)]
        )
        if self.known.nbytes + uncached.nbytes <= _MAX_CACHE_BYTES:
            self.known, self.lengths = pa.concat_arrays([self.known, uncached]), lengths
        return lengths[cache_indices][dict_array.indices.to_numpy()]


def _can_split_at_word_boundaries(config: dict) -> bool:
    """Return whether text can be split after every word without changing its tokenization.

    This holds for plain byte-level BPE, whose pre-tokenizer regex never looks behind and never attaches whitespace to
    the preceding word, unless an added token contains or consumes whitespace.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space or line feed that ends a word. Return the chunks and each text's offset into them."""
    data, offsets = get_bytes_and_offsets(texts)
    separator_offsets = (
        np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    )
    suffixes = (
        data[separator_offsets - 2].astype(np.int32) << 8 | data[separator_offsets - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        separator_offsets[
            (data[separator_offsets - 1] > ord(" "))
            & ~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)
        ]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


def _split_at_verified_boundaries(
    texts: pa.Array, encode: EncodeFn, piece_chars: int
) -> tuple[pa.Array, np.ndarray]:
    """Split long texts between words, but only where the split does not change how the surrounding text is encoded."""

    def split_text(text: str) -> Iterator[str]:
        start, search_start = 0, piece_chars
        while boundary := _WORD_BOUNDARY_PATTERN.search(text, search_start):
            split_pos = boundary.start()
            left = text[max(start, split_pos - _BOUNDARY_CONTEXT_CHARS) : split_pos]
            right = text[split_pos : split_pos + _BOUNDARY_CONTEXT_CHARS]
            # If the tokenizer adds a prefix space, the second chunk's leading space must be dropped.
            combined_ids, left_ids, *right_encodings = encode(
                [left + right, left, right, right[1:]]
            )
            valid_offsets = [
                offset
                for offset, right_ids in enumerate(right_encodings)
                if left_ids + right_ids == combined_ids
            ]
            if valid_offsets:
                yield text[start:split_pos]
                start = split_pos + valid_offsets[0]
            search_start = split_pos + (piece_chars if valid_offsets else 1)
        yield text[start:]

    chunks = pa.array(
        [list(split_text(text)) for text in texts.to_pylist()],
        pa.list_(pa.large_string()),
    )
    return chunks.values, chunks.offsets.to_numpy()


def _load_tokenizers(model: bytes) -> EncodeFn:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _load_sentencepiece(model: bytes) -> EncodeFn:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda texts: processor.encode(texts, num_threads=1)


def document_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte count, byte-level BPE token count, and whether it exceeds the context length."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return with_token_counts(
        read_table(spark, input_dir, "documents"), tokenizer_file
    ).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
