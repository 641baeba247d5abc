"""Executor-side helpers shared by the corpus operators for resizing and tokenizing Arrow text batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text processing needs tens of times the input size in memory, so limit how many bytes a task handles at once.
BATCH_BYTES = 2**20
# Odd multipliers for two independent rolling hashes.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    starts = np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])[
            : len(sorted_values)
        ]
    )
    return sorted_values[starts], np.append(starts, len(sorted_values))


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split texts into slices of similar byte size. No slice exceeds ``batch_bytes`` by more than its last text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    boundaries = np.linspace(0, offsets[-1], -(-offsets[-1] // batch_bytes) + 1)
    return (
        slice(start, end)
        for start, end in pairwise(
            np.unique(np.searchsorted(offsets, boundaries)).tolist()
        )
    )


def coalesce_batches(
    batches: Iterable[Mapping[str, np.ndarray]], min_rows: int
) -> Iterator[Mapping[str, np.ndarray]]:
    """Concatenate batches of equal-length columns so every output but the last has at least ``min_rows`` rows."""
    batches = iter(batches)
    for first in batches:
        buffer, column = [first], next(iter(first))
        while sum(len(batch[column]) for batch in buffer) < min_rows and (
            next_batch := next(batches, None)
        ):
            buffer.append(next_batch)
        yield (
            first
            if len(buffer) == 1
            else {
                name: np.concatenate([batch[name] for batch in buffer])
                for name in first
            }
        )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedBatch:
    """The flattened tokens of a batch of texts, split on ASCII whitespace. Null texts have no tokens.

    Per token, ``row`` is the index of its text, ``position`` its index within that text and ``codes`` its index in
    ``vocabulary``. Per text, ``counts`` is its token count and ``starts`` the offset of its first token.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.filter(non_empty).to_numpy()
        self.row = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
        self.counts = np.bincount(self.row, minlength=len(texts))
        self.starts = sizes_to_offsets(self.counts)[:-1]
        self.position = np.arange(len(self.row)) - self.starts[self.row]

    def remaining(self) -> np.ndarray:
        """Return, for each token, the number of tokens left in its text, including itself."""
        return self.counts[self.row] - self.position

    def window_hashes(
        self, starts: np.ndarray, length: int | np.ndarray
    ) -> list[np.ndarray]:
        """Compute two 64-bit polynomial hashes per window. Prefix sums make the cost independent of window length."""
        vocabulary_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        token_hashes = pd.util.hash_array(vocabulary_bytes, categorize=False)[
            self.codes
        ]

        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(token_hashes), base, np.uint64))

        def rolling_hash(base: int) -> np.ndarray:
            prefix_sums = np.concatenate(
                [np.zeros(1, np.uint64), np.cumsum(token_hashes * powers(base))]
            )
            return (prefix_sums[starts + length] - prefix_sums[starts]) * powers(
                pow(base, -1, 2**64)
            )[starts]

        return [rolling_hash(base) for base in _HASH_MULTIPLIERS]
