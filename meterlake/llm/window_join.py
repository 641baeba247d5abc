"""Self-join on word n-gram windows to find those that occur more than once in a corpus.

Nearly every word starts a window, so one row per window would be too expensive. Instead, tasks hash their windows,
partition them into buckets by a second hash, and shuffle one row of packed arrays per bucket. Matches are shuffled back
the same way, bucketed by document. The bucket count scales with the corpus, so a bucket always fits in a task.

Windows duplicated within a batch are matched map-side, in that batch and the task's later ones, and only one
representative is shuffled by hash. This limits skew: even a passage that makes up a third of the corpus reaches its
bucket only about once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from meterlake.llm.batches import (
    TokenizedBatch,
    slice_by_bytes,
    get_bytes_and_offsets,
    coalesce_batches,
    find_runs,
)
from meterlake.llm.corpus import get_shuffle_partitions

_TEXT_BYTES_PER_BUCKET = 8 * 2**20
# With many buckets, tasks coalesce batches to target this many entries per row, with a soft cap on buffered entries.
_ENTRIES_PER_ROW, _MOST_POOLED = 32, 2**21
# Size of each task's direct-mapped cache of matched window hashes. A slot collision evicts the older entry.
_MAX_CACHE_ENTRIES = 2**18
# Entry roles: probes look up indexed entries, and indexed entries are match targets. Known matches (_SETTLED) and
# per-document window counts (_TALLY) just pass through.
_PROBE, _INDEXED, _SETTLED, _TALLY = np.arange(4, dtype=np.int8)

Entries = Mapping[str, np.ndarray]
Layout = Mapping[str, type]


@dataclass(frozen=True)
class NgramWindows:
    """Windows of ``length`` words starting at the word indices ``first``. Only ``indexed`` ones are match targets."""

    words: TokenizedBatch
    first: np.ndarray
    length: int | np.ndarray
    indexed: bool | np.ndarray = True


def estimate_bucket_count(texts: DataFrame) -> int:
    """Return a multiple of the shuffle partition count that keeps buckets small at one window per word of ``text``."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts)
    return num_partitions * max(
        round(text_bytes / _TEXT_BYTES_PER_BUCKET / num_partitions), 1
    )


@dataclass(frozen=True)
class NgramJoin:
    """Self-join of the windows that ``choose`` selects from each record batch.

    If ``positions`` is true, matches are reported by starting word position. Otherwise each text is treated as a set
    of windows, and matches are reported by hash. A 32-bit ``hash_type`` halves the shuffled hash bytes, at a false
    positive rate of about one in several thousand windows. With 64 bits, the rate is on the order of one in 10^13.
    """

    choose: Callable[[pa.RecordBatch], NgramWindows]
    buckets: int
    positions: bool
    hash_type: type = np.int64

    def matches(self, texts: DataFrame) -> DataFrame:
        """Return the number of ``windows`` and a sorted array of ``matched`` windows for each ``doc`` in ``texts``.

        Equal windows match if at least one is indexed. If none is, they may still match within the same task.
        """
        output_schema = f"doc long, windows long, matched array<{'int' if self.positions else 'long'}>"
        # A task's output depends on its batches, so sort to keep them deterministic across task retries.
        bucketed = texts.sortWithinPartitions("doc").mapInArrow(
            self._deal, _build_packed_schema(self._outward())
        )
        matched = _group_by_bucket(bucketed).applyInArrow(
            lambda bucket: self._meet(bucket), _build_packed_schema(self._homeward())
        )
        return _group_by_bucket(matched).applyInArrow(
            lambda bucket: self._gather(bucket), output_schema
        )

    def _outward(self) -> Layout:
        layout = {"doc": np.int64, "role": np.int8, "hash": self.hash_type}
        return layout | {"position": np.int32} if self.positions else layout

    def _homeward(self) -> Layout:
        return {
            "doc": np.int64,
            "role": np.int8,
            "value": np.int32 if self.positions else np.int64,
        }

    def _deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match_cache = np.zeros(_MAX_CACHE_ENTRIES, np.int64)
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        )
        entries = (self._entries(chunk, match_cache) for chunk in chunks)
        for coalesced in coalesce_batches(
            entries, min(_ENTRIES_PER_ROW * self.buckets, _MOST_POOLED)
        ):
            yield _pack(coalesced, self._outward())

    def _entries(self, batch: pa.RecordBatch, match_cache: np.ndarray) -> Entries:
        """Build shuffle entries: all windows, a representative per new duplicate group, then per-document counts."""
        windows = self.choose(batch)
        docs = batch["doc"].to_numpy()
        hashes, bucket_hashes = windows.words.window_hashes(
            windows.first, windows.length
        )
        hashes = hashes.view(np.int64)
        rows, positions = (
            windows.words.row[windows.first],
            windows.words.position[windows.first],
        )
        roles = np.where(np.broadcast_to(windows.indexed, len(rows)), _INDEXED, _PROBE)
        if not self.positions:
            is_first = ~pd.Index(hashes + rows).duplicated()
            hashes, bucket_hashes, rows, positions, roles = (
                values[is_first]
                for values in (hashes, bucket_hashes, rows, positions, roles)
            )

        slots = hashes & (_MAX_CACHE_ENTRIES - 1)
        is_matched = match_cache[slots] == hashes
        new_matches = np.flatnonzero(_is_duplicated(hashes) & ~is_matched)
        representatives = new_matches[~pd.Index(hashes[new_matches]).duplicated()]
        is_matched[new_matches], match_cache[slots[representatives]] = (
            True,
            hashes[representatives],
        )

        hashes = hashes >> (64 - np.iinfo(self.hash_type).bits)
        hash_buckets = self._bucket_of(bucket_hashes)
        doc_buckets = self._bucket_of(
            pd.util.hash_array(docs + TaskContext.get().partitionId())
        )
        parts = {
            "bucket": (
                np.where(is_matched, doc_buckets[rows], hash_buckets),
                hash_buckets[representatives],
                doc_buckets,
            ),
            "doc": (docs[rows], docs[rows[representatives]], docs),
            "role": (
                np.where(is_matched, _SETTLED, roles),
                np.full(len(representatives), _INDEXED),
                np.full(len(docs), _TALLY),
            ),
            "hash": (
                hashes,
                hashes[representatives],
                np.bincount(rows, minlength=len(docs)),
            ),
            "position": (positions, positions[representatives], np.zeros_like(docs)),
        }
        return {
            name: np.concatenate(parts[name]) for name in ("bucket", *self._outward())
        }

    def _meet(self, bucket: pa.Table) -> pa.Table:
        entries = _unpack(bucket, self._outward())
        roles, hashes = entries["role"], entries["hash"]
        duplicates = np.flatnonzero(roles <= _INDEXED)[
            _is_duplicated(hashes[roles <= _INDEXED])
        ]
        output_mask = roles >= _SETTLED
        output_mask[duplicates] = pd.Index(hashes[duplicates]).isin(
            hashes[duplicates][roles[duplicates] == _INDEXED]
        )

        docs = entries["doc"][output_mask]
        roles = np.maximum(roles[output_mask], _SETTLED)
        hashes = hashes[output_mask]
        values = (
            np.where(roles == _TALLY, hashes, entries["position"][output_mask])
            if self.positions
            else hashes
        )
        output = {
            "bucket": self._bucket_of(pd.util.hash_array(docs)),
            "doc": docs,
            "role": roles,
            "value": values,
        }
        return pa.table(_pack(output, self._homeward()))

    def _gather(self, bucket: pa.Table) -> pa.Table:
        """Aggregate by document. After sorting and deduplication, each document's matches precede its window count."""
        docs, roles, values = _unpack(bucket, self._homeward()).values()
        groups = 2 * pd.factorize(docs)[0] + (roles == _TALLY)
        order = np.argsort(values)
        order = order[_stable_argsort(groups[order])]
        order = order[
            np.append(
                (np.diff(groups[order]) != 0) | (np.diff(values[order]) != 0), True
            )
        ]
        ends = np.flatnonzero(roles[order] == _TALLY)
        matched = pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(values[order], ends)
        )
        return pa.table(
            {
                "doc": docs[order[ends]],
                "windows": values[order[ends]].astype(np.int64),
                "matched": matched,
            }
        )

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        ).astype(np.int32)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return pd.Index(values).isin(
        sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort, downcasting first since radix sort (up to 16 bits) is several times faster."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def _group_by_bucket(packed: DataFrame) -> GroupedData:
    return packed.repartitionById(
        get_shuffle_partitions(packed), col("bucket")
    ).groupBy("bucket")


def _build_packed_schema(layout: Layout) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in layout)])


def _pack(entries: Entries, layout: Layout) -> pa.RecordBatch:
    """Pack entries into one row per ``bucket``, with one binary value per field."""
    order = _stable_argsort(entries["bucket"])
    buckets, offsets = find_runs(entries["bucket"][order])

    def pack_field(values: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(offsets * values.itemsize),
            pa.py_buffer(values[order]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(buckets), buffers).cast(
            pa.binary()
        )

    fields = {
        name: pack_field(entries[name].astype(dtype, copy=False))
        for name, dtype in layout.items()
    }
    return pa.record_batch({"bucket": buckets, **fields})


def _unpack(table: pa.Table, layout: Layout) -> Entries:
    return {
        name: np.concatenate(
            [get_bytes_and_offsets(chunk)[0] for chunk in table[name].chunks]
        ).view(dtype)
        for name, dtype in layout.items()
    }
