"""Helpers for processing Arrow record batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Flush a coalesced batch once it reaches this many bytes or input tables.
_BATCH_BYTES = 6 << 20
_BATCH_PARTS = 1024
# Target bytes of text per chunk when splitting a batch.
_PART_BYTES = 2 << 20


def group_indices_by_value(values: pa.Array) -> Iterable[tuple[Any, np.ndarray]]:
    """Return each distinct value with its sorted row indices. The array must not contain nulls."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))
    )
    return zip(encoded.dictionary.to_pylist(), row_indices)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per key group. The batches must be sorted and the keys non-null."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changes = [
                np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
                for key in keys
            ]
            group_starts = np.flatnonzero(np.any(key_changes, axis=0)) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *group_starts, len(batch)])
            )

    for _, group in groupby(
        split_by_key(), lambda chunk: [chunk[key][0] for key in keys]
    ):
        yield pa.Table.from_batches(group)


def coalesce_batches(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Coalesce tables with the same schema into fewer batches to reduce per-batch overhead."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_PARTS:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()


def split_large_batches(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with a few megabytes of ``text_col`` each, preserving row order.

    A single oversized text is never split. Spark sizes batches by row count, but processing memory
    scales with their byte size. Freed memory is released to the OS after each chunk, because Arrow's
    allocator would otherwise retain it.
    """
    for batch in filter(len, batches):
        text_bytes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(text_bytes, dtype=np.int64) - text_bytes) // _PART_BYTES
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            yield batch[start:end]
            pa.default_memory_pool().release_unused()


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.nonzero`` on a matrix, but much faster for sparse masks."""
    return np.divmod(np.flatnonzero(mask), max(mask.shape[1], 1))


def with_columns(table: pa.Table, **columns) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)
