"""Word shingle sets, encoded as arrays of 63-bit tokens that sort rare shingles first.

A token is a shingle's frequency level followed by 56 bits of its hash. Levels come from a
fixed-size frequency sketch over all documents. A similarity join returns the same result for any
token order, so sketch errors affect only performance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstsight.llm.text import slice_batches, to_utf8_bytes

_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 3
_SKETCH_CELLS, _SKETCH_PIECES = 1 << 22, 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleOrder:
    """Shingle ordering, defined by the width in words and each sketch cell's frequency level."""

    width: int
    levels: np.ndarray

    def tokens(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle tokens of a text, rarest first."""
        hashes = shingle_hashes(text, self.width)
        levels = self.levels[hashes & (len(self.levels) - 1)].astype(np.int64)
        return _sorted_distinct(levels << _HASH_BITS | hashes)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` lowercased words, or all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(width, len(words))
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
    return (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def count_shingles(docs: DataFrame, width: int) -> ShingleOrder:
    """Build a sketch of shingle document frequencies and return the resulting shingle order."""

    def build_partial_sketch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(_SKETCH_CELLS, np.uint32)
        for batch in slice_batches(batches):
            shingle_sets = [
                _sorted_distinct(shingle_hashes(text, width))
                for text in to_utf8_bytes(batch["text"])
            ]
            np.add.at(
                sketch, np.concatenate(shingle_sets) & (_SKETCH_CELLS - 1), np.uint32(1)
            )
        if sketch.any():
            yield _pack_sketch_chunks(
                dict(enumerate(sketch.reshape(_SKETCH_PIECES, -1)))
            )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if totals := _sum_sketch_chunks(batches):
            yield _pack_sketch_chunks(totals)

    schema = "piece long, counts binary"
    partial_sketches = docs.select("text").mapInArrow(build_partial_sketch, schema)
    chunks = (
        partial_sketches.repartition("piece").mapInArrow(merge_chunks, schema).toArrow()
    )
    counts = np.zeros((_SKETCH_PIECES, _SKETCH_CELLS // _SKETCH_PIECES), np.float32)
    for chunk_id, totals in _sum_sketch_chunks(chunks.to_batches()).items():
        counts[chunk_id] = totals
    # Hash collisions add about the same count to every cell, so subtract that noise floor.
    frequencies = np.maximum(counts.ravel() - np.quantile(counts, 0.2), 0)
    return ShingleOrder(
        width, np.ceil(_LEVELS_PER_DOUBLING * np.log2(1 + frequencies)).astype(np.uint8)
    )


def estimate_document_frequency(tokens: np.ndarray) -> np.ndarray:
    """Estimate the number of documents that contain each token."""
    return np.exp2((tokens >> _HASH_BITS) / _LEVELS_PER_DOUBLING) - 1


def estimated_documents_of(token_col: str) -> Column:
    """Return the column expression equivalent of ``estimate_document_frequency``."""
    return F.pow(2, F.shiftright(token_col, _HASH_BITS) / _LEVELS_PER_DOUBLING) - 1


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _pack_sketch_chunks(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Downcast each sketch chunk to the smallest integer type that fits, and compress it."""
    downcast = (
        counts.astype(np.min_scalar_type(counts.max())) for counts in chunks.values()
    )
    return pa.record_batch(
        {
            "piece": list(chunks),
            "counts": [zlib.compress(chunk, 1) for chunk in downcast],
        }
    )


def _sum_sketch_chunks(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for chunk_id, compressed in zip(
            batch["piece"].to_pylist(), batch["counts"].to_pylist()
        ):
            raw = zlib.decompress(compressed)
            counts = np.frombuffer(
                raw, f"u{len(raw) * _SKETCH_PIECES // _SKETCH_CELLS}"
            )
            totals[chunk_id] = totals.get(chunk_id, 0) + counts.astype(np.int64)
    return totals
