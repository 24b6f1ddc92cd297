"""A cuckoo filter with vectorized insert, delete and lookup over arrays of 64-bit hashes.

Based on Fan et al., "Cuckoo Filter: Practically Better Than Bloom", CoNEXT 2014. Each 16-bit
fingerprint is stored in one of two four-slot buckets, and either bucket index can be derived from
the other and the fingerprint.
"""

from __future__ import annotations

import math

import numpy as np

_SLOTS_PER_BUCKET = 4
# Maximum load factor of a new filter, leaving headroom for later insertions.
_INITIAL_LOAD_FACTOR = 0.7
_MAX_EVICTIONS = 500


class CuckooFilter:
    """A membership filter with no false negatives and about 1 false positive in 10,000."""

    def __init__(self, table: bytes):
        self._buckets = (
            np.frombuffer(table, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct hashes, doubling its capacity until they all fit."""
        n_buckets = (
            1
            << math.ceil(
                len(hashes) / (_SLOTS_PER_BUCKET * _INITIAL_LOAD_FACTOR)
            ).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._place(hashes)
        entries = np.hstack(
            [self._buckets[buckets], self._buckets[self._other(buckets, fingerprints)]]
        )
        return (entries == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert the hashes. Return False if the filter overflowed and must be rebuilt."""
        fingerprints, buckets = self._place(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket, evicting a random entry if the bucket is full.
            rows, indices = np.unique(buckets, return_index=True)
            is_empty = self._buckets[rows] == 0
            eviction_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(rows))
            slots = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            fingerprints[indices], self._buckets[rows, slots] = (
                self._buckets[rows, slots],
                fingerprints[indices],
            )
            pending = fingerprints != 0
            fingerprints, buckets = fingerprints[pending], self._other(
                buckets[pending], fingerprints[pending]
            )
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one fingerprint per hash. Every hash must have been inserted previously."""
        fingerprints, buckets = self._place(hashes)
        while len(fingerprints):
            in_bucket = (self._buckets[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            rows, indices = np.unique(buckets, return_index=True)
            matches = self._buckets[rows] == fingerprints[indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("A hash that was never inserted cannot be deleted.")
            self._buckets[rows, matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, indices)
            buckets = np.delete(buckets, indices)

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's nonzero fingerprint (0 marks an empty slot) and primary bucket."""
        fingerprints = ((hashes >> 40) % 0xFFFF + 1).astype(np.uint16)
        return fingerprints, hashes & (len(self._buckets) - 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints.astype(np.int64) * 0x5BD1E995 >> 8)) & (
            len(self._buckets) - 1
        )
