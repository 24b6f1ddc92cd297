"""Locality-sensitive hashing (LSH): random hyperplanes for search, cross-polytope for joins.

Two vectors lie on the same side of a random hyperplane with probability 1 - angle / pi, so similar
vectors tend to collide (Charikar, 2002). Searches use multi-probe LSH (Lv et al., 2007).

A join replicates a vector for each probe just as it does for each table, so multi-probe has no
benefit there. Joins use cross-polytope LSH, which needs fewer tables (Andoni et al., 2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from firstsight.functions.batches import group_indices_by_value
from firstsight.functions.vectors import to_normalized_matrix

# Below this threshold a search would probe most buckets, so it scans one full hash table instead.
MIN_PROBED_SIMILARITY = 0.6
# Hash small datasets too, so that recall measured on them is representative of large ones.
MIN_BITS = 4

_CHUNK_ROWS = 1024
_MAX_BITS_PER_HASH = 9
_TRIAL_PAIRS = 8192
_BUCKET_LIST_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class HyperplaneLSH:
    """Random hyperplane LSH with ``tables`` hash tables of ``bits`` hyperplanes each.

    Bucket ids are unique across tables and embedding dimensions.
    """

    tables: int
    bits: int
    seed: int = 0

    def buckets(self, embedding: Column | str) -> Column:
        """Return the embedding's bucket id in each hash table."""

        def compute_buckets(embeddings: pa.Array) -> pa.Array:
            buckets = np.empty((len(embeddings), self.tables), np.int64)
            for rows, chunk_buckets, _ in self._project(embeddings):
                buckets[rows] = chunk_buckets
            return pa.array(list(buckets), _BUCKET_LIST_TYPE)

        return F.arrow_udf(compute_buckets, "array<bigint>")(embedding)

    def probes(self, embedding: str, min_similarity: str, recall: float) -> Column:
        """Return the buckets to probe to find a match with probability at least ``recall``."""
        recall_per_table = 1 - (1 - recall) ** (1 / self.tables)

        def expand_buckets(
            query_buckets: np.ndarray, projections: np.ndarray, similarity: float
        ) -> np.ndarray:
            if similarity < MIN_PROBED_SIMILARITY:
                return query_buckets[0] ^ np.arange(1 << self.bits)
            return np.concatenate(
                [
                    _get_probe_buckets(
                        bucket,
                        _same_side_probabilities(projection, similarity),
                        recall_per_table,
                    )
                    for bucket, projection in zip(query_buckets, projections)
                ]
            )

        def compute_probes(embeddings: pa.Array, thresholds: pa.Array) -> pa.Array:
            probe_buckets = [None] * len(embeddings)
            threshold_values = thresholds.to_pylist()
            for chunk in self._project(embeddings):
                for row, query_buckets, projections in zip(*chunk):
                    probe_buckets[row] = expand_buckets(
                        query_buckets, projections, min(threshold_values[row], 1)
                    )
            return pa.array(probe_buckets, _BUCKET_LIST_TYPE)

        return F.arrow_udf(compute_probes, "array<bigint>")(embedding, min_similarity)

    def _project(self, embeddings: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, bucket ids and projections onto the hyperplane normals, in chunks."""
        for byte_length, indices in group_indices_by_value(
            pc.binary_length(embeddings)
        ):
            dimension = byte_length // 4
            # RandomState output is stable across NumPy versions, which a persisted index requires.
            planes = np.random.RandomState(self.seed).randn(
                dimension, self.tables, self.bits
            )
            bucket_offsets = (
                dimension * self.tables + np.arange(self.tables)
            ) << self.bits
            for rows in np.array_split(indices, math.ceil(len(indices) / _CHUNK_ROWS)):
                projections = np.tensordot(
                    to_normalized_matrix(embeddings.take(rows)), planes, 1
                )
                yield rows, bucket_offsets + (projections > 0) @ (
                    1 << np.arange(self.bits)
                ), projections


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Cross-polytope LSH with ``tables`` hash tables, each keyed by concatenated hashes.

    An n-bit hash selects the nearest signed direction among 2^(n-1) random axes. Bucket ids are
    unique across tables.
    """

    tables: int
    choice_bits: tuple[int, ...]

    @classmethod
    def for_recall(
        cls, bits: int, min_similarity: float, recall: float
    ) -> CrossPolytopeLSH:
        """Size the LSH so that a pair at ``min_similarity`` collides with probability ``recall``."""
        num_hashes = math.ceil(bits / _MAX_BITS_PER_HASH)
        hash_bits = tuple((bits + i) // num_hashes for i in range(num_hashes))
        collision_prob = math.prod(
            _estimate_collision_probability(n, min_similarity) for n in hash_bits
        )
        if collision_prob == 1:
            return cls(1, hash_bits)
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)), hash_bits
        )

    def buckets(self, embedding: Column | str) -> Column:
        """Return the embedding's bucket id in each hash table."""

        def compute_buckets(embeddings: pa.Array) -> pa.Array:
            buckets = np.empty((len(embeddings), self.tables), np.int64)
            for _, rows in group_indices_by_value(pc.binary_length(embeddings)):
                buckets[rows] = self.place(to_normalized_matrix(embeddings.take(rows)))
            return pa.array(list(buckets), _BUCKET_LIST_TYPE)

        return F.arrow_udf(compute_buckets, "array<bigint>")(embedding)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ids for each row of ``vectors``."""
        rng = np.random.default_rng(vectors.shape[1])
        buckets = np.tile(np.arange(self.tables), (len(vectors), 1))
        for table, bits in product(range(self.tables), self.choice_bits):
            projections = vectors @ rng.standard_normal(
                (vectors.shape[1], 1 << bits - 1)
            )
            nearest_vertex = np.hstack([projections, -projections]).argmax(axis=1)
            buckets[:, table] = buckets[:, table] << bits | nearest_vertex
        return buckets


def choose_hash_bits(row_count: int, bucket_rows: int) -> int:
    """Return the number of hash bits needed for buckets of about ``bucket_rows`` rows or fewer."""
    return max(MIN_BITS, math.ceil(math.log2(max(row_count / bucket_rows, 1))))


def _estimate_collision_probability(bits: int, similarity: float) -> float:
    """Estimate the hash collision probability at ``similarity``, independent of dimension.

    There is no closed form, so this uses a Monte Carlo estimate minus two standard errors.
    """
    left, noise = np.random.default_rng(0).standard_normal(
        (2, _TRIAL_PAIRS, 1 << bits - 1)
    )
    right = similarity * left + math.sqrt(1 - similarity**2) * noise
    nearest_axis = np.abs(left).argmax(axis=1)
    same_sign = (left * right)[np.arange(_TRIAL_PAIRS), nearest_axis] > 0
    collisions = same_sign & (np.abs(right).argmax(axis=1) == nearest_axis)
    return max(
        collisions.mean() - 2 * collisions.std() / math.sqrt(_TRIAL_PAIRS),
        1 / _TRIAL_PAIRS,
    )


def _same_side_probabilities(projections: np.ndarray, similarity: float) -> np.ndarray:
    """Return the probability that a vector at ``similarity`` is on the same side of each plane."""
    scale = similarity / math.sqrt(2 * max(1 - similarity**2, 1e-12))
    return np.array(
        [1 - math.erfc(abs(projection) * scale) / 2 for projection in projections]
    )


def _get_probe_buckets(
    bucket: int, same_side_probs: np.ndarray, recall: float
) -> np.ndarray:
    """Hold the most reliable bits fixed while still meeting ``recall``, and enumerate the rest."""
    ranked_planes = np.argsort(-same_side_probs)
    buckets = np.array([bucket])
    for plane in ranked_planes[np.cumprod(same_side_probs[ranked_planes]) < recall]:
        buckets = np.append(buckets, buckets ^ (1 << plane))
    return buckets
