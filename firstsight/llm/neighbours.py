"""Exact nearest neighbour search by inner product, as a block matrix join over int8 tiles.

The corpus is split into partitions of bounded size (strips), and the queries are streamed against
each one. A tile of int8 products estimates every score within a proven error bound. Only the pairs
that the bounds cannot prune are rescored in double precision and merged into one heap per query.
No true neighbour can be pruned, so recall is 1.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.batches import iter_sorted_groups, nonzero_indices
from firstsight.llm.vectors import as_matrix, inner_products, is_valid_vector_row
from firstsight.scale import aggregate, top_n_per_group

_TILE_QUERIES, _TILE_CANDIDATES = 128, 2048
# Up to this dimension, sums of int8 products are exact in float32, which has the fastest kernels.
_MAX_EXACT_FLOAT32_DIMENSION = 2**24 // 127**2
# Tolerance for rounding error in the bounds themselves, relative to a vector's norm.
_ROUNDING_TOLERANCE = 1e-9


class QuantizedBlock(NamedTuple):
    """Vectors with their int8 approximation, ``scales * codes``, and its bounds, ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int, strip_bytes: int = 64 << 20
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, with ties broken by the smaller ``vec_id``. A query's candidates are
    the vectors with the same dimension and a different id.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite
    value, are excluded. Rows are deduplicated by id, keeping the minimum vector. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, corpus = (
        df.filter(is_valid_vector_row()).selectExpr("bigint(vec_id) AS id", "embedding")
        for df in (queries, corpus)
    )
    n_values = corpus.selectExpr("coalesce(sum(size(embedding)), 0)").first()[0]
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_strips = max(parallelism, math.ceil(8 * n_values / strip_bytes))

    partitioned_corpus = corpus.selectExpr(
        "*", "false AS asks", f"int(pmod(xxhash64(id), {n_strips})) AS strip"
    )
    replicated_queries = queries.selectExpr(
        "*", "true", f"explode(sequence(0, {n_strips - 1}))"
    )
    strips = partitioned_corpus.union(replicated_queries).repartitionById(
        n_strips, "strip"
    )
    hits = (
        aggregate(strips, ["strip", "asks", "id"], vector="min(embedding)")
        .withColumn("dimension", F.size("vector"))
        .sortWithinPartitions("strip", "dimension", "asks", "id")
        .mapInArrow(
            lambda batches: _search_strips(batches, k),
            "query_id long, vec_id long, score double",
        )
    )
    ranked = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantize(ids: np.ndarray, vectors: np.ndarray) -> QuantizedBlock:
    """Quantize vectors to int8 with a per-vector scale."""
    scales = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    norms = np.linalg.norm(vectors, axis=1)
    errors = (
        np.linalg.norm(vectors - codes * scales[:, None], axis=1)
        + _ROUNDING_TOLERANCE * norms
    )
    return QuantizedBlock(ids, vectors, codes, scales, norms, errors)


def score_bounds(
    queries: QuantizedBlock, candidates: QuantizedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product of each pair in a tile.

    For the int8 approximations q' and x', q.x - q'.x' = q.(x - x') + (q - q').x', and the
    Cauchy-Schwarz inequality bounds both terms.
    """
    dtype = (
        np.float32
        if queries.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMENSION
        else np.float64
    )
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * np.outer(queries.scales, candidates.scales)
    margins = np.column_stack([queries.norms, queries.errors]) @ np.vstack(
        [candidates.errors, candidates.norms + candidates.errors]
    )
    return estimates - margins, estimates + margins


def _search_strips(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each strip's candidates, which sort first, then stream its queries against them."""
    for _, blocks in groupby(_iter_blocks(batches), itemgetter(0)):
        candidate_blocks = []
        for _, is_query, block in blocks:
            if not is_query:
                candidate_blocks.append(block)
            elif hits := _top_k_in_strip(block, candidate_blocks, k):
                yield pa.record_batch(
                    list(zip(*hits)), names=["query_id", "vec_id", "score"]
                )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, bool, QuantizedBlock]]:
    keys = ["strip", "dimension", "asks"]
    for batch in batches:
        for group in iter_sorted_groups([batch], keys):
            strip, dimension, is_query = (group[key][0].as_py() for key in keys)
            for chunk in group.to_batches(
                _TILE_QUERIES if is_query else _TILE_CANDIDATES
            ):
                block = quantize(np.array(chunk["id"]), as_matrix(chunk["vector"]))
                yield (strip, dimension), is_query, block


def _top_k_in_strip(
    queries: QuantizedBlock, candidate_blocks: list[QuantizedBlock], k: int
) -> list[tuple[int, int, float]]:
    heaps = [[] for _ in queries.ids]
    for candidates in candidate_blocks:
        thresholds = np.array(
            [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
        )
        for row, hit in _top_k_in_tile(queries, candidates, thresholds, k):
            push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
            push(heaps[row], hit)
    return [
        (query_id, -negated_id, score)
        for query_id, heap in zip(queries.ids.tolist(), heaps)
        for score, negated_id in heap
    ]


def _top_k_in_tile(
    queries: QuantizedBlock, candidates: QuantizedBlock, thresholds: np.ndarray, k: int
) -> Iterator[tuple[int, tuple[float, int]]]:
    """Yield (query row, heap entry) for each query's top ``k`` that may reach its threshold."""
    lower, upper = score_bounds(queries, candidates)
    not_self = queries.ids[:, None] != candidates.ids
    needs_threshold = np.isinf(thresholds)
    if len(candidates.ids) >= k and needs_threshold.any():
        masked_lower = np.where(
            not_self[needs_threshold], lower[needs_threshold], -np.inf
        )
        thresholds[needs_threshold] = np.partition(masked_lower, -k, axis=1)[:, -k]

    rows, columns = nonzero_indices((upper >= thresholds[:, None]) & not_self)
    scores = inner_products(queries.vectors, rows, candidates.vectors, columns)
    ids = candidates.ids[columns]
    order = np.lexsort((ids, -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    for row, score, vec_id in zip(
        rows[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()
    ):
        yield row, (score, -vec_id)
