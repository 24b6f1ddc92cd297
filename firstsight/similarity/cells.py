"""Partition large scopes into cells so that an exact similarity join can prune most tiles.

Pivots are selected from a sample of the scope. Each point is assigned to the cell of a matching
pivot and replicated only to cells where the triangle inequality allows a match. Log patterns form
tight clusters, so replication is low. Points that match no pivot go to a fallback cell, whose
blocks are compared pairwise using quantized sketches. The sample affects performance, not results.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.batches import nonzero_indices, with_columns
from firstsight.functions.vectors import to_normalized_matrix
from firstsight.scale import aggregate, lookup
from firstsight.session import materialize
from firstsight.similarity.screening import build_pruned_tiles
from firstsight.similarity.tiles import STRIP_ROWS, Tile, split_by_size

# Keeps floating-point error from pruning a pair that lies exactly on a bound.
_TOLERANCE = 1e-7


def build_tiles(points: DataFrame, scope: Sequence[str], block_rows: int) -> DataFrame:
    """Partition points into tiles so that each matching pair is compared exactly once."""
    small_scopes, large_scopes = split_by_size(points, scope, block_rows)
    if large_scopes is None:
        return small_scopes
    tiles = build_pruned_tiles(
        assign_cells(large_scopes, scope, block_rows), scope, block_rows
    )
    return small_scopes.unionByName(tiles.select(*small_scopes.columns))


def assign_cells(
    points: DataFrame, scope: Sequence[str], block_rows: int, links_only: bool = False
) -> DataFrame:
    """Assign each point to a ``cell`` and add a ``visitor`` row per other cell it may match in.

    ``seed`` is a sampled point known to be in the same connected component. With ``links_only``,
    points that share a seed need not be compared again, so a very large cluster takes one pass and
    no pairwise comparisons. Each scope is hash-partitioned into block-sized shards. Shard 0 is the
    sample, and the pivots are replicated to every shard.
    """
    shard_counts = materialize(
        aggregate(points, scope, shards=f"ceil(count(*) / {block_rows})")
    )
    shard = F.expr("pmod(xxhash64('shard', id), shards)")
    sharded = lookup(points, shard_counts, scope, "id").withColumn("shard", shard)
    base_schema = sharded.schema.toDDL()
    pivots = (
        sharded.filter("shard = 0")
        .groupBy(*scope)
        .applyInArrow(
            lambda sample: _choose_pivots(sample, block_rows),
            f"{base_schema}, cell bigint, seed string, one_seed boolean",
        )
        .repartition(points.sparkSession.sparkContext.defaultParallelism, "id")
        .withColumn("shard", F.expr("explode(sequence(0, shards - 1))"))
    )
    assignments = (
        sharded.groupBy(*scope, "shard")
        .cogroup(pivots.groupBy(*scope, "shard"))
        .applyInArrow(
            lambda shard_points, shard_pivots: _place(
                shard_points, shard_pivots, links_only
            ),
            f"{base_schema}, cell bigint, seed string, visitor boolean, settled boolean",
        )
    )
    return materialize(assignments.drop("shard", "shards"))


def _choose_pivots(sample: pa.Table, block_rows: int) -> pa.Table:
    """Greedily select pivots that cover the sample and pack them into cells of about one block."""
    tile = Tile(sample)
    vectors = to_normalized_matrix(tile.points["embedding"])
    threshold = tile.column("min_similarity")[0]
    seeds, uncovered = tile.components()
    pivots, covered_counts = [], []
    for row in np.argsort(seeds, kind="stable"):
        if uncovered[row]:
            candidates = np.flatnonzero(uncovered & (seeds == seeds[row]))
            covered = candidates[vectors[candidates] @ vectors[row] >= threshold]
            uncovered[covered] = False
            pivots.append(row)
            covered_counts.append(len(covered))
    pivots = np.array(pivots, np.int64)
    pivot_seeds = seeds[pivots]

    # A component that fills a block gets dedicated cells, so they can be marked ``settled``.
    samples_per_block = block_rows / tile.column("shards")[0]
    is_large = np.bincount(seeds)[pivot_seeds] >= samples_per_block
    block_ids = (np.cumsum(covered_counts) - covered_counts) // samples_per_block
    large_seeds = np.where(is_large, pivot_seeds, -1)
    is_cell_start = (np.diff(block_ids, prepend=0) != 0) | (
        np.diff(large_seeds, prepend=-1) != 0
    )
    return with_columns(
        tile.points.take(pivots),
        cell=np.cumsum(is_cell_start),
        seed=tile.points["id"].take(pivot_seeds),
        one_seed=is_large,
    )


def _place(points: pa.Table, pivots: pa.Table, links_only: bool) -> pa.Table:
    """Assign one shard's points to cells, replicating them only to lower-numbered cells."""
    if not len(points):
        return pa.table({})
    pivots = pivots.sort_by("id")
    vectors = to_normalized_matrix(points["embedding"])
    pivot_vectors = (
        to_normalized_matrix(pivots["embedding"]) if len(pivots) else vectors[:0]
    )
    norms = np.linalg.norm(vectors, axis=1)
    pivot_norms = np.linalg.norm(pivot_vectors, axis=1)
    threshold = points["min_similarity"][0].as_py()

    # Append a "no pivot" sentinel for the fallback cell, which has no seed and is never settled.
    pivot_cells = np.append(pivots["cell"].to_numpy(), len(pivots) + 1)
    is_settled = np.append(pivots["one_seed"].to_numpy(), False) & links_only
    seeds = pa.array([*pivots["seed"].to_pylist(), None], pa.string())
    seed_codes = seeds.dictionary_encode(null_encoding="encode").indices.to_numpy()

    assigned_pivots = np.full(len(points), len(pivots))
    assignments = [np.empty((0, 2), np.int64)]
    matchable_rows = np.flatnonzero(norms >= threshold - _TOLERANCE)
    for start in range(0, len(matchable_rows), STRIP_ROWS):
        strip = matchable_rows[start : start + STRIP_ROWS]
        similarity = vectors[strip] @ pivot_vectors.T
        with_fallback = np.column_stack([similarity, np.full(len(strip), threshold)])
        nearest_pivot = assigned_pivots[strip] = with_fallback.argmax(axis=1)
        assignments.append(np.column_stack([strip, pivot_cells[nearest_pivot]]))

        replica_mask = similarity >= _min_pivot_similarity(threshold) * np.outer(
            norms[strip], pivot_norms
        )
        replica_mask &= pivot_cells[:-1] < pivot_cells[nearest_pivot, None]
        if links_only:
            replica_mask &= seed_codes[:-1] != seed_codes[nearest_pivot, None]
        row_idx, pivot_idx = nonzero_indices(replica_mask)
        assignments.append(
            np.unique(np.column_stack([strip[row_idx], pivot_cells[pivot_idx]]), axis=0)
        )
    rows, cells = np.concatenate(assignments).T
    return with_columns(
        points.take(rows),
        cell=cells,
        seed=seeds.take(assigned_pivots[rows]),
        visitor=cells != pivot_cells[assigned_pivots[rows]],
        settled=is_settled[assigned_pivots[rows]],
    )


def _min_pivot_similarity(threshold: float) -> float:
    """Return a lower bound on the similarity between a pivot and any match of its assigned points.

    The bound is the cosine of twice the threshold angle.
    """
    return (2 * threshold**2 - 1 if threshold > 0 else -1) - _TOLERANCE
