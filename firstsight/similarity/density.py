"""Per-stream DBSCAN (Ester et al., 1996) for any ``min_points`` and stream size.

A *core* pattern has at least ``min_points`` patterns within ``eps``, including itself. Connected
core patterns form a cluster, identified by their minimum id (``root``). A *border* pattern is not
core but has core neighbours, and takes the minimum root among them. All other patterns are noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.batches import nonzero_indices, with_columns
from firstsight.scale import aggregate, lookup
from firstsight.session import materialize
from firstsight.similarity import cells, tiles
from firstsight.similarity.linking import (
    deduplicate_embeddings,
    find_connected_groups,
    expand_duplicates,
)
from firstsight.similarity.pairs import STREAM_SCOPE, VECTOR_COLUMNS, as_points
from firstsight.similarity.tiles import Tile

_POINT_KEY = ["stream_id", "id"]
_RESULT_SCHEMA = "pattern_id string, stream_id string, neighbours bigint, is_core boolean, root string"


def find_dbscan_roots(
    patterns: DataFrame, min_points: int, eps: float, block_rows: int
) -> DataFrame:
    """Return each pattern's ``neighbours`` count, ``is_core`` and ``root`` (null for noise)."""
    points = as_points(patterns.select(*VECTOR_COLUMNS), eps)
    small_streams, large_streams = tiles.split_by_size(points, STREAM_SCOPE, block_rows)
    clustered = tiles.scan(
        small_streams,
        STREAM_SCOPE,
        partial(_cluster_single_tile, min_points=min_points),
        _RESULT_SCHEMA,
    )
    if large_streams is None:
        return clustered
    return clustered.union(
        _cluster_across_tiles(large_streams, min_points, block_rows).select(
            *clustered.columns
        )
    )


def _cluster_single_tile(tile: Tile, min_points: int) -> Iterator[pa.Table]:
    noise_sentinel = len(tile.points)
    neighbour_counts, non_core_rows, neighbour_rows = _count_neighbours(
        tile, np.ones(len(tile.points)), min_points
    )
    is_core = neighbour_counts + 1 >= min_points

    roots = np.full(len(tile.points), noise_sentinel)
    if is_core.any():
        core_roots, _ = Tile(tile.points.filter(is_core)).components()
        roots[is_core] = np.flatnonzero(is_core)[core_roots]
    np.minimum.at(roots, non_core_rows, roots[neighbour_rows])
    yield with_columns(
        tile.points.select(["pattern_id", "stream_id"]),
        neighbours=neighbour_counts,
        is_core=is_core,
        root=tile.points["id"].take(pa.array(roots, mask=roots == noise_sentinel)),
    )


def _cluster_across_tiles(
    points: DataFrame, min_points: int, block_rows: int
) -> DataFrame:
    """Sum neighbour counts across tiles, cluster the core points, then assign border points."""
    deduplicated = deduplicate_embeddings(points, STREAM_SCOPE)
    partial_neighbours = materialize(
        _compute_partial_neighbours(deduplicated, min_points, block_rows)
    )
    counts = deduplicated.join(
        aggregate(partial_neighbours, _POINT_KEY, neighbours="sum(neighbours)"),
        _POINT_KEY,
    )
    counts = counts.selectExpr(
        *STREAM_SCOPE, "digest", "neighbours", "id AS first_copy"
    )
    points = expand_duplicates(points, counts, STREAM_SCOPE).fillna(0, ["neighbours"])
    points = materialize(
        points.withColumn("is_core", F.col("neighbours") + 1 >= min_points)
    )

    core = points.filter("is_core").select(*STREAM_SCOPE, "id", "embedding")
    core_roots = materialize(
        find_connected_groups(core, STREAM_SCOPE, block_rows, _POINT_KEY).drop(
            "members"
        )
    )
    # Every tile emits the neighbours of non-core points, so their neighbour lists are complete.
    candidate_roots = lookup(
        partial_neighbours.filter("partner IS NOT NULL"),
        core_roots.withColumnRenamed("id", "partner"),
        ["stream_id", "partner"],
        "id",
    )
    roots = aggregate(
        core_roots.unionByName(candidate_roots.select(*_POINT_KEY, "root")),
        _POINT_KEY,
        root="min(root)",
    )
    representative_id = F.expr("if(is_core, id, coalesce(first_copy, id))")
    return points.withColumn("id", representative_id).join(roots, _POINT_KEY, "left")


def _compute_partial_neighbours(
    points: DataFrame, min_points: int, block_rows: int
) -> DataFrame:
    """Return per-tile neighbour counts, plus ``partner`` rows for points that may be non-core."""

    def count_in_tile(tile: Tile) -> Iterator[pa.Table]:
        counts, src, dst = _count_neighbours(tile, tile.column("weight"), min_points)
        keys = tile.points.select(_POINT_KEY)
        ids = tile.points["id"]
        yield with_columns(
            keys.take(src), neighbours=np.zeros_like(src), partner=ids.take(dst)
        )
        count_rows = with_columns(
            keys, neighbours=counts, partner=pa.nulls(len(ids), ids.type)
        )
        yield count_rows.filter(counts > 0)

    tiled_points = cells.build_tiles(points.drop("digest"), STREAM_SCOPE, block_rows)
    schema = "stream_id string, id string, neighbours bigint, partner string"
    return tiles.scan(tiled_points, STREAM_SCOPE, count_in_tile, schema)


def _count_neighbours(
    tile: Tile, weights: np.ndarray, min_points: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's neighbour count and the edges of non-core rows as two index arrays.

    ``weights`` is the number of duplicates each row represents. Duplicates count as neighbours of
    each other.
    """
    weights = weights.astype(float)
    counts, edges = np.zeros(len(weights)), []
    for rows, columns, _, is_match in tile.strips():
        non_self_matches = is_match & (rows[:, None] != columns)
        has_self_match = (is_match ^ non_self_matches).any(axis=1)
        counts[rows] += is_match @ weights[columns] - has_self_match
        counts[columns] += weights[rows] @ non_self_matches

        is_non_core = counts + 1 < min_points
        left, right = nonzero_indices(
            is_match & (is_non_core[rows, None] | is_non_core[columns])
        )
        edges += [(rows[left], columns[right]), (columns[right], rows[left])]
    src, dst = np.hstack(edges)
    return counts.astype(np.int64), src[is_non_core[src]], dst[is_non_core[src]]
