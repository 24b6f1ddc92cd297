"""Connected components of matching points, for scopes of any size.

Each tile emits one edge per point instead of every matching pair, so the output stays linear even
for very large clusters of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.batches import with_columns
from firstsight.scale import aggregate, lookup
from firstsight.session import materialize
from firstsight.similarity import cells, tiles
from firstsight.similarity.components import connected_components
from firstsight.similarity.screening import build_pruned_tiles
from firstsight.similarity.tiles import Tile


def find_connected_groups(
    points: DataFrame, scope: Sequence[str], block_rows: int, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` plus each point's component ``root`` (min id) and size (``members``)."""

    def find_tile_components(tile: Tile) -> Iterator[pa.Table]:
        roots, _ = tile.components()
        selected = tile.points.select(columns)
        sizes = np.bincount(roots)[roots]
        yield with_columns(selected, root=tile.points["id"].take(roots), members=sizes)

    small_scopes, large_scopes = tiles.split_by_size(points, scope, block_rows)
    schema = f"{points.select(*columns).schema.toDDL()}, root string, members bigint"
    groups = tiles.scan(small_scopes, scope, find_tile_components, schema)
    if large_scopes is None:
        return groups
    return groups.union(
        _link_across_tiles(large_scopes, scope, block_rows).select(*groups.columns)
    )


def deduplicate_embeddings(points: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return one row per scope and embedding, with its ``digest``, min id and count (``weight``)."""
    deduplicated = aggregate(
        points, [*scope, "embedding"], id="min(id)", weight="count(*)"
    )
    return materialize(_with_digest(deduplicated))


def expand_duplicates(
    points: DataFrame, results: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Left join per-embedding ``results`` back to all points on ``scope`` and ``digest``."""
    join_keys = [*scope, "digest"]
    return lookup(
        _with_digest(points), materialize(results), join_keys, "id", "left"
    ).drop("digest")


def _link_across_tiles(
    points: DataFrame, scope: Sequence[str], block_rows: int
) -> DataFrame:
    """Find connected components across tiles from point-to-seed and within-tile edges."""

    def find_tile_edges(tile: Tile) -> Iterator[pa.Table]:
        roots, has_match = tile.components()
        edges = with_columns(
            tile.points.select([*scope, "id"]), root=tile.points["id"].take(roots)
        )
        yield edges.filter(has_match)

    deduplicated = deduplicate_embeddings(points, scope)
    assignments = cells.assign_cells(
        deduplicated.drop("digest", "weight"), scope, block_rows, links_only=True
    )
    seed_edges = (
        assignments.filter("NOT visitor")
        .selectExpr(*scope, "id", "seed AS root")
        .dropna()
    )
    tiled_points = build_pruned_tiles(assignments, scope, block_rows)
    tile_edges = tiles.scan(
        tiled_points, scope, find_tile_edges, seed_edges.schema.toDDL()
    )
    roots = connected_components(tile_edges.union(seed_edges), scope)
    members = materialize(
        deduplicated.join(roots, [*scope, "id"]).drop("id", "embedding")
    )
    sizes = aggregate(members, [*scope, "root"], members="sum(weight)")
    groups = lookup(members.drop("weight"), sizes, [*scope, "root"], "digest")
    # A vector whose norm is too small to match itself has no edges, so its duplicates are singletons.
    grouped = expand_duplicates(points, groups, scope).fillna(1, ["members"])
    return grouped.withColumn("root", F.coalesce("root", "id"))


def _with_digest(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "unhex(sha2(embedding, 256)) AS digest")
