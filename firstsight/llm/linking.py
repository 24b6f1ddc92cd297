"""Cluster groups of candidate duplicates into connected components without materializing all pairs.

Each group is compared in tiles of bounded size. Each tile emits star graphs, which link every
matched member to the minimum id reachable within the tile. The stars are then merged across tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstsight.functions.batches import coalesce_batches, iter_sorted_groups
from firstsight.scale import aggregate, repartition_by_keys, lookup
from firstsight.session import materialize
from firstsight.similarity.components import connected_components

TILE_KEYS = ["low_block", "high_block"]

# A hash table of this many ids takes about 32 MB.
_MAX_BROADCAST_IDS = 1_000_000


def deal_tiles(
    members: DataFrame, group_keys: Sequence[str], clique: Column, block_weight: int
) -> DataFrame:
    """Replicate members (``id``, ``weight``) so that every pair within a group shares a tile.

    A group with a total weight of up to ``block_weight`` is a single tile. Larger groups are
    hash-partitioned into blocks of about that weight, and each pair of blocks forms a tile. Members
    with the same non-null ``clique`` need no comparison, so the blocks of a group's largest clique
    are never paired with each other. This keeps the cost linear for a very large cluster of
    near-duplicates. Adds ``block`` and the ``TILE_KEYS`` columns.
    """
    members = members.withColumn("_clique", clique)
    clique_weights = aggregate(members, [*group_keys, "_clique"], weight="sum(weight)")
    largest_clique_expr = (
        "max(struct(weight, _clique)) FILTER (WHERE _clique IS NOT NULL)"
    )
    group_totals = aggregate(
        clique_weights, group_keys, total="sum(weight)", main=largest_clique_expr
    )
    block_counts = group_totals.filter(f"total > {block_weight}").selectExpr(
        *group_keys,
        "main._clique AS _main",
        f"ceil((total - coalesce(main.weight, 0)) / {block_weight}) AS _loose",
        f"ceil(coalesce(main.weight, 0) / {block_weight}) AS _settled",
    )
    joined = lookup(members, materialize(block_counts), group_keys, "id", "left")
    joined = joined.fillna({"_loose": 1, "_settled": 0}).filter("_loose > 0")
    block_expr = "if(_clique = _main, _loose + pmod(xxhash64(id), _settled), pmod(xxhash64(id), _loose))"
    paired_blocks_expr = "sequence(0, _loose + if(block < _loose, _settled, 0) - 1)"
    return (
        joined.selectExpr("*", f"{block_expr} AS block")
        .selectExpr("*", f"explode({paired_blocks_expr}) AS _partner")
        .withColumn("low_block", F.least("block", "_partner"))
        .withColumn("high_block", F.greatest("block", "_partner"))
        .drop("_clique", "_main", "_loose", "_settled", "_partner", "weight")
    )


def map_tiles(
    tiles: DataFrame,
    group_keys: Sequence[str],
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every tile with at least two rows, passing the rows sorted by id."""
    keys = [*group_keys, *TILE_KEYS]

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(
            compare(tile) for tile in iter_sorted_groups(batches, keys) if len(tile) > 1
        )

    return (
        repartition_by_keys(tiles, keys)
        .sortWithinPartitions(*keys, "id")
        .mapInArrow(compare_tiles, schema)
    )


def merge_stars(stars: DataFrame) -> DataFrame:
    """Merge star graphs (``id``, ``root``) into connected components.

    Returns one row per id, with the minimum reachable id as ``component``. Each root must be a
    member of its star and its minimum id. Only the roots of overlapping stars go through the
    general connected components algorithm, and there are few of those.
    """
    stars = materialize(
        stars.selectExpr("id", "root", "min(root) OVER (PARTITION BY id) AS hub")
    )
    root_edges = stars.filter("root != hub").selectExpr("root AS id", "hub AS root")
    components = connected_components(root_edges, scope=[]).selectExpr(
        "id AS hub", "root AS component"
    )
    min_roots = stars.select("id", "hub").distinct()
    labeled = lookup(min_roots, materialize(components), ["hub"], "id", "left")
    return labeled.selectExpr("id", "coalesce(component, hub) AS component")


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi- or anti-join with materialized ``ids``, broadcasting a small set to avoid a shuffle."""
    can_broadcast = ids.count() <= _MAX_BROADCAST_IDS
    return df.join(F.broadcast(ids) if can_broadcast else ids, ids.columns, how)
