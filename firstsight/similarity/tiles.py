"""Run a similarity join as tiles of bounded size, each a matrix product computed by one task.

A *point* is a row with a string ``id``, a valid ``embedding``, its ``dimension`` and a
``min_similarity`` threshold. Points are only compared within a *scope*: a list of grouping columns
that includes ``dimension`` and ``min_similarity``.

A scope that fits in one block is a single tile. A larger scope is first partitioned into cells,
which are then split into blocks. Every matching pair is in exactly one tile, and a task holds at
most two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstsight.functions.batches import (
    coalesce_batches,
    iter_sorted_groups,
    nonzero_indices,
)
from firstsight.functions.vectors import to_normalized_matrix
from firstsight.scale import aggregate, repartition_by_keys, lookup, split_skewed_groups
from firstsight.similarity.components import merge_roots

BLOCK_ROWS = 16_384
# Number of tile rows per matrix multiplication (one strip).
STRIP_ROWS = 256

TILE_KEYS = ["cell", "left_block", "right_block"]


class Tile:
    """One block of points compared with itself, or two blocks compared with each other."""

    def __init__(self, points: pa.Table):
        self.points = points.sort_by("id").combine_chunks()
        blocks = (
            self.column("block")
            if "block" in points.column_names
            else np.zeros(len(points))
        )
        self.left = np.flatnonzero(blocks == blocks.min())
        self.right = np.flatnonzero(blocks == blocks.max())

    def column(self, name: str) -> np.ndarray:
        return self.points[name].to_numpy()

    def matches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row indices and similarity of each distinct matching pair, strip by strip.

        Each pair is ordered by id. In a single-block tile, a point is also compared with itself
        and matches unless its vector has a near-zero norm.
        """
        for rows, columns, similarity, is_match in self.strips():
            match_idx = nonzero_indices(is_match)
            pairs = rows[match_idx[0]], columns[match_idx[1]]
            yield np.minimum(*pairs), np.maximum(*pairs), similarity[match_idx]

    def components(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's connected component root (lowest index) and whether it has a match."""
        roots = np.arange(len(self.points))
        matched = np.zeros(len(self.points), bool)
        for rows, columns, _, is_match in self.strips():
            matched[rows] |= is_match.any(axis=1)
            matched[columns] |= is_match.any(axis=0)
            # Skip redundant edges within a component to avoid expanding dense clusters into pairs.
            match_idx = nonzero_indices(
                is_match & (roots[rows, None] != roots[columns])
            )
            merge_roots(roots, rows[match_idx[0]], columns[match_idx[1]])
        return roots, matched

    def components_at(self, thresholds: Sequence[float]) -> np.ndarray:
        """Return component roots at several stricter thresholds, computing similarities once."""
        roots_by_threshold = np.tile(np.arange(len(self.points)), (len(thresholds), 1))
        for rows, columns, similarity, _ in self.strips():
            for roots, threshold in zip(roots_by_threshold, thresholds):
                roots_differ = roots[rows, None] != roots[columns]
                match_idx = nonzero_indices((similarity >= threshold) & roots_differ)
                merge_roots(roots, rows[match_idx[0]], columns[match_idx[1]])
        return roots_by_threshold

    def strips(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each strip's left and right indices, similarity matrix and mask of new matches."""
        unit_vectors = to_normalized_matrix(self.points["embedding"])
        threshold = self.column("min_similarity")[0]
        is_self_join = len(self.left) == len(unit_vectors)
        right_vectors = unit_vectors[self.right]
        for start in range(0, len(self.left), STRIP_ROWS):
            strip = self.left[start : start + STRIP_ROWS]
            offset = start if is_self_join else 0
            similarity = unit_vectors[strip] @ right_vectors[offset:].T
            is_match = similarity >= threshold
            if is_self_join:
                is_match[:, : len(strip)] = np.triu(is_match[:, : len(strip)])
            yield strip, self.right[offset:], similarity, is_match


def scan(
    tiles: DataFrame,
    scope: Sequence[str],
    reduce_tile: Callable[[Tile], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``reduce_tile`` to every tile and return only the rows it yields.

    Most tiles are tiny, so they are streamed through sorted partitions; the per-group overhead of
    ``applyInArrow`` would exceed the cost of the comparisons.
    """
    keys = [*scope, *TILE_KEYS]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(
            result.cast(arrow_schema)
            for points in iter_sorted_groups(batches, keys)
            for result in reduce_tile(Tile(points))
        )

    return (
        repartition_by_keys(tiles, keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def split_by_size(
    points: DataFrame, scope: Sequence[str], block_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return one tile per scope that fits in a block, and the points of larger scopes, if any."""
    points, skewed = split_skewed_groups(points, scope, block_rows, "id")
    return (
        points.selectExpr("*", *(f"0L AS {key}" for key in [*TILE_KEYS, "block"])),
        skewed,
    )


def partition_into_tiles(
    cell_points: DataFrame, scope: Sequence[str], block_rows: int
) -> DataFrame:
    """Hash-partition each cell into blocks, and replicate every row to its block's tiles.

    Rows flagged as ``visitor`` are compared with non-visitor rows. Non-visitor rows are also
    compared with each other, unless the cell is ``settled``.
    """
    return replicate_to_tiles(assign_blocks(cell_points, scope, block_rows))


def assign_blocks(
    cell_points: DataFrame, scope: Sequence[str], block_rows: int
) -> DataFrame:
    """Assign each row a ``block``, to compare with blocks ``first_partner`` to ``last_partner``."""
    block_counts = aggregate(
        cell_points,
        [*scope, "cell"],
        home_blocks=f"ceil(count_if(NOT visitor) / {block_rows})",
        guest_blocks=f"ceil(count_if(visitor) / {block_rows})",
    )
    blocks = lookup(cell_points, block_counts, [*scope, "cell"], "id").selectExpr(
        "*",
        """if(visitor, home_blocks + pmod(xxhash64('block', id), guest_blocks),
              pmod(xxhash64('block', id), home_blocks)) AS block""",
        "if(settled AND NOT visitor, home_blocks, 0) AS first_partner",
        "home_blocks + if(visitor, 0, guest_blocks) - 1 AS last_partner",
    )
    return blocks.filter("first_partner <= last_partner").drop(
        "home_blocks", "guest_blocks"
    )


def replicate_to_tiles(blocks: DataFrame) -> DataFrame:
    """Replicate each row from ``assign_blocks`` to every tile that includes its block."""
    replicas = blocks.selectExpr(
        "*", "explode(sequence(first_partner, last_partner)) AS partner"
    )
    return replicas.selectExpr(
        "*",
        "least(block, partner) AS left_block",
        "greatest(block, partner) AS right_block",
    ).drop("first_partner", "last_partner", "partner")
