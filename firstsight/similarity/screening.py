"""Prune tiles so that each point is shuffled only to those where it may have a match.

All blocks in a cell must be compared pairwise, and in a stream of small clusters most points share
one cell. Blocks are therefore first compared as quantized sketches: one row per block, one byte per
value. Sketch dot products give an upper bound on similarity, so full points are shuffled only to
the few tiles where the bound reaches the threshold. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firstsight.functions.batches import (
    coalesce_batches,
    iter_sorted_groups,
    with_columns,
)
from firstsight.functions.vectors import to_normalized_matrix
from firstsight.scale import repartition_by_keys
from firstsight.session import materialize
from firstsight.similarity import tiles
from firstsight.similarity.tiles import STRIP_ROWS, TILE_KEYS

# Tolerance for float32 rounding error.
_TOLERANCE = 1e-3


def build_pruned_tiles(
    assignments: DataFrame, scope: Sequence[str], block_rows: int
) -> DataFrame:
    """Like ``tiles.partition_into_tiles``, but prune non-matching points from cross-block tiles."""
    block_keys = [*scope, "cell", "block"]
    row_index_expr = f"row_number() OVER (PARTITION BY {', '.join(block_keys)} ORDER BY id) - 1L AS place"
    points = materialize(
        tiles.assign_blocks(assignments, scope, block_rows).selectExpr(
            "*", row_index_expr
        )
    )

    metadata_columns = [*block_keys, "first_partner", "last_partner"]
    has_other_blocks = "block > 0 OR last_partner > 0"
    block_points = points.filter(has_other_blocks).select(
        *metadata_columns, "place", "embedding"
    )
    schema = f"{points.select(*metadata_columns).schema.toDDL()}, codes binary, step double, error double"
    sketches = materialize(
        block_points.groupBy(*block_keys).applyInArrow(_quantize_block, schema)
    )
    sketch_tiles = tiles.replicate_to_tiles(sketches).filter(
        "left_block != right_block"
    )
    tile_keys = [*scope, *TILE_KEYS]

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair for pair in iter_sorted_groups(batches, tile_keys) if len(pair) == 2
        )
        return coalesce_batches(
            _find_candidate_matches(pair, [*tile_keys, "block"]) for pair in pairs
        )

    candidates = (
        repartition_by_keys(sketch_tiles, tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInArrow(
            find_candidates,
            sketch_tiles.selectExpr(
                *tile_keys, "block", "0L AS place"
            ).schema.toNullable(),
        )
    )
    diagonal_tiles = points.filter(
        "block BETWEEN first_partner AND last_partner"
    ).selectExpr(
        *assignments.columns, "block", "block AS left_block", "block AS right_block"
    )
    return diagonal_tiles.union(
        points.join(candidates, [*block_keys, "place"]).select(*diagonal_tiles.columns)
    )


def _quantize_block(block: pa.Table) -> pa.Table:
    """Quantize a block's unit vectors to int8, recording the scale (``step``) and max ``error``."""
    vectors = to_normalized_matrix(block.sort_by("place")["embedding"])
    step = np.abs(vectors).max() / 127 or 1.0
    codes = np.rint(vectors / step).astype(np.int8)
    max_error = np.linalg.norm(vectors - codes * step, axis=1).max()
    metadata = block.drop_columns(["place", "embedding"])[:1]
    return with_columns(
        metadata, codes=[codes.tobytes()], step=[step], error=[max_error]
    )


def _find_candidate_matches(pair: pa.Table, columns: list[str]) -> pa.Table:
    """Return the row index (``place``) of each point that may have a match in the other block."""
    sketches = pair.to_pylist()
    left, right = (
        np.frombuffer(row["codes"], np.int8).reshape(-1, row["dimension"])
        * np.float32(row["step"])
        for row in sketches
    )
    left_error, right_error = (row["error"] for row in sketches)
    threshold = (
        sketches[0]["min_similarity"]
        - (left_error + right_error + left_error * right_error)
        - _TOLERANCE
    )
    left_mask = np.zeros(len(left), bool)
    right_mask = np.zeros(len(right), bool)
    for start in range(0, len(left), STRIP_ROWS):
        is_candidate = left[start : start + STRIP_ROWS] @ right.T >= threshold
        left_mask[start : start + STRIP_ROWS] = is_candidate.any(axis=1)
        right_mask |= is_candidate.any(axis=0)
    candidates = pair.select(columns).take(
        np.repeat([0, 1], [left_mask.sum(), right_mask.sum()])
    )
    return with_columns(
        candidates,
        place=np.append(np.flatnonzero(left_mask), np.flatnonzero(right_mask)),
    )
