"""Similarity self-joins on pattern embeddings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstsight.functions.vectors import embedding_dimension
from firstsight.session import materialize
from firstsight.similarity.cells import build_tiles
from firstsight.similarity.hashing import CrossPolytopeLSH, choose_hash_bits
from firstsight.similarity.tiles import BLOCK_ROWS, Tile, scan

# Maximum cosine distance at which two patterns are considered similar.
DEFAULT_EPS = 0.15
DEFAULT_RECALL = 0.99
BUCKET_ROWS = 4096

VECTOR_COLUMNS = ["pattern_id", "stream_id", "embedding"]
STREAM_SCOPE = ["stream_id", "dimension", "min_similarity"]
BUCKET_SCOPE = ["bucket", "dimension", "min_similarity"]

_PAIR_BATCH_SIZE = 1 << 16
_PAIR_SCHEMA = "pattern_a string, pattern_b string, stream_a string, stream_b string, similarity double"


def find_pairs_within_streams(
    patterns: DataFrame, eps: float = DEFAULT_EPS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return all same-stream pattern pairs within distance ``eps``. Embeddings must be valid."""
    pairs = _find_pairs(_prepare_points(patterns, eps), STREAM_SCOPE, block_rows)
    return pairs.selectExpr(
        "pattern_a", "pattern_b", "stream_a AS stream_id", "similarity"
    )


def find_pairs_across_streams(
    patterns: DataFrame,
    eps: float = DEFAULT_EPS,
    recall: float = DEFAULT_RECALL,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Find pattern pairs within distance ``eps`` across all streams using LSH.

    Only patterns that share a bucket are compared. There are no false positives or duplicates.
    A pair at exactly ``eps`` is found with probability ``recall``, approaching 1 for closer pairs.
    """
    points = assign_lsh_buckets(
        _prepare_points(patterns, eps), eps, recall, bucket_rows
    )
    return _find_pairs(points, BUCKET_SCOPE, BLOCK_ROWS).selectExpr(
        "pattern_a", "pattern_b", "similarity", "stream_a = stream_b AS same_stream"
    )


def as_points(patterns: DataFrame, eps: float | Column) -> DataFrame:
    """Add the ``id``, ``dimension`` and ``min_similarity`` columns used by similarity joins."""
    return patterns.withColumns(
        {
            "id": F.col("pattern_id"),
            "dimension": embedding_dimension("embedding"),
            "min_similarity": F.lit(1.0 - eps),
        }
    )


def assign_lsh_buckets(
    points: DataFrame, eps: float, recall: float, bucket_rows: int
) -> DataFrame:
    """Explode each point to one row per hash table, with its ``bucket`` and ``earlier_buckets``.

    The number of hash bits scales with the row count, so bucket size is stable as the input grows.
    """
    lsh = CrossPolytopeLSH.for_recall(
        choose_hash_bits(points.count(), bucket_rows), 1 - eps, recall
    )
    hashed = materialize(points.withColumn("buckets", lsh.buckets("embedding")))
    return hashed.selectExpr(
        "*", "posexplode(buckets) AS (tables_before, bucket)"
    ).selectExpr(
        *points.columns, "bucket", "slice(buckets, 1, tables_before) AS earlier_buckets"
    )


def _prepare_points(patterns: DataFrame, eps: float) -> DataFrame:
    return as_points(patterns.select(*VECTOR_COLUMNS), eps).drop("pattern_id")


def _find_pairs(points: DataFrame, scope: Sequence[str], block_rows: int) -> DataFrame:
    return scan(
        build_tiles(points, scope, block_rows), scope, _list_pairs, _PAIR_SCHEMA
    )


def _list_pairs(tile: Tile) -> Iterator[pa.Table]:
    """Yield matching pairs, each only from its first shared bucket to avoid a ``distinct``."""
    ids = tile.points["id"]
    streams = tile.points["stream_id"]
    earlier_tables = []
    if "earlier_buckets" in tile.points.column_names:
        flat_buckets = pc.list_flatten(tile.points["earlier_buckets"]).to_numpy()
        earlier_tables = flat_buckets.reshape(len(ids), -1).T
    for left, right, similarity in tile.matches():
        pair_indices = np.flatnonzero(left != right)
        for buckets in earlier_tables:
            pair_indices = pair_indices[
                buckets[left[pair_indices]] != buckets[right[pair_indices]]
            ]
        for start in range(0, len(pair_indices), _PAIR_BATCH_SIZE):
            batch_indices = pair_indices[start : start + _PAIR_BATCH_SIZE]
            yield pa.table(
                {
                    "pattern_a": ids.take(left[batch_indices]),
                    "pattern_b": ids.take(right[batch_indices]),
                    "stream_a": streams.take(left[batch_indices]),
                    "stream_b": streams.take(right[batch_indices]),
                    "similarity": similarity[batch_indices],
                }
            )
