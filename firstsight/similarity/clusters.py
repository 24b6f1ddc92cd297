"""Density-based clustering (DBSCAN) by cosine distance, for any number of patterns.

All functions expect patterns with valid embeddings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.batches import with_columns
from firstsight.scale import aggregate, lookup, union_by_name, with_row_number
from firstsight.session import materialize
from firstsight.similarity import tiles
from firstsight.similarity.components import connected_components
from firstsight.similarity.density import find_dbscan_roots
from firstsight.similarity.linking import find_connected_groups
from firstsight.similarity.pairs import (
    BUCKET_ROWS,
    BUCKET_SCOPE,
    DEFAULT_EPS,
    DEFAULT_RECALL,
    STREAM_SCOPE,
    VECTOR_COLUMNS,
    as_points,
    assign_lsh_buckets,
)
from firstsight.similarity.tiles import BLOCK_ROWS, Tile

NOISE_LABEL = -1
DEFAULT_MIN_POINTS = 2
SWEEP_PERCENTS = (5, 10, 15, 20, 25)


def with_clusters(
    patterns: DataFrame,
    eps: float = DEFAULT_EPS,
    min_points: int = DEFAULT_MIN_POINTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster patterns within each stream and add ``first_member`` and ``cluster_size``.

    Both are null for noise. With the default ``min_points`` of 2, clusters are connected components
    of two or more patterns linked within ``eps``, so neighbour counting is skipped.
    """
    if min_points != DEFAULT_MIN_POINTS:
        return _with_cluster_stats(
            patterns, find_dbscan_roots(patterns, min_points, eps, block_rows)
        )
    groups = find_connected_groups(
        as_points(patterns, eps), STREAM_SCOPE, block_rows, patterns.columns
    )
    return groups.selectExpr(
        *patterns.columns,
        "if(members > 1, root, null) AS first_member",
        "if(members > 1, members, null) AS cluster_size",
    )


def with_hashed_clusters(
    patterns: DataFrame,
    eps: float = DEFAULT_EPS,
    recall: float = DEFAULT_RECALL,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Approximate ``with_clusters`` when many unrelated patterns make it too expensive.

    Edges are found with LSH regardless of stream size. Missed edges may split a cluster, but
    distinct clusters are never merged.
    """
    roots = _find_roots_with_lsh(patterns, ["stream_id"], eps, recall, bucket_rows)
    return _with_cluster_stats(patterns, roots)


def label_clusters(
    patterns: DataFrame, eps: float = DEFAULT_EPS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Like ``with_clusters``, with each stream's clusters numbered from 0 and noise labelled -1."""
    clustered = with_clusters(
        patterns.select(*VECTOR_COLUMNS), eps, block_rows=block_rows
    )
    labelled = _with_labels(
        clustered.withColumnRenamed("first_member", "root").drop("embedding")
    )
    return labelled.select("pattern_id", "stream_id", "label", "cluster_size")


def run_dbscan(
    patterns: DataFrame,
    min_points: int,
    eps: float = DEFAULT_EPS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run DBSCAN per stream and return each pattern's ``neighbours`` count, ``role`` and ``label``.

    A core pattern has at least ``min_points`` patterns within ``eps``, including itself. Connected
    core patterns form a cluster. A border pattern takes the lowest label among its core neighbours.
    """
    return _with_labels(
        find_dbscan_roots(patterns, min_points, eps, block_rows)
    ).selectExpr(
        "pattern_id",
        "stream_id",
        "neighbours",
        "CASE WHEN is_core THEN 'core' WHEN root IS NULL THEN 'noise' ELSE 'border' END AS role",
        "label",
    )


def sweep_eps(
    patterns: DataFrame,
    eps_percents: Sequence[int] = SWEEP_PERCENTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Summarize the clustering for each stream and ``eps`` value, given in percent.

    Returns the cluster count, the clustered and noise pattern counts, and the largest cluster size.
    Each stream is compared once, at the largest ``eps``. In large streams, smaller values are then
    evaluated only within the resulting clusters, since they can split but never merge them.
    """
    points = as_points(patterns.select(*VECTOR_COLUMNS), max(eps_percents) / 100)
    small_streams, large_streams = tiles.split_by_size(points, STREAM_SCOPE, block_rows)
    sizes = [_cluster_sizes_by_eps(small_streams, STREAM_SCOPE, eps_percents)]
    if large_streams is not None:
        sizes += _cluster_sizes_in_large_streams(
            large_streams, eps_percents, block_rows
        )
    return aggregate(
        union_by_name(sizes),
        ["stream_id", "eps_percent"],
        clusters="count_if(members > 1)",
        clustered="sum(if(members > 1, members, 0))",
        noise="count_if(members = 1)",
        largest="max(if(members > 1, members, 0))",
    )


def cluster_across_streams(
    patterns: DataFrame,
    eps: float = DEFAULT_EPS,
    recall: float = DEFAULT_RECALL,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Find connected components across all streams, using LSH to find edges.

    There are no false-positive edges, so a component may be split but distinct components are never
    merged. ``group_id`` is the component's minimum pattern id.
    """
    roots = _find_roots_with_lsh(patterns, [], eps, recall, bucket_rows)
    members = materialize(
        patterns.join(roots, "pattern_id", "left").selectExpr(
            "pattern_id", "stream_id", "coalesce(root, pattern_id) AS group_id"
        )
    )
    group_stats = aggregate(
        members,
        ["group_id"],
        group_size="count(*)",
        group_streams="count(DISTINCT stream_id)",
    )
    return lookup(members, group_stats, ["group_id"], "pattern_id").select(
        *members.columns, "group_size", "group_streams"
    )


def _cluster_sizes_by_eps(
    small_scopes: DataFrame, scope: Sequence[str], eps_percents: Sequence[int]
) -> DataFrame:
    """Return component sizes (``members``) per ``eps_percent`` for scopes that fit in one tile."""

    def compute_sizes(tile: Tile) -> Iterator[pa.Table]:
        roots_by_eps = tile.components_at(
            [1 - percent / 100 for percent in eps_percents]
        )
        sizes_by_eps = [
            np.unique(roots, return_counts=True)[1] for roots in roots_by_eps
        ]
        eps_values = np.repeat(eps_percents, [len(sizes) for sizes in sizes_by_eps])
        streams = tile.points.select(["stream_id"]).take(np.zeros_like(eps_values))
        yield with_columns(
            streams, eps_percent=eps_values, members=np.concatenate(sizes_by_eps)
        )

    return tiles.scan(
        small_scopes,
        scope,
        compute_sizes,
        "stream_id string, eps_percent int, members bigint",
    )


def _cluster_sizes_in_large_streams(
    points: DataFrame, eps_percents: Sequence[int], block_rows: int
) -> Iterator[DataFrame]:
    """Yield component sizes per ``eps_percent`` for streams that span multiple tiles.

    Only clusters larger than a tile are recomputed separately for each ``eps``.
    """
    max_eps_groups = materialize(
        find_connected_groups(points, STREAM_SCOPE, block_rows, points.columns)
    )
    max_eps_groups = max_eps_groups.withColumnRenamed("root", "cluster")
    eps_column = F.explode(F.lit(list(eps_percents))).alias("eps_percent")
    yield max_eps_groups.filter("members = 1").select(
        "stream_id", eps_column, "members"
    )

    scope = [*STREAM_SCOPE, "cluster"]
    small_clusters, large_clusters = tiles.split_by_size(
        max_eps_groups.filter("members > 1"), scope, block_rows
    )
    yield _cluster_sizes_by_eps(small_clusters, scope, eps_percents)
    if large_clusters is not None:
        sweep_points = as_points(
            large_clusters.select(*VECTOR_COLUMNS, eps_column),
            F.col("eps_percent") / 100,
        )
        sweep_keys = ["stream_id", "eps_percent"]
        groups = find_connected_groups(
            sweep_points,
            [*STREAM_SCOPE, "eps_percent"],
            block_rows,
            [*sweep_keys, "id"],
        )
        yield groups.filter("id = root").select(*sweep_keys, "members")


def _find_roots_with_lsh(
    patterns: DataFrame,
    group_keys: Sequence[str],
    eps: float,
    recall: float,
    bucket_rows: int,
) -> DataFrame:
    """Return patterns linked in any LSH bucket, with their component's minimum id as ``root``."""
    points = as_points(
        patterns.select("pattern_id", "embedding", *group_keys), eps
    ).drop("pattern_id")
    hashed = assign_lsh_buckets(points, eps, recall, bucket_rows).drop(
        "earlier_buckets"
    )
    graph_keys = [*group_keys, "dimension"]
    edges = find_connected_groups(
        hashed, [*group_keys, *BUCKET_SCOPE], BLOCK_ROWS, [*graph_keys, "id"]
    )
    roots = connected_components(edges.filter("id != root"), graph_keys)
    return roots.withColumnRenamed("id", "pattern_id")


def _with_cluster_stats(patterns: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``first_member`` and ``cluster_size``, which are null for patterns without a root."""
    cluster_keys = ["stream_id", "root"]
    members = materialize(assignments.select("pattern_id", *cluster_keys).dropna())
    stats = aggregate(
        members, cluster_keys, first_member="min(pattern_id)", cluster_size="count(*)"
    )
    members_with_stats = lookup(members, stats, cluster_keys, "pattern_id").drop("root")
    return patterns.join(members_with_stats, ["pattern_id", "stream_id"], "left")


def _with_labels(assignments: DataFrame) -> DataFrame:
    """Number each stream's roots from 0 and assign each pattern the ``label`` of its root."""
    members = materialize(assignments)
    roots = members.filter("pattern_id = root").select("stream_id", "root")
    numbered = with_row_number(roots, ["stream_id"], ["root"], "place")
    labels = numbered.selectExpr("stream_id", "root", "int(place - 1) AS label")
    labelled = lookup(members, labels, ["stream_id", "root"], "pattern_id", "left")
    return labelled.fillna(NOISE_LABEL, ["label"])
