"""Detect near-duplicate embeddings using binary quantization with confidence bounds.

1. Collapse exact duplicates, then encode each distinct vector as a binary code and a correction
   factor.
2. Bucket the codes by subsets of their bits, using enough LSH tables for similar codes to collide.
   Only the codes are replicated across tables, where a Hamming distance bound prunes nearly all
   pairs.
3. Join each vector only to the buckets where it first collides with a candidate. Estimate cosine
   similarity from the codes and factors, and recompute it in double precision for pairs whose
   confidence bound reaches the threshold.

A very large cluster of near-duplicates would still need a quadratic number of comparisons. Its
members lie in a ball small enough that every pair must match, so their links are counted directly
and they are compared only with vectors outside the ball.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.batches import (
    group_indices_by_value,
    nonzero_indices,
    with_columns,
)
from firstsight.llm.binary_codes import (
    BinaryEncoder,
    compute_buckets,
    hamming_distances,
)
from firstsight.llm.linking import (
    TILE_KEYS,
    deal_tiles,
    filter_by_ids,
    map_tiles,
    merge_stars,
)
from firstsight.llm.vectors import as_matrix, inner_products, is_valid_vector_row
from firstsight.scale import aggregate, lookup, union_by_name
from firstsight.session import materialize
from firstsight.similarity.components import merge_roots

_MIN_BUCKET_BITS = 4
# Balls are detected from a sample. Its size affects performance but never causes a missed link.
_SAMPLE_ROWS, _SAMPLED_PER_BALL = 1024, 16
_ROWS_PER_CHUNK = 64
# The false negative budget is split across LSH, the Hamming filter and the cosine estimate.
_NUM_FALSE_NEGATIVE_SOURCES = 3
_BUCKET_KEYS = ["dimension", "table", "bucket"]
_ENCODED_SCHEMA = "code array<long>, factor float, buckets array<long>, ball int"
_CANDIDATE_SCHEMA = (
    "id long, table int, bucket long, block long, low_block long, high_block long"
)
_LINK_SCHEMA = "id long, copy_key string, n_links long, root long"


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    risk: float = 1e-5,
    block_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns one row per input row, with ``n_links`` (the number of links to other rows),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that id is
    its own). Pairs below the threshold are never linked. A pair exactly at the threshold is missed
    with probability at most ``risk``, and more similar pairs are missed far less often.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite
    value, have no links and are kept. Vectors of different dimensions never link. Repeated rows
    count as duplicates, and rows that share an id belong to the same component. Other columns are
    ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < risk < 1):
        raise ValueError("threshold and risk must lie between 0 and 1.")
    hash_parts = (F.hex(F.xxhash64(F.lit(salt), "embedding")) for salt in (1, 2))
    keyed_df = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid_vector_row(), F.concat_ws("-", *hash_parts)).alias("copy_key"),
    )
    distinct_df = materialize(
        aggregate(
            keyed_df.filter("copy_key IS NOT NULL"),
            ["copy_key"],
            id="min(vec_id)",
            copies="count(*)",
            vector="first(embedding)",
        ).withColumns(
            {"dimension": F.size("vector"), "serial": F.monotonically_increasing_id()}
        )
    )
    n_distinct = distinct_df.count()
    # Limit the average bucket to a quarter of a block so that few buckets span multiple blocks.
    bucket_bits = max(_MIN_BUCKET_BITS, (4 * n_distinct // block_rows).bit_length())
    centroids = _estimate_ball_centroids(distinct_df, n_distinct, threshold)
    matcher = _Matcher(
        threshold,
        risk / _NUM_FALSE_NEGATIVE_SOURCES,
        bucket_bits,
        block_rows,
        seed,
        centroids,
    )
    schema = f"{distinct_df.drop('vector').schema.toDDL()}, {_ENCODED_SCHEMA}"
    encoded_df = materialize(distinct_df.mapInArrow(matcher.encode, schema))

    tile_links = map_tiles(
        _build_candidate_tiles(distinct_df, encoded_df, matcher),
        _BUCKET_KEYS,
        matcher.link,
        _LINK_SCHEMA,
    )
    duplicate_links = encoded_df.selectExpr(
        "id", "copy_key", "copies - 1 AS n_links", "id AS root"
    )
    link_dfs = [duplicate_links, _links_in_balls(encoded_df), tile_links]
    links = materialize(
        aggregate(
            union_by_name(link_dfs), ["id", "copy_key", "root"], n_links="sum(n_links)"
        )
    )

    link_stats = aggregate(links, ["id", "copy_key"], n_links="sum(n_links)")
    link_stats = materialize(link_stats.join(merge_stars(links), "id"))
    return (
        lookup(
            materialize(keyed_df.drop("embedding")),
            link_stats,
            ["copy_key"],
            "vec_id",
            "left",
        )
        .withColumn("component_id", F.coalesce("component", "vec_id"))
        .selectExpr("vec_id", "coalesce(n_links, 0) AS n_links", "component_id")
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _build_candidate_tiles(
    distinct_df: DataFrame, encoded_df: DataFrame, matcher: _Matcher
) -> DataFrame:
    """Compare codes in every LSH table, then join full vectors only to the candidate rows."""
    members = encoded_df.selectExpr(
        "serial AS id",
        "dimension",
        "code",
        "ball",
        "posexplode(buckets) AS (table, bucket)",
    ).withColumn("weight", F.lit(1))
    tiles = deal_tiles(members, _BUCKET_KEYS, F.col("ball"), matcher.block_rows)
    candidates = map_tiles(tiles, _BUCKET_KEYS, matcher.screen, _CANDIDATE_SCHEMA)
    candidates = materialize(candidates.withColumnRenamed("id", "serial"))
    candidate_ids = candidates.select("serial").distinct()
    vectors = filter_by_ids(distinct_df.select("serial", "vector"), candidate_ids)
    return candidates.join(encoded_df.drop("buckets"), "serial").join(vectors, "serial")


@dataclass
class _Matcher:
    """Executor-side logic for encoding vectors and for filtering and verifying pairs in a tile."""

    threshold: float
    risk: float
    bucket_bits: int
    block_rows: int
    seed: int
    centres: dict[int, np.ndarray]
    _schemes: dict[int, tuple[BinaryEncoder, np.ndarray]] = field(default_factory=dict)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension, indices in group_indices_by_value(batch["dimension"]):
                rows = pa.table(batch.take(indices))
                unit_vectors = _normalize_rows(as_matrix(rows["vector"]))
                encoder, tables = self._scheme(dimension)
                codes, factors = encoder.encode(unit_vectors)
                yield from with_columns(
                    rows.drop_columns("vector"),
                    code=list(codes),
                    factor=factors,
                    buckets=list(compute_buckets(codes, tables)),
                    ball=self._balls(unit_vectors),
                ).to_batches()

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the tile's rows that belong to a pair within the Hamming distance bound."""
        encoder, _ = self._scheme(tile["dimension"][0].as_py())
        codes = as_matrix(tile["code"], np.int64)
        max_distance = encoder.most_differing_bits(self.threshold, self.risk)

        def is_candidate_pair(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            return hamming_distances(codes[rows], codes[columns]) <= max_distance

        is_candidate = np.zeros(len(tile), bool)
        for left, right in self._own_pairs(tile, is_candidate_pair):
            is_candidate[left] = is_candidate[right] = True
        return tile.select(["id", "table", "bucket", "block", *TILE_KEYS]).filter(
            is_candidate
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return the tile's linked rows with their link counts and minimum connected id."""
        vectors = as_matrix(tile["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        copy_counts = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in self._undecided_pairs(tile, vectors / norms[:, None]):
            cosines = inner_products(vectors, left, vectors, right) / (
                norms[left] * norms[right]
            )
            left = left[cosines >= self.threshold]
            right = right[cosines >= self.threshold]
            np.add.at(n_links, left, copy_counts[right])
            np.add.at(n_links, right, copy_counts[left])
            merge_roots(roots, left, right)
        star_edges = with_columns(tile, n_links=n_links, root=tile["id"].take(roots))
        return star_edges.select(["id", "copy_key", "n_links", "root"]).filter(
            n_links > 0
        )

    def _undecided_pairs(
        self, tile: pa.Table, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return the tile's pairs whose upper cosine confidence bound reaches the threshold."""
        encoder, _ = self._scheme(unit_vectors.shape[1])
        factors = tile["factor"].to_numpy()
        rotated = encoder.rotate(unit_vectors)
        decoded = encoder.decode(as_matrix(tile["code"], np.int64), factors)
        min_estimates = encoder.least_estimates(factors, self.threshold, self.risk)

        def is_candidate_pair(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            return decoded[rows] @ rotated[columns].T >= min_estimates[rows, None]

        return self._own_pairs(tile, is_candidate_pair)

    def _own_pairs(
        self,
        tile: pa.Table,
        is_candidate_pair: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each candidate pair once, unless it shares a ball or an earlier table's bucket."""
        blocks = tile["block"].to_numpy()
        low_rows, high_rows = (
            np.flatnonzero(blocks == tile[key][0].as_py()) for key in TILE_KEYS
        )
        same_block = np.array_equal(low_rows, high_rows)

        _, tables = self._scheme(tile["dimension"][0].as_py())
        earlier_buckets = compute_buckets(
            as_matrix(tile["code"], np.int64), tables[: tile["table"][0].as_py()]
        )
        ball_ids = tile["ball"].fill_null(-1).to_numpy()
        exclusion_keys = [
            np.where(ball_ids < 0, -1 - np.arange(len(tile)), ball_ids),
            *earlier_buckets.T,
        ]
        for start in range(0, len(low_rows), _ROWS_PER_CHUNK):
            left_rows = low_rows[start : start + _ROWS_PER_CHUNK]
            right_rows = high_rows[start if same_block else 0 :]
            rows, columns = nonzero_indices(is_candidate_pair(left_rows, right_rows))
            dedup_mask = (rows < columns) | (not same_block)
            left = left_rows[rows[dedup_mask]]
            right = right_rows[columns[dedup_mask]]
            for group_ids in exclusion_keys:
                if not len(left):
                    break
                groups_differ = group_ids[left] != group_ids[right]
                left = left[groups_differ]
                right = right[groups_differ]
            yield left, right

    def _scheme(self, dimension: int) -> tuple[BinaryEncoder, np.ndarray]:
        """Return a dimension's cached encoder and LSH tables, which are identical across tasks."""
        if dimension not in self._schemes:
            encoder = BinaryEncoder(dimension, self.seed)
            tables = encoder.hash_tables(self.bucket_bits, self.threshold, self.risk)
            self._schemes[dimension] = encoder, tables
        return self._schemes[dimension]

    def _balls(self, unit_vectors: np.ndarray) -> pa.Array:
        """Assign each vector the first centroid within half the threshold angle, or null."""
        centroids = self.centres.get(unit_vectors.shape[1])
        if centroids is None:
            return pa.nulls(len(unit_vectors), pa.int32())
        in_ball = (
            unit_vectors @ centroids.T >= math.sqrt((1 + self.threshold) / 2) + 1e-9
        )
        return pa.array(in_ball.argmax(axis=1), pa.int32(), mask=~in_ball.any(axis=1))


def _estimate_ball_centroids(
    distinct_df: DataFrame, n_rows: int, threshold: float
) -> dict[int, np.ndarray]:
    """Return the normalized centroids of large clusters in a sample, keyed by dimension."""
    sampled_df = distinct_df.filter(
        f"pmod(xxhash64(copy_key), {max(n_rows, 1)}) < {_SAMPLE_ROWS}"
    )
    sample = (
        sampled_df.orderBy("copy_key")
        .limit(_SAMPLE_ROWS)
        .select("dimension", "vector")
        .toArrow()
    )
    centroids = {}
    for dimension, indices in group_indices_by_value(
        sample["dimension"].combine_chunks()
    ):
        unit_vectors = _normalize_rows(as_matrix(sample["vector"].take(indices)))
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        cluster_means = []
        while (
            in_cluster := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= _SAMPLED_PER_BALL:
            cluster_means.append(unit_vectors[in_cluster].mean(axis=0))
            adjacency[:, in_cluster] = False
        if cluster_means:
            centroids[dimension] = _normalize_rows(np.array(cluster_means))
    return centroids


def _links_in_balls(encoded_df: DataFrame) -> DataFrame:
    ball_keys = ["dimension", "ball"]
    members = encoded_df.filter("ball IS NOT NULL").select(
        *ball_keys, "id", "copy_key", "copies"
    )
    ball_stats = aggregate(members, ball_keys, total="sum(copies)", root="min(id)")
    # Safe to broadcast: the sample yields at most 64 balls.
    joined_df = members.join(F.broadcast(ball_stats), ball_keys)
    return joined_df.selectExpr("id", "copy_key", "total - copies AS n_links", "root")


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
