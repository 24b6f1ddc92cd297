"""Top-k similarity search over stored patterns.

Each stored pattern is assigned to a ``bucket``, and a search is compared only with patterns in its
``buckets``. Exact search uses one bucket per embedding dimension; an index uses many small ones.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firstsight.functions.batches import group_indices_by_value, nonzero_indices
from firstsight.functions.vectors import (
    embedding_dimension,
    encode_vector,
    is_valid_embedding,
    is_valid_vector,
    to_normalized_matrix,
)
from firstsight.scale import MAX_BROADCAST_BYTES, aggregate, collect_if_small, lookup
from firstsight.session import materialize
from firstsight.similarity import tiles
from firstsight.similarity.hashing import HyperplaneLSH, choose_hash_bits
from firstsight.similarity.pairs import DEFAULT_RECALL, VECTOR_COLUMNS
from firstsight.similarity.tiles import BLOCK_ROWS, STRIP_ROWS, Tile
from firstsight.sources.files import Location

DEFAULT_TOP_K = 10
DEFAULT_MIN_SCORE = 0.85
# Scores within this tolerance are tied. Ties are broken by ascending pattern id.
TIE_TOLERANCE = 1e-12

HIT_DETAIL_COLUMNS = [
    "message",
    "sanitized_message",
    "captured_at",
    "status",
    "cluster_id",
]

INDEX_TABLES = 4
INDEX_BUCKET_ROWS = 1024

# Maximum buckets to push down as an IN filter, which lets Parquet skip the rest of an index.
_MAX_LISTED_BUCKETS = 1000
_KEY_SORT_ORDER = [("pattern_id", "ascending"), ("stream_id", "ascending")]
_MAX_STEP = 2**63 - 1
_HIT_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "top_k": pa.int32(),
        "pattern_id": pa.string(),
        "stream_id": pa.string(),
        "since": pa.int64(),
        "score": pa.float64(),
    }
)


def parse_search_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid search requests, deduplicated and with defaults applied."""
    searches = requests.filter("action = 'search'").filter(is_valid_vector("vector"))
    with_defaults = searches.selectExpr(
        "request_id",
        f"coalesce(top_k, {DEFAULT_TOP_K}) AS top_k",
        f"coalesce(min_score, {DEFAULT_MIN_SCORE}D) AS min_score",
        "vector",
        *keep,
    )
    valid_searches = with_defaults.filter(
        "top_k > 0 AND NOT isnan(min_score)"
    ).distinct()
    return valid_searches.withColumn("embedding", encode_vector("vector")).drop(
        "vector"
    )


def exact_search(
    patterns: DataFrame,
    searches: DataFrame,
    max_shipped_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each search's ``top_k`` patterns scoring at least ``min_score``, ranked from 1."""
    entries = patterns.select(
        *VECTOR_COLUMNS, embedding_dimension("embedding").alias("bucket")
    )
    searches = searches.withColumn("buckets", F.array(embedding_dimension("embedding")))
    return _rank_hits(
        _find_current_candidates(entries, searches, max_shipped_bytes)
    ).drop("since")


def search_as_of(
    versions: DataFrame,
    searches: DataFrame,
    max_shipped_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Run a point-in-time exact search over the versions valid at each search's ``step``.

    A version is valid from ``since`` (inclusive) to ``until`` (exclusive, or open-ended if null).
    Hits include its ``HIT_DETAIL_COLUMNS``. All searches run in one pass, regardless of their steps.
    """
    entries = versions.filter(is_valid_embedding("embedding")).select(
        *VECTOR_COLUMNS,
        embedding_dimension("embedding").alias("bucket"),
        "since",
        F.coalesce("until", F.lit(_MAX_STEP)).alias("until"),
    )
    searches = searches.withColumn("buckets", F.array(embedding_dimension("embedding")))
    hits = materialize(
        _rank_hits(_find_candidates(entries, searches, max_shipped_bytes))
    )
    join_keys = ["stream_id", "pattern_id", "since"]
    enriched = lookup(
        hits, versions.select(*join_keys, *HIT_DETAIL_COLUMNS), join_keys, "request_id"
    )
    return enriched.select(
        "request_id", "rank", "score", "stream_id", "pattern_id", *HIT_DETAIL_COLUMNS
    )


@dataclass(frozen=True)
class SearchIndex:
    """An LSH index that buckets patterns to reduce the number of comparisons per search."""

    planes: HyperplaneLSH
    entries: DataFrame

    @classmethod
    def build(
        cls, patterns: DataFrame, bucket_rows: int = INDEX_BUCKET_ROWS
    ) -> SearchIndex:
        """Index valid embeddings. Every search recomputes the hashes until the index is saved."""
        lsh = HyperplaneLSH(
            INDEX_TABLES, choose_hash_bits(patterns.count(), bucket_rows)
        )
        bucket = F.explode(lsh.buckets("embedding")).alias("bucket")
        return cls(
            lsh, patterns.select(*VECTOR_COLUMNS, bucket).sortWithinPartitions("bucket")
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> SearchIndex:
        lsh_json = (
            (Location(spark, location) / "planes.json")
            .require("search index")
            .read_text()
        )
        return cls(
            HyperplaneLSH(**json.loads(lsh_json)),
            spark.read.parquet(f"{location}/entries"),
        )

    def save(self, location: str) -> None:
        """Write the index to a new folder, sorted by bucket so that searches can skip files."""
        # Include the id in the range partitioning to spread a skewed bucket over several files.
        self.entries.orderBy("bucket", "pattern_id").write.parquet(
            f"{location}/entries"
        )
        folder = Location(self.entries.sparkSession, location)
        (folder / "planes.json").create(json.dumps(asdict(self.planes)))

    def search(
        self,
        searches: DataFrame,
        recall: float = DEFAULT_RECALL,
        max_shipped_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Approximate ``exact_search`` by comparing each search only with the buckets it probes.

        Scores are exact. A pattern at exactly ``min_score`` is found with probability ``recall``.
        """
        probes = self.planes.probes("embedding", "min_score", recall)
        searches = searches.withColumn("buckets", probes)
        hits = _find_current_candidates(self.entries, searches, max_shipped_bytes)
        deduplicated = aggregate(hits, hits.drop("score").columns, score="max(score)")
        return _rank_hits(deduplicated).drop("since")


def _find_current_candidates(
    entries: DataFrame, searches: DataFrame, max_shipped_bytes: int
) -> DataFrame:
    """Find candidates among unversioned entries, treating each as valid for every search."""
    entries = entries.selectExpr("*", "0L AS since", f"{_MAX_STEP} AS until")
    return _find_candidates(
        entries, searches.selectExpr("*", "0L AS step"), max_shipped_bytes
    )


def _find_candidates(
    entries: DataFrame, searches: DataFrame, max_shipped_bytes: int
) -> DataFrame:
    """Return each search's top-k hits within each task or tile.

    Searches that fit in ``max_shipped_bytes`` are broadcast, so the entries are scanned once
    without a shuffle. Otherwise both sides are partitioned into tiles of bounded size.
    """
    search_rows = collect_if_small(searches, max_shipped_bytes)
    if search_rows is None:
        return _tiled_search(entries, materialize(searches))
    return _broadcast_search(entries, search_rows)


def _broadcast_search(entries: DataFrame, search_rows: Sequence[Row]) -> DataFrame:
    searches = pa.Table.from_pylist(
        [row.asDict() | {"buckets": None} for row in search_rows]
    )
    searches_by_bucket = defaultdict(list)
    for search_idx, row in enumerate(search_rows):
        for bucket in row.buckets:
            searches_by_bucket[bucket].append(search_idx)

    def search_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for bucket, row_indices in group_indices_by_value(batch["bucket"]):
            if search_indices := searches_by_bucket.get(bucket):
                yield from _find_top_k_hits(
                    pa.table(batch.take(row_indices)), searches.take(search_indices)
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = _HIT_SCHEMA.empty_table()
        for batch in batches:
            top_hits = _merge_top_k_hits(
                pa.concat_tables([top_hits, *search_batch(batch)])
            )
        yield from top_hits.to_batches()

    if 0 < len(searches_by_bucket) <= _MAX_LISTED_BUCKETS:
        entries = entries.filter(
            f"bucket IN ({', '.join(map(str, searches_by_bucket))})"
        )
    return entries.mapInArrow(search_partition, from_arrow_schema(_HIT_SCHEMA))


def _tiled_search(entries: DataFrame, searches: DataFrame) -> DataFrame:
    """Search tile by tile. Each bucket is a ``settled`` cell, to skip pattern-to-pattern pairs."""
    pattern_points = entries.selectExpr("*", "pattern_id AS id", "false AS visitor")
    search_points = searches.selectExpr(
        "*", "explode(buckets) AS bucket", "string(request_id) AS id", "true AS visitor"
    )
    points = pattern_points.unionByName(
        search_points.drop("buckets"), allowMissingColumns=True
    )
    cell_points = points.withColumnRenamed("bucket", "cell").withColumn(
        "settled", F.lit(True)
    )

    def search_tile(tile: Tile) -> Iterator[pa.Table]:
        is_search = tile.column("visitor")
        if is_search.any() and not is_search.all():
            yield from _find_top_k_hits(
                tile.points.filter(~is_search), tile.points.filter(is_search)
            )

    tiled_points = tiles.partition_into_tiles(cell_points, [], BLOCK_ROWS)
    return tiles.scan(
        tiled_points, [], search_tile, from_arrow_schema(_HIT_SCHEMA).toDDL()
    )


def _find_top_k_hits(patterns: pa.Table, searches: pa.Table) -> Iterator[pa.Table]:
    """Yield each search's top-k hits. All embeddings must have the same dimension."""
    patterns = patterns.sort_by(_KEY_SORT_ORDER)
    pattern_vectors = to_normalized_matrix(patterns["embedding"])
    since = patterns["since"].to_numpy()
    until = patterns["until"].to_numpy()
    for start in range(0, len(searches), STRIP_ROWS):
        strip = searches.slice(start, STRIP_ROWS)
        scores = to_normalized_matrix(strip["embedding"]) @ pattern_vectors.T
        search_idx, pattern_idx = nonzero_indices(
            scores >= strip["min_score"].to_numpy()[:, None]
        )
        step = strip["step"].to_numpy()[search_idx]
        is_valid = (since[pattern_idx] <= step) & (step < until[pattern_idx])
        search_idx = search_idx[is_valid]
        pattern_idx = pattern_idx[is_valid]
        top_idx = _top_k_indices(
            search_idx,
            scores[search_idx, pattern_idx],
            pattern_idx,
            strip["top_k"].to_numpy()[search_idx],
        )
        search_idx = search_idx[top_idx]
        pattern_idx = pattern_idx[top_idx]
        requests = strip.select(["request_id", "top_k"]).take(search_idx)
        matches = patterns.select(["pattern_id", "stream_id", "since"]).take(
            pattern_idx
        )
        yield pa.table(
            [*requests.columns, *matches.columns, scores[search_idx, pattern_idx]],
            schema=_HIT_SCHEMA,
        )


def _merge_top_k_hits(hits: pa.Table) -> pa.Table:
    """Deduplicate hits and keep each search's top k. A pattern may occur once per hash table."""
    keys = [name for name in _HIT_SCHEMA.names if name != "score"]
    hits = (
        hits.group_by(keys)
        .aggregate([("score", "max")])
        .rename_columns({"score_max": "score"})
    )
    hits = hits.sort_by(_KEY_SORT_ORDER)
    columns = hits["request_id"], hits["score"], np.arange(len(hits)), hits["top_k"]
    return hits.take(_top_k_indices(*map(np.asarray, columns))).select(
        _HIT_SCHEMA.names
    )


def _top_k_indices(
    search_ids: np.ndarray, scores: np.ndarray, id_order: np.ndarray, top_k: np.ndarray
) -> np.ndarray:
    """Return the indices of each search's ``top_k`` hits, ordered by descending score, then id."""
    order = np.lexsort((-scores, search_ids))
    tie_group = np.cumsum(np.diff(scores[order], prepend=np.inf) < -TIE_TOLERANCE)
    order = order[np.lexsort((id_order[order], tie_group, search_ids[order]))]
    rank = np.arange(len(order)) - np.searchsorted(search_ids[order], search_ids[order])
    return order[rank < top_k[order]]


def _rank_hits(hits: DataFrame) -> DataFrame:
    """Merge per-task hits into each search's top k. Tied hits report their group's top score."""
    score_window = "OVER (PARTITION BY request_id ORDER BY score DESC)"
    tie_adjusted = hits.selectExpr(
        "*",
        f"if(lag(score) {score_window} - score <= {TIE_TOLERANCE}, null, score) AS opens_tier",
    ).withColumn("score", F.expr(f"min(opens_tier) {score_window}"))
    ranked = tie_adjusted.selectExpr(
        "*",
        """row_number() OVER (PARTITION BY request_id
                              ORDER BY score DESC, pattern_id, stream_id) AS rank""",
    )
    return ranked.filter("rank <= top_k").select(
        "request_id", "rank", "pattern_id", "stream_id", "score", "since"
    )
