"""Queries for the pattern table: work queues, writes and embedding similarity."""

from pyspark.sql import DataFrame, SparkSession

from firstsight.operators import patterns
from firstsight.plans import maintenance
from firstsight.queries.dataset import Dataset
from firstsight.similarity import clusters, pairs, search
from firstsight.sources.tables import PATTERNS, STORE_REQUESTS


def pending_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streams that have patterns pending for the daily job."""
    return patterns.pending_streams(Dataset(spark, folder).read(PATTERNS))


def pending_batch_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next batch of up to 500 patterns per stream and status, and report overflow."""
    return patterns.get_next_batch(Dataset(spark, folder).read(PATTERNS))


def pattern_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each stream's patterns by lifecycle status."""
    return patterns.count_by_status(Dataset(spark, folder).read(PATTERNS))


def pattern_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the upsert requests with last-write-wins semantics and return the pattern table."""
    data = Dataset(spark, folder)
    snapshot = maintenance.upsert_patterns(
        data.store(PATTERNS), data.read(STORE_REQUESTS), data.batch(STORE_REQUESTS)
    )
    return snapshot.read(PATTERNS).selectExpr(
        *patterns.PATTERN_KEY,
        "message",
        "sanitized_message",
        "captured_at",
        "status",
        "hex(embedding) AS embedding_hex",
        "cluster_id",
    )


def pattern_status_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the status updates and return the pattern table with an update count per row."""
    data = Dataset(spark, folder)
    requests = data.read(STORE_REQUESTS)
    snapshot = maintenance.update_pattern_statuses(
        data.store(PATTERNS), requests, data.batch(STORE_REQUESTS)
    )
    joined = snapshot.read(PATTERNS).join(
        patterns.collapse_status_updates(requests), patterns.PATTERN_KEY, "left"
    )
    return joined.selectExpr(
        *patterns.PATTERN_KEY,
        "status",
        "cluster_id",
        "hex(embedding) AS embedding_hex",
        "captured_at",
        "coalesce(updates, 0) AS updates",
    )


def store_request_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the request log and return each search's hits, reflecting only earlier writes."""
    data = Dataset(spark, folder)
    snapshot = maintenance.replay_store_requests(
        data.store(PATTERNS), data.read(STORE_REQUESTS), data.batch(STORE_REQUESTS)
    )
    return snapshot.read(maintenance.SEARCH_ANSWERS)


def embedding_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the valid stored embeddings and normalize them to unit vectors."""
    return patterns.normalize_embeddings(Dataset(spark, folder).scan(PATTERNS))


def similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find all pairs of embedded patterns within the clustering distance in each stream."""
    return pairs.find_pairs_within_streams(_read_embedded_patterns(spark, folder))


def similar_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate patterns across the whole store using locality-sensitive hashing."""
    return pairs.find_pairs_across_streams(
        _read_patterns_with_embeddings(spark, folder)
    )


def similar_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run an exact nearest-neighbor search over the stored patterns for each search request."""
    searches = search.parse_search_requests(Dataset(spark, folder).read(STORE_REQUESTS))
    return search.exact_search(_read_patterns_with_embeddings(spark, folder), searches)


def similar_search_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find approximate nearest neighbors per request, using a hash index to prune comparisons."""
    searches = search.parse_search_requests(Dataset(spark, folder).read(STORE_REQUESTS))
    hits = search.SearchIndex.build(
        _read_patterns_with_embeddings(spark, folder)
    ).search(searches)
    return hits.select("request_id", "pattern_id", "score", "rank")


def pattern_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run density-based clustering on each stream's embedded patterns with default settings."""
    return clusters.label_clusters(_read_embedded_patterns(spark, folder))


def pattern_clusters_dense(
    spark: SparkSession, folder: str, min_points: int = 4
) -> DataFrame:
    """Run DBSCAN with a stricter density threshold, labeling patterns as core, border or noise."""
    return clusters.run_dbscan(_read_embedded_patterns(spark, folder), min_points)


def pattern_clusters_global_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster similar patterns across all streams to find candidates for a shared rule."""
    return clusters.cluster_across_streams(
        _read_patterns_with_embeddings(spark, folder)
    )


def cluster_eps_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each stream's clusters across distance thresholds to help tune ``eps``."""
    return clusters.sweep_eps(_read_embedded_patterns(spark, folder))


def _read_embedded_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.filter_ready_to_cluster(Dataset(spark, folder).read(PATTERNS))


def _read_patterns_with_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.filter_valid_embeddings(Dataset(spark, folder).read(PATTERNS))
