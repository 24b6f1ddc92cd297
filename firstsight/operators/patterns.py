"""Pattern table operations: tracking new patterns through capture, embedding and rule creation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstsight.functions.text import truncate, null_to_empty, deterministic_id
from firstsight.functions.vectors import (
    decode_embedding,
    encode_vector,
    is_valid_embedding,
    is_valid_vector,
    l2_norm,
    normalize_vector,
)
from firstsight.scale import aggregate, top_n_per_group, with_row_number
from firstsight.session import materialize

UNPROCESSED = "UNPROCESSED"
EMBEDDED = "EMBEDDED"
PROCESSED = "PROCESSED"

UPSERT = "upsert"
UPDATE_STATUS = "update_status"

FETCH_LIMIT = 500

PATTERN_KEY = ["stream_id", "pattern_id"]
_REQUEST_ORDER = "struct(requested_at, request_id)"
_STEPS_PER_STRETCH = 1 << 16


def capture_new_patterns(new_sightings: DataFrame) -> DataFrame:
    """Create one unprocessed pattern per new sighting, in the log group where it first appeared.

    The ID is derived from the fingerprint and first-seen time, so reruns produce the same rows.
    """
    return new_sightings.select(
        "fingerprint",
        deterministic_id("fingerprint", F.unix_micros("first_seen")).alias(
            "pattern_id"
        ),
        F.col("log_group").alias("stream_id"),
        F.col("sample_message").alias("message"),
        "sanitized_message",
        F.col("first_seen").alias("captured_at"),
        F.lit(UNPROCESSED).alias("status"),
    )


def filter_by_status(patterns: DataFrame, *statuses: str) -> DataFrame:
    return patterns.filter(F.col("status").isin(*statuses))


def filter_valid_embeddings(patterns: DataFrame) -> DataFrame:
    return patterns.filter(is_valid_embedding("embedding"))


def filter_ready_to_cluster(patterns: DataFrame) -> DataFrame:
    return filter_valid_embeddings(filter_by_status(patterns, EMBEDDED))


def normalize_embeddings(patterns: DataFrame) -> DataFrame:
    """Return the dimension, L2 norm and unit vector of each valid embedding."""
    decoded = filter_valid_embeddings(patterns).withColumn(
        "vector", decode_embedding("embedding")
    )
    return decoded.withColumn("norm", l2_norm("vector")).select(
        "pattern_id",
        F.size("vector").alias("dimension"),
        "norm",
        normalize_vector("vector", "norm").alias("unit_vector"),
    )


def pending_streams(patterns: DataFrame) -> DataFrame:
    """Return the streams with patterns pending embedding, ranked by stream ID."""
    counts = aggregate(
        filter_by_status(patterns, UNPROCESSED), ["stream_id"], pending="count(*)"
    )
    return with_row_number(counts, [], ["stream_id"], "rank").selectExpr(
        "stream_id", "rank", "pending", "group_rows AS total_streams"
    )


def get_next_batch(patterns: DataFrame, limit: int = FETCH_LIMIT) -> DataFrame:
    """Return the first ``limit`` pending patterns per stream and status, and the overflow count."""
    queue_keys = ["stream_id", "status"]
    pending = filter_by_status(patterns, UNPROCESSED, EMBEDDED).select(
        "pattern_id", *queue_keys
    )
    backlog = aggregate(
        pending, queue_keys, overflow=f"greatest(count(*) - {limit}, 0)"
    )
    batch = top_n_per_group(pending, queue_keys, ["pattern_id"], limit, "batch_pos")
    return batch.join(backlog, queue_keys).select(*batch.columns, "overflow")


def count_by_status(patterns: DataFrame) -> DataFrame:
    """Count patterns by status per stream. ``stuck`` counts embedded ones with no valid vector."""
    return aggregate(
        patterns.withColumn("usable", is_valid_embedding("embedding")),
        ["stream_id"],
        unprocessed=f"count_if(status = '{UNPROCESSED}')",
        embedded=f"count_if(status = '{EMBEDDED}')",
        processed=f"count_if(status = '{PROCESSED}')",
        other_status=f"count_if(status NOT IN ('{UNPROCESSED}', '{EMBEDDED}', '{PROCESSED}'))",
        stuck=f"count_if(status = '{EMBEDDED}' AND NOT usable)",
        clusters="count(DISTINCT cluster_id)",
        oldest_waiting=f"min(if(status IN ('{UNPROCESSED}', '{EMBEDDED}'), captured_at, null))",
    )


def get_rejected_requests(requests: DataFrame, action: str) -> DataFrame:
    """Return the distinct invalid write requests for ``action``, with a rejection ``reason``."""
    validated = requests.filter(F.col("action") == action).withColumn(
        "reason", _rejection_reason()
    )
    return validated.filter("reason IS NOT NULL").distinct()


def build_upsert_rows(requests: DataFrame) -> DataFrame:
    """Build an unprocessed pattern row from the latest valid upsert request for each key."""
    payload = "struct(message, sanitized_message, requested_at, vector)"
    latest = aggregate(
        _filter_valid_requests(requests, UPSERT),
        PATTERN_KEY,
        request=f"max_by({payload}, {_REQUEST_ORDER})",
    )
    return latest.select(
        *PATTERN_KEY,
        truncate(null_to_empty("request.message")).alias("message"),
        truncate(null_to_empty("request.sanitized_message")).alias("sanitized_message"),
        F.col("request.requested_at").alias("captured_at"),
        F.lit(UNPROCESSED).alias("status"),
        encode_vector("request.vector").alias("embedding"),
    )


def collapse_status_updates(requests: DataFrame) -> DataFrame:
    """Merge each key's status updates, keeping the latest value provided for each attribute."""
    return aggregate(
        _filter_valid_requests(requests, UPDATE_STATUS).withColumn(
            "usable", is_valid_vector("vector")
        ),
        PATTERN_KEY,
        new_status=f"max_by(status, {_REQUEST_ORDER})",
        new_cluster=f"max_by(cluster_id, if(cluster_id IS NULL, null, {_REQUEST_ORDER}))",
        new_vector=f"max_by(vector, if(usable, {_REQUEST_ORDER}, null))",
        updates="count(DISTINCT request_id)",
    )


def build_status_update_rows(patterns: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the pattern rows changed by status updates, creating rows for keys not in the table."""
    columns = {
        "status": F.col("new_status"),
        "cluster_id": F.coalesce("new_cluster", "cluster_id"),
        "embedding": F.coalesce(encode_vector("new_vector"), "embedding"),
    }
    updated = (
        collapse_status_updates(requests)
        .join(patterns, PATTERN_KEY, "left")
        .withColumns(columns)
    )
    return updated.select(*patterns.columns)


def sequence_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and assign a 1-based ``step`` in chronological order."""
    ordered = with_row_number(
        requests.distinct(), [], ["requested_at", "request_id"], "step"
    )
    return ordered.drop("group_rows")


def build_row_versions(patterns: DataFrame, requests: DataFrame) -> DataFrame:
    """Build every version of the written rows, each valid from step ``since`` up to ``until``.

    ``requests`` must already have a ``step``. Existing rows are valid from step 0, and a key's
    latest version has a null ``until``. Each write sets some fields and the rest are forward-filled.
    One window fills within a bucket of steps (``stretch``) and another across buckets, so a hot key
    cannot overload a single task.
    """
    fields = ["texts", "cluster", "bytes"]
    writes = _filter_valid_requests(requests, UPSERT).union(
        _filter_valid_requests(requests, UPDATE_STATUS)
    )
    is_upsert = F.col("action") == UPSERT
    texts = [
        truncate(null_to_empty(name)).alias(name)
        for name in ("message", "sanitized_message")
    ]
    cluster_id = F.when(~is_upsert, F.col("cluster_id")).alias("cluster_id")
    updates = writes.select(
        *PATTERN_KEY,
        "step",
        F.when(is_upsert, UNPROCESSED).otherwise(F.col("status")).alias("status"),
        F.when(
            is_upsert, F.struct(*texts, F.expr("requested_at AS captured_at"))
        ).alias("texts"),
        F.when(is_upsert | F.isnotnull("cluster_id"), F.struct(cluster_id)).alias(
            "cluster"
        ),
        encode_vector(F.when(is_valid_vector("vector"), F.col("vector"))).alias(
            "bytes"
        ),
    )
    existing = patterns.join(
        writes.select(*PATTERN_KEY).distinct(), PATTERN_KEY, "left_semi"
    ).selectExpr(
        *PATTERN_KEY,
        "0",
        "status",
        "struct(message, sanitized_message, captured_at)",
        "struct(cluster_id)",
        "embedding",
    )
    changelog = materialize(updates.union(existing))
    changelog = changelog.withColumn(
        "stretch", F.expr(f"step DIV {_STEPS_PER_STRETCH}")
    )

    latest_aggs = {
        field: f"max_by({field}, if({field} IS NULL, null, step))" for field in fields
    }
    across_buckets = f"OVER (PARTITION BY {', '.join(PATTERN_KEY)} ORDER BY stretch"
    preceding_buckets = (
        f"{across_buckets} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    boundaries = aggregate(
        changelog, [*PATTERN_KEY, "stretch"], first_step="min(step)", **latest_aggs
    ).selectExpr(
        *PATTERN_KEY,
        "stretch",
        f"lead(first_step) {across_buckets}) AS next_step",
        *(
            f"last({field}, true) {preceding_buckets} AS earlier_{field}"
            for field in fields
        ),
    )
    within_bucket = (
        f"OVER (PARTITION BY {', '.join(PATTERN_KEY)}, stretch ORDER BY step)"
    )
    versions = changelog.join(boundaries, [*PATTERN_KEY, "stretch"]).selectExpr(
        *PATTERN_KEY,
        "status",
        "step AS since",
        f"coalesce(lead(step) {within_bucket}, next_step) AS until",
        *(
            f"coalesce(last({field}, true) {within_bucket}, earlier_{field}) AS {field}"
            for field in fields
        ),
    )
    columns = ["texts.*", "status", "bytes AS embedding", "cluster.*", "since", "until"]
    return versions.selectExpr(*PATTERN_KEY, *columns)


def _filter_valid_requests(requests: DataFrame, action: str) -> DataFrame:
    return requests.filter((F.col("action") == action) & _rejection_reason().isNull())


def _rejection_reason() -> Column:
    return (
        F.when(F.expr("stream_id IS NULL OR pattern_id IS NULL"), "missing_key")
        .when(
            F.expr(f"action = '{UPDATE_STATUS}' AND status IS NULL"), "missing_status"
        )
        .when(
            F.expr(f"action = '{UPSERT}'") & ~is_valid_vector("vector"),
            "unusable_vector",
        )
    )
