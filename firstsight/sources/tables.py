"""Declared schemas of the input tables, and their batch and stream readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firstsight.sources.files import Location


@dataclass(frozen=True)
class Table:
    """A table's name and DDL schema.

    In a store, rows are upserted by ``key``. A row with a null in the ``required`` column is a
    tombstone: it deletes the existing row with that key.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    format: str = "parquet"
    required: str | None = None

    def read(self, spark: SparkSession, *paths: str, **options: str) -> DataFrame:
        """Read the given files or folders, or return an empty DataFrame if no paths are given."""
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.load(
            list(paths), self.format, self.schema, mode="FAILFAST", **options
        )

    def read_existing(self, spark: SparkSession, path: str) -> DataFrame:
        """Read one file or folder, raising a descriptive error if it is missing."""
        Location(spark, path).require(f"table {self.name}")
        return self.read(spark, path)

    def read_stream(
        self, spark: SparkSession, folder: str, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Read a folder as a streaming file source, oldest files first."""
        rate_limit = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
        return spark.readStream.load(folder, self.format, self.schema, **rate_limit)


LOG_EVENTS = Table(
    "log_events",
    "event_id bigint, ingested_at timestamp, event_ms bigint, log_group string,"
    " log_stream string, message string",
)
LOG_ENVELOPES = Table(
    "log_envelopes", "delivery_id bigint, received_at timestamp, payload string"
)
LOG_EXPORTS = Table("log_exports", "export_id bigint, body string")
BASE_RULES = Table(
    "base_rules",
    "rule_pos bigint, rule_name string, pattern string, replacement string, flags int",
)
DEPLOYMENTS = Table(
    "deployments",
    "deploy_id bigint, deployed_at timestamp, release_id string, exclude_patterns string",
)
STORE_REQUESTS = Table(
    "store_requests",
    "request_id bigint, requested_at timestamp, action string, stream_id string,"
    " pattern_id string, message string, sanitized_message string, vector array<float>,"
    " status string, cluster_id string, top_k int, min_score double",
)
RULE_REPLIES = Table(
    "rule_replies",
    "reply_id bigint, stream_id string, cluster_id string, replied_at timestamp, reply string",
)
GOLDEN_SAMPLES = Table(
    "golden_samples",
    "sample_id bigint, suite_id bigint, category string, message string,"
    " expected_fingerprint string",
)
INVOCATIONS = Table(
    "invocations",
    "invocation_id bigint, started_at timestamp, environment string, handler string,"
    " qualifier string, duration_ms double, failed boolean,"
    " dead_letter struct<queued_at timestamp, removed_at timestamp, body string>",
)
# A mined rule's cluster_id identifies its source cluster; it is null for other rules.
PROFILES = Table(
    "stream_profiles",
    "stream_id string, custom_rules array<struct<name string, rule_name string, pattern string,"
    " replacement string, flags int, cluster_id string>>, base_rules_enabled boolean,"
    " rule_version int",
    key=("stream_id",),
)
# created_by and updated_by identify the batch or stream that wrote a row; null for imported rows.
STATE = Table(
    "known_fingerprints",
    "fingerprint string, first_seen timestamp, last_seen timestamp, occurrence_count bigint,"
    " sample_message string, sanitized_message string, release_id string, ttl bigint,"
    " category_label string, severity_label string, created_by string, updated_by string",
    key=("fingerprint",),
)
PATTERNS = Table(
    "unknown_patterns",
    "pattern_id string, stream_id string, message string, sanitized_message string,"
    " captured_at timestamp, status string, embedding binary, cluster_id string",
    key=("stream_id", "pattern_id"),
)
