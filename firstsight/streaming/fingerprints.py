"""Streaming fingerprinting, first-sight alerts and running counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firstsight.functions.rules import DEFAULT_RULES, Rule
from firstsight.functions.text import truncate
from firstsight.operators.alerts import ALERT_TEXT_LENGTH, ALERT_TYPE
from firstsight.operators.filters import DEFAULT_EXCLUSIONS, drop_excluded
from firstsight.operators.sanitize import Sanitizer
from firstsight.operators.state import filter_new_fingerprints, count_occurrences
from firstsight.plans.detection import Detector
from firstsight.scale import aggregate
from firstsight.sources.events import get_non_empty_events
from firstsight.sources.store import Changes, Snapshot, Store
from firstsight.sources.tables import PROFILES, Table
from firstsight.streaming.runner import (
    foreach_batch_writer,
    store_writer,
    deduplicate_within_batches,
    upsert_writer,
)

FINGERPRINTED_EVENTS = Table(
    "fingerprinted_events",
    "event_id bigint, log_group string, fingerprint string, sanitized string,"
    " rules_applied array<string>",
)
FIRST_SIGHTS = Table(
    "first_sights",
    "fingerprint string, alert_type string, sanitized_pattern string, event_id bigint,"
    " sample_message string",
)
RUNNING_STATE = Table(
    "running_state",
    "fingerprint string, first_seen timestamp, last_seen timestamp, occurrence_count bigint",
    key=("fingerprint",),
)
PATTERN_TRAFFIC = Table(
    "pattern_traffic",
    "store_version bigint, log_group string, rule_version int, fingerprint string, events bigint",
)


def fingerprinted_events(
    lines: DataFrame, sanitizer: Sanitizer, exclusions: str = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """Filter and fingerprint a stream of log lines. Stateless, so late events are never dropped."""
    events = sanitizer.apply(drop_excluded(get_non_empty_events(lines), exclusions))
    return events.select(
        "event_id",
        "log_group",
        "fingerprint",
        truncate("sanitized").alias("sanitized"),
        "rules_applied",
    )


def first_sights(
    lines: DataFrame,
    sanitizer: Sanitizer,
    known_df: DataFrame,
    exclusions: str = DEFAULT_EXCLUSIONS,
) -> DataFrame:
    """Alert once per fingerprint not in ``known_df``, in the micro-batch where it first appears."""
    events = sanitizer.apply(drop_excluded(get_non_empty_events(lines), exclusions))
    alerts = events.select(
        "fingerprint",
        F.lit(ALERT_TYPE).alias("alert_type"),
        truncate("sanitized", ALERT_TEXT_LENGTH).alias("sanitized_pattern"),
        "event_id",
        truncate("message", ALERT_TEXT_LENGTH).alias("sample_message"),
    )
    return filter_new_fingerprints(
        deduplicate_within_batches(alerts, "fingerprint"), known_df
    ).dropDuplicates(["fingerprint"])


def keep_running_state(
    lines: DataFrame, sanitizer: Sanitizer, store: Store
) -> DataStreamWriter:
    """Upsert first seen, last seen and the running count for each micro-batch's fingerprints."""
    totals = count_occurrences(sanitizer.apply(get_non_empty_events(lines)))
    return upsert_writer(totals, store, RUNNING_STATE)


def count_with_live_profiles(
    lines: DataFrame, store: Store, base_rules: Sequence[Rule] = DEFAULT_RULES
) -> DataStreamWriter:
    """Count events per log group and pattern, using the store's latest profiles.

    Profiles are reloaded for every micro-batch, so a committed change applies from the next one.
    Each count records the store version whose profiles it used.
    """

    def build_changes(batch_df: DataFrame, snapshot: Snapshot) -> Changes:
        events = Sanitizer(base_rules, snapshot.read(PROFILES)).apply(
            get_non_empty_events(batch_df)
        )
        counts = aggregate(
            events, ["log_group", "rule_version", "fingerprint"], events="count(*)"
        )
        counts = counts.withColumn("store_version", F.lit(snapshot.version))
        return Changes(add={PATTERN_TRAFFIC: counts})

    return store_writer(lines, store, PATTERN_TRAFFIC.name, build_changes)


def detect_continuously(
    deliveries: DataFrame,
    detector: Detector,
    alert_output: str | None = None,
    name: str = "detection",
) -> DataStreamWriter:
    """Run the batch detection job on every micro-batch. ``name`` must be unique per store."""
    return foreach_batch_writer(
        deliveries,
        detector.store,
        name,
        lambda batch_df, batch: detector.process_deliveries(
            batch_df, batch, alert_output
        ),
    )


def watch_log_groups(
    lines: DataFrame, detector: Detector, name: str = "watch"
) -> DataStreamWriter:
    """Run detection on raw log lines, reloading deployments and profiles for each micro-batch."""
    return foreach_batch_writer(
        lines, detector.store, name, detector.process_log_groups
    )
