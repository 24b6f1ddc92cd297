"""Queries for new pattern detection, alerting and fingerprint state."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.functions.rules import HEX_TOKEN_RULE, Rule
from firstsight.learning import triage
from firstsight.learning.models import LanguageModel
from firstsight.learning.summaries import (
    extractive_summaries,
    language_model_summary_enricher,
    summary_triage_enricher,
)
from firstsight.operators import releases, state
from firstsight.operators.alerts import Enricher
from firstsight.plans import maintenance
from firstsight.plans.detection import (
    ALERTS,
    EVENT_OUTCOMES,
    REPLAYED_PATTERNS,
    Detector,
)
from firstsight.queries.dataset import Dataset
from firstsight.scale import aggregate
from firstsight.session import create_scratch_folder
from firstsight.sources.tables import (
    DEPLOYMENTS,
    INVOCATIONS,
    LOG_ENVELOPES,
    LOG_EVENTS,
    PATTERNS,
    PROFILES,
    STATE,
)

logger = logging.getLogger(__name__)

STATE_COLUMNS = [
    "fingerprint",
    "first_seen",
    "last_seen",
    "occurrence_count",
    "sample_message",
    "sanitized_message",
    "release_id",
]


def detect_new_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Run end-to-end detection on the deliveries as one batch and return the new patterns."""
    data = Dataset(spark, folder)
    snapshot = data.detector(STATE).process_deliveries(
        data.scan(LOG_ENVELOPES),
        data.batch(LOG_ENVELOPES),
        create_scratch_folder(spark, "alerts"),
    )
    return snapshot.read(ALERTS).select(
        "fingerprint",
        "first_seen",
        "log_group",
        "release_id",
        "sanitized_pattern",
        "sample_message",
        "rules_applied",
        "occurrences",
    )


def fingerprint_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each log event's fingerprint and whether the event is its first occurrence."""
    data = Dataset(spark, folder)
    snapshot = data.detector(STATE).process_events(
        data.scan(LOG_EVENTS), data.batch(LOG_EVENTS)
    )
    return snapshot.read(EVENT_OUTCOMES)


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay pending dead letters through their handlers and return the recovered patterns."""
    data = Dataset(spark, folder)
    return (
        data.detector(STATE)
        .replay_dead_letters(data.read(INVOCATIONS))
        .read(REPLAYED_PATTERNS)
    )


def state_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the fingerprint state from the event history, ignoring the stored state."""
    data = Dataset(spark, folder)
    return (
        data.detector()
        .rebuild_state(data.scan(LOG_EVENTS))
        .read(STATE)
        .select(*STATE_COLUMNS)
    )


def state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the events into the stored state and label each row with its change type."""
    data = Dataset(spark, folder)
    batch = data.batch(LOG_EVENTS)
    merged = data.detector(STATE).count_only(data.scan(LOG_EVENTS), batch).read(STATE)
    change_type = (
        F.when(F.col("created_by") == batch.source, "inserted")
        .when(F.col("updated_by") == batch.source, "updated")
        .otherwise("unchanged")
    )
    return merged.select(*STATE_COLUMNS, "ttl", change_type.alias("change"))


def new_pattern_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Build an alert message for each event pattern that is not yet in the state."""
    data = Dataset(spark, folder)
    snapshot = data.detector(STATE).alert_only(
        data.scan(LOG_EVENTS), data.batch(LOG_EVENTS)
    )
    return snapshot.read(ALERTS).drop(
        "ai_enrichment", "first_seen", "log_group", "occurrences"
    )


def alert_summaries(
    spark: SparkSession, folder: str, model: LanguageModel | None = None
) -> DataFrame:
    """Return each new pattern's alert with a one-sentence summary (null if the model fails).

    Uses extractive summarization when no language model is given.
    """
    data = Dataset(spark, folder)
    summarize = (
        language_model_summary_enricher(model) if model else extractive_summaries
    )
    detector = Detector(
        data.store(PROFILES, STATE), data.base_rules, enrichers=[summarize]
    )
    alerts = detector.alert_only(data.scan(LOG_EVENTS), data.batch(LOG_EVENTS)).read(
        ALERTS
    )
    return alerts.selectExpr(
        "fingerprint",
        "log_group",
        "first_seen",
        "sanitized_pattern",
        "ai_enrichment['summary'] AS summary",
        "body",
    )


def enriched_alerts(
    spark: SparkSession, folder: str, enrichers: Sequence[Enricher] | None = None
) -> DataFrame:
    """Enrich each new pattern's alert with a summary, severity and category from its full text.

    Pass ``enrichers`` to override the default offline models, or an empty list to skip enrichment.
    """
    data = Dataset(spark, folder)
    if enrichers is None:
        enrichers = [summary_triage_enricher(data.scan(STATE))]
    detector = replace(data.detector(STATE), enrichers=enrichers)
    alerts = detector.alert_only(data.scan(LOG_EVENTS), data.batch(LOG_EVENTS)).read(
        ALERTS
    )
    fields = (
        f"ai_enrichment['{name}'] AS {name}"
        for name in ("summary", "severity", "category")
    )
    return alerts.selectExpr(
        "fingerprint", "release_id", "sanitized_pattern", *fields, "body"
    )


def alert_classification(
    spark: SparkSession, folder: str, model_location: str | None = None
) -> DataFrame:
    """Train on the triaged patterns and predict every stored pattern's category and severity.

    Saves the model for scoring future alerts and logs its held-out accuracy.
    """
    known_patterns = Dataset(spark, folder).scan(STATE)
    model = triage.TriageModel.train(known_patterns)
    model.save(model_location or create_scratch_folder(spark, "model"))
    predictions = model.predict(known_patterns)
    for target, num_examples, accuracy in triage.held_out_accuracy(
        predictions
    ).collect():
        logger.info(
            "%s: accuracy %.3f on %d held-out patterns", target, accuracy, num_examples
        )
    return predictions.select(
        "fingerprint", triage.is_held_out().alias("held_out"), *triage.TARGETS
    )


def unknown_pattern_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that enqueue new fingerprints for rule mining."""
    data = Dataset(spark, folder)
    detector = Detector(data.store(PROFILES, STATE, PATTERNS), data.base_rules)
    return detector.capture_only(data.scan(LOG_EVENTS))


def known_pattern_recurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often, where and when known patterns recur."""
    data = Dataset(spark, folder)
    return state.find_recurring_patterns(
        data.read(STATE), data.stream_sanitizer().apply(data.events())
    )


def state_expiry(
    spark: SparkSession, folder: str, clock: datetime | None = None
) -> DataFrame:
    """Return the unexpired fingerprints as of ``clock`` (default: the latest ``last_seen``)."""
    unexpired = maintenance.expire_state(
        Dataset(spark, folder).store(STATE), clock
    ).read(STATE)
    return unexpired.select("fingerprint", "last_seen", "occurrence_count", "ttl")


def state_rekey(
    spark: SparkSession, folder: str, added_rule: Rule = HEX_TOKEN_RULE
) -> DataFrame:
    """Rekey the state for an added base rule so that known errors do not alert again."""
    migrated = maintenance.rekey_state(Dataset(spark, folder).store(STATE), added_rule)
    key_mapping = migrated.read(maintenance.KEY_MAPPING)
    merge_counts = aggregate(key_mapping, ["fingerprint"], merged_rows="count(*)")
    return migrated.read(STATE).select(*STATE_COLUMNS).join(merge_counts, "fingerprint")


def stale_state_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each stored fingerprint still matches its sample under its stream's rules."""
    data = Dataset(spark, folder)
    return state.audit_fingerprints(
        data.scan(STATE), data.read(PATTERNS), data.stream_sanitizer()
    )


def new_patterns_today(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patterns first seen on the latest day, most frequent first."""
    return state.rank_new_patterns_since(Dataset(spark, folder).read(STATE))


def release_new_pattern_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patterns introduced by each release and their event volume."""
    data = Dataset(spark, folder)
    occurrences = state.count_occurrences(data.stream_sanitizer().apply(data.events()))
    occurrences = releases.with_release(
        occurrences, data.read(DEPLOYMENTS), "first_seen"
    )
    return releases.count_patterns_by_release(data.read(STATE), occurrences)


def release_pattern_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report the patterns that appeared, persisted or disappeared with each deployment."""
    data = Dataset(spark, folder)
    fingerprinted = data.stream_sanitizer().apply(data.events())
    return releases.diff_patterns_by_deployment(fingerprinted, data.read(DEPLOYMENTS))


def post_deploy_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Return new patterns from each deployment's first 30 minutes, for post-rollback triage."""
    data = Dataset(spark, folder)
    occurrences = state.summarize_occurrences(
        data.stream_sanitizer().apply(data.events())
    )
    new_patterns = state.filter_new_fingerprints(occurrences, data.read(STATE))
    return releases.filter_post_deploy_patterns(new_patterns, data.read(DEPLOYMENTS))


def missed_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored fingerprints that never reached the mining queue."""
    data = Dataset(spark, folder)
    return state.find_uncaptured_patterns(data.read(STATE), data.read(PATTERNS))
