"""Streaming jobs run as backfills over stored tables. Each returns its final output.

Jobs that do not depend on arrival order stream directly from the source table. The others
receive rows in chronological order, and are stopped and resumed during the backfill.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.plans.detection import ALERTS
from firstsight.queries.dataset import Dataset
from firstsight.queries.detection import STATE_COLUMNS
from firstsight.scale import aggregate
from firstsight.session import create_scratch_folder
from firstsight.sources.store import Changes
from firstsight.sources.tables import (
    INVOCATIONS,
    LOG_ENVELOPES,
    LOG_EVENTS,
    PROFILES,
    STATE,
    Table,
)
from firstsight.streaming import alarms, fingerprints, lifetimes
from firstsight.streaming.runner import (
    StagingDirectory,
    parquet_append_writer,
    run_available_now,
    backfill_table,
)

PROFILES_PUBLISHED_AT = datetime(2026, 3, 9, tzinfo=UTC)


def detect_new_patterns_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run streaming detection on all deliveries and return the final state with alert counts."""
    data = Dataset(spark, folder)
    detector = data.detector(STATE)
    backfill_table(
        data.read(LOG_ENVELOPES),
        LOG_ENVELOPES,
        "received_at",
        lambda deliveries: fingerprints.detect_continuously(deliveries, detector),
    )
    snapshot = detector.store.latest()
    alert_counts = aggregate(snapshot.read(ALERTS), ["fingerprint"], alerts="count(*)")
    state = snapshot.read(STATE).select(*STATE_COLUMNS)
    return state.join(alert_counts, "fingerprint", "left").fillna(0, ["alerts"])


def watch_log_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patterns seen by the error subscription, with their state and alert counts."""
    data = Dataset(spark, folder)
    detector = data.detector(STATE)
    backfill_table(
        data.read(LOG_EVENTS),
        LOG_EVENTS,
        "ingested_at",
        lambda events: fingerprints.watch_log_groups(events, detector),
    )
    snapshot = detector.store.latest()
    alert_counts = aggregate(snapshot.read(ALERTS), ["fingerprint"], alerts="count(*)")
    initial_counts = data.read(STATE).selectExpr(
        "fingerprint", "occurrence_count AS stored"
    )
    state = snapshot.read(STATE).join(initial_counts, "fingerprint", "left")
    return (
        state.join(alert_counts, "fingerprint", "left")
        .selectExpr(
            "fingerprint",
            "occurrence_count - coalesce(stored, 0) AS events",
            "occurrence_count",
            "first_seen",
            "release_id",
            "coalesce(alerts, 0) AS alerts",
        )
        .filter("events > 0")
    )


def stream_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint the events that pass the filters and return the stream's append-mode output."""
    data = Dataset(spark, folder)
    events = fingerprints.fingerprinted_events(
        data.stream(LOG_EVENTS), data.stream_sanitizer()
    )
    return _run_append_stream(events, fingerprints.FINGERPRINTED_EVENTS)


def stream_first_sight_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the events and return one alert for each previously unseen pattern."""
    data = Dataset(spark, folder)
    events = data.stream(LOG_EVENTS)
    known_patterns = data.read(STATE)
    alerts = fingerprints.first_sights(events, data.stream_sanitizer(), known_patterns)
    return _run_append_stream(alerts, fingerprints.FIRST_SIGHTS)


def stream_running_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running first-seen, last-seen and count aggregates after streaming all events."""
    data = Dataset(spark, folder)
    store = data.store()
    run_available_now(
        fingerprints.keep_running_state(
            data.stream(LOG_EVENTS), data.stream_sanitizer(), store
        )
    )
    return store.read(fingerprints.RUNNING_STATE)


def stream_realert_after_expiry(
    spark: SparkSession,
    folder: str,
    time_to_live: timedelta | None = lifetimes.DEFAULT_TIME_TO_LIVE,
) -> DataFrame:
    """Return every alert with its lifetime, expiring patterns ``time_to_live`` after they alert."""
    data = Dataset(spark, folder)
    store = data.store()
    sanitizer = data.stream_sanitizer()
    backfill_table(
        data.read(LOG_EVENTS),
        LOG_EVENTS,
        "ingested_at",
        lambda events: lifetimes.track_lifetimes(
            events, sanitizer, store, time_to_live
        ),
    )
    snapshot = store.latest()
    return snapshot.read(lifetimes.EXPIRED_LIFETIMES).union(
        snapshot.read(lifetimes.OPEN_LIFETIMES)
    )


def stream_profile_refresh(
    spark: SparkSession, folder: str, published_at: datetime = PROFILES_PUBLISHED_AT
) -> DataFrame:
    """Count each log group's patterns before and after publishing profiles to a running stream."""
    data = Dataset(spark, folder)
    store = data.store()
    staging = StagingDirectory.open(spark, LOG_EVENTS)
    events = data.read(LOG_EVENTS)
    query = fingerprints.count_with_live_profiles(
        staging.stream(), store, data.base_rules
    ).start()
    try:
        staging.deliver(events.filter(F.col("ingested_at") < published_at))
        query.processAllAvailable()
        snapshot = store.update(
            lambda _: Changes(replace={PROFILES: data.read(PROFILES)})
        )
        staging.deliver(events.filter(F.col("ingested_at") >= published_at))
        query.processAllAvailable()
    finally:
        query.stop()
    phase = F.when(F.col("store_version") < snapshot.version, "before").otherwise(
        "after"
    )
    return aggregate(
        store.read(fingerprints.PATTERN_TRAFFIC),
        [phase.alias("phase"), "log_group", "rule_version"],
        events="sum(events)",
        fingerprints="count(DISTINCT fingerprint)",
    )


def stream_error_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Find five-minute windows in which a handler failed five or more times."""
    data = Dataset(spark, folder)
    store = data.store()
    run_available_now(alarms.raise_error_alarms(data.stream(INVOCATIONS), store))
    return store.read(alarms.ERROR_ALARMS)


def _run_append_stream(stream: DataFrame, table: Table) -> DataFrame:
    spark = stream.sparkSession
    output_path = create_scratch_folder(spark, table.name)
    run_available_now(
        parquet_append_writer(
            stream, output_path, create_scratch_folder(spark, "progress")
        )
    )
    return table.read(spark, output_path)
