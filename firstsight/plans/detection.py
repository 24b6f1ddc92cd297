"""Detect new patterns: fingerprint events, update the state, raise alerts and capture patterns.

A batch's state updates, alerts and captured patterns are committed atomically as one store
version. A failed job commits neither counts nor alerts, and an already applied batch is skipped,
so every new pattern alerts exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.rules import DEFAULT_RULES, Rule
from firstsight.functions.text import truncate
from firstsight.operators.alerts import Enricher, build_alerts
from firstsight.operators.filters import (
    DEFAULT_EXCLUSIONS,
    is_excluded,
    filter_subscription_errors,
    with_exclusion_flag,
)
from firstsight.operators.patterns import capture_new_patterns
from firstsight.operators.releases import UNKNOWN_RELEASE, with_release
from firstsight.operators.sanitize import Sanitizer
from firstsight.operators.state import (
    combine_summaries,
    summarize_occurrences_by_line,
    build_state_upserts,
    filter_new_fingerprints,
    summarize_occurrences,
)
from firstsight.plans.ingest import DEAD_DELIVERIES
from firstsight.scale import aggregate
from firstsight.session import materialize
from firstsight.sources.dead_letters import (
    INGESTOR,
    decode_dead_letters,
    get_pending_dead_letters,
)
from firstsight.sources.envelopes import (
    explode_entries_with_failures,
    explode_entries,
    decode_envelopes,
)
from firstsight.sources.events import normalize_events, get_non_empty_events
from firstsight.sources.store import Batch, Changes, Snapshot, Store
from firstsight.sources.tables import DEPLOYMENTS, PATTERNS, PROFILES, STATE, Table

ALERTS = Table(
    "alerts",
    "fingerprint string, alert_type string, release_id string, subject string,"
    " sanitized_pattern string, sample_message string, rules_applied array<string>,"
    " ai_enrichment map<string, string>, body string, first_seen timestamp, log_group string,"
    " occurrences bigint",
)
EVENT_OUTCOMES = Table(
    "event_outcomes",
    "event_id bigint, status string, fingerprint string, is_new boolean,"
    " rules_applied array<string>",
)
WATCH_COUNTERS = Table(
    "watch_counters",
    "batch bigint, log_group string, delivered bigint, forwarded bigint, excluded bigint",
)
REPLAYED_DEAD_LETTERS = Table("replayed_letters", "invocation_id bigint")
REPLAYED_PATTERNS = Table(
    "replayed_patterns",
    "fingerprint string, replayed bigint, first_queued timestamp, is_new boolean,"
    " occurrence_count bigint",
)
FAILED_DEAD_LETTERS = Table(
    "failed_letters",
    "invocation_id bigint, environment string, handler string, queued_at timestamp, reason string,"
    " body string",
)


@dataclass(frozen=True)
class Detector:
    """Runs detection jobs against a store that holds the state, profiles and results.

    New patterns are attributed to the active release in the ``deployments`` table, or to
    ``release_id`` if no path is given. Deployments and profiles are reloaded for every batch.
    ``exclusions`` apply to deliveries; individual events are assumed to be filtered already. If
    ``time_to_live`` is set, new patterns get an expiry time used by ``maintenance.expire_state``.
    """

    store: Store
    base_rules: Sequence[Rule] = DEFAULT_RULES
    deployments: str | None = None
    release_id: str = UNKNOWN_RELEASE
    exclusions: str = DEFAULT_EXCLUSIONS
    use_profiles: bool = True
    capture_patterns: bool = True
    enrichers: Sequence[Enricher] = ()
    time_to_live: timedelta | None = None

    def process_deliveries(
        self, deliveries: DataFrame, batch: Batch, alert_output: str | None = None
    ) -> Snapshot:
        """Run end-to-end detection on compressed deliveries, dead-lettering malformed ones.

        Deliveries are scanned once, and each task emits only one row per pattern or dead letter.
        Alerts are also exported as JSON to ``alert_output``; a rerun finishes a partial export.
        """

        def plan_changes(snapshot: Snapshot) -> Changes:
            is_malformed = F.isnotnull("failure")
            should_count = (F.col("message") != "") & ~is_excluded(
                "message", self.exclusions
            )
            entries = explode_entries_with_failures(
                decode_envelopes(deliveries)
            ).filter(is_malformed | should_count)
            events = self._sanitizer(snapshot).apply(entries)
            aggregated = materialize(
                summarize_occurrences(
                    events.withColumnRenamed("received_at", "ingested_at"),
                    tie_breakers=["delivery_id", "entry_pos"],
                    keys=["fingerprint", "failure"],
                    whole_text=bool(self.enrichers),
                )
            )
            summaries = self._with_release(aggregated.filter("fingerprint IS NOT NULL"))
            changes = self._record(
                _read_matching_state(snapshot, summaries), summaries, batch.source
            )
            dead_letters = aggregated.filter(is_malformed).selectExpr(
                "failure.*", "occurrences AS copies"
            )
            changes.add[DEAD_DELIVERIES] = dead_letters
            return changes

        committed_snapshot = self.store.update(plan_changes, batch)
        if alert_output:
            self.store.export_json(ALERTS, alert_output)
        return committed_snapshot

    def process_log_groups(self, log_events: DataFrame, batch: Batch) -> Snapshot:
        """Run detection on raw events matching the error subscription, with counts per log group.

        Each event is filtered by the exclusion list of the deployment active at ingestion time.
        ``exclusions`` applies only before the first deployment. The input is scanned once.
        """

        def plan_changes(snapshot: Snapshot) -> Changes:
            delivered = filter_subscription_errors(normalize_events(log_events))
            flagged = with_exclusion_flag(
                delivered, self._deployments(), self.exclusions
            )
            events = self._sanitizer(snapshot).apply(
                flagged, F.expr("if(excluded, null, message)")
            )
            events = events.withColumn("counted_for", F.col("log_group"))
            keys = ["fingerprint", "counted_for"]
            aggregated = materialize(
                summarize_occurrences(
                    events, keys=keys, whole_text=bool(self.enrichers)
                )
            )
            forwarded = aggregated.filter("fingerprint IS NOT NULL").drop("counted_for")
            summaries = materialize(self._with_release(combine_summaries(forwarded)))
            changes = self._record(
                _read_matching_state(snapshot, summaries), summaries, batch.source
            )
            changes.add[WATCH_COUNTERS] = aggregate(
                aggregated,
                ["log_group"],
                delivered="sum(occurrences)",
                forwarded="sum(if(fingerprint IS NULL, 0, occurrences))",
                excluded="sum(if(fingerprint IS NULL, occurrences, 0))",
            ).withColumn("batch", F.lit(batch.number))
            return changes

        return self.store.update(plan_changes, batch)

    def process_events(self, log_events: DataFrame, batch: Batch) -> Snapshot:
        """Run detection on individual events, flagging the first occurrence of each new pattern.

        Message text is not stored or sorted per event; it is reread for each pattern's first event.
        """

        def plan_changes(snapshot: Snapshot) -> Changes:
            sanitizer = self._sanitizer(snapshot)
            fingerprinted = sanitizer.apply(
                normalize_events(log_events), F.expr("nullif(message, '')")
            )
            # Once materialized, the row ID distinguishes duplicates and is a skew-free join key.
            row_id = F.monotonically_increasing_id().alias("line")
            fingerprinted = materialize(
                fingerprinted.select(
                    row_id, "event_id", "ingested_at", "fingerprint", "rules_applied"
                )
            )
            events = get_non_empty_events(log_events)
            summaries = summarize_occurrences_by_line(
                fingerprinted, events, sanitizer, whole_text=bool(self.enrichers)
            )
            summaries = materialize(self._with_release(summaries))
            existing_state = _read_matching_state(snapshot, summaries)
            first_occurrences = filter_new_fingerprints(
                summaries, existing_state
            ).selectExpr("line", "true AS is_new")
            changes = self._record(existing_state, summaries, batch.source)
            changes.add[EVENT_OUTCOMES] = (
                fingerprinted.join(first_occurrences, "line", "left")
                .fillna(False, ["is_new"])
                .withColumn(
                    "status", F.expr("if(fingerprint IS NULL, 'skipped', 'ok')")
                )
            )
            return changes

        return self.store.update(plan_changes, batch)

    def replay_dead_letters(self, invocations: DataFrame) -> Snapshot:
        """Replay pending dead letters, recording their IDs so each is processed only once."""

        def plan_changes(snapshot: Snapshot) -> Changes:
            dead_letters = get_pending_dead_letters(invocations).join(
                snapshot.read(REPLAYED_DEAD_LETTERS), "invocation_id", "left_anti"
            )
            decoded = materialize(decode_dead_letters(dead_letters))
            if decoded.isEmpty():
                return Changes()
            should_exclude = (F.col("handler") == INGESTOR) & is_excluded(
                "message", self.exclusions
            )
            events = explode_entries(decoded).filter(~should_exclude)
            events = events.withColumnRenamed("queued_at", "ingested_at")
            summaries = materialize(
                self.sight(snapshot, events, ["invocation_id", "entry_pos"])
            )
            existing_state = _read_matching_state(snapshot, summaries)
            existing_counts = existing_state.select("fingerprint", "occurrence_count")
            changes = self._record(
                existing_state, summaries, f"dead-letters-{snapshot.version + 1}"
            )
            changes.add[REPLAYED_DEAD_LETTERS] = decoded
            changes.add[FAILED_DEAD_LETTERS] = decoded.filter("reason IS NOT NULL")
            changes.add[REPLAYED_PATTERNS] = summaries.join(
                existing_counts, "fingerprint", "left"
            ).selectExpr(
                "fingerprint",
                "occurrences AS replayed",
                "first_seen AS first_queued",
                "occurrence_count IS NULL AS is_new",
                "occurrences + coalesce(occurrence_count, 0) AS occurrence_count",
            )
            return changes

        return self.store.update(plan_changes)

    def rebuild_state(self, log_events: DataFrame) -> Snapshot:
        """Recompute and overwrite the state from a full event history, without alerting."""

        def plan_changes(snapshot: Snapshot) -> Changes:
            rebuilt_state = self.sight(snapshot, log_events).withColumnRenamed(
                "occurrences", "occurrence_count"
            )
            return Changes(replace={STATE: rebuilt_state})

        return self.store.update(plan_changes)

    def count_only(self, log_events: DataFrame, batch: Batch) -> Snapshot:
        """Upsert event counts into the state without alerting, to bootstrap a new source."""

        def plan_changes(snapshot: Snapshot) -> Changes:
            summaries = materialize(self.sight(snapshot, log_events))
            existing_state = snapshot.read_keys(STATE, summaries)
            upserts = build_state_upserts(
                existing_state, summaries, batch.source, self.time_to_live
            )
            return Changes(add={STATE: upserts})

        return self.store.update(plan_changes, batch)

    def alert_only(self, log_events: DataFrame, batch: Batch) -> Snapshot:
        """Append alerts for new fingerprints without updating the state, to test a release."""

        def plan_changes(snapshot: Snapshot) -> Changes:
            new_fingerprints = filter_new_fingerprints(
                self.sight(snapshot, log_events), snapshot.read(STATE)
            )
            return Changes(add={ALERTS: build_alerts(new_fingerprints, self.enrichers)})

        return self.store.update(plan_changes, batch)

    def capture_only(self, log_events: DataFrame) -> DataFrame:
        """Return all patterns missing from the state, and queue any not yet queued for mining."""
        initial_snapshot = self.store.latest()
        new_patterns = materialize(
            capture_new_patterns(
                filter_new_fingerprints(
                    self.sight(initial_snapshot, log_events),
                    initial_snapshot.read(STATE),
                )
            )
        )

        def plan_changes(snapshot: Snapshot) -> Changes:
            stored_patterns = snapshot.read(PATTERNS)
            return Changes(
                add={
                    PATTERNS: new_patterns.join(
                        stored_patterns, "pattern_id", "left_anti"
                    )
                }
            )

        self.store.update(plan_changes)
        return new_patterns

    def sight(
        self,
        snapshot: Snapshot,
        log_events: DataFrame,
        tie_breakers: Sequence[str] = ("event_id",),
    ) -> DataFrame:
        """Return one summary per fingerprint, with its first event and the release at that time."""
        fingerprinted = self._sanitizer(snapshot).apply(
            get_non_empty_events(log_events)
        )
        return self._sightings(fingerprinted, tie_breakers)

    def _sightings(
        self, fingerprinted: DataFrame, tie_breakers: Sequence[str]
    ) -> DataFrame:
        summaries = summarize_occurrences(
            fingerprinted, tie_breakers, whole_text=bool(self.enrichers)
        )
        return self._with_release(summaries)

    def _record(
        self, existing_state: DataFrame, summaries: DataFrame, source: str
    ) -> Changes:
        """Build the state upserts, alerts and captured patterns from occurrence summaries."""
        new_fingerprints = filter_new_fingerprints(summaries, existing_state)
        changes = Changes(
            add={
                STATE: build_state_upserts(
                    existing_state, summaries, source, self.time_to_live
                ),
                ALERTS: build_alerts(new_fingerprints, self.enrichers),
            }
        )
        if self.capture_patterns:
            changes.add[PATTERNS] = capture_new_patterns(new_fingerprints)
        return changes

    def _sanitizer(self, snapshot: Snapshot) -> Sanitizer:
        return Sanitizer(
            self.base_rules, snapshot.read(PROFILES) if self.use_profiles else None
        )

    def _with_release(self, summaries: DataFrame) -> DataFrame:
        if self.deployments is None:
            return summaries.withColumn("release_id", F.lit(self.release_id))
        return with_release(summaries, self._deployments(), "first_seen")

    def _deployments(self) -> DataFrame:
        if self.deployments is None:
            return DEPLOYMENTS.read(self.store.spark)
        return DEPLOYMENTS.read_existing(self.store.spark, self.deployments)


def _read_matching_state(snapshot: Snapshot, summaries: DataFrame) -> DataFrame:
    """Read the state rows for the fingerprints in ``summaries``, in the batch's only state scan."""
    return materialize(snapshot.read_keys(STATE, summaries))
