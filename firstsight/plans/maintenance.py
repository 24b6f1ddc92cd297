"""Maintenance jobs for the state and pattern tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from firstsight.functions.rules import Rule
from firstsight.operators import patterns, state
from firstsight.scale import repartition_if_small, union_by_name
from firstsight.session import materialize
from firstsight.similarity.search import search_as_of, parse_search_requests
from firstsight.sources.store import Batch, Changes, Snapshot, Store
from firstsight.sources.tables import PATTERNS, STATE, STORE_REQUESTS, Table

KEY_MAPPING = Table("fingerprint_mapping", "old_fingerprint string, fingerprint string")
REJECTED_REQUESTS = Table(
    "rejected_requests", f"{STORE_REQUESTS.schema}, reason string"
)
SEARCH_ANSWERS = Table(
    "search_answers",
    "request_id bigint, rank int, score double, stream_id string, pattern_id string,"
    " message string, sanitized_message string, captured_at timestamp, status string,"
    " cluster_id string",
)


def expire_state(store: Store, clock: datetime | None = None) -> Snapshot:
    """Drop fingerprints whose TTL has expired so they can alert again."""

    def plan_changes(snapshot: Snapshot) -> Changes:
        return Changes(replace={STATE: state.drop_expired(snapshot.read(STATE), clock)})

    return store.update(plan_changes)


def rekey_state(store: Store, added_rule: Rule) -> Snapshot:
    """Rekey the state for an added base rule and save the old-to-new fingerprint mapping."""

    def plan_changes(snapshot: Snapshot) -> Changes:
        rekeyed = materialize(
            state.with_new_keys(repartition_if_small(snapshot.read(STATE)), added_rule)
        )
        return Changes(
            replace={
                STATE: state.merge_duplicate_fingerprints(rekeyed),
                KEY_MAPPING: rekeyed,
            }
        )

    return store.update(plan_changes, Batch(f"rekey {added_rule.checked()!r}"))


def upsert_patterns(store: Store, requests: DataFrame, batch: Batch) -> Snapshot:
    """Apply upsert requests and write invalid ones to the rejected requests table."""
    changes = Changes(
        add={
            PATTERNS: patterns.build_upsert_rows(requests),
            REJECTED_REQUESTS: patterns.get_rejected_requests(
                requests, patterns.UPSERT
            ),
        }
    )
    return store.update(lambda _: changes, batch)


def update_pattern_statuses(
    store: Store, requests: DataFrame, batch: Batch
) -> Snapshot:
    """Apply status update requests and write invalid ones to the rejected requests table."""

    def plan_changes(snapshot: Snapshot) -> Changes:
        return Changes(
            add={
                PATTERNS: patterns.build_status_update_rows(
                    snapshot.read(PATTERNS), requests
                ),
                REJECTED_REQUESTS: patterns.get_rejected_requests(
                    requests, patterns.UPDATE_STATUS
                ),
            }
        )

    return store.update(plan_changes, batch)


def replay_store_requests(store: Store, requests: DataFrame, batch: Batch) -> Snapshot:
    """Apply all writes in order and run each search against a point-in-time view of the table."""

    def plan_changes(snapshot: Snapshot) -> Changes:
        stored_patterns = snapshot.read(PATTERNS)
        sequenced_requests = patterns.sequence_requests(requests)
        row_versions = materialize(
            patterns.build_row_versions(stored_patterns, sequenced_requests)
        )
        latest_versions = row_versions.filter("until IS NULL")
        unchanged_rows = stored_patterns.join(
            latest_versions, patterns.PATTERN_KEY, "left_anti"
        ).selectExpr("*", "0L AS since")
        search_results = search_as_of(
            union_by_name([row_versions, unchanged_rows]),
            parse_search_requests(sequenced_requests, keep=["step"]),
        )
        write_actions = patterns.UPSERT, patterns.UPDATE_STATUS
        rejected = union_by_name(
            [
                patterns.get_rejected_requests(requests, action)
                for action in write_actions
            ]
        )
        return Changes(
            add={
                PATTERNS: latest_versions,
                REJECTED_REQUESTS: rejected,
                SEARCH_ANSWERS: search_results,
            }
        )

    return store.update(plan_changes, batch)
