"""Decode subscription deliveries into individual log events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.operators.filters import (
    DEFAULT_EXCLUSIONS,
    drop_excluded,
    compute_ingest_counters,
)
from firstsight.session import materialize
from firstsight.sources.envelopes import (
    explode_entries,
    decode_envelopes,
    get_malformed_deliveries,
)
from firstsight.sources.store import Batch, Changes, Snapshot, Store
from firstsight.sources.tables import Table

FORWARDED_EVENTS = Table(
    "forwarded_events",
    "delivery_id bigint, entry_pos int, log_group string, log_stream string, event_ms bigint,"
    " message string, received_at timestamp",
)
DEAD_DELIVERIES = Table(
    "dead_deliveries",
    "delivery_id bigint, received_at timestamp, reason string, copies bigint, payload string",
)
INGEST_COUNTERS = Table(
    "ingest_counters",
    "batch string, log_group string, deliveries bigint, total bigint, forwarded bigint,"
    " excluded bigint",
)


def ingest(
    store: Store,
    deliveries: DataFrame,
    batch: Batch,
    exclusions: str = DEFAULT_EXCLUSIONS,
) -> Snapshot:
    """Append entries not matching the comma-separated ``exclusions``, with counts per log group.

    Malformed deliveries go to a dead-letter table without affecting the rest of the batch.
    """

    def plan_changes(_: Snapshot) -> Changes:
        envelopes = materialize(decode_envelopes(deliveries))
        counters = compute_ingest_counters(envelopes, exclusions).withColumn(
            "batch", F.lit(batch.source)
        )
        return Changes(
            add={
                FORWARDED_EVENTS: drop_excluded(explode_entries(envelopes), exclusions),
                DEAD_DELIVERIES: get_malformed_deliveries(envelopes),
                INGEST_COUNTERS: counters,
            }
        )

    return store.update(plan_changes, batch)


def quarantine(store: Store, deliveries: DataFrame, batch: Batch) -> Snapshot:
    """Dead-letter malformed deliveries with their payloads for replay, without ingesting events."""
    dead_letters = get_malformed_deliveries(decode_envelopes(deliveries))
    return store.update(lambda _: Changes(add={DEAD_DELIVERIES: dead_letters}), batch)
