"""Expire a pattern a fixed time (TTL) after it alerted, so that it alerts again if it recurs.

A keyed stateful function would send all events of a hot pattern to one task. To avoid that skew,
open lifetimes are stored in a table, which each micro-batch updates with a salted join and an
aggregation. A micro-batch writes only the lifetimes that it opens, updates or expires.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firstsight.operators.sanitize import Sanitizer
from firstsight.scale import aggregate, lookup, union_by_name
from firstsight.session import materialize
from firstsight.sources.events import get_non_empty_events
from firstsight.sources.store import Changes, Snapshot, Store
from firstsight.sources.tables import Table
from firstsight.streaming.runner import store_writer

DEFAULT_TIME_TO_LIVE = timedelta(hours=72)

# A task writes up to this many table partitions concurrently, instead of sorting its rows first.
_MAX_OPEN_FILES = 8

_LIFETIME_SCHEMA = (
    "fingerprint string, alerted_at timestamp, expires_at timestamp, last_seen timestamp,"
    " occurrences bigint"
)
OPEN_LIFETIMES = Table(
    "open_lifetimes", _LIFETIME_SCHEMA, key=("fingerprint",), required="alerted_at"
)
EXPIRED_LIFETIMES = Table("expired_lifetimes", _LIFETIME_SCHEMA)


def track_lifetimes(
    lines: DataFrame,
    sanitizer: Sanitizer,
    store: Store,
    time_to_live: timedelta | None = DEFAULT_TIME_TO_LIVE,
) -> DataStreamWriter:
    """Open a lifetime, which represents an alert, whenever a fingerprint occurs with none open.

    Recurrences do not extend a lifetime, and with no ``time_to_live`` it never expires. Expiry is
    based on the latest ``ingested_at``, so micro-batches should arrive in that order. A late event
    is not dropped: it counts toward its fingerprint's open lifetime, or opens a new one.
    """
    if time_to_live is not None and time_to_live <= timedelta(0):
        raise ValueError(
            "The time to live must be positive, or None to switch expiry off."
        )

    def build_changes(events: DataFrame, snapshot: Snapshot) -> Changes:
        # Micro-batches run in the stream's cloned session, so this does not affect other jobs.
        events.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        )
        updates, expired = update_lifetimes(
            snapshot.read(OPEN_LIFETIMES), events, time_to_live
        )
        return Changes(add={EXPIRED_LIFETIMES: expired, OPEN_LIFETIMES: updates})

    events = sanitizer.apply(get_non_empty_events(lines)).select(
        "fingerprint", "ingested_at"
    )
    return store_writer(events, store, "lifetimes", build_changes)


def update_lifetimes(
    lifetimes: DataFrame, events: DataFrame, time_to_live: timedelta | None
) -> tuple[DataFrame, DataFrame]:
    """Merge events into the open lifetimes. Return the rows to upsert and the expired lifetimes.

    A fingerprint that no longer has an open lifetime gets a tombstone (null values) to delete it.

    Within a period no longer than the TTL, a fingerprint opens at most one lifetime, so each period
    needs only one join, and a live micro-batch is a single period. The intermediate tables are
    partitioned so that every step reads only the rows it needs.
    """
    ttl_micros = (
        None if time_to_live is None else time_to_live // timedelta(microseconds=1)
    )
    expires_at = F.timestamp_micros(
        F.unix_micros("alerted_at") + F.lit(ttl_micros).cast("bigint")
    )
    arrivals, period_cutoffs = _partition_by_period(events, ttl_micros)
    if not period_cutoffs:
        return lifetimes.limit(0), lifetimes.limit(0)
    batch_keys = (
        arrivals.select("fingerprint").distinct().selectExpr("*", "true AS met")
    )
    is_affected = f"met OR unix_micros(expires_at) <= {period_cutoffs[-1][1]}"
    lifetimes = materialize(
        lifetimes.join(batch_keys, "fingerprint", "left").filter(is_affected)
    )
    existing_keys = lifetimes.select("fingerprint")
    expired_dfs = []
    for period, cutoff in period_cutoffs:
        merged = _merge_arrivals(lifetimes, arrivals.filter(f"period = {period}"))
        status = F.when(F.unix_micros(expires_at) <= cutoff, "expired").otherwise(
            "open"
        )
        merged = merged.withColumns({"expires_at": expires_at, "status": status})
        merged = materialize(merged, partition_by=["status"])
        expired_dfs.append(merged.filter("status = 'expired'").drop("status"))
        lifetimes = merged.filter("status = 'open'").drop("status")
    return lifetimes.join(existing_keys, "fingerprint", "full"), union_by_name(
        expired_dfs
    )


def _partition_by_period(
    events: DataFrame, ttl_micros: int | None
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Materialize event counts partitioned by TTL-length ``period``, and list non-empty periods.

    Periods are listed oldest first, each with its expiry cutoff: the end of the period, or the
    latest ``ingested_at`` for the final one.
    """
    period_expr = (
        "if(at IS NULL, null, 0)"
        if ttl_micros is None
        else f"at - pmod(at, {ttl_micros})"
    )
    ingested_micros = F.unix_micros("ingested_at").alias("at")
    observation = Observation()
    arrivals = aggregate(events, ["fingerprint", ingested_micros], n="count(*)")
    arrivals = arrivals.withColumn("period", F.expr(period_expr)).observe(
        observation,
        F.expr("collect_set(period) AS periods"),
        F.expr("max(at) AS last"),
        F.expr("count_if(at IS NULL) AS untimed"),
    )
    arrivals = materialize(arrivals, partition_by=["period"])
    metrics = observation.get
    if ttl_micros is not None and metrics["untimed"]:
        raise ValueError("With a time to live, every event needs an ingested_at.")
    periods = sorted(metrics["periods"])
    cutoffs = [*(start + ttl_micros - 1 for start in periods[:-1]), metrics["last"]]
    return arrivals, list(zip(periods, cutoffs))


def _merge_arrivals(lifetimes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add each arrival to its fingerprint's unexpired lifetime (``joins``), or start a new one."""
    intervals = lifetimes.select("fingerprint", "alerted_at", "expires_at")
    assigned_arrivals = lookup(
        arrivals, intervals, ["fingerprint"], "at", "left"
    ).selectExpr(
        "fingerprint",
        "if(at >= unix_micros(expires_at), null, alerted_at) AS joins",
        "timestamp_micros(at) AS seen_at",
        "n",
    )
    existing_totals = lifetimes.select(
        "fingerprint", "alerted_at", "last_seen", "occurrences"
    )
    return aggregate(
        assigned_arrivals.union(existing_totals),
        ["fingerprint", "joins"],
        alerted_at="coalesce(joins, min(seen_at))",
        last_seen="max(seen_at)",
        occurrences="sum(n)",
    ).drop("joins")
