"""Attribute events to releases and compare patterns across releases."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from firstsight.functions.clock import MINUTE, add_seconds, utc_day
from firstsight.scale import aggregate, collect_if_small, salted_join

UNKNOWN_RELEASE = "unknown"
POST_DEPLOY_WINDOW_SECONDS = 30 * MINUTE

# A deployment history within both limits is inlined into the query.
MAX_INLINED_BYTES = 128 << 10
MAX_INLINED_DEPLOYMENTS = 256


def with_release(
    df: DataFrame,
    deployments: DataFrame,
    time_col: str = "ingested_at",
    max_inlined: int = MAX_INLINED_DEPLOYMENTS,
) -> DataFrame:
    """Add the ``deploy_id``, ``deployed_at`` and ``release_id`` active at each row's ``time_col``.

    The active deployment is the latest one at or before that time, with ties broken by highest id.
    Rows before the first deployment get the release "unknown". For a short history, this as-of join
    runs as a binary search inside the projection. A long history uses a range join bucketed by day.
    """
    history = deployments.selectExpr(
        "unix_micros(deployed_at) AS since", "deploy_id", "release_id"
    )
    history_rows = collect_if_small(history, MAX_INLINED_BYTES)
    if history_rows is not None and len(history_rows) <= max_inlined:
        return _lookup_deployment_inline(df, sorted(history_rows), time_col)
    return _range_join_by_day(df, history, time_col)


def count_patterns_by_release(
    state: DataFrame, occurrence_counts: DataFrame
) -> DataFrame:
    """Count the stored and new patterns that each release introduced, and their total events."""
    stored = state.selectExpr("fingerprint", "release_id AS stored_release")
    observed = occurrence_counts.select("fingerprint", "release_id", "occurrence_count")
    return aggregate(
        stored.join(observed, "fingerprint", "full"),
        [F.expr("coalesce(stored_release, release_id) AS release_id")],
        stored_patterns="count(stored_release)",
        new_patterns="count_if(stored_release IS NULL)",
        events="coalesce(sum(occurrence_count), 0)",
    )


def filter_post_deploy_patterns(
    summaries: DataFrame,
    deployments: DataFrame,
    seconds: int = POST_DEPLOY_WINDOW_SECONDS,
) -> DataFrame:
    """Return the patterns first seen within ``seconds`` of the deployment active at the time."""
    attributed = with_release(summaries, deployments, "first_seen")
    return attributed.filter(
        F.col("first_seen") < add_seconds("deployed_at", seconds)
    ).select(
        "deploy_id",
        "release_id",
        "fingerprint",
        "first_seen",
        "log_group",
        "occurrences",
        "sanitized_message",
    )


def diff_patterns_by_deployment(
    fingerprinted: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Count patterns added, retained and removed between consecutive deployments with events."""
    attributed = with_release(fingerprinted, deployments).filter(
        "deploy_id IS NOT NULL"
    )
    deployment_expr = "struct(deployed_at, deploy_id, release_id) AS deployment"
    deployment_patterns = attributed.selectExpr(
        "fingerprint", deployment_expr
    ).distinct()
    # In both windows, a partition holds at most one row per deployment.
    with_last_seen = deployment_patterns.selectExpr(
        "deployment",
        "lag(deployment) OVER (PARTITION BY fingerprint ORDER BY deployment) AS last_seen_in",
    )
    totals = aggregate(
        aggregate(with_last_seen, ["deployment", "last_seen_in"], patterns="count(*)"),
        ["deployment"],
        patterns="sum(patterns)",
        nearest="max(struct(last_seen_in, patterns))",
    )
    transitions = totals.selectExpr(
        "*",
        "lag(deployment) OVER (ORDER BY deployment) AS previous",
        "lag(patterns, 1, 0) OVER (ORDER BY deployment) AS previous_patterns",
    ).withColumn(
        "stayed", F.expr("if(nearest.last_seen_in = previous, nearest.patterns, 0)")
    )
    return transitions.selectExpr(
        "deployment.deploy_id",
        "deployment.release_id",
        "previous.deploy_id AS previous_deploy_id",
        "patterns - stayed AS appeared",
        "stayed",
        "previous_patterns - stayed AS vanished",
    )


def _lookup_deployment_inline(
    df: DataFrame, history: Sequence[Row], time_col: str
) -> DataFrame:
    def build_binary_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return (
            f"if(unix_micros({time_col}) >= {history[middle].since}L,"
            f" {build_binary_search(middle + 1, high)}, {build_binary_search(low, middle)})"
        )

    index = F.expr(build_binary_search(0, len(history)))
    json_col = F.lit(json.dumps([None, *(row.asDict() for row in history)]))
    deploys = F.from_json(
        json_col, "array<struct<since long, deploy_id long, release_id string>>"
    )
    return _with_deployment(df, deploys[index])


def _range_join_by_day(df: DataFrame, history: DataFrame, time_col: str) -> DataFrame:
    """Split deployment intervals at UTC midnight, so each row joins only its day's intervals."""
    df = df.withColumn("_day", utc_day(time_col))
    changes = history.select(
        utc_day(F.timestamp_micros("since")).alias("_day"),
        F.struct("*").alias("_change"),
    )
    calendar = changes.unionByName(
        df.select("_day").distinct(), allowMissingColumns=True
    )
    prior_days_window = Window.orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_filled = aggregate(calendar, ["_day"], _change="max(_change)").select(
        "_day", F.max("_change").over(prior_days_window).alias("_change")
    )
    intervals = changes.union(forward_filled).selectExpr(
        "*", "lead(_change.since) OVER (PARTITION BY _day ORDER BY _change) AS _until"
    )
    matched = salted_join(df, intervals, ["_day"]).filter(
        f"(_change IS NULL OR unix_micros({time_col}) >= _change.since)"
        f" AND (_until IS NULL OR unix_micros({time_col}) < _until)"
    )
    return _with_deployment(matched, F.col("_change")).drop("_day", "_change", "_until")


def _with_deployment(df: DataFrame, deployment: Column) -> DataFrame:
    return df.withColumns(
        {
            "deploy_id": deployment["deploy_id"],
            "deployed_at": F.timestamp_micros(deployment["since"]),
            "release_id": F.coalesce(deployment["release_id"], F.lit(UNKNOWN_RELEASE)),
        }
    )
