"""Health alarms computed from handler invocation records. Duplicate records are counted once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstsight.functions.clock import DAY, HOUR, MINUTE, period_start, add_seconds
from firstsight.scale import aggregate, salted_join, with_row_number
from firstsight.session import materialize
from firstsight.sources.dead_letters import (
    FINGERPRINTER,
    decode_dead_letters,
    get_pending_dead_letters,
)

WINDOW_SECONDS = 5 * MINUTE
ERROR_THRESHOLD = 5
MAX_ERROR_PERCENT = 5
SLOW_MILLISECONDS = 10_000
DEAD_LETTER_RETENTION_SECONDS = 14 * DAY

IS_LIVE = "qualifier = 'LIVE'"
_HAS_FINITE_DURATION = "abs(duration_ms) < double('inf')"
# The sketch's relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 5000


def error_transitions(
    invocations: DataFrame, threshold: int = ERROR_THRESHOLD
) -> DataFrame:
    """Return the window end times at which a handler's error alarm fires or clears.

    Each window's error count is also emitted to the next window, which avoids gap-filling empty
    windows and sorting the time series.
    """
    handler_keys = ["environment", "handler"]
    failures = _runs(
        invocations.filter(f"failed AND {IS_LIVE}"), WINDOW_SECONDS, *handler_keys
    )
    counts = aggregate(failures, [*handler_keys, "window_start"], errors="count(*)")
    window_ends = F.array(
        *(add_seconds("window_start", n * WINDOW_SECONDS) for n in (1, 2))
    )
    windows = aggregate(
        counts.select("*", F.posexplode(window_ends).alias("age", "changed_at")),
        [*handler_keys, "changed_at"],
        errors="sum(if(age = 0, errors, 0))",
        errors_before="sum(if(age = 1, errors, 0))",
    )
    return windows.filter(
        f"(errors >= {threshold}) != (errors_before >= {threshold})"
    ).selectExpr(
        *handler_keys,
        "changed_at",
        f"if(errors >= {threshold}, 'ALARM', 'OK') AS state",
        "errors",
    )


def high_error_rates(
    invocations: DataFrame, max_percent: float = MAX_ERROR_PERCENT
) -> DataFrame:
    """Return the windows in which more than ``max_percent`` of a handler's live runs failed.

    Unlike an error count, an error rate also detects problems in low-traffic environments.
    """
    handler_keys = ["environment", "handler"]
    rates = aggregate(
        _runs(invocations.filter(IS_LIVE), WINDOW_SECONDS, *handler_keys, "failed"),
        [*handler_keys, "window_start"],
        runs="count(*)",
        errors="count_if(failed)",
        error_percent="100 * count_if(failed) / count(*)",
    )
    return rates.filter(F.col("error_percent") > max_percent)


def slow_windows(
    invocations: DataFrame, threshold: float = SLOW_MILLISECONDS
) -> DataFrame:
    """Return windows where the fingerprinter's exact p99 reaches the threshold twice in a row.

    A breaching p99 is itself the duration of a slow run, so only slow runs need to be sorted.
    """
    window_keys = ["environment", "window_start"]
    timed_runs = invocations.filter(
        f"handler = '{FINGERPRINTER}' AND {_HAS_FINITE_DURATION}"
    )
    runs = materialize(_runs(timed_runs, WINDOW_SECONDS, "environment", "duration_ms"))
    breaches = _p99(
        runs.filter(F.col("duration_ms") >= threshold),
        aggregate(runs, window_keys, timed_runs="count(*)"),
        window_keys,
    )
    # An environment has at most one breach per window, so the time range bounds partition size.
    window_spec = Window.partitionBy("environment").orderBy("window_start")
    previous_end = add_seconds(F.lag("window_start").over(window_spec), WINDOW_SECONDS)
    previous_p99 = F.when(
        previous_end == F.col("window_start"), F.lag("p99_ms").over(window_spec)
    )
    consecutive = breaches.withColumn("previous_p99_ms", previous_p99).dropna(
        subset="previous_p99_ms"
    )
    return consecutive.withColumnRenamed("timed_runs", "runs")


def hourly_percentiles(invocations: DataFrame) -> DataFrame:
    """Estimate the median and p99 duration per environment, handler and hour."""
    runs = _runs(
        invocations.filter(_HAS_FINITE_DURATION),
        HOUR,
        "environment",
        "handler",
        "duration_ms",
    )
    return aggregate(
        runs,
        ["environment", "handler", F.col("window_start").alias("hour_start")],
        runs="count(*)",
        p50_ms=f"percentile_approx(duration_ms, array(0.5, 0.99), {_SKETCH_ACCURACY})[0]",
        p99_ms=f"percentile_approx(duration_ms, array(0.5, 0.99), {_SKETCH_ACCURACY})[1]",
    )


def backlog_periods(invocations: DataFrame) -> DataFrame:
    """Return the periods when an environment's dead-letter queue was non-empty, sampled per minute.

    Dead letters are pre-aggregated into one net change in queue depth per minute, so each
    environment's running sum scales with the time range rather than the message count.
    """
    dead_letters = (
        invocations.filter("dead_letter.queued_at IS NOT NULL")
        .select(
            "invocation_id",
            "environment",
            "dead_letter.queued_at",
            "dead_letter.removed_at",
        )
        .distinct()
    )
    dequeued_at = F.least(
        "removed_at", add_seconds("queued_at", DEAD_LETTER_RETENTION_SECONDS)
    )
    intervals = dead_letters.select(
        "environment",
        _ceil_to_minute("queued_at").alias("first"),
        _ceil_to_minute(dequeued_at).alias("gone"),
    ).filter("first < gone")
    depth_changes = aggregate(
        intervals.selectExpr(
            "environment", "stack(2, first, 1, gone, -1) AS (minute, change)"
        ),
        ["environment", "minute"],
        change="sum(change)",
    ).filter("change != 0")
    running_window = "OVER (PARTITION BY environment ORDER BY minute)"
    depths = depth_changes.selectExpr("*", f"sum(change) {running_window} AS depth")
    periods = depths.selectExpr(
        "*", f"count_if(depth = change) {running_window} AS period"
    )
    return aggregate(
        periods,
        ["environment", "period"],
        alarm_start="min(minute)",
        alarm_end="max(minute)",
        peak_depth="max(depth)",
    ).drop("period")


def pending_dead_letters(invocations: DataFrame) -> DataFrame:
    """Summarize pending dead letters and their replayable events per environment and handler."""
    return aggregate(
        decode_dead_letters(get_pending_dead_letters(invocations)),
        ["environment", "handler"],
        letters="count(*)",
        oldest_queued="min(queued_at)",
        unreadable="count(reason)",
        events="sum(size(entries))",
    )


def canary_verdicts(
    deployments: DataFrame, invocations: DataFrame, environment: str = "prod"
) -> DataFrame:
    """Flag deployments for rollback based on errors and p99 latency in their first five minutes.

    That interval overlaps at most two aligned windows, so the range join becomes an equi-join.
    """
    first_window = period_start("deployed_at", WINDOW_SECONDS)
    window_starts = F.explode(
        F.array(first_window, add_seconds(first_window, WINDOW_SECONDS))
    )
    windows = deployments.select(
        "deploy_id", "deployed_at", window_starts.alias("window_start")
    )
    candidates = invocations.filter(
        (F.col("environment") == environment) & (F.col("handler") == FINGERPRINTER)
    ).select(
        "invocation_id",
        "started_at",
        "duration_ms",
        F.expr(f"failed AND {IS_LIVE} AS is_error"),
        period_start("started_at", WINDOW_SECONDS).alias("window_start"),
    )
    started_at = F.col("started_at")
    runs = materialize(
        salted_join(candidates, windows, ["window_start"])
        .filter(started_at >= F.col("deployed_at"))
        .filter(started_at < add_seconds("deployed_at", WINDOW_SECONDS))
        .select("deploy_id", "invocation_id", "duration_ms", "is_error")
        .distinct()
    )
    counts = aggregate(
        runs,
        ["deploy_id"],
        runs="count(*)",
        errors="count_if(is_error)",
        timed_runs=f"count_if({_HAS_FINITE_DURATION})",
    )
    p99 = _p99(runs.filter(_HAS_FINITE_DURATION), counts, ["deploy_id"]).drop(
        "timed_runs"
    )
    return (
        deployments.join(counts, "deploy_id", "left")
        .join(p99, "deploy_id", "left")
        .fillna(0, ["runs", "errors"])
        .selectExpr(
            "deploy_id",
            "release_id",
            "runs",
            "errors",
            "p99_ms",
            f"(errors >= {ERROR_THRESHOLD} OR p99_ms >= {SLOW_MILLISECONDS}) IS TRUE AS roll_back",
        )
    )


def _runs(invocations: DataFrame, window_seconds: int, *columns: str) -> DataFrame:
    window_start = period_start("started_at", window_seconds).alias("window_start")
    return invocations.select("invocation_id", window_start, *columns).distinct()


def _p99(slowest_runs: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the nearest-rank p99 for each group whose p99 run is in ``slowest_runs``."""
    ranked = with_row_number(
        slowest_runs, keys, [F.desc("duration_ms"), "invocation_id"], "place"
    )
    p99_ranks = counts.selectExpr(
        *keys, "timed_runs", "timed_runs div 100 + 1 AS place"
    )
    return p99_ranks.join(ranked, [*keys, "place"]).selectExpr(
        *keys, "timed_runs", "duration_ms AS p99_ms"
    )


def _ceil_to_minute(timestamp: Column | str) -> Column:
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros + F.pmod(-micros, MINUTE * 1_000_000))
