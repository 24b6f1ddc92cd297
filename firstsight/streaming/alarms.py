"""Error alarms over a stream of handler invocations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firstsight.operators.alarms import ERROR_THRESHOLD, IS_LIVE, WINDOW_SECONDS
from firstsight.scale import aggregate
from firstsight.sources.store import Store
from firstsight.sources.tables import Table
from firstsight.streaming.runner import deduplicate_within_batches, upsert_writer

ERROR_ALARMS = Table(
    "error_alarms",
    "environment string, handler string, window_start timestamp, errors bigint, runs bigint",
    key=("environment", "handler", "window_start"),
)


def raise_error_alarms(
    invocations: DataFrame,
    store: Store,
    threshold: int = ERROR_THRESHOLD,
    max_lateness: timedelta | None = None,
) -> DataStreamWriter:
    """Write an alarm as soon as a handler has ``threshold`` failures in a five-minute window.

    Alarm counts are updated as more records arrive. By default there is no watermark, so state is
    kept for every invocation; ``max_lateness`` sets one, which bounds state and drops late records.
    """
    live_invocations = invocations.filter(IS_LIVE).select(
        "invocation_id", "started_at", "environment", "handler", "failed"
    )
    deduplicated = deduplicate_within_batches(live_invocations, "invocation_id")
    if max_lateness is not None:
        deduplicated = deduplicated.withWatermark(
            "started_at", f"{max_lateness.total_seconds()} seconds"
        )
    window_counts = aggregate(
        deduplicated.dropDuplicates(["invocation_id", "started_at"]),
        ["environment", "handler", F.window("started_at", f"{WINDOW_SECONDS} seconds")],
        errors="count_if(failed)",
        runs="count(*)",
    )
    alarms = window_counts.filter(F.col("errors") >= threshold)
    alarms = alarms.withColumn("window_start", F.col("window.start"))
    return upsert_writer(alarms, store, ERROR_ALARMS)
