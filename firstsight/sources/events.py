"""Normalize raw log lines into events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.clock import from_epoch_millis, format_iso8601
from firstsight.functions.text import null_to_empty


def normalize_events(lines: DataFrame) -> DataFrame:
    """Replace null log groups with "" and invalid UTF-8 in messages with U+FFFD."""
    return lines.withColumns(
        {
            "log_group": null_to_empty("log_group"),
            "message": F.make_valid_utf8("message"),
        }
    )


def get_non_empty_events(lines: DataFrame) -> DataFrame:
    """Return normalized events with a non-empty message. Whitespace-only messages are kept."""
    return normalize_events(lines.filter("message != ''"))


def convert_event_timestamps(lines: DataFrame) -> DataFrame:
    """Return events with event time as a timestamp and ingestion time as an ISO 8601 string."""
    return get_non_empty_events(lines).select(
        "event_id",
        "log_group",
        null_to_empty("log_stream").alias("log_stream"),
        from_epoch_millis(F.col("event_ms")).alias("event_time"),
        format_iso8601("ingested_at").alias("ingested_iso"),
        "message",
    )
