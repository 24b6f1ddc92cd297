"""Helpers for building small DataFrames and comparing results regardless of row order."""

import math
from datetime import UTC, datetime, timedelta

from firstsight.sources.tables import LOG_EVENTS

START = datetime(2026, 3, 2, tzinfo=UTC)


def at(**offset):
    return START + timedelta(**offset)


def make_df(spark, table, rows):
    """Create a DataFrame with the table's schema. Dict rows may omit columns."""
    return spark.createDataFrame(list(rows), table.schema)


def make_log_events(spark, *messages, hour=0):
    """Create log events for the "api" log group, all ingested at the given hour."""
    rows = [
        dict(
            event_id=event_id,
            ingested_at=at(hours=hour),
            log_group="api",
            message=message,
        )
        for event_id, message in enumerate(messages)
    ]
    return make_df(spark, LOG_EVENTS, rows)


def collect_records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return [_to_utc(row) for row in df.toArrow().to_pylist()]


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_records(df)]


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(_to_utc, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row!r}, wanted {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return {key: _to_utc(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return type(value)(map(_to_utc, value))
    return value


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return repr([_sort_key(item) for item in value])
    return "" if isinstance(value, float) else repr(value)


def _is_close(got, wanted):
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-11)
    return got == wanted
