"""Boundary tests with hand-computed results for the queries that also have a SQL version.

All rows are synthetic, including the log lines and model replies.
"""

import json
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstsight.queries import all_queries
from firstsight.sources import tables
from tests.odd_tables import reply, stored
from tests.rows import assert_same_rows, at, collect_tuples

TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}
HANDLER = "prod", "fingerprinter"
DEPLOYMENTS = [
    dict(
        deploy_id=1,
        deployed_at=at(hours=1),
        release_id="never",
        exclude_patterns="disk",
    ),
    dict(
        deploy_id=2,
        deployed_at=at(hours=1),
        release_id="a",
        exclude_patterns=" Disk,full,,disk",
    ),
    dict(deploy_id=3, deployed_at=at(hours=2), release_id="b"),
]
_ids = count()


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **rows_by_table):
        for table, rows in rows_by_table.items():
            schema = to_arrow_schema(StructType.fromDDL(TABLES[table].schema))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{table}.parquet"
            )
        return collect_tuples(all_queries()[name](spark, str(tmp_path)))

    return run_query


def make_invocations(num_rows, offset_seconds, **overrides):
    base_row = dict(
        environment="prod", handler="fingerprinter", qualifier="LIVE", failed=False
    )
    base_row |= dict(started_at=at(seconds=offset_seconds), **overrides)
    return [base_row | dict(invocation_id=next(_ids)) for _ in range(num_rows)]


def patterns(*rows):
    defaults = dict(stream_id="s", status="UNPROCESSED")
    return [defaults | dict(pattern_id=f"{n:03}") | row for n, row in enumerate(rows)]


def events(*rows):
    return [dict(event_id=n, ingested_at=at()) | row for n, row in enumerate(rows)]


def test_five_live_errors_in_one_window_trigger_alarm(run):
    rows = make_invocations(4, 299, failed=True) * 2 + make_invocations(
        1, 0, failed=True, qualifier="live"
    )
    rows += make_invocations(5, 300, failed=True) + make_invocations(1, 599)
    transitions = [
        (*HANDLER, at(seconds=600), "ALARM", 5),
        (*HANDLER, at(seconds=900), "OK", 0),
    ]
    assert_same_rows(run("error_alarm_transitions", invocations=rows), transitions)
    assert run("stream_error_alarm") == [(*HANDLER, at(seconds=300), 5, 6)]


def test_error_rate_alarm_requires_more_than_five_percent(run):
    rows = (
        make_invocations(19, 0)
        + make_invocations(1, 0, failed=True)
        + make_invocations(15, 300)
        + make_invocations(1, 300, failed=True)
    )
    assert run("error_rate_alarm", invocations=rows) == [
        (*HANDLER, at(seconds=300), 16, 1, 6.25)
    ]


def test_p99_alarm_requires_ten_seconds_in_consecutive_windows(run):
    rows = make_invocations(1, 0, duration_ms=10_000.0)
    rows += (
        make_invocations(98, 300, duration_ms=1.0)
        + make_invocations(1, 300, duration_ms=20_000.0)
        + make_invocations(5, 300)
    )
    rows += make_invocations(99, 600, duration_ms=1.0) + make_invocations(
        1, 600, duration_ms=20_000.0
    )
    rows += make_invocations(1, 900, duration_ms=20_000.0) + make_invocations(
        1, 1500, duration_ms=20_000.0
    )
    alarm = "prod", at(seconds=300), 99, 20_000.0, 10_000.0
    assert run("duration_p99_alarm", invocations=rows) == [alarm]


def test_dead_letter_depth_is_sampled_per_minute_with_two_week_retention(run):
    intervals = [(1, 60), (60, 121), (120, 180), (600, None)]
    dead_letters = [
        dict(queued_at=at(seconds=start), removed_at=end and at(seconds=end))
        for start, end in intervals
    ]
    rows = [
        row
        for dead_letter in dead_letters
        for row in make_invocations(1, 0, dead_letter=dead_letter)
    ]
    periods = [
        (at(minutes=1), at(minutes=3), 2),
        (at(minutes=10), at(days=14, minutes=10), 1),
    ]
    actual = run("dead_letter_depth_alarm", invocations=rows * 2)
    assert_same_rows(actual, [("prod", *period) for period in periods])


def test_canary_window_is_five_minutes(run):
    rows = make_invocations(
        4, 3600, failed=True, duration_ms=9999.0
    ) + make_invocations(1, 3900, failed=True)
    rows += make_invocations(1, 7499, duration_ms=10_000.0) + make_invocations(
        5, 7200, failed=True, environment="dev"
    )
    assert sorted(
        run("canary_rollback_check", invocations=rows, deployments=DEPLOYMENTS)
    ) == [
        (1, "never", 4, 4, 9999.0, False),
        (2, "a", 4, 4, 9999.0, False),
        (3, "b", 1, 0, 10_000.0, True),
    ]


def test_deployment_start_time_is_inclusive(run):
    times = at(hours=1, microseconds=-1), at(hours=1), at(hours=1), at(hours=2)
    texts = "disk", "DISK full", "disk", "disk"
    rows = events(
        *(dict(ingested_at=time, message=text) for time, text in zip(times, texts))
    )
    attributed = run("release_attribution", log_events=rows, deployments=DEPLOYMENTS)
    assert_same_rows(
        attributed, [(0, None, "unknown"), (1, 2, "a"), (2, 2, "a"), (3, 3, "b")]
    )
    expected_exclusions = [
        (1, "disk", 0, 0, 0),
        (2, "disk", 2, 2, 1),
        (2, "full", 2, 1, 0),
    ]
    assert sorted(run("exclusions_in_force")) == expected_exclusions


def test_typed_events_keep_blank_messages_and_zero_timestamps(run):
    rows = events(
        dict(message=" ", event_ms=0),
        dict(message="a", event_ms=-1, ingested_at=at(milliseconds=250)),
        dict(message=""),
    )
    assert sorted(run("events_read_typed", log_events=rows)) == [
        (0, "", "", at().replace(1970, 1, 1), "2026-03-02T00:00:00+00:00", " "),
        (1, "", "", None, "2026-03-02T00:00:00.250000+00:00", "a"),
    ]


def test_subscription_filter_is_case_sensitive_and_matches_only_top_level_message(run):
    texts = [
        "ERROR FRIENDLY_REASON:",
        "ERROR friendly_reason:",
        "error",
        {"message": "ERROR"},
    ]
    rows = events(*(dict(message=json.dumps({"message": text})) for text in texts))
    assert run("subscription_filter", log_events=rows) == [(0, "", texts[0])]


def test_export_message_field_is_selected_before_trimming(run):
    entries = [
        {"@message": " ", "message": "x"},
        {},
        {"@message": "", "message": " MSSQL ms_dns "},
    ]
    entries += [{"message": "unauthorized helix"}]
    body = json.dumps(entries)
    rows = [dict(export_id=1, body=body), dict(export_id=2, body=body[:-1])]
    assert sorted(run("export_messages_read", log_exports=rows)) == [
        (1, 0, "@message", ""),
        (1, 2, "message", "MSSQL ms_dns"),
        (1, 3, "message", "unauthorized helix"),
    ]
    assert sorted(run("message_categories")) == [
        (1, 0, "other"),
        (1, 2, "dns"),
        (1, 3, "generic"),
    ]


def test_state_expiry_new_patterns_today_and_missed_captures(run):
    now = at(days=1, hours=5)
    records = [
        ("a", at(days=1, microseconds=-1), 9, int(now.timestamp())),
        ("b", at(days=1), 1, int(now.timestamp()) + 1),
        ("c", now, 2, None),
    ]
    state = [
        dict(
            fingerprint=key,
            first_seen=seen_at,
            last_seen=seen_at,
            occurrence_count=occurrences,
            ttl=ttl,
        )
        | dict(sample_message=f"raw {key}", sanitized_message=key, release_id="r")
        for key, seen_at, occurrences, ttl in records
    ]
    assert sorted(run("state_expiry", known_fingerprints=state)) == records[1:]
    expected_today = [
        ("b", 2, at(days=1), 1, "r", "b", 2),
        ("c", 1, now, 2, "r", "c", 2),
    ]
    assert sorted(run("new_patterns_today")) == expected_today
    captures = patterns(
        dict(message="raw a"), dict(sanitized_message="b"), dict(message="c")
    )
    assert run("missed_captures", unknown_patterns=captures) == [("c", now, 2, "r")]


def test_golden_category_checks_at_thresholds(run):
    samples = [("vpc_flow", key) for key in "abc"] + [
        ("unauthorized", key) for key in "aA"
    ]
    samples += [("dns", None), ("DNS", "a")]
    rows = [
        dict(sample_id=n, suite_id=1, category=category, expected_fingerprint=key)
        for n, (category, key) in enumerate(samples)
    ]
    expected = [
        (1, "vpc_flow", 3, True, 3, False),
        (1, "unauthorized", 2, True, 2, True),
    ]
    expected += [(1, "dns", 1, False, 0, False)]
    missing_categories = "mimecast", "api_error", "timestamp_parse", "ms_auth"
    expected += [(1, category, 0, False, 0, False) for category in missing_categories]
    assert_same_rows(run("golden_category_checks", golden_samples=rows), expected)


def test_pending_pattern_queues_and_status_counts(run):
    rows = patterns(
        *[{}] * 501,
        dict(stream_id="S", captured_at=at(hours=1)),
        dict(stream_id="t", status="EMBEDDED", embedding=stored([0]), cluster_id="c"),
        dict(stream_id="t", status="EMBEDDED", embedding=b"abc", cluster_id="c"),
        dict(stream_id="t", status="unprocessed", captured_at=at()),
    )
    pending = run("pending_streams", unknown_patterns=rows)
    assert sorted(pending) == [("S", 1, 1, 2), ("s", 2, 501, 2)]
    fetched = [row for row in sorted(run("pending_batch_fetch")) if row[1] == "s"]
    assert fetched == [(f"{n:03}", "s", "UNPROCESSED", n + 1, 1) for n in range(500)]
    assert sorted(run("pattern_status_counts")) == [
        ("S", 1, 0, 0, 0, 0, 0, at(hours=1)),
        ("s", 501, 0, 0, 0, 0, 0, None),
        ("t", 0, 2, 0, 1, 1, 1, None),
    ]


def test_prompt_is_limited_to_ten_samples_of_200_code_points(run):
    long_pattern = dict(cluster_id="c", sanitized_message="", message="😀" * 201)
    rows = patterns(long_pattern, *[dict(cluster_id="c")] * 10)
    members = [f"{n:03}" for n in range(11)]
    text = "- " + "😀" * 200 + "\n- " * 9
    assert run("cluster_prompt_samples", unknown_patterns=rows) == [
        ("s", "c", 11, members, text)
    ]


def test_reply_parsing_requires_single_json_object_and_int32_flags(run):
    texts = [
        f"```json {reply('A', '(', flags=2**31 - 1)}```",
        reply("A", 7, flags=2**31),
    ]
    rows = [
        dict(reply_id=n, reply=text)
        for n, text in enumerate([*texts, f"Sure: {texts[1]}"])
    ]
    assert sorted(run("rule_reply_parse", rule_replies=rows)) == [
        (0, True, "A", "(", "<ID>", 2**31 - 1),
        (1, True, "A", None, "<ID>", None),
        (2, False, None, None, None, None),
    ]
