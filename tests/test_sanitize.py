"""Tests for the default rules and how profiles combine with them. All log lines are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from firstsight.functions.rules import DEFAULT_RULES, Rule
from firstsight.operators import profiles, rule_analysis
from firstsight.operators.sanitize import Sanitizer, _sanitize_udf
from firstsight.queries.dataset import Dataset
from firstsight.sources.tables import LOG_EVENTS, PROFILES, STATE
from tests import brute_force
from tests.rows import assert_same_rows, make_df, collect_records, collect_tuples

# Rule name -> (input, expected output, near miss that the rule must not match).
EXAMPLES = {
    "VPC_FLOW_RAWMSG": (
        '"rawmsg" : "2 10.0.0.1 OK"',
        '"rawmsg":"<VPC-FLOW-RECORD>"',
        '"rawmsg":""',
    ),
    "ISO8601_TIMESTAMP": (
        "2026-03-02 10:00:00,125-07:00",
        "<TIMESTAMP>",
        "2026-03-02 10:00:00",
    ),
    "UUID": (
        "x0F1E2D3C-4B5A-6978-8796-a5b4c3d2e1f0",
        "x<UUID>",
        "0f1e2d3c-4b5a-6978-8796",
    ),
    "IPv4": ("to 999.0.2.7:80", "to <IPv4>:80", "version 1.2.3"),
    "ENI_ID": ("eni-0a1b2c3d4e", "<ENI-ID>", "eni-0a1b"),
    "EPOCH_TIMESTAMP": ("1772409600 1772409600123", "<EPOCH> <EPOCH>", "1572409600"),
    "AWS_ACCOUNT_ID": ("owner 000012345678", "owner <AWS-ACCOUNT>", "170012345678"),
    "SID": ("S-1-5-21-3000000136-1088", "<SID>", "S-1-5-18"),
    "HEX_CODE": ("status 0xC0DE", "status <HEX>", "0xFF"),
    "PORT_NUMBER": (
        "dstport=5432 report 12345",
        "dstport=<PORT> report <PORT>",
        "port 443",
    ),
    "THREAD_ID": ("ThreadId=1A2B", "ThreadId=<THREAD>", "ThreadId=1a2b"),
    "TRACE_ID": ("trace_id=" + "ab" * 16, "trace_id=<TRACE-ID>", "trace_id=abab"),
    "WIN_PATH": (r'in "D:\queues\a.bin"', 'in "<WIN-PATH>"', r"d:\queues"),
    "LINUX_PATH": ("see /var/spool/a.tmp now", "see <LINUX-PATH> now", "/srv/blobs/a"),
    "LARGE_NUMBER": ("read 71349 bytes", "read <NUM> bytes", "HTTP 404"),
    "JSON_QUOTED_NUMBER": ('{"tick": "490"}', '{"tick": "<NUM>"}', '{"tick":"4a"}'),
    "JSON_UNQUOTED_NUMBER": ('{"a":1,"b": 22}', '{"a":<NUM>,"b": <NUM>}', '{"a":1.5}'),
    "AADSTS_CODE": ("AADSTS50126: no", "AADSTS<CODE>: no", "AADSTS501"),
    "DNS_QUESTION_NAME": (
        '"questionname":"a.test"',
        '"questionname":"<HOSTNAME>"',
        '"Name":"a"',
    ),
    "HEX_PACKET_ID": (
        '"FlagsHex": "C779",',
        '"FlagsHex": "<HEX-ID>",',
        '"FlagsHex": "C7",',
    ),
    "DNS_INFOMSG": (
        '"InfoMsg": "short datagram"',
        '"infomsg":"<DNS-MSG>"',
        "infomsg short",
    ),
    "FLOAT_VALUE": ("took 27.3479 s", "took <FLOAT> s", "took 27.34 s"),
    "FQDN": ("via Reda0.Example.COM", "via <FQDN>", "logger shop.orders.export"),
    "AGENT_VERSION": (
        '"agentversion":"7.1"',
        '"<agent-key>":"<VERSION>"',
        '"version":"7.1"',
    ),
}


@pytest.fixture(scope="module")
def sanitized(spark):
    texts = [
        text for raw, _, near_miss in EXAMPLES.values() for text in (raw, near_miss)
    ]
    events_df = make_df(
        spark, LOG_EVENTS, ({"message": text} for text in [*texts, None, " \n"])
    )
    return {
        row["message"]: row for row in collect_records(Sanitizer().apply(events_df))
    }


@pytest.mark.parametrize("name", [rule.name for rule in DEFAULT_RULES])
def test_default_rule(sanitized, name):
    raw, expected, near_miss = EXAMPLES[name]
    assert (sanitized[raw]["sanitized"], sanitized[raw]["rules_applied"]) == (
        expected,
        [name],
    )
    assert name not in sanitized[near_miss]["rules_applied"]


def test_null_message_yields_null_and_blank_yields_empty_pattern(sanitized):
    assert (sanitized[None]["fingerprint"], sanitized[None]["rules_applied"]) == (
        None,
        None,
    )
    assert (sanitized[" \n"]["sanitized"], sanitized[" \n"]["rules_applied"]) == (
        "",
        [],
    )
    assert sanitized[" \n"]["fingerprint"].startswith("e3b0c44298fc1c14")


def test_default_rules_match_stored_base_rules(tables):
    assert [rule[:4] for rule in DEFAULT_RULES] == tables.base[: len(DEFAULT_RULES)]


def test_profiles_too_large_to_broadcast_are_joined_to_events(
    spark, hand_made, without_broadcast, monkeypatch
):
    monkeypatch.setattr("firstsight.operators.sanitize._EVENTS_PER_SALT", 50)
    data = Dataset(spark, hand_made.folder)
    sanitizer = Sanitizer(data.base_rules, data.read(PROFILES), max_shipped_bytes=0)
    joined_df = sanitizer.apply(data.events())
    result_df = joined_df.select(
        "event_id", "rule_version", "sanitized", "fingerprint", "rules_applied"
    )
    assert_same_rows(
        collect_tuples(result_df), brute_force.sanitize_by_stream(hand_made)
    )


def test_sanitizing_long_messages_does_not_copy_entire_batch(spark):
    stack_trace = " at frame" * 1000
    texts = pa.array([f"{i}{stack_trace} on 10.0.0.1" for i in range(3000)])
    sanitize = _sanitize_udf(DEFAULT_RULES, {}).func
    row_count = 0
    tracemalloc.start()
    try:
        for chunk in sanitize(iter([(texts, pa.repeat("", len(texts)))])):
            for text in chunk.field("sanitized"):
                assert text.as_py() == f"{row_count}{stack_trace} on <IPv4>"
                row_count += 1
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert row_count == len(texts)
    assert peak_bytes < texts.nbytes / 2


def test_invalid_custom_rules_are_logged(spark, hand_made, caplog):
    profiles.log_invalid_rules(Dataset(spark, hand_made.folder).read(PROFILES))
    assert (
        "3 custom rules as bad_replacement, such as rule 4 of /app/broken"
        in caplog.text
    )


def test_candidate_rule_is_validated_before_execution(spark):
    with pytest.raises(ValueError, match="bad_pattern"):
        rule_analysis.preview_change_impact(
            LOG_EVENTS.read(spark),
            DEFAULT_RULES,
            Rule("OPEN", "[a", ""),
            STATE.read(spark),
        )
