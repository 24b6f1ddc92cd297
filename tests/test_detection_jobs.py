"""Tests for the output of the detection and maintenance jobs, including reruns after a crash.

The log lines and malformed payloads are synthetic.
"""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from firstsight.functions.rules import DEFAULT_RULES, HEX_TOKEN_RULE
from firstsight.learning.summaries import (
    extractive_summaries,
    language_model_summary_enricher,
)
from firstsight.learning.triage import saved_model_enricher
from firstsight.plans import maintenance
from firstsight.plans.detection import ALERTS, FAILED_DEAD_LETTERS, Detector
from firstsight.plans.ingest import DEAD_DELIVERIES
from firstsight.queries.dataset import Dataset
from firstsight.sources.store import Batch, Changes
from firstsight.sources.tables import (
    INVOCATIONS,
    LOG_ENVELOPES,
    PATTERNS,
    PROFILES,
    STATE,
    STORE_REQUESTS,
)
from tests import brute_force
from tests.odd_tables import make_custom_rule, make_envelope
from tests.rows import (
    assert_same_rows,
    at,
    make_df,
    make_log_events,
    collect_records,
    collect_tuples,
)


def counts(store):
    return dict(
        collect_tuples(
            store.read(STATE).select("sanitized_message", "occurrence_count")
        )
    )


def get_alerted_patterns(store):
    return sorted(
        alert["sanitized_pattern"] for alert in collect_records(store.read(ALERTS))
    )


@pytest.mark.parametrize("when", ["before publishing", "after publishing"])
def test_rerun_after_crash_does_not_lose_alerts_or_double_count(
    spark, store, tmp_path, crash, when
):
    payloads = [
        make_envelope("api", "lost 10.0.0.1", "lost 10.0.0.2", "Noise here"),
        "not a payload",
    ]
    deliveries_df = make_df(
        spark, LOG_ENVELOPES, [(n, at(), text) for n, text in enumerate(payloads)]
    )
    detector = Detector(store, release_id="2.0", exclusions=" noise ,")
    output_dir = tmp_path / "alerts"
    with crash(when):
        detector.process_deliveries(deliveries_df, Batch("monday"), str(output_dir))
    for _ in range(2):
        detector.process_deliveries(deliveries_df, Batch("monday"), str(output_dir))

    assert counts(store) == {"lost <IPv4>": 2}
    json_lines = "".join(file.read_text() for file in output_dir.glob("*/*.json"))
    alerts = map(json.loads, json_lines.splitlines())
    assert [alert["subject"] for alert in alerts] == [
        "[2.0] New Error Pattern Detected"
    ]
    queued_df = store.read(PATTERNS).select("stream_id", "message", "status")
    assert collect_tuples(queued_df) == [("api", "lost 10.0.0.1", "UNPROCESSED")]
    assert collect_tuples(store.read(DEAD_DELIVERIES)) == [
        (1, at(), "encoding", 1, "not a payload")
    ]


def test_later_batch_increments_counts_and_alerts_only_on_new_patterns(spark, store):
    Detector(store, release_id="1").process_events(
        make_log_events(spark, "a", "a"), Batch("first")
    )
    Detector(store, release_id="2").process_events(
        make_log_events(spark, "a", "b", hour=1), Batch("second")
    )
    state_df = store.read(STATE).select(
        "sanitized_message", "release_id", "first_seen", "last_seen"
    )
    later = at(hours=1)
    assert_same_rows(
        collect_tuples(state_df), [("a", "1", at(), later), ("b", "2", later, later)]
    )
    assert (counts(store), get_alerted_patterns(store)) == (
        {"a": 3, "b": 1},
        ["a", "b"],
    )


def test_fingerprints_message_with_truncated_utf8(spark, store):
    # Synthetic input: "café", deliberately truncated after the first byte of its last character.
    truncated_df = make_log_events(spark, "").withColumn(
        "message", F.expr("string(x'636166C3')")
    )
    Detector(store).process_events(truncated_df, Batch("first"))
    Detector(store).count_only(truncated_df, Batch("second"))
    assert counts(store) == {"caf\N{REPLACEMENT CHARACTER}": 2}


def test_profiles_and_capture_can_be_disabled(spark, store):
    profile = {
        "stream_id": "api",
        "custom_rules": [make_custom_rule("USER", "ann|bob", "<USER>")],
    }
    store.update(lambda _: Changes(add={PROFILES: make_df(spark, PROFILES, [profile])}))
    detector = Detector(store, use_profiles=False, capture_patterns=False)
    detector.process_events(
        make_log_events(spark, "ann left", "bob left"), Batch("only")
    )
    assert get_alerted_patterns(store) == ["ann left", "bob left"]
    assert store.read(PATTERNS).isEmpty()


def test_enricher_failures_do_not_drop_or_duplicate_alerts(spark, store, tmp_path):
    def flaky_model(prompt):
        if prompt.endswith("refused"):
            raise TimeoutError
        return " The disk is full. "

    enrichers = [
        lambda df: df.select("fingerprint", F.raise_error("sanitized_message")),
        saved_model_enricher(str(tmp_path / "no model here")),
        lambda df: df.selectExpr("fingerprint", "explode(array('ops', 'ops')) AS team"),
        language_model_summary_enricher(flaky_model),
    ]
    Detector(store, enrichers=enrichers).process_events(
        make_log_events(spark, "full", "refused"), Batch("b")
    )
    bodies = [
        json.loads(alert["body"]) for alert in collect_records(store.read(ALERTS))
    ]
    assert sorted(
        (body["sanitized_pattern"], body["ai_enrichment"]) for body in bodies
    ) == [
        ("full", {"team": "ops", "summary": "The disk is full."}),
        ("refused", {"team": "ops"}),
    ]


@pytest.mark.parametrize(
    "pattern, summary",
    [
        (
            "<TIMESTAMP> [shop.orders] ERROR no route to <IPv4>",
            "Error in shop.orders: no route to <IPv4>.",
        ),
        (
            '{"logger":"mail.out","message":"WARN queue is full. Trying later","pid":<NUM>}',
            "Warn in mail.out: queue is full.",
        ),
        ("FATAL out of memory: at Cache.grow (<LINUX-PATH>)", "Fatal: out of memory."),
        ("<TIMESTAMP>", "New message without readable text."),
    ],
)
def test_summary_strips_header_and_stack_trace(spark, pattern, summary):
    patterns_df = make_df(
        spark, STATE, [dict(fingerprint="f", sanitized_message=pattern)]
    )
    assert collect_tuples(extractive_summaries(patterns_df)) == [("f", summary)]


def test_dead_letters_are_replayed_once_and_failures_are_recorded(spark, store):
    def make_dead_letters(*bodies):
        rows = [
            dict(
                invocation_id=n, handler="fingerprinter", dead_letter=(at(), None, body)
            )
            for n, body in enumerate(bodies)
        ]
        return make_df(spark, INVOCATIONS, rows * 2)

    detector = Detector(store)
    bodies = ['{"message":"a"}', '{"message":']
    first_snapshot = detector.replay_dead_letters(make_dead_letters(*bodies))
    assert (
        detector.replay_dead_letters(make_dead_letters(*bodies)).version
        == first_snapshot.version
    )
    detector.replay_dead_letters(make_dead_letters(*bodies, '{"message":"a"}'))
    assert (
        counts(store),
        get_alerted_patterns(store),
        store.read(PATTERNS).count(),
    ) == ({"a": 2}, ["a"], 1)
    assert collect_tuples(store.read(FAILED_DEAD_LETTERS).select("reason", "body")) == [
        ("json", bodies[1])
    ]


def test_recapture_preserves_pattern_ids_and_statuses(spark, store):
    captured = collect_tuples(
        Detector(store).capture_only(make_log_events(spark, "a", "b"))
    )
    processed_df = store.read(PATTERNS).withColumn("status", F.lit("PROCESSED"))
    store.update(lambda _: Changes(add={PATTERNS: processed_df}))
    assert_same_rows(
        collect_tuples(Detector(store).capture_only(make_log_events(spark, "a", "b"))),
        captured,
    )
    assert collect_tuples(store.read(PATTERNS).select("status")) == [("PROCESSED",)] * 2


def test_expired_pattern_alerts_again(spark, store):
    Detector(store).count_only(make_log_events(spark, "short", "long"), Batch("learn"))
    ttl = F.expr(f"{int(at().timestamp())}L + if(sanitized_message = 'short', 60, 61)")
    store.update(
        lambda snapshot: Changes(
            replace={STATE: snapshot.read(STATE).withColumn("ttl", ttl)}
        )
    )
    maintenance.expire_state(store, at(seconds=60))
    Detector(store).process_events(
        make_log_events(spark, "short", "long", hour=1), Batch("later")
    )
    assert get_alerted_patterns(store) == ["short"]


def test_ttl_is_measured_from_first_seen(spark, store):
    detector = Detector(store, time_to_live=timedelta(hours=2))
    detector.process_events(make_log_events(spark, "early"), Batch("first"))
    detector.process_events(
        make_log_events(spark, "early", "late", hour=1), Batch("second")
    )
    maintenance.expire_state(store, at(hours=2))
    assert counts(store) == {"late": 1}


def test_known_errors_do_not_alert_under_new_rule_after_rekeying(spark, store):
    history_df = make_log_events(spark, "job deadbeef", "job cafef00d", "other")
    Detector(store).count_only(history_df, Batch("learn"))
    migrated = maintenance.rekey_state(store, HEX_TOKEN_RULE)
    assert maintenance.rekey_state(store, HEX_TOKEN_RULE).version == migrated.version
    rekeyed_df = migrated.read(maintenance.KEY_MAPPING).filter(
        "old_fingerprint != fingerprint"
    )
    assert rekeyed_df.count() == 2
    updated_detector = Detector(store, [*DEFAULT_RULES, HEX_TOKEN_RULE])
    updated_detector.process_events(
        make_log_events(spark, "job 0ddba11f"), Batch("later")
    )
    assert (counts(store), get_alerted_patterns(store)) == (
        {"job <HEX-TOKEN>": 3, "other": 1},
        [],
    )


@pytest.mark.parametrize(
    "job, reason",
    [
        (maintenance.upsert_patterns, "unusable_vector"),
        (maintenance.update_pattern_statuses, "missing_status"),
    ],
)
def test_requests_are_idempotent_and_rejects_are_quarantined(
    spark, hand_made, job, reason
):
    dataset = Dataset(spark, hand_made.folder)
    store = dataset.store(PATTERNS)
    requests_df = dataset.read(STORE_REQUESTS)
    first_snapshot = job(store, requests_df, Batch("requests"))
    assert job(store, requests_df, Batch("requests")).version == first_snapshot.version
    rejected = collect_records(first_snapshot.read(maintenance.REJECTED_REQUESTS))
    assert {row["reason"] for row in rejected} == {"missing_key", reason}
    assert len({row["request_id"] for row in rejected}) == len(rejected)
    rerun_snapshot = job(store, requests_df, Batch("the same under another name"))
    assert_same_rows(
        collect_tuples(rerun_snapshot.read(PATTERNS)),
        collect_tuples(first_snapshot.read(PATTERNS)),
    )


def test_enrichers_receive_untruncated_messages(spark, store):
    statement = "the ledger " + "very " * 60 + "much disagrees"
    line = json.dumps(
        {"ctx": "pad " * 300, "level": "error", "message": f"{statement}. Retrying"}
    )
    detector = Detector(store, enrichers=[extractive_summaries])
    alert = (
        detector.process_events(make_log_events(spark, line), Batch("b"))
        .read(ALERTS)
        .first()
    )
    assert alert.ai_enrichment == {"summary": f"Error: {statement}."}


def test_request_replay_carries_values_across_chunks(spark, hand_made, monkeypatch):
    monkeypatch.setattr("firstsight.operators.patterns._STEPS_PER_STRETCH", 3)
    dataset = Dataset(spark, hand_made.folder)
    snapshot = maintenance.replay_store_requests(
        dataset.store(PATTERNS), dataset.read(STORE_REQUESTS), Batch("b")
    )
    expected_hits, expected_table = brute_force.replayed_store(hand_made)
    patterns_df = snapshot.read(PATTERNS)
    expected = [
        (*key, *map(row.get, patterns_df.columns[2:]))
        for key, row in expected_table.items()
    ]
    assert_same_rows(collect_tuples(patterns_df), expected)
    assert_same_rows(
        collect_tuples(snapshot.read(maintenance.SEARCH_ANSWERS)), expected_hits
    )
    rejected_df = (
        snapshot.read(maintenance.REJECTED_REQUESTS).select("action").distinct()
    )
    assert_same_rows(collect_tuples(rejected_df), [("update_status",), ("upsert",)])
