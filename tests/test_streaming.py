"""Check that streaming results do not depend on batch boundaries, arrival order or restarts."""

import re
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from firstsight.operators.sanitize import Sanitizer
from firstsight.plans.detection import ALERTS, WATCH_COUNTERS, Detector
from firstsight.plans.ingest import DEAD_DELIVERIES
from firstsight.scale import lookup
from firstsight.sources.store import Changes
from firstsight.sources.tables import (
    DEPLOYMENTS,
    INVOCATIONS,
    LOG_ENVELOPES,
    LOG_EVENTS,
    PATTERNS,
    PROFILES,
    STATE,
)
from firstsight.streaming import alarms, fingerprints, lifetimes
from firstsight.streaming.runner import (
    StagingDirectory,
    ProfileRefreshRunner,
    parquet_append_writer,
    run_available_now,
)
from tests.odd_tables import make_custom_rule, make_envelope
from tests.rows import assert_same_rows, at, make_df, make_log_events, collect_tuples

FAILURE_POINTS = ["before publishing", "after publishing"]


@pytest.mark.parametrize("when", FAILURE_POINTS)
def test_detection_handles_late_data_and_replays_batches_idempotently(
    spark, store, crash, when
):
    staging = StagingDirectory.open(spark, LOG_ENVELOPES)
    job = fingerprints.detect_continuously(staging.stream(), Detector(store))
    first_batch = [(1, at(hours=5), make_envelope("api", "a")), (2, at(), "")]
    staging.deliver(make_df(spark, LOG_ENVELOPES, first_batch))
    with crash(when):
        run_available_now(job)
    staging.deliver(
        make_df(
            spark, LOG_ENVELOPES, [(3, at(hours=1), make_envelope("api", "a", "a"))]
        )
    )
    run_available_now(job)
    run_available_now(job)
    state = store.read(STATE).select("first_seen", "last_seen", "occurrence_count")
    assert collect_tuples(state) == [(at(hours=1), at(hours=5), 3)]
    assert [
        store.read(table).count() for table in (ALERTS, PATTERNS, DEAD_DELIVERIES)
    ] == [1, 1, 1]


def test_running_detection_picks_up_new_deployments_and_profiles(
    spark, store, tmp_path
):
    staging = StagingDirectory.open(spark, LOG_ENVELOPES)
    deployments_path = str(tmp_path / "deployments")
    detector = Detector(store, deployments=deployments_path)
    query = fingerprints.detect_continuously(staging.stream(), detector).start()
    try:
        for i, release in enumerate(["1.0", "2.0"]):
            now = at(hours=i)
            deployment = make_df(spark, DEPLOYMENTS, [(i, now, release, None)])
            deployment.write.parquet(deployments_path, mode="append")
            profile = ("api", [make_custom_rule("USER", "ann", f"<USER{i}>")], True, i)
            changes = Changes(add={PROFILES: make_df(spark, PROFILES, [profile])})
            store.update(lambda _: changes)
            staging.deliver(
                make_df(spark, LOG_ENVELOPES, [(i, now, make_envelope("api", "ann"))])
            )
            query.processAllAvailable()
    finally:
        query.stop()
    alerts = store.read(ALERTS).select("release_id", "sanitized_pattern")
    assert_same_rows(collect_tuples(alerts), [("1.0", "<USER0>"), ("2.0", "<USER1>")])


@pytest.mark.parametrize("when", FAILURE_POINTS)
def test_running_state_recovers_after_crash_and_counts_late_rows(
    spark, store, crash, when
):
    staging = StagingDirectory.open(spark, LOG_EVENTS)
    job = fingerprints.keep_running_state(staging.stream(), Sanitizer(), store)
    staging.deliver(make_log_events(spark, "a", "a", "b", hour=5))
    with crash(when):
        run_available_now(job)
    run_available_now(job)
    staging.deliver(make_log_events(spark, "a", hour=1))
    run_available_now(job)
    actual = collect_tuples(store.read(fingerprints.RUNNING_STATE).drop("fingerprint"))
    assert_same_rows(
        actual, [(at(hours=1), at(hours=5), 3), (at(hours=5), at(hours=5), 1)]
    )


def test_log_group_watch_applies_exclusions_and_resumes_after_crash(
    spark, store, crash, tmp_path
):
    staging = StagingDirectory.open(spark, LOG_EVENTS)
    deployments_path = str(tmp_path / "deployments")
    job = fingerprints.watch_log_groups(
        staging.stream(), Detector(store, deployments=deployments_path)
    )
    messages = '{"message": "ERROR disk"}', '{"message": "ERROR mail"}', "ERROR plain"
    for hour, exclusions in enumerate([" DISK ,", "mail"]):
        deployment = make_df(
            spark, DEPLOYMENTS, [(hour, at(hours=hour), f"{hour}.0", exclusions)]
        )
        deployment.write.parquet(deployments_path, mode="append")
        staging.deliver(make_log_events(spark, *messages, hour=hour))
        if hour == 0:
            with crash("after publishing"):
                run_available_now(job)
    run_available_now(job)
    alerts = store.read(ALERTS).select("release_id", "sanitized_pattern")
    assert_same_rows(
        collect_tuples(alerts), [("0.0", messages[1]), ("1.0", messages[0])]
    )
    assert_same_rows(
        collect_tuples(store.read(WATCH_COUNTERS)),
        [(n, "api", 2, 1, 1) for n in (0, 1)],
    )
    assert store.read(PATTERNS).count() == 2


def test_stateful_stream_applies_new_profile_and_preserves_state(spark, store):
    staging = StagingDirectory.open(spark, LOG_EVENTS)

    def build_job(profiles):
        return fingerprints.keep_running_state(
            staging.stream(), Sanitizer((), profiles), store
        )

    runner = ProfileRefreshRunner(store, build_job)
    try:
        staging.deliver(make_log_events(spark, "ann", "<USER>"))
        runner.query.processAllAvailable()
        profile = make_df(
            spark,
            PROFILES,
            [("api", [make_custom_rule("USER", "ann", "<USER>")], True, 1)],
        )
        store.update(lambda _: Changes(add={PROFILES: profile}))
        runner.refresh()
        staging.deliver(make_log_events(spark, "ann", "ann"))
        runner.query.processAllAvailable()
    finally:
        runner.query.stop()
    counts = store.read(fingerprints.RUNNING_STATE).selectExpr(
        "fingerprint = sha2('<USER>', 256)", "occurrence_count"
    )
    assert_same_rows(collect_tuples(counts), [(False, 1), (True, 3)])


def test_stream_supports_profiles_too_large_to_broadcast(spark, store):
    staging = StagingDirectory.open(spark, LOG_EVENTS)
    profile = make_df(
        spark,
        PROFILES,
        [("api", [make_custom_rule("USER", "ann|bob", "<USER>")], True, 1)],
    )
    staging.deliver(make_log_events(spark, "ann", "bob"))
    sanitizer = Sanitizer((), profile, max_shipped_bytes=0)
    run_available_now(
        fingerprints.keep_running_state(staging.stream(), sanitizer, store)
    )
    assert collect_tuples(
        store.read(fingerprints.RUNNING_STATE).select("occurrence_count")
    ) == [(2,)]


def test_small_batch_writes_only_changed_lifetimes(spark, store):
    staging = StagingDirectory.open(spark, LOG_EVENTS)
    for hour, messages in enumerate(["abcdefgh", "a"]):
        staging.deliver(make_log_events(spark, *messages, hour=hour))
        run_available_now(
            lifetimes.track_lifetimes(staging.stream(), Sanitizer(), store)
        )
    table = lifetimes.OPEN_LIFETIMES
    last_written = table.read(spark, store.latest().folders_of(table)[-1])
    assert collect_tuples(last_written.select("occurrences")) == [(2,)]
    assert store.read(table).count() == 8


def test_alert_is_emitted_in_first_batch_containing_pattern(spark, tmp_path):
    staging = StagingDirectory.open(spark, LOG_EVENTS)
    output_path = str(tmp_path / "alerts")
    known_patterns = Sanitizer().apply(make_log_events(spark, "old"))
    alerts = fingerprints.first_sights(staging.stream(), Sanitizer(), known_patterns)
    for messages, expected in [(["a", "old", "a"], ["a"]), (["b", "a"], ["a", "b"])]:
        staging.deliver(make_log_events(spark, *messages))
        run_available_now(
            parquet_append_writer(alerts, output_path, str(tmp_path / "progress"))
        )
        actual = fingerprints.FIRST_SIGHTS.read(spark, output_path)
        assert sorted(row[2] for row in collect_tuples(actual)) == expected


@pytest.mark.parametrize(
    "time_to_live, still_open, expired",
    [
        (timedelta(hours=2), [(2, 1)], [(0, 2), (0, 1)]),
        (None, [(0, 3), (0, 1)], []),
    ],
)
def test_expired_lifetimes_are_evicted_from_state(
    spark, store, time_to_live, still_open, expired
):
    staging = StagingDirectory.open(spark, LOG_EVENTS)
    for hour, messages in enumerate([["a", "b"], ["a"], ["a"]]):
        staging.deliver(make_log_events(spark, *messages, hour=hour))
        run_available_now(
            lifetimes.track_lifetimes(
                staging.stream(), Sanitizer(), store, time_to_live
            )
        )
    expected_by_table = {
        lifetimes.OPEN_LIFETIMES: still_open,
        lifetimes.EXPIRED_LIFETIMES: expired,
    }
    for table, expected in expected_by_table.items():
        actual = collect_tuples(store.read(table).select("alerted_at", "occurrences"))
        assert_same_rows(actual, [(at(hours=hour), count) for hour, count in expected])


def _run_lifetime_batches(spark, store, time_to_live, *batches):
    """Process batches of (hour, message) events that share one event ID, restarting after each batch."""
    staging = StagingDirectory.open(spark, LOG_EVENTS)
    for batch in batches:
        rows = [
            dict(
                event_id=1,
                ingested_at=None if hour is None else at(hours=hour),
                message=message,
            )
            for hour, message in batch
        ]
        staging.deliver(make_df(spark, LOG_EVENTS, rows))
        run_available_now(
            lifetimes.track_lifetimes(
                staging.stream(), Sanitizer(), store, time_to_live
            )
        )


def test_each_period_scans_only_its_events_and_open_lifetimes(
    spark, store, monkeypatch, capsys
):
    def lookup_with_explain(events_df, lifetimes_df, *args):
        events_df.explain("formatted")
        lifetimes_df.explain("formatted")
        return lookup(events_df, lifetimes_df, *args)

    monkeypatch.setattr(lifetimes, "lookup", lookup_with_explain)
    _run_lifetime_batches(
        spark, store, timedelta(hours=2), [(1, "a"), (3, "a"), (5, "a")]
    )
    plans = capsys.readouterr().out
    assert len(set(re.findall(r"PartitionFilters: .*period#\w+ = (\d+)", plans))) == 3
    assert len(re.findall(r"PartitionFilters: .*status#\w+ = open", plans)) == 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_tombstones_are_written_only_for_persisted_lifetimes(spark, store):
    _run_lifetime_batches(
        spark, store, timedelta(hours=2), [(0, "stored")], [(1, "brief"), (9, "open")]
    )
    table = lifetimes.OPEN_LIFETIMES
    last_written = table.read(spark, store.latest().folders_of(table)[-1])
    actual = last_written.selectExpr("fingerprint = sha2('stored', 256)", "alerted_at")
    assert_same_rows(collect_tuples(actual), [(True, None), (False, at(hours=9))])


@pytest.mark.usefixtures("without_broadcast")
def test_lifetimes_handle_duplicates_late_events_gaps_and_empty_batches(spark, store):
    first_batch = [
        (1, "a"),
        (1, "a"),
        (2.5, "a"),
        (3, "a"),
        (1.5, " "),
        (9, "b"),
        (9, "c"),
    ]
    empty_message_batch = [(20, None), (20, "")]
    last_batch = [(0, "b"), (0, "a"), (10.5, "b"), (11, "b")]
    _run_lifetime_batches(
        spark,
        store,
        timedelta(hours=2),
        first_batch,
        empty_message_batch,
        [],
        last_batch,
    )
    still_open = [(11, 11, 1)]
    expired = [
        (1, 2.5, 3),
        (3, 3, 1),
        (1.5, 1.5, 1),
        (0, 0, 1),
        (9, 10.5, 3),
        (9, 9, 1),
    ]
    expected_by_table = {
        lifetimes.OPEN_LIFETIMES: still_open,
        lifetimes.EXPIRED_LIFETIMES: expired,
    }
    for table, expected in expected_by_table.items():
        actual = collect_tuples(
            store.read(table).select("alerted_at", "last_seen", "occurrences")
        )
        assert_same_rows(
            actual, [(at(hours=start), at(hours=end), n) for start, end, n in expected]
        )


def test_lifetimes_without_ttl_drop_events_with_null_timestamps(spark, store):
    _run_lifetime_batches(
        spark, store, None, [(0, "a"), (None, "a"), (None, "b"), (99, "a")]
    )
    actual = store.read(lifetimes.OPEN_LIFETIMES).drop("fingerprint")
    assert collect_tuples(actual) == [(at(), None, at(hours=99), 2)]


def test_lifetimes_with_ttl_fail_on_null_timestamp(spark, store):
    with pytest.raises(StreamingQueryException):
        _run_lifetime_batches(spark, store, timedelta(hours=2), [(0, "a"), (None, "a")])
    assert store.latest().version == 0


@pytest.mark.parametrize("max_lateness, errors", [(None, 6), (timedelta(hours=1), 5)])
def test_error_alarm_accumulates_across_restarts_and_deduplicates_invocations(
    spark, store, max_lateness, errors
):
    staging = StagingDirectory.open(spark, INVOCATIONS)

    def process_failures(*invocation_ids, hour=0):
        base_row = dict(
            environment="prod", handler="ingestor", qualifier="LIVE", failed=True
        )
        rows = [
            base_row | dict(invocation_id=i, started_at=at(hours=hour))
            for i in invocation_ids
        ]
        staging.deliver(make_df(spark, INVOCATIONS, rows))
        run_available_now(
            alarms.raise_error_alarms(
                staging.stream(), store, max_lateness=max_lateness
            )
        )
        return collect_tuples(
            store.read(alarms.ERROR_ALARMS).select("window_start", "errors")
        )

    assert process_failures(1, 2, 3, 4, 4) == []
    assert process_failures(4, 5) == [(at(), 5)]
    process_failures(99, hour=9)
    assert process_failures(6) == [(at(), errors)]
