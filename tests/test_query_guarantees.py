"""Check the guarantees of approximate, sampling and ML queries against exact results."""

import json
import math
import re
from collections import Counter

import numpy as np
import pytest

from firstsight.operators.golden import draw_stratified_samples
from firstsight.queries import (
    compression,
    detection,
    golden,
    health,
    mining,
    patterns,
    streams,
)
from firstsight.queries.dataset import Dataset
from tests import brute_force
from tests import plain_tables as plain
from tests.plain_tables import group_by
from tests.rows import assert_same_rows, collect_records, collect_tuples

QUOTAS = dict(vpc_flow=6, unauthorized=5, mimecast=7, api_error=4, o365=5)
QUOTAS |= dict(timestamp_parse=5, dns=5, mssql=2, ms_auth=7, generic=4)
TRIAGE_TARGETS = [
    ("category", {"AUTH", "NETWORK", "DATABASE", "PARSING"}, 0.80),
    ("severity", {"CRITICAL", "HIGH", "MEDIUM", "LOW"}, 0.75),
]


def test_new_pattern_alerts(spark, tables):
    alerts = collect_records(detection.new_pattern_alerts(spark, tables.folder))
    expected = []
    for fingerprint, (first, *_) in brute_force.group_by_new_fingerprint(
        tables, tables.events
    ).items():
        release = tables.release_at(first.time)
        header = (
            "NEW_ERROR_FINGERPRINT",
            release,
            f"[{release}] New Error Pattern Detected",
        )
        texts = first.sanitized[:512], first.message[:512]
        expected.append((fingerprint, *header, *texts, first.rules_applied))
    assert_same_rows([tuple(alert.values())[:-1] for alert in alerts], expected)
    for alert in alerts:
        body = json.loads(alert.pop("body"))
        _ = alert.pop("subject")
        assert body == alert | {"ai_enrichment": {}}


def test_unknown_pattern_capture(spark, tables):
    captured = collect_tuples(detection.unknown_pattern_capture(spark, tables.folder))
    expected = [
        (
            key,
            first.group,
            first.message[:1024],
            first.sanitized[:1024],
            first.time,
            "UNPROCESSED",
        )
        for key, (first, *_) in brute_force.group_by_new_fingerprint(
            tables, tables.events
        ).items()
    ]
    assert_same_rows([(row[0], *row[2:]) for row in captured], expected)
    ids = [row[1] for row in captured] + [p.pattern_id for p in tables.unknown_patterns]
    assert len(set(ids) - {None}) == len(ids)


def test_alert_summaries(spark, tables):
    alerts = collect_records(detection.alert_summaries(spark, tables.folder))
    new_patterns = brute_force.group_by_new_fingerprint(tables, tables.events)
    assert sorted(alert["fingerprint"] for alert in alerts) == sorted(new_patterns)
    for alert in alerts:
        assert re.fullmatch(r"[A-Z].{5,}\.", alert["summary"])
        assert json.loads(alert["body"])["ai_enrichment"] == {
            "summary": alert["summary"]
        }


def test_enriched_alerts(spark, tables):
    alerts = collect_records(detection.enriched_alerts(spark, tables.folder))
    base_bodies = {
        row[0]: row[-1]
        for row in collect_tuples(detection.enriched_alerts(spark, tables.folder, []))
    }
    new_patterns = brute_force.group_by_new_fingerprint(tables, tables.events)
    assert (
        sorted(alert["fingerprint"] for alert in alerts)
        == sorted(base_bodies)
        == sorted(new_patterns)
    )
    for target, classes, _ in TRIAGE_TARGETS:
        seen_classes = classes & {
            getattr(row, f"{target}_label") for row in tables.known.values()
        }
        assert {alert[target] for alert in alerts} <= (seen_classes or {None})
    for alert in alerts:
        first = new_patterns[alert["fingerprint"]][0]
        base_body = base_bodies[alert["fingerprint"]]
        assert alert["release_id"] == tables.release_at(first.time)
        assert alert["sanitized_pattern"] == first.sanitized[:512]
        assert bool(re.fullmatch(r".+\.", alert["summary"] or "")) == bool(
            first.sanitized
        )
        fields = {
            name: alert[name]
            for name in ("summary", "severity", "category")
            if alert[name]
        }
        assert json.loads(base_body)["ai_enrichment"] == {}
        assert json.loads(alert["body"]) == json.loads(base_body) | {
            "ai_enrichment": fields
        }


def test_alert_classification(spark, tables):
    rows = collect_records(detection.alert_classification(spark, tables.folder))
    assert sorted(row["fingerprint"] for row in rows) == sorted(tables.known)
    assert all(row["held_out"] == (row["fingerprint"][0] in "0123") for row in rows)
    for target, classes, min_accuracy in TRIAGE_TARGETS:
        labeled = [
            (getattr(tables.known[r["fingerprint"]], f"{target}_label"), r)
            for r in rows
        ]
        labeled = [(label, row) for label, row in labeled if label in classes]
        train_counts = Counter(label for label, row in labeled if not row["held_out"])
        held_out = [(label, row[target]) for label, row in labeled if row["held_out"]]
        assert {row[target] for row in rows} <= (classes if train_counts else {None})
        correct = sum(label == prediction for label, prediction in held_out)
        if train_counts.total() >= 150:
            assert correct > sum(
                label == train_counts.most_common(1)[0][0] for label, _ in held_out
            )
        if train_counts.total() >= 2000:
            assert correct >= min_accuracy * len(held_out)


def test_approx_daily_compression(spark, tables):
    estimates = sorted(
        collect_tuples(compression.approx_daily_compression(spark, tables.folder))
    )
    events_by_day = group_by(tables.events, lambda event: event.time.date())
    seen_fingerprints = set()
    assert [row[0] for row in estimates] == sorted(events_by_day)
    for day, total, unique, unique_to_date, ratio in estimates:
        daily_fingerprints = {event.base.fingerprint for event in events_by_day[day]}
        seen_fingerprints |= daily_fingerprints
        assert (total, ratio) == (len(events_by_day[day]), total / unique)
        assert [unique, unique_to_date] == pytest.approx(
            [len(daily_fingerprints), len(seen_fingerprints)], rel=0.05, abs=2
        )


def test_approx_heavy_fingerprints(spark, tables):
    reported = collect_tuples(
        compression.approx_heavy_fingerprints(spark, tables.folder)
    )
    counts = Counter(event.base.fingerprint for event in tables.events)
    total = len(tables.events)
    assert {row[0] for row in reported} >= {
        key for key in counts if counts[key] >= 0.01 * total
    }
    for fingerprint, estimate, total_logs in reported:
        assert counts[fingerprint] >= 0.008 * total and total_logs == total
        assert abs(estimate - counts[fingerprint]) <= 0.002 * total


def test_approx_duration_percentiles(spark, tables):
    runs = brute_force.deduplicate_by(tables.invocations, "invocation_id")
    hourly_runs = group_by(
        (run for run in runs if plain.valid_vector_or_none([run.duration_ms])),
        lambda run: (
            run.environment,
            run.handler,
            run.started_at.replace(minute=0, second=0, microsecond=0),
        ),
    )
    estimates = collect_tuples(health.approx_duration_percentiles(spark, tables.folder))
    assert_same_rows(
        [row[:4] for row in estimates],
        [(*key, len(hourly_runs[key])) for key in hourly_runs],
    )
    for *key, count, median, p99 in estimates:
        durations = sorted(run.duration_ms for run in hourly_runs[tuple(key)])
        for quantile, value in ((0.5, median), (0.99, p99)):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert value in durations[max(min_rank - 1, 0) : max_rank]


def test_golden_samples_build(spark, tables):
    samples = collect_tuples(golden.golden_samples_build(spark, tables.folder))
    candidates = {
        m.address: m for m in tables.exported if m.key == "@message" and m.message
    }
    available = Counter(brute_force.category(m.message) for m in candidates.values())
    sizes = {name: min(quota, available[name]) for name, quota in QUOTAS.items()}
    sizes["other"] = min(50 - sum(sizes.values()), available["other"])
    slots = [(name, slot + 1) for name, size in sizes.items() for slot in range(size)]
    assert_same_rows([row[:2] for row in samples], slots)
    for category, _, export_id, entry_pos, *recorded in samples:
        m = candidates.pop((export_id, entry_pos))
        assert category == brute_force.category(m.message)
        assert recorded == [
            m.message,
            m.fingerprint,
            m.sanitized[:300],
            m.rules_applied,
        ]


def test_golden_sampling_is_independent_of_row_order(spark, hand_made):
    data = Dataset(spark, hand_made.folder)
    messages_df = data.export_messages()
    shuffled_df = messages_df.repartition(5, "message").sortWithinPartitions(
        "entry_pos", ascending=False
    )
    samples = (
        collect_tuples(draw_stratified_samples(df, data.base_sanitizer()))
        for df in (messages_df, shuffled_df)
    )
    assert_same_rows(*samples)


def test_similar_pairs_approx(spark, tables):
    assert_pair_recall(
        collect_tuples(patterns.similar_pairs_approx(spark, tables.folder)), tables
    )


def assert_pair_recall(actual, tables):
    exact_pairs = {
        (a.pattern_id, b.pattern_id): (similarity, a.stream_id == b.stream_id)
        for a, b, similarity in plain.find_similar_pairs(tables.with_vectors, 0.15)
    }
    assert_same_rows(
        actual, [(*pair, *exact_pairs[pair]) for pair in {row[:2] for row in actual}]
    )
    assert len(actual) >= int(0.97 * len(exact_pairs))


def test_similar_search_approx(spark, tables):
    assert_search_recall(
        collect_records(patterns.similar_search_approx(spark, tables.folder)), tables
    )


def assert_search_recall(actual, tables):
    hits_by_request = group_by(
        sorted(actual, key=lambda hit: hit["rank"]), lambda hit: hit["request_id"]
    )
    expected_count = recalled_count = 0
    for request_id, top_k, candidates in brute_force.rank_search_candidates(tables):
        hits, scores = hits_by_request.pop(request_id, []), {
            p.pattern_id: score for score, p in candidates
        }
        hit_ids = [hit["pattern_id"] for hit in hits]
        assert [hit["rank"] for hit in hits] == list(
            range(1, min(len(set(hit_ids)), top_k) + 1)
        )
        assert [hit["score"] for hit in hits] == pytest.approx(
            [scores[hit_id] for hit_id in hit_ids]
        )
        assert hits == sorted(hits, key=lambda hit: -hit["score"])
        expected_count += len(candidates[:top_k])
        recalled_count += len(set(hit_ids) & set(list(scores)[:top_k]))
    assert not hits_by_request
    assert recalled_count >= int(0.97 * expected_count)


def test_pattern_clusters_global_approx(spark, tables):
    clusters_df = patterns.pattern_clusters_global_approx(spark, tables.folder)
    assert_no_false_merges(collect_tuples(clusters_df), tables)


def assert_no_false_merges(actual, tables):
    expected_keys = [(p.pattern_id, p.stream_id) for p in tables.with_vectors]
    assert_same_rows([row[:2] for row in actual], expected_keys)
    neighbours = plain.find_neighbours(tables.with_vectors, 0.15)
    exact_groups = {
        pattern_id: group
        for group in plain.find_connected_components(neighbours, neighbours)
        for pattern_id in group
    }
    for (group_id, size, stream_count), members in group_by(
        actual, lambda row: row[2:]
    ).items():
        member_ids = {row[0] for row in members}
        assert member_ids <= exact_groups[group_id] and (group_id, size) == (
            min(member_ids),
            len(member_ids),
        )
        assert stream_count == len({row[1] for row in members})
    group_ids = {row[0]: row[2] for row in actual}
    in_same_group = [
        group_ids[a] == group_ids[b] for a in neighbours for b in neighbours[a]
    ]
    assert sum(in_same_group) >= int(0.97 * len(in_same_group))


def test_embed_pending_patterns(spark, tables):
    pending = {
        p.pattern_id: p for p in tables.unknown_patterns if p.status == "UNPROCESSED"
    }
    rows = collect_tuples(mining.embed_pending_patterns(spark, tables.folder))
    expected_keys = [(pattern_id, p.stream_id) for pattern_id, p in pending.items()]
    assert_same_rows([row[:2] for row in rows], expected_keys)
    vectors = {}
    for pattern_id, _, status, dimension, vector in rows:
        if not (message := pending[pattern_id].message or "").strip():
            assert (status, dimension, vector) == ("UNPROCESSED", None, None)
            continue
        assert (status, dimension, len(vector)) == ("EMBEDDED", 64, 64)
        assert math.hypot(*vector) == pytest.approx(1, abs=1e-4)
        assert vectors.setdefault(message, vector) == vector
    token_sets = [set(message.split()) for message in vectors]
    is_similar = np.array(
        [[len(a & b) > len(a | b) / 2 for a in token_sets] for b in token_sets]
    )
    if np.triu(is_similar, 1).any() and not is_similar.all():
        similarity = (
            np.array(list(vectors.values())) @ np.array(list(vectors.values())).T
        )
        assert (
            similarity[np.triu(is_similar, 1)].mean()
            > similarity[~is_similar].mean() + 0.3
        )


def test_cluster_and_generate_rules(spark, tables):
    result_df = mining.cluster_and_generate_rules(spark, tables.folder)
    rows = {row[0]: row[1:] for row in collect_tuples(result_df)}
    clusters = [
        c
        for embedded in tables.embedded_by_stream.values()
        for c in plain.find_clusters(embedded)
    ]
    assignments = {
        pattern_id: (rows[min(c)][2], min(c), len(c))
        for c in clusters
        for pattern_id in c
    }
    new_ids = {cluster[0] for cluster in assignments.values()}
    assert len(
        new_ids - {None, *(p.cluster_id for p in tables.unknown_patterns)}
    ) == len(clusters)
    expected = {}
    for p in tables.unknown_patterns:
        status = (
            "PROCESSED"
            if p.status == "EMBEDDED" and plain.decode(p.embedding)
            else p.status
        )
        cluster = assignments.get(p.pattern_id, (p.cluster_id, None, None))
        expected[p.pattern_id] = p.stream_id, status, *cluster
    assert rows == expected


def test_mine_rules_daily(spark, tables):
    report = {
        row[0]: row[1:]
        for row in collect_tuples(mining.mine_rules_daily(spark, tables.folder))
    }
    attempts = group_by(
        collect_tuples(mining.embed_pending_patterns(spark, tables.folder)),
        lambda r: r[1],
    )
    assert report.keys() == attempts.keys()
    embedded_counts = Counter(
        p.stream_id for p in tables.unknown_patterns if p.status == "EMBEDDED"
    )
    for stream, (
        embedded,
        failed,
        processed,
        stuck,
        clusters,
        added,
        version,
    ) in report.items():
        new_patterns = [
            plain.Record(pattern_id=row[0], embedding=np.array(row[4], "<f4").tobytes())
            for row in attempts[stream]
            if row[4]
        ]
        existing = tables.embedded_by_stream.get(stream, [])
        assert (embedded, failed) == (
            len(new_patterns),
            len(attempts[stream]) - len(new_patterns),
        )
        assert (processed, stuck) == (
            len(new_patterns + existing),
            embedded_counts[stream] - len(existing),
        )
        assert added <= clusters == len(plain.find_clusters(new_patterns + existing))
        assert version == tables.version(stream) + (added > 0)


def test_rule_proposal(spark, tables):
    rows = collect_tuples(mining.rule_proposal(spark, tables.folder))
    assert_same_rows([row[:2] for row in rows], tables.cluster_samples)
    for stream, cluster, member_count, distinct_before, *rule, distinct_after in rows:
        samples = rewritten = tables.cluster_samples[stream, cluster]
        if rule != [None] * 4:
            assert plain.rule_verdict(rule) == "usable" and re.fullmatch(
                "[A-Z0-9_]+", rule[0]
            )
            regex = re.compile(rule[1], rule[3])
            assert not regex.search("") and any(map(regex.search, samples))
            rewritten = [regex.sub(rule[2], sample) for sample in samples]
            static_tokens = set.intersection(
                *(set(sample.split(" ")) for sample in samples)
            )
            assert all(static_tokens <= set(text.split(" ")) for text in rewritten)
        assert (member_count, distinct_before, distinct_after) == (
            len(samples),
            len(set(samples)),
            len(set(rewritten)),
        )
    is_reduced = [row[-1] < row[3] for row in rows if row[3] > 1]
    assert sum(is_reduced) >= len(is_reduced) // 2


def test_rule_mining_replay(spark, tables):
    days = collect_records(mining.rule_mining_replay(spark, tables.folder))
    events_by_day = group_by(tables.events, lambda event: event.time.date())
    new_patterns = brute_force.group_by_new_fingerprint(tables, tables.events).values()
    baseline_alerts = Counter(first.time.date() for first, *_ in new_patterns)
    assert [
        (d["day"], d["release_id"], d["events"], d["alerts_without_mining"])
        for d in days
    ] == [
        (
            day,
            tables.release_at(events_by_day[day][-1].time),
            len(events_by_day[day]),
            baseline_alerts[day],
        )
        for day in sorted(events_by_day)
    ]
    assert days[0]["alerts"] == days[0]["alerts_without_mining"]
    assert sum(day["rules_added"] for day in days) > 0
    assert sum(day["alerts"] for day in days) < baseline_alerts.total()


def test_detect_new_patterns_stream(spark, tables):
    state = collect_tuples(streams.detect_new_patterns_stream(spark, tables.folder))
    merged = brute_force.merge_state(tables, tables.known, tables.delivered_events)
    assert_same_rows(state, [(*row[:7], int(row[-1] == "inserted")) for row in merged])


def test_stream_first_sight_alerts(spark, tables):
    alerts = collect_tuples(streams.stream_first_sight_alerts(spark, tables.folder))
    included_events = [
        event for event in tables.events if not plain.is_excluded(event.message)
    ]
    new_patterns = brute_force.group_by_new_fingerprint(tables, included_events)
    assert sorted(alert[0] for alert in alerts) == sorted(new_patterns)
    for fingerprint, alert_type, *event_fields in alerts:
        assert alert_type == "NEW_ERROR_FINGERPRINT"
        assert event_fields in [
            [e.sanitized[:512], e.id, e.message[:512]]
            for e in new_patterns[fingerprint]
        ]
