"""End-to-end tests for rule mining and its pluggable models, on synthetic logs and replies."""

import random
import re
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from firstsight.learning import triage
from firstsight.learning.embedding import hashed_words
from firstsight.learning.proposers import language_model_proposer, slot_proposer
from firstsight.learning.rule_learning import learn_rules
from firstsight.learning.samples import get_cluster_members
from firstsight.operators.sanitize import Sanitizer
from firstsight.plans.backfill import replay_history
from firstsight.plans.detection import ALERTS, Detector
from firstsight.plans.mining import Miner, merge_rules
from firstsight.plans.rollout import MOVED_PATTERNS, roll_out
from firstsight.queries.dataset import Dataset
from firstsight.similarity.clusters import with_clusters
from firstsight.sources.store import Batch, Changes
from firstsight.sources.tables import DEPLOYMENTS, PATTERNS, PROFILES, STATE
from tests.odd_tables import reply, stored
from tests.rows import (
    assert_same_rows,
    make_df,
    make_log_events,
    collect_records,
    collect_tuples,
)


def make_lease_errors(spark, *ids):
    template = "2026-03-02T10:00:00.000Z worker could not renew the lock on lease-{}; batch abandoned"
    return make_log_events(spark, *map(template.format, ids))


def make_cluster_members(spark, **samples_by_cluster):
    rows = [
        dict(
            pattern_id=f"{cluster}{i:03}",
            stream_id="api",
            cluster_id=cluster,
            message=sample,
        )
        for cluster, samples in samples_by_cluster.items()
        for i, sample in enumerate(samples)
    ]
    return get_cluster_members(make_df(spark, PATTERNS, rows))


def enqueue_patterns(spark, store, *rows):
    pending = [
        dict(pattern_id=str(i), stream_id=stream, message=message, status="UNPROCESSED")
        for i, (stream, message) in enumerate(rows)
    ]
    store.update(lambda _: Changes(add={PATTERNS: make_df(spark, PATTERNS, pending)}))


def test_mining_recovers_from_crash_and_mined_rule_deduplicates_alerts(
    spark, store, crash
):
    Detector(store).process_events(
        make_lease_errors(spark, "a1f3", "77c0", "9e2b"), Batch("monday")
    )
    with crash("before publishing"):
        Miner(store).run()
    assert collect_tuples(store.read(PATTERNS).select("status").distinct()) == [
        ("UNPROCESSED",)
    ]

    assert collect_tuples(Miner(store).run()) == [("api", 3, 0, 3, 0, 1, 1, 1, 1)]
    processed = collect_tuples(store.read(PATTERNS))
    assert Miner(store).run("cluster").isEmpty()
    assert_same_rows(collect_tuples(store.read(PATTERNS)), processed)
    assert collect_tuples(
        store.read(PROFILES).selectExpr("size(custom_rules)", "rule_version")
    ) == [(1, 1)]

    Detector(store).process_events(
        make_lease_errors(spark, "0b1d", "c4c4", "5ee7"), Batch("tuesday")
    )
    (alert,) = collect_records(store.read(ALERTS).filter("occurrences = 3"))
    assert "on lease-<ID>; batch" in alert["sanitized_pattern"]
    assert store.read(ALERTS).count() == 4


@pytest.mark.parametrize("min_points, clusters", [(3, 1), (4, 0)])
def test_higher_min_points_requires_more_similar_patterns(
    spark, store, min_points, clusters
):
    Detector(store).process_events(
        make_lease_errors(spark, "a1f3", "77c0", "9e2b"), Batch("monday")
    )
    report_df = Miner(
        store, clusterer=partial(with_clusters, min_points=min_points)
    ).run()
    counts_df = report_df.select("processed", "clusters", "rules_added")
    assert collect_tuples(counts_df) == [(3, clusters, clusters)]


def test_replay_partitions_daily_events_by_stream(spark, store, tmp_path, monkeypatch):
    spark.range(400, numPartitions=1).selectExpr(
        "id AS event_id",
        "timestamp_seconds(id) AS ingested_at",
        "if(id % 2 = 0, 'busy', 'quiet' || id % 80) AS log_group",
        "'disk full' AS message",
    ).write.parquet(str(tmp_path / "history"))
    captured_dfs, original_apply = [], Sanitizer.apply

    def spy_apply(sanitizer, df):
        captured_dfs.append(df.selectExpr("log_group", "spark_partition_id()"))
        return original_apply(sanitizer, df)

    monkeypatch.setattr(Sanitizer, "apply", spy_apply)
    monkeypatch.setattr("firstsight.scale._BYTES_PER_TASK", 1)
    history_df = spark.read.parquet(str(tmp_path / "history"))
    report_df = replay_history(history_df, (), DEPLOYMENTS.read(spark), Miner(store))
    assert collect_tuples(report_df.select("events", "alerts")) == [(400, 1)]

    assignments = set(collect_tuples(captured_dfs[-1]))
    cores = spark.sparkContext.defaultParallelism
    assert len({partition_id for _, partition_id in assignments}) >= min(cores, 4)
    assert len(assignments) < len({stream for stream, _ in assignments}) + cores


def test_rejects_unknown_action(store):
    with pytest.raises(ValueError, match="all, list, embed, cluster"):
        Miner(store).run("polish")


def test_custom_embedder_failures_are_isolated_per_row(spark, store):
    def embedder(texts):
        return [
            {"good": [3, 4], "zero": [0, 0], "nan": [float("nan")]}[text]
            for text in texts
        ]

    enqueue_patterns(
        spark,
        store,
        *(("api", text) for text in ["good", "zero", "nan", "raises", "good", " "]),
    )
    assert collect_tuples(Miner(store, embedder).run("embed")) == [("api", 2, 4)]
    embedded_df = (
        store.read(PATTERNS)
        .filter("status = 'EMBEDDED'")
        .select("message", "embedding")
    )
    assert collect_tuples(embedded_df) == [("good", stored([0.6, 0.8]))] * 2


def test_embedding_sums_unigrams_and_bigrams_per_text():
    features = {
        "Lock lost 7f": {
            "lock": 1,
            "lost": 1,
            "7f": 0.25,
            "lock lost": 1,
            "lost 7f": 0.25,
        },
        "?!": {"?!": 0.25},
        "retry, retry": {"retry": 2, "retry retry": 1},
    }
    for vector, weights in zip(
        hashed_words(list(features)), features.values(), strict=True
    ):
        hashes = pd.util.hash_array(np.array(list(weights), object)).astype("<u8")
        signs = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) * 2.0 - 1
        assert vector.tolist() == (list(weights.values()) @ signs).tolist()


def test_step_can_be_limited_to_one_stream(spark, store):
    enqueue_patterns(spark, store, ("api", "one"), ("mail", "two"))
    assert collect_tuples(Miner(store).run("embed", "api")) == [("api", 1, 0)]
    assert collect_tuples(Miner(store).run("list")) == [("mail", 1, 1, 1)]


def test_slots_are_detected_by_label_or_surrounding_words(spark):
    multi_slot = " ".join(f"key{letter}=%s" for letter in "abcdefghijkl")
    cases = {
        "label": ("retry login=%s now", ["ann_a", "bob_b"], "retry login=<ID> now"),
        "word": (
            "waited on a lock on %s",
            ["7f3a", "c9d1"],
            "waited on a lock on <ID>",
        ),
        "json": ('{"id":"%s","n":<NUM>}', ["a1", "b2"], '{"id":"<ID>","n":<NUM>}'),
        "prefix": ("closed CASE%s.", ["0311", "0977"], "closed CASE<ID>"),
        "start": ("<TIMESTAMP> %s failed", ["a1", "b2"], "<TIMESTAMP> <ID> failed"),
        "two": ("pod/%s try %s", [("aa", 1), ("bb", 2)], "pod/<ID> try <ID>"),
        "many": (
            multi_slot,
            [tuple(range(12)), tuple(range(20, 32))],
            multi_slot % (("<ID>",) * 12),
        ),
        "plain": ("user %s left", ["ann", "bob"], "user <ID> left"),
    }
    samples = {
        name: [template % v for v in values]
        for name, (template, values, _) in cases.items()
    }
    members_df = make_cluster_members(
        spark, **samples, same=["no change"] * 2, blank=["", " "]
    )
    rules = {
        row["cluster_id"]: row
        for row in collect_records(learn_rules(members_df, slot_proposer(True)))
    }
    assert rules.keys() == cases.keys()
    for name, rule in rules.items():
        rewritten = {
            re.sub(rule["pattern"], rule["replacement"], text) for text in samples[name]
        }
        assert rewritten == {cases[name][2]}
    assert learn_rules(
        make_cluster_members(spark, plain=samples["plain"]), slot_proposer()
    ).isEmpty()


def test_cluster_too_large_to_collect_yields_same_rule(
    spark, hand_made, without_broadcast
):
    members_df = get_cluster_members(Dataset(spark, hand_made.folder).read(PATTERNS))
    expected = collect_tuples(learn_rules(members_df, slot_proposer()))
    assert expected
    assert_same_rows(
        collect_tuples(learn_rules(members_df, slot_proposer(), max_gathered=5)),
        expected,
    )


def test_proposals_are_retried_once_and_validated_on_all_samples(spark):
    proposals = {
        "first": [r"\d", "job"],
        "second": ["(", r"\d"],
        "third": ["x*", "zebra", r"\d"],
        "static": [r"job \d", None],
        "rare": ["4[89]"],
        "merges_nothing": ["49"],
    }

    def proposer(samples, attempt):
        rows = [
            (name, patterns[attempt - 1])
            for name, patterns in proposals.items()
            if len(patterns) >= attempt
        ]
        rules_df = spark.createDataFrame(rows, "cluster_id string, pattern string")
        requested_df = (
            samples.select("stream_id", "cluster_id")
            .distinct()
            .join(rules_df, "cluster_id")
        )
        return requested_df.selectExpr(
            "*", "'R' AS rule_name", "'#' AS replacement", "0 AS flags"
        )

    members_df = make_cluster_members(
        spark, **dict.fromkeys(proposals, [f"job {i}" for i in range(50)])
    )
    learned = dict(
        collect_tuples(
            learn_rules(members_df, proposer).select("cluster_id", "pattern")
        )
    )
    assert learned == {"first": r"\d", "second": r"\d", "rare": "4[89]"}


@pytest.mark.parametrize("flags", ["", ', "flags": null', ', "flags": "0"'])
def test_reply_without_integer_flags_is_rejected_and_retried(spark, flags):
    replies = [
        f'{{"rule_name": "BAD", "pattern": "[0-9]+", "replacement": "<ID>"{flags}}}'
    ]
    replies.append(reply("GOOD", "[0-9]+"))

    def proposer(samples, attempt):
        return language_model_proposer(lambda _: replies[attempt - 1])(samples, attempt)

    learned_df = learn_rules(
        make_cluster_members(spark, jobs=["job 1", "job 2"]), proposer
    )
    assert collect_tuples(learned_df.select("rule_name")) == [("GOOD",)]


def test_rollout_is_atomic_idempotent_and_suppresses_known_error_alerts(
    spark, store, crash
):
    def make_rule_df(cluster_id, name, pattern):
        schema = "stream_id string, cluster_id string, rule_name string, pattern string"
        df = spark.createDataFrame([("api", cluster_id, name, pattern)], schema)
        return df.selectExpr("*", "'<ID>' AS replacement", "0 AS flags")

    events_df = make_lease_errors(spark, "a1f3", "77c0")
    lease_rule_df = make_rule_df("c1", "LEASE", r"lease-\w+")
    before_rollout = Detector(store).process_events(events_df, Batch("monday"))
    with crash("before publishing"):
        roll_out(store, lease_rule_df, events_df)
    assert store.latest().version == before_rollout.version

    after_rollout = roll_out(store, lease_rule_df, events_df)
    assert [after_rollout.read(table).count() for table in (STATE, MOVED_PATTERNS)] == [
        3,
        2,
    ]
    assert roll_out(store, lease_rule_df, events_df).version == after_rollout.version
    assert (
        Detector(store).alert_only(events_df, Batch("tuesday")).read(ALERTS).count()
        == 2
    )
    profiles_df = merge_rules(store, make_rule_df("c0", "OTHER", "zebra")).read(
        PROFILES
    )
    assert collect_tuples(profiles_df.select("custom_rules.cluster_id")) == [
        (["c1", "c0"],)
    ]


def test_language_model_can_propose_rules(spark):
    def fake_model(prompt):
        if "- disk" in prompt:
            raise ConnectionError
        if "- job 1\n- job 2" in prompt:
            return f"```json\n{reply('JOB_ID', '[0-9]+')}\n```"
        return "Sorry."

    members_df = make_cluster_members(
        spark, jobs=["job 1", "job 2"], disks=["disk 1"], queues=["queue 1"]
    )
    learned_df = learn_rules(members_df, language_model_proposer(fake_model))
    assert collect_tuples(learned_df) == [
        ("api", "jobs", "JOB_ID", "[0-9]+", "<ID>", 0, 1)
    ]


def test_triage_model_trains_without_held_out_labels_and_reloads(spark, tmp_path):
    rng = random.Random(0)
    causes = {
        "AUTH": "token expired",
        "NETWORK": "socket reset",
        "DATABASE": "deadlock found",
    }
    rows = [
        dict(
            fingerprint=f"{rng.getrandbits(32):08x}",
            sanitized_message=f"<TIMESTAMP> {causes[label]} for order{rng.randrange(999)}",
            category_label=label,
        )
        for label in rng.choices(list(causes), k=200)
    ]
    state_df = make_df(spark, STATE, rows)
    corrupted_label = F.when(triage.is_held_out(), "PARSING").otherwise(
        F.col("category_label")
    )
    model = triage.TriageModel.train(
        state_df.withColumn("category_label", corrupted_label)
    )
    (metrics,) = collect_records(triage.held_out_accuracy(model.predict(state_df)))
    assert (metrics["target"], metrics["accuracy"]) == ("category", 1.0)

    model.save(str(tmp_path / "model"))
    unseen_df = make_df(
        spark, STATE, [dict(fingerprint="f", sanitized_message="a socket was reset")]
    )
    enriched_df = triage.saved_model_enricher(str(tmp_path / "model"))(unseen_df)
    assert collect_tuples(enriched_df) == [("f", "NETWORK", None)]


def test_triage_predicts_correct_labels_when_some_classes_are_missing(spark):
    labels = {"disk is full": "HIGH", "cache is cold": "LOW"}
    rows = [
        dict(fingerprint="f", sanitized_message=text, severity_label=labels[text])
        for text in labels
    ]
    state_df = make_df(spark, STATE, rows * 5)
    predictions_df = triage.TriageModel.train(state_df).predict(state_df)
    assert (
        dict(collect_tuples(predictions_df.select("sanitized_message", "severity")))
        == labels
    )
