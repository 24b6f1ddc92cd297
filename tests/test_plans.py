"""Check the physical plans of performance-critical operators for scalability regressions."""

import pytest
from pyspark.sql import functions as F

from firstsight import scale
from firstsight.operators import patterns, rule_analysis, state
from firstsight.operators.releases import with_release
from firstsight.plans import detection
from firstsight.queries.dataset import Dataset
from firstsight.session import materialize
from firstsight.sources.events import get_non_empty_events
from firstsight.sources.exports import parse_exports
from firstsight.sources.tables import (
    BASE_RULES,
    DEPLOYMENTS,
    LOG_EVENTS,
    LOG_EXPORTS,
    PATTERNS,
    STATE,
    Table,
)


@pytest.fixture
def data(spark, hand_made):
    return Dataset(spark, hand_made.folder)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def fingerprinted(data):
    return data.stream_sanitizer().apply(get_non_empty_events(data.read(LOG_EVENTS)))


def test_sanitizer_runs_once_without_shuffle_and_prunes_columns(fingerprinted, plan_of):
    plan = plan_of(
        fingerprinted.filter("fingerprint > '8'").select("fingerprint", "sanitized")
    )
    assert plan.count(") ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "ReadSchema: struct<log_group:string,message:string>" in plan


def test_occurrences_are_partially_aggregated_before_single_shuffle(
    fingerprinted, plan_of
):
    plan = plan_of(state.summarize_occurrences(fingerprinted))
    assert plan.count(") Exchange") == 1
    assert plan.index("partial_min") < plan.index(") Exchange")


def test_exports_are_parsed_once_for_messages_and_failures(data, plan_of):
    assert plan_of(parse_exports(data.read(LOG_EXPORTS))).count("from_json(") == 1


def test_ablation_counts_messages_by_digest_before_explode(data, plan_of):
    plan = plan_of(
        rule_analysis.run_ablation(data.read(LOG_EVENTS), data.read(BASE_RULES))
    )
    steps = ["unhex(sha2(", "[partial_count(1)]", "[count(1)]", ") Generate"]
    assert sorted(steps, key=plan.index) == steps
    assert "Broadcast" not in plan


def test_detection_scans_state_once(data, monkeypatch):
    detector = data.detector(STATE)
    scans = []
    original_read = Table.read
    monkeypatch.setattr(
        Table, "read", lambda *args: scans.append(args[0]) or original_read(*args)
    )
    detector.process_events(data.read(LOG_EVENTS), data.batch(LOG_EVENTS))
    assert scans.count(STATE) == 1


def test_detection_materializes_messages_per_pattern_not_per_event(data, monkeypatch):
    duplicate_counts = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        if "message" in " ".join(materialized_df.columns):
            duplicate_counts.append(
                materialized_df.count()
                - materialized_df.select("fingerprint").distinct().count()
            )
        return materialized_df

    monkeypatch.setattr(detection, "materialize", spy_materialize)
    data.detector(STATE).process_events(data.read(LOG_EVENTS), data.batch(LOG_EVENTS))
    assert set(duplicate_counts) == {0}


def test_parses_spark_byte_size_strings():
    sizes = ["-1", "0", "10485760b", "10MB", " 2g", "3k"]
    assert list(map(scale.setting_bytes, sizes)) == [
        -1,
        0,
        10 << 20,
        10 << 20,
        2 << 30,
        3072,
    ]


def test_short_deployment_history_avoids_join(data, plan_of):
    assert "Join" not in plan_of(
        with_release(data.read(LOG_EVENTS), data.read(DEPLOYMENTS))
    )


def test_next_batch_pushes_down_filter_and_limits_before_shuffle(data, plan_of):
    plan = plan_of(patterns.get_next_batch(data.read(PATTERNS)))
    assert "In(status, [EMBEDDED,UNPROCESSED])" in plan
    assert "row_number(), 500, Partial" in plan


def test_only_small_inputs_are_repartitioned(spark, plan_of):
    assert "Exchange" not in plan_of(scale.repartition_if_small(spark.range(10**12)))
    partition_ids_df = scale.repartition_if_small(
        spark.range(10**6, numPartitions=1)
    ).select(F.spark_partition_id())
    assert partition_ids_df.distinct().count() >= min(
        2, spark.sparkContext.defaultParallelism
    )
