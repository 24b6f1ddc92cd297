"""Tests for skew-handling utilities: results are correct and no task receives all rows of a hot key."""

import pytest
from pyspark.sql import functions as F

from firstsight import scale
from firstsight.operators.releases import with_release
from firstsight.queries.dataset import Dataset
from firstsight.sources.tables import DEPLOYMENTS, LOG_EVENTS
from tests.plain_tables import group_by
from tests.rows import assert_same_rows, collect_tuples

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    ids_df = spark.range(NUM_ROWS, numPartitions=32)
    return ids_df.selectExpr("id", "if(id % 2 = 0, 0, id % 100) AS key")


@pytest.fixture
def fixed_partitions(spark, without_broadcast):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def expected_positions(df):
    for group in group_by(
        sorted(collect_tuples(df), reverse=True), lambda row: row[1]
    ).values():
        yield from (
            (*row, row_number, len(group)) for row_number, row in enumerate(group, 1)
        )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: scale.salted_join(df, lookup_df, ["key"], "left"),
        lambda df, lookup_df: scale.lookup(df, lookup_df, ["key"], "id", "left"),
    ],
)
def test_salted_joins_spread_hot_key_across_partitions(
    spark, skewed, fixed_partitions, join
):
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS fact")
    joined = collect_tuples(
        join(skewed, lookup_df).select("id", "fact", F.spark_partition_id())
    )
    expected = [
        (row_id, -key if key < 50 else None) for row_id, key in collect_tuples(skewed)
    ]
    assert_same_rows([row[:2] for row in joined], expected)
    assert max(map(len, group_by(joined, lambda row: row[2]).values())) < NUM_ROWS / 4


def test_row_numbers_are_consecutive_across_range_partitions(skewed, fixed_partitions):
    numbered_df = scale.with_row_number(skewed, ["key"], [F.desc("id")], "place")
    assert_same_rows(collect_tuples(numbered_df), expected_positions(skewed))


@pytest.mark.parametrize("count", [3, 2000])
def test_top_n_per_group(skewed, count):
    top_df = scale.top_n_per_group(skewed, ["key"], [F.desc("id")], count, "place")
    assert_same_rows(
        collect_tuples(top_df),
        [row[:3] for row in expected_positions(skewed) if row[2] <= count],
    )


def test_split_skewed_groups_isolates_groups_above_threshold(skewed):
    regular_df, hot_df = scale.split_skewed_groups(skewed, ["key"], 60, "id")
    assert collect_tuples(hot_df.groupBy("key").count()) == [(0, NUM_ROWS // 2)]
    assert regular_df.count() == NUM_ROWS // 2
    assert scale.split_skewed_groups(skewed, ["key"], NUM_ROWS // 2, "id")[1] is None


def test_collect_if_small_respects_size_limit(spark, skewed):
    wide_row_df = spark.range(1).selectExpr("repeat('x', 5000) AS text")
    assert scale.collect_if_small(skewed, 10_000) is None
    assert scale.collect_if_small(wide_row_df, 4000) is None
    assert len(scale.collect_if_small(wide_row_df, 6000)) == 1
    assert len(scale.collect_if_small(skewed)) == NUM_ROWS
    assert scale.collect_if_small(skewed.limit(0), 0) == []


def test_with_release_join_fallback_assigns_active_deployment(
    spark, tables, without_broadcast
):
    dataset = Dataset(spark, tables.folder)
    joined_df = with_release(
        dataset.read(LOG_EVENTS), dataset.read(DEPLOYMENTS), max_inlined=0
    )
    active_deployments = [
        (row.event_id, tables.deployment_at(row.ingested_at))
        for row in tables.log_events
    ]
    expected = [
        (
            (event_id, deployment.deploy_id, deployment.release_id)
            if deployment
            else (event_id, None, "unknown")
        )
        for event_id, deployment in active_deployments
    ]
    assert_same_rows(
        collect_tuples(joined_df.select("event_id", "deploy_id", "release_id")),
        expected,
    )
