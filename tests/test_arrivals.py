"""Tests for exactly-once incremental file ingestion. The log lines are synthetic."""

import pytest

from firstsight.sources.arrivals import read_new_files
from firstsight.sources.store import Changes
from firstsight.sources.tables import LOG_EVENTS
from tests.rows import make_log_events, collect_tuples


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in [box] *"


@pytest.fixture
def arrivals(store, inbox):
    return lambda: read_new_files(store, LOG_EVENTS, str(inbox), "copy")


def deliver(spark, inbox, *messages):
    events_df = (
        make_log_events(spark, *messages)
        .drop("log_group")
        .selectExpr("*", "'/app/a b' AS log_group")
    )
    events_df.coalesce(1).write.parquet(
        str(inbox), mode="append", partitionBy="log_group"
    )


def apply(store, events_df, batch):
    snapshot = store.update(lambda _: Changes(add={LOG_EVENTS: events_df}), batch)
    return sorted(row.message for row in snapshot.read(LOG_EVENTS).collect())


@pytest.mark.parametrize("when", ["before publishing", "after publishing"])
def test_files_are_processed_exactly_once_after_crash(
    spark, store, inbox, arrivals, crash, when
):
    deliver(spark, inbox, "a")
    with crash(when):
        apply(store, *arrivals())
    deliver(spark, inbox, "b")
    assert apply(store, *arrivals()) == apply(store, *arrivals()) == ["a", "b"]
    assert collect_tuples(store.read(LOG_EVENTS).select("log_group").distinct()) == [
        ("/app/a b",)
    ]


def test_only_one_concurrent_job_commits_its_files(spark, store, inbox, arrivals):
    deliver(spark, inbox, "a")
    first_read = arrivals()
    deliver(spark, inbox, "b")
    second_read = arrivals()
    assert apply(store, *first_read) == apply(store, *second_read) == ["a"]
    assert apply(store, *arrivals()) == ["a", "b"]


def test_picks_up_new_files_in_initially_empty_directory(spark, store, inbox, arrivals):
    inbox.mkdir()
    assert apply(store, *arrivals()) == []
    deliver(spark, inbox, "a")
    assert apply(store, *arrivals()) == ["a"]
