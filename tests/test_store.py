"""Tests for the store: atomic commits, idempotent batches and concurrent writes without lost updates."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from firstsight.scale import union_by_name
from firstsight.session import materialize, run_concurrently
from firstsight.sources import store as store_module
from firstsight.sources.store import Batch, Changes, VersionConflict
from firstsight.sources.tables import Table
from tests.rows import collect_tuples

COUNTS = Table("counts", "name string, value bigint", key=("name",))
JOURNAL = Table("journal", "name string, value bigint")


@pytest.fixture
def rows(spark):
    def build_df(**values):
        return spark.createDataFrame(list(values.items()), COUNTS.schema).repartition(1)

    return build_df


def add(store, table, df, batch=None):
    return store.update(lambda _: Changes(add={table: df}), batch)


def read_exported_values(output_dir):
    lines = "".join(
        file.read_text() for file in output_dir.glob("*/*.json")
    ).splitlines()
    return sorted(json.loads(line)["value"] for line in lines)


def test_keyed_tables_upsert_and_unkeyed_tables_append(store, rows):
    for table in (COUNTS, JOURNAL):
        for updates_df in (rows(a=1, b=1), rows(b=2, c=2), rows(c=3)):
            add(store, table, updates_df)
    assert sorted(collect_tuples(store.read(COUNTS))) == [("a", 1), ("b", 2), ("c", 3)]
    assert store.read(JOURNAL).count() == 5
    assert store.latest().version == 6


def test_read_keys_returns_latest_values_for_requested_keys(store, rows):
    assert store.latest().read_keys(COUNTS, rows(a=0)).isEmpty()
    for updates_df in (rows(a=1, b=1, c=1), rows(b=2, d=2)):
        latest = add(store, COUNTS, updates_df)
    assert dict(collect_tuples(latest.read_keys(COUNTS, rows(a=0, b=0, z=0)))) == {
        "a": 1,
        "b": 2,
    }


def test_update_cleans_up_only_its_own_temp_tables(spark, store, rows):
    existing_df = materialize(rows(a=1))
    temp_dirs = []

    def build_changes(_):
        materialized_dfs = run_concurrently(
            spark, materialize, [existing_df, rows(b=2)]
        )
        temp_dirs.extend(
            Path(urlparse(df.inputFiles()[0]).path).parent for df in materialized_dfs
        )
        assert all(temp_dir.exists() for temp_dir in temp_dirs)
        return Changes(add={COUNTS: union_by_name(materialized_dfs)})

    assert dict(collect_tuples(store.update(build_changes).read(COUNTS))) == {
        "a": 1,
        "b": 2,
    }
    assert not any(temp_dir.exists() for temp_dir in temp_dirs)
    assert collect_tuples(existing_df) == [("a", 1)]


def test_earlier_versions_stay_readable(store, rows):
    add(store, COUNTS, rows(a=1))
    store.update(lambda _: Changes(replace={COUNTS: rows(b=2)}))
    history = [
        collect_tuples(store.as_of(version).read(COUNTS)) for version in range(3)
    ]
    assert history == [[], [("a", 1)], [("b", 2)]]


def test_failed_write_commits_no_tables(store, rows):
    failing_df = rows(a=1).selectExpr(
        "name", "bigint(raise_error('disk full')) AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        store.update(
            lambda _: Changes(add={COUNTS: rows(a=1), JOURNAL: failing_df}), Batch("b")
        )
    assert store.latest().version == 0
    assert collect_tuples(add(store, COUNTS, rows(a=2), Batch("b")).read(COUNTS)) == [
        ("a", 2)
    ]


def test_batches_are_idempotent_per_source(store, rows):
    for batch in [
        Batch("x", 0),
        Batch("x", 1),
        Batch("x", 0),
        Batch("x", 1),
        Batch("y", 0),
    ]:
        add(store, JOURNAL, rows(**{batch.source: batch.number}), batch)
    assert sorted(collect_tuples(store.read(JOURNAL))) == [("x", 0), ("x", 1), ("y", 0)]


def test_update_retries_on_read_write_conflict(store, rows):
    add(store, COUNTS, rows(a=1))

    def increment(snapshot):
        if snapshot.version == 1:
            add(store, COUNTS, rows(a=10))
        return Changes(
            add={COUNTS: snapshot.read(COUNTS).selectExpr("name", "value + 1 AS value")}
        )

    assert collect_tuples(store.update(increment).read(COUNTS)) == [("a", 11)]


def test_concurrent_write_to_unrelated_table_does_not_conflict(store, rows):
    def build_changes(snapshot):
        add(store, JOURNAL, rows(meanwhile=1))
        return Changes(add={COUNTS: snapshot.read(COUNTS).union(rows(a=1))})

    committed = store.update(build_changes)
    assert collect_tuples(committed.read(COUNTS)) == [("a", 1)]
    assert collect_tuples(committed.read(JOURNAL)) == [("meanwhile", 1)]


def test_update_raises_version_conflict_after_three_attempts(store, rows):
    def build_conflicting_changes(snapshot):
        add(store, COUNTS, rows(rival=snapshot.version))
        return Changes(replace={COUNTS: rows(mine=1)})

    with pytest.raises(VersionConflict):
        store.update(build_conflicting_changes)
    assert collect_tuples(store.read(COUNTS)) == [("rival", 2)]


def test_keyed_table_is_compacted_as_it_grows(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    for i in range(7):
        latest = add(store, COUNTS, rows(**{"always": i, f"only{i}": i}))
        assert len(latest.folders_of(COUNTS)) <= 3
    assert dict(collect_tuples(latest.read(COUNTS))) == {"always": 6} | {
        f"only{n}": n for n in range(7)
    }


def test_compaction_skips_large_existing_directory(spark, store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    large_df = spark.range(20_000).selectExpr("string(id) AS name", "id AS value")
    (large_dir,) = add(store, COUNTS, large_df).folders_of(COUNTS)
    for i in range(4):
        latest = add(store, COUNTS, rows(**{"7": -i}))
    assert (
        latest.folders_of(COUNTS)[0] == large_dir
        and len(latest.folders_of(COUNTS)) == 3
    )
    assert dict(collect_tuples(latest.read(COUNTS))) == dict(
        collect_tuples(large_df)
    ) | {"7": -3}


def test_compacted_appends_are_exported_once(store, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    for i in range(6):
        latest = add(store, JOURNAL, rows(entry=i))
        if i in (0, 5):
            store.export_json(JOURNAL, str(tmp_path / "out"))
    assert len(latest.folders_of(JOURNAL)) <= 3
    assert sorted(value for _, value in collect_tuples(latest.read(JOURNAL))) == [
        *range(6)
    ]
    assert read_exported_values(tmp_path / "out") == [*range(6)]


def test_external_files_are_read_in_place_and_not_modified(store, rows, tmp_path):
    external_dir = tmp_path / "a folder with spaces"
    rows(a=1, b=1).write.parquet(str(external_dir))
    original_contents = {file: file.read_bytes() for file in external_dir.iterdir()}
    store.adopt({COUNTS: str(external_dir)})
    assert sorted(collect_tuples(add(store, COUNTS, rows(b=2)).read(COUNTS))) == [
        ("a", 1),
        ("b", 2),
    ]
    assert {
        file: file.read_bytes() for file in external_dir.iterdir()
    } == original_contents
    with pytest.raises(FileNotFoundError, match="journal"):
        store.adopt({JOURNAL: str(tmp_path / "nowhere")})


def test_each_append_is_exported_once(store, rows, tmp_path):
    for i in range(3):
        add(store, JOURNAL, rows(entry=i))
        if i:
            store.export_json(JOURNAL, str(tmp_path / "out"))
    store.export_json(JOURNAL, str(tmp_path / "out"))
    assert read_exported_values(tmp_path / "out") == [0, 1, 2]
