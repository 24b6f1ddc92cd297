"""Duplicate lines are removed, and incremental index updates match a full rebuild."""

from collections import Counter

import numpy as np
import pytest

from firstsight.llm import queries
from firstsight.llm.cuckoo import CuckooFilter
from firstsight.llm.line_dedup import LineIndex
from tests.llm import plain

SCHEMA = "doc_id long, text string"


def hashes(count, seed):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def count_fingerprints(index):
    tables = (np.frombuffer(row.cuckoo, "<u2") for row in index.filters.collect())
    return sum(map(np.count_nonzero, tables))


def test_cuckoo_filter_membership_reflects_inserts_and_deletes():
    keys = hashes(50_000, seed=0)
    cuckoo = CuckooFilter(CuckooFilter.holding(keys).to_bytes())
    assert cuckoo.contains(keys).all()
    assert cuckoo.contains(hashes(100_000, seed=1)).sum() < 30
    cuckoo.delete(keys[:30_000])
    assert (
        cuckoo.contains(keys[30_000:]).all()
        and cuckoo.contains(keys[:30_000]).sum() < 10
    )
    cuckoo.delete(keys[30_000:])
    assert not any(cuckoo.to_bytes())
    with pytest.raises(KeyError):
        cuckoo.delete(keys[:1])


def test_cuckoo_filter_reaches_high_load_factor_before_overflowing():
    cuckoo = CuckooFilter(bytes(2 * 4096))
    assert (
        cuckoo.insert(hashes(3700, seed=0))
        and cuckoo.contains(hashes(3700, seed=0)).all()
    )
    assert not cuckoo.insert(hashes(400, seed=1))


def test_corpus_deduplication_matches_duckdb(spark, corpus):
    expected = plain.query_duckdb(corpus, "documents", queries.duckdb_sql("line_dedup"))
    assert plain.collect_multiset(queries.line_dedup(spark, corpus)) == expected


def test_handles_edge_case_documents(spark):
    long_line = "x" * 300_000
    cases = [
        (1, "Shared line\nShared line\nééééééééé\nÉcole d'été", None, 4, 0),
        (
            2,
            " SHARED line\r\nééééééééé\nécole d'été\nshared line",
            "ééééééééé\nécole d'été",
            4,
            2,
        ),
        (3, "shared line", "", 1, 1),
        (4, f"\u00a0shared line\n{long_line}\n", None, 3, 0),
        (4, f"\u00a0shared line\n{long_line}\n", None, 3, 0),
        (5, f"a\n{long_line}\nb", "a\nb", 3, 1),
        (6, None, "", 1, 0),
        (7, "", "", 1, 0),
        (None, "shared line", None, 1, 0),
    ]
    docs = spark.createDataFrame([case[:2] for case in cases], SCHEMA)
    docs = docs.selectExpr(
        "*", "'k' AS key", "'l' AS lost", "'r' AS rest", "'n' AS n_lines"
    )
    expected = [
        (doc_id, "k", "l", "r", text if deduped is None else deduped, *counts)
        for doc_id, text, deduped, *counts in cases
    ]
    assert plain.collect_multiset(LineIndex.build(docs).deduplicate(docs)) == Counter(
        expected
    )


def test_insertions_and_deletions_are_reversible(spark, without_broadcast, tmp_path):
    rows = [
        (n, f"on every page\npair of lines {n // 2}\nline of its own {n}")
        for n in range(400)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    empty_index = LineIndex.build(docs.limit(0), n_shards=4)
    assert empty_index.deduplicate(docs.limit(0)).collect() == []

    empty_index.insert(docs.filter("doc_id >= 380")).save(str(tmp_path))
    full_index = LineIndex.load(spark, str(tmp_path)).insert(
        docs.filter("doc_id < 390")
    )
    assert plain.collect_multiset(
        full_index.deduplicate(docs)
    ) == plain.deduplicate_lines(rows)
    assert count_fingerprints(full_index) == 201

    delete_condition = "doc_id < 10 OR doc_id % 4 = 0"
    remaining_df = docs.filter(f"NOT ({delete_condition})")
    reduced_index = full_index.delete(docs.filter(delete_condition))
    assert plain.collect_multiset(
        reduced_index.deduplicate(remaining_df)
    ) == plain.deduplicate_lines(remaining_df.collect())
    assert plain.collect_multiset(reduced_index.counts) == plain.collect_multiset(
        LineIndex.build(remaining_df).counts
    )
    assert count_fingerprints(reduced_index) == 99

    restored_index = reduced_index.insert(docs.filter(delete_condition))
    assert (
        plain.collect_multiset(restored_index.counts)
        == plain.collect_multiset(full_index.counts)
        and count_fingerprints(restored_index) == 201
    )


def test_incremental_update_writes_only_affected_rows(spark):
    rows = [(n, f"pair of lines {n // 2}\nline of its own {n}") for n in range(400)]
    docs = spark.createDataFrame(
        [*rows, (-1, "line of its own 7\nnever seen before")], SCHEMA
    )
    before = LineIndex.build(docs.filter("doc_id >= 0"), n_shards=8)
    after = before.insert(docs.filter("doc_id <= 0")).delete(docs.filter("doc_id = 2"))

    for table, max_rows in {"references": 3, "counts": 4, "filters": 2}.items():
        new_files = set(getattr(after, table).inputFiles()) - set(
            getattr(before, table).inputFiles()
        )
        assert 0 < spark.read.parquet(*new_files).count() <= max_rows
    remaining_df = docs.filter("doc_id != 2")
    assert plain.collect_multiset(
        after.deduplicate(remaining_df)
    ) == plain.deduplicate_lines(remaining_df.collect())
