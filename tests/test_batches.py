"""Tests that results do not depend on how Spark splits a partition into Arrow batches."""

from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from firstsight.functions.batches import (
    coalesce_batches,
    group_indices_by_value,
    iter_sorted_groups,
    split_large_batches,
)

SCHEMA = pa.schema({"name": pa.string(), "number": pa.int64()})
ROWS = st.lists(st.tuples(st.sampled_from(["", "a", "é"]), st.integers(0, 2)))


@settings(deadline=None)
@given(ROWS.map(sorted), st.integers(1, 5))
def test_groups_are_not_split_at_batch_boundaries(rows, batch_size):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    groups = iter_sorted_groups(table.to_batches(batch_size), SCHEMA.names)
    expected = [list(group_rows) for _, group_rows in groupby(table.to_pylist())]
    assert [group.to_pylist() for group in groups] == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 3)))
def test_groups_row_indices_by_value(values):
    actual = {
        value: list(indices)
        for value, indices in group_indices_by_value(pa.array(values, pa.int64()))
    }
    assert actual == {
        v: [i for i, other in enumerate(values) if other == v] for v in values
    }


def test_coalescing_small_tables_preserves_all_rows():
    coalesced = list(coalesce_batches(pa.table({"n": [i] * 7}) for i in range(2000)))
    assert len(coalesced) == 2
    assert pa.Table.from_batches(coalesced)["n"].to_pylist() == sorted(
        [*range(2000)] * 7
    )


def test_large_tables_are_not_coalesced():
    large_table = pa.table({"text": ["x" * (8 << 20)]})
    assert [len(batch) for batch in coalesce_batches([large_table, large_table])] == [
        1,
        1,
    ]


def test_splitting_preserves_rows_and_order():
    texts = [None, "x" * (5 << 20), "", "é" * (1 << 20), None, "y"]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_large_batches([batch[:0], batch], "text")
    ]
    assert chunks == [texts[:2], texts[2:4], texts[4:]]
