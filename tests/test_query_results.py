"""Compare deterministic queries with a brute-force implementation or DuckDB."""

from importlib.resources import files
from pathlib import Path

import duckdb
import pytest

from firstsight import queries
from tests import brute_force, test_query_guarantees
from tests.rows import assert_same_rows, collect_tuples

QUERIES = queries.all_queries()
WITH_BRUTE_FORCE = [name for name in QUERIES if hasattr(brute_force, name)]
WITH_SQL = [
    name for name in QUERIES if files(queries).joinpath(f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", WITH_BRUTE_FORCE)
def test_matches_brute_force(spark, tables, name):
    expected = list(getattr(brute_force, name)(tables))
    assert_same_rows(collect_tuples(QUERIES[name](spark, tables.folder)), expected)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_duckdb(spark, tables, name):
    with duckdb.connect() as connection:
        for file in Path(tables.folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        expected = connection.sql(queries.duckdb_sql(name))
        result_df = QUERIES[name](spark, tables.folder)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_tuples(result_df), expected.fetchall())


@pytest.mark.parametrize("name", WITH_BRUTE_FORCE)
def test_hand_made_tables_produce_non_empty_results(hand_made, name):
    assert list(getattr(brute_force, name)(hand_made))


def test_every_query_has_a_test():
    with_guarantees = [
        name for name in QUERIES if hasattr(test_query_guarantees, f"test_{name}")
    ]
    assert set(QUERIES) == {*WITH_BRUTE_FORCE, *WITH_SQL, *with_guarantees}
