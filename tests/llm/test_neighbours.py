"""The int8-quantized nearest-neighbour search matches brute-force results exactly."""

import math

import numpy as np
import pytest

from firstsight.llm import queries
from firstsight.llm.neighbours import nearest_neighbours, quantize, score_bounds
from tests.llm import plain

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(rows, query_ids, k):
    vectors, hits = dict(rows), []
    for query_id in query_ids:
        query = vectors[query_id]
        scored = [
            (-math.fsum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        hits += [
            (query_id, rank, vec_id, pytest.approx(-score, rel=1e-12))
            for rank, (score, vec_id) in top_k
        ]
    return hits


@pytest.mark.parametrize("dimension", [3, 64, 1500])
def test_score_bounds_are_valid_and_tight(dimension):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, dimension)) * 10.0 ** rng.integers(
        -20, 20, (200, 1)
    )
    block = quantize(np.arange(200), vectors)
    lower, upper = score_bounds(block, block)
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()
    assert (upper - lower < 0.06 * np.outer(block.norms, block.norms)).all()


def test_full_recall_on_corpus_embeddings(spark, corpus):
    rows = plain.read_rows(corpus, "embeddings", "vec_id", "embedding")
    expected = brute_force_top_k(
        rows, sorted(vec_id for vec_id, _ in rows if vec_id % 20 == 0), 20
    )
    assert (
        sorted(map(tuple, queries.embedding_neighbours(spark, corpus).collect()))
        == expected
    )


def test_matches_brute_force_across_tiles_with_duplicates_and_varying_norms(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(45_000, 4)) * rng.random((45_000, 1))).astype(
        np.float32
    )
    vectors[::3] = [2, 2, -2, 2]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id < 6"), embeddings_df, k=7
    )
    assert sorted(map(tuple, neighbours_df.collect())) == brute_force_top_k(
        rows, range(6), 7
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [2.0, 5.0]),
        (-4, [-1.0, 0.0]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
    ]
    rows += [(10, [math.inf, 1.0]), (None, [9.0, 9.0]), (11, [1.0, 1.0, 1.0])]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' AS id", "'y' AS strip"
    )
    query_df = embeddings_df.filter("vec_id IS NULL OR vec_id NOT IN (3, -4)")
    assert sorted(
        map(
            tuple,
            nearest_neighbours(query_df, embeddings_df, 5, strip_bytes=4).collect(),
        )
    ) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, -4, -1.0)],
        *[(2, 1, 3, 4.0), (2, 2, 1, 2.0), (2, 3, -4, -2.0)],
    ]
    assert nearest_neighbours(embeddings_df, embeddings_df.limit(0), 5).collect() == []
    assert nearest_neighbours(embeddings_df.limit(0), embeddings_df, 5).collect() == []
