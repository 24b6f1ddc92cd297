"""Test that binary codes give unbiased similarity estimates and deduplication matches brute force."""

import math
from collections import Counter

import numpy as np
import pytest

from firstsight.llm import embedding_dedup, queries
from firstsight.llm.binary_codes import (
    BinaryEncoder,
    compute_buckets,
    hamming_distances,
)
from firstsight.llm.embedding_dedup import find_embedding_duplicates
from firstsight.llm.linking import map_tiles
from tests.llm import plain

SCHEMA = "vec_id long, embedding array<float>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    """Return random unit vectors with the given cosine similarities to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_dedup(rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = normalize_vectors(np.array([vector for _, vector in rows]))
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    roots = plain.components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency)))
    )
    return Counter(
        (vec_id, degree, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_estimates_are_unbiased_over_rotations():
    rng = np.random.default_rng(0)
    vectors = np.eye(40)[:1]
    query = rotate_vectors(vectors, 0.6, rng)
    estimates = []
    for seed in range(600):
        encoder = BinaryEncoder(40, seed)
        estimates.append(
            (encoder.decode(*encoder.encode(vectors)) @ encoder.rotate(query).T).item()
        )
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)


def test_lower_bound_retains_threshold_pairs_and_prunes_unrelated_pairs():
    rng = np.random.default_rng(0)
    encoder = BinaryEncoder(64, seed=0)
    vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    codes, factors = encoder.encode(vectors)
    estimates = (
        encoder.decode(codes, factors)
        @ encoder.rotate(rotate_vectors(vectors, 0.95, rng)).T
    )
    is_candidate = (
        estimates >= encoder.least_estimates(factors, 0.95, risk=1e-5)[:, None]
    )
    assert is_candidate.diagonal().all() and is_candidate.sum() < 2010


@pytest.mark.parametrize("dimension", [3, 64, 300])
def test_binary_code_false_negative_rate_at_threshold_is_within_risk(dimension):
    rng = np.random.default_rng(0)
    hamming_misses = []
    bucket_misses = []
    for seed in range(20):
        encoder = BinaryEncoder(dimension, seed)
        vectors = normalize_vectors(rng.normal(size=(500, dimension)))
        left, right = (
            encoder.encode(side)[0]
            for side in (vectors, rotate_vectors(vectors, 0.95, rng))
        )
        hash_tables = encoder.hash_tables(12, 0.95, risk=0.02)
        max_distance = encoder.most_differing_bits(0.95, risk=0.02)
        hamming_misses.append(hamming_distances(left, right).diagonal() > max_distance)
        bucket_misses.append(
            (
                compute_buckets(left, hash_tables)
                != compute_buckets(right, hash_tables)
            ).all(axis=1)
        )
    assert np.mean(hamming_misses) < 0.025 and np.mean(bucket_misses) < 0.025


def test_shuffles_only_candidate_vectors_once_each(spark, monkeypatch):
    shuffled_counts = []

    def map_tiles_spy(tiles, *args):
        shuffled_counts.append(tiles.count() if "vector" in tiles.columns else 0)
        return map_tiles(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "map_tiles", map_tiles_spy)
    rng = np.random.default_rng(5)
    base_vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    vectors = np.vstack([base_vectors, rotate_vectors(base_vectors[:100], 0.97, rng)])
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    assert plain.collect_multiset(
        find_embedding_duplicates(spark.createDataFrame(rows, SCHEMA))
    ) == brute_force_dedup(rows)
    assert sum(shuffled_counts) == 200


@pytest.mark.parametrize("block_rows", [4096, 64])
def test_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, without_broadcast, block_rows
):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(300, 48)))
    borderline = rotate_vectors(
        base_vectors[:150], rng.uniform(0.945, 0.955, (150, 1)), rng
    )
    cluster = rotate_vectors(
        base_vectors[[200] * 400], 1 - 0.06 * rng.random((400, 1)) ** 4, rng
    )
    chain = [base_vectors[201]]
    for _ in range(60):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    vectors = np.vstack(
        [
            base_vectors,
            7 * borderline,
            cluster,
            chain,
            cluster[[0] * 50],
            base_vectors[:9],
        ]
    )
    ids = (rng.permutation(len(vectors)) - 100).tolist()
    rows = list(zip(ids, vectors.astype(np.float32).tolist()))
    result_df = find_embedding_duplicates(
        spark.createDataFrame(rows, SCHEMA), block_rows=block_rows
    )
    assert plain.collect_multiset(result_df) == brute_force_dedup(rows)


def test_corpus_embeddings_match_brute_force(spark, corpus):
    rows = plain.read_rows(corpus, "embeddings", "vec_id", "embedding")
    assert plain.collect_multiset(
        queries.embedding_near_duplicates(spark, corpus)
    ) == brute_force_dedup(rows)


def test_handles_edge_case_vectors(spark):
    singletons = [
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [0.0, 0.0]),
        (9, [1.0, None]),
    ]
    singletons += [
        (10, [math.nan, 1.0]),
        (11, [math.inf, 0.0]),
        (None, [1.0, 0.0]),
        (12, [1.0]),
    ]
    rows = [(2, [1.0, 0.0]), (3, [5.0, 0.1]), (3, [5.0, 0.1]), *singletons]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' AS id", "'y' AS copy_key"
    )
    expected = {(2, 2, 2, True): 1, (3, 2, 2, False): 2} | {
        (vec_id, 0, vec_id, True): 1 for vec_id, _ in singletons
    }
    assert plain.collect_multiset(find_embedding_duplicates(df)) == expected
    assert find_embedding_duplicates(df.limit(0)).collect() == []
