"""Check the skewed-stream code paths against brute force, using tiny blocks to trigger them."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firstsight.functions import vectors
from firstsight.queries.dataset import Dataset
from firstsight.similarity import cells, clusters, pairs, search, tiles
from firstsight.similarity.components import connected_components
from firstsight.similarity.hashing import CrossPolytopeLSH
from firstsight.similarity.screening import build_pruned_tiles
from firstsight.sources.tables import PATTERNS, STORE_REQUESTS
from tests import brute_force
from tests import test_query_guarantees as guarantees
from tests.odd_tables import stored
from tests.plain_tables import PlainTables, group_by
from tests.rows import assert_same_rows, make_df, collect_records, collect_tuples

BLOCK_SIZE = 48


def make_clustered_vectors(rng, num_clusters, cluster_size, noise, dimension=32):
    centres = rng.standard_normal((num_clusters, 1, dimension))
    members = centres + noise * rng.standard_normal(
        (num_clusters, cluster_size, dimension)
    )
    return list(members.reshape(-1, dimension))


def chain(rng, num_steps):
    """Return vectors that are each 25 degrees from the previous one, so only adjacent ones match."""
    points = [np.eye(32)[0]]
    for _ in range(num_steps):
        tangent = rng.standard_normal(32)
        tangent -= (tangent @ points[-1]) * points[-1]
        angle = np.radians(25)
        points.append(
            np.cos(angle) * points[-1]
            + np.sin(angle) * tangent / np.linalg.norm(tangent)
        )
    return points


def make_pattern_rows(stream_id, embeddings):
    shuffled_ids = np.random.default_rng(0).permutation(len(embeddings))
    return [
        dict(
            pattern_id=f"{stream_id}{n}",
            stream_id=stream_id,
            status="EMBEDDED",
            embedding=stored(vector),
        )
        for n, vector in zip(shuffled_ids, embeddings)
    ]


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    rng = np.random.default_rng(7)
    hot_vectors = [
        *make_clustered_vectors(rng, 1, 1, 0) * 200,
        *make_clustered_vectors(rng, 1, 150, 0.1),
        *make_clustered_vectors(rng, 3, 40, 0.48),
        *make_clustered_vectors(rng, 25, 3, 0.3),
        *make_clustered_vectors(rng, 60, 1, 0),
        *chain(rng, 120),
        *[np.zeros(32)] * 60,
        *make_clustered_vectors(rng, 2, 3, 0.1, dimension=5),
    ]
    rows = [
        *make_pattern_rows("hot", hot_vectors),
        *make_pattern_rows("void", [np.eye(32)[n % 32] * 1e-30 * n for n in range(70)]),
        *make_pattern_rows(
            "small", make_clustered_vectors(rng, 4, 4, 0.3) + hot_vectors[:3]
        ),
    ]
    limits = [(None, None), (1, 0.95), (25, 0.7), (3, -1.0)]
    requests = [
        dict(
            request_id=n,
            action="search",
            vector=list(hot_vectors[n * 11]),
            top_k=k,
            min_score=min_score,
        )
        for n, (k, min_score) in enumerate(limits * 18)
    ]
    types = dict(
        request_id=pa.int64(), action=pa.string(), vector=pa.list_(pa.float32())
    )
    schema = pa.schema(types | dict(top_k=pa.int32(), min_score=pa.float64()))
    data_dir = tmp_path_factory.mktemp("crowded")
    pq.write_table(pa.Table.from_pylist(rows), data_dir / "unknown_patterns.parquet")
    pq.write_table(
        pa.Table.from_pylist(requests, schema), data_dir / "store_requests.parquet"
    )
    return PlainTables(data_dir)


@pytest.fixture
def patterns(spark, crowded):
    return Dataset(spark, crowded.folder).read(PATTERNS)


@pytest.fixture
def searches(spark, crowded):
    return search.parse_search_requests(
        Dataset(spark, crowded.folder).read(STORE_REQUESTS)
    )


@pytest.mark.parametrize("eps", [0.15, 0.6])
def test_tiles_find_every_pair_exactly_once(crowded, patterns, eps):
    actual = pairs.find_pairs_within_streams(patterns, eps, BLOCK_SIZE)
    assert_same_rows(collect_tuples(actual), brute_force.similar_pairs(crowded, eps))


def test_clusters_span_tiles(crowded, patterns, without_broadcast):
    actual = clusters.label_clusters(patterns, block_rows=BLOCK_SIZE)
    assert_same_rows(collect_tuples(actual), brute_force.pattern_clusters(crowded))


@pytest.mark.parametrize("min_points", [1, 4])
@pytest.mark.parametrize("block_rows", [BLOCK_SIZE, tiles.BLOCK_ROWS])
def test_dbscan_matches_brute_force_across_and_within_tiles(
    crowded, patterns, min_points, block_rows
):
    actual = clusters.run_dbscan(patterns, min_points, block_rows=block_rows)
    assert_same_rows(
        collect_tuples(actual), brute_force.pattern_clusters_dense(crowded, min_points)
    )


def test_eps_sweep_matches_brute_force_across_tiles(crowded, patterns):
    actual = clusters.sweep_eps(patterns, block_rows=BLOCK_SIZE)
    assert_same_rows(collect_tuples(actual), brute_force.cluster_eps_sweep(crowded))


def test_tiles_are_bounded_and_skip_most_comparisons(spark):
    rows = make_pattern_rows(
        "s",
        make_clustered_vectors(np.random.default_rng(1), 40, 100, 0.15, dimension=64),
    )
    points = pairs.as_points(
        make_df(spark, PATTERNS, rows).select(*pairs.VECTOR_COLUMNS), 0.15
    )
    tiles_df = cells.build_tiles(points, pairs.STREAM_SCOPE, 256)
    sizes = [
        row[-1]
        for row in collect_tuples(
            tiles_df.groupBy("cell", "left_block", "right_block").count()
        )
    ]
    assert max(sizes) <= 2.5 * 256
    assert sum(size**2 for size in sizes) < 0.15 * len(rows) ** 2


def test_tile_pruning_limits_replication_for_small_clusters(spark):
    rows = make_pattern_rows(
        "s",
        make_clustered_vectors(np.random.default_rng(4), 1000, 4, 0.15, dimension=64),
    )
    points = pairs.as_points(
        make_df(spark, PATTERNS, rows).select(*pairs.VECTOR_COLUMNS), 0.15
    )
    assigned_df = cells.assign_cells(points, pairs.STREAM_SCOPE, 128)
    assert build_pruned_tiles(assigned_df, pairs.STREAM_SCOPE, 128).count() <= 4 * len(
        rows
    )
    assert tiles.partition_into_tiles(
        assigned_df, pairs.STREAM_SCOPE, 128
    ).count() > 20 * len(rows)


def test_index_uses_lsh_for_small_tables(patterns):
    assert search.SearchIndex.build(patterns.limit(10)).planes.bits == 4


def test_large_dense_cluster_is_linked_without_tiles(spark):
    rows = make_pattern_rows(
        "s", make_clustered_vectors(np.random.default_rng(2), 1, 2000, 0.1)
    )
    points = pairs.as_points(
        make_df(spark, PATTERNS, rows).select(*pairs.VECTOR_COLUMNS), 0.15
    )
    assigned_df = cells.assign_cells(
        points, pairs.STREAM_SCOPE, BLOCK_SIZE, links_only=True
    )
    assert assigned_df.select("seed").distinct().count() == 1
    assert tiles.partition_into_tiles(
        assigned_df, pairs.STREAM_SCOPE, BLOCK_SIZE
    ).isEmpty()


@pytest.mark.parametrize(("bits", "most_tables"), [(4, 7), (8, 13), (18, 60)])
def test_lsh_meets_recall_at_threshold_with_few_tables(bits, most_tables):
    lsh = CrossPolytopeLSH.for_recall(bits, min_similarity=0.85, recall=0.99)
    planes = np.linalg.qr(np.random.default_rng(5).standard_normal((3000, 64, 2))).Q
    left_buckets, right_buckets = (
        lsh.place(planes @ coords) for coords in ([1, 0], [0.85, (1 - 0.85**2) ** 0.5])
    )
    assert lsh.tables <= most_tables
    assert (left_buckets == right_buckets).any(axis=1).mean() >= 0.985
    assert (left_buckets[1:] == left_buckets[:-1]).mean() <= 2 / 2**bits + 1e-4


def test_lsh_meets_pair_recall_with_small_buckets(crowded, patterns):
    actual = pairs.find_pairs_across_streams(patterns, bucket_rows=16)
    guarantees.assert_pair_recall(collect_tuples(actual), crowded)


def test_lsh_clusters_are_subsets_of_exact_per_stream_clusters(crowded, patterns):
    exact_labels = {
        row[0]: row[1:3] for row in brute_force.pattern_clusters(crowded) if row[2] >= 0
    }
    actual = collect_records(clusters.with_hashed_clusters(patterns, bucket_rows=16))
    members = [row for row in actual if row["first_member"]]
    assert len(actual) == patterns.count() and len(members) >= 0.97 * len(exact_labels)
    for first_member, rows in group_by(
        members, lambda row: row["first_member"]
    ).items():
        labels_and_sizes = {
            (exact_labels[row["pattern_id"]], row["cluster_size"]) for row in rows
        }
        assert labels_and_sizes == {(exact_labels[first_member], len(rows))}


def test_cross_stream_lsh_clustering_has_no_false_merges(crowded, patterns):
    actual = clusters.cluster_across_streams(patterns, bucket_rows=16)
    guarantees.assert_no_false_merges(collect_tuples(actual), crowded)


@pytest.mark.parametrize("max_shipped_bytes", [0, 1 << 20])
def test_search_is_exact_whether_broadcast_or_tiled(
    crowded, patterns, searches, max_shipped_bytes
):
    actual = search.exact_search(patterns.repartition(5), searches, max_shipped_bytes)
    assert_same_rows(collect_tuples(actual), brute_force.similar_search(crowded))


@pytest.mark.parametrize("max_shipped_bytes", [0, 1 << 20])
def test_index_meets_search_recall_with_small_buckets(
    crowded, patterns, searches, max_shipped_bytes
):
    index = search.SearchIndex.build(patterns, bucket_rows=4)
    actual = index.search(searches, max_shipped_bytes=max_shipped_bytes)
    guarantees.assert_search_recall(collect_records(actual), crowded)


def test_saved_index_returns_same_hits_and_pushes_down_bucket_filter(
    spark, patterns, searches, tmp_path, capsys
):
    index = search.SearchIndex.build(patterns, 16)
    queries = searches.filter("request_id < 3")
    index.save(str(tmp_path))
    actual = search.SearchIndex.load(spark, str(tmp_path)).search(queries)
    assert_same_rows(collect_tuples(actual), collect_tuples(index.search(queries)))
    actual.explain("formatted")
    assert "PushedFilters: [In(bucket" in capsys.readouterr().out


def test_search_without_requests_returns_no_hits(patterns, searches):
    assert search.exact_search(patterns, searches.limit(0)).isEmpty()


def test_connected_components_handles_graph_too_large_for_one_task(spark):
    nodes = [f"n{i:03}" for i in np.random.default_rng(3).permutation(150)]
    path_edges = list(zip(nodes[:100], nodes[1:100]))
    star_edges = [(nodes[100], leaf) for leaf in nodes[101:149]]
    edges = [
        ("g", *edge)
        for edge in [*path_edges, *star_edges, *star_edges, (nodes[149], nodes[149])]
    ]
    edges.append(("h", *nodes[:2]))
    graph = spark.createDataFrame(edges, "scope string, id string, root string")
    components = nodes[:100], nodes[100:149], nodes[149:]
    expected = [
        ("g", node, min(component)) for component in components for node in component
    ]
    expected += [("h", node, min(nodes[:2])) for node in nodes[:2]]
    assert_same_rows(
        collect_tuples(connected_components(graph, ["scope"], task_links=25)), expected
    )


def test_vector_encoding_round_trips(spark):
    values = [[1.5, -0.0, 2.0**-140], [], None, [3e38]]
    input_df = spark.createDataFrame(
        [(vector,) for vector in values], "vector array<float>"
    )
    encoded_df = input_df.withColumn("bytes", vectors.encode_vector("vector"))
    for vector, raw, decoded in collect_tuples(
        encoded_df.select("*", vectors.decode_embedding("bytes"))
    ):
        assert raw == (None if vector is None else stored(vector))
        assert decoded == vector


def test_cosine_expressions(spark):
    cases = [
        ([1.0, 0.0], [3.0, 0.0], 1.0, 0.0),
        ([1.0, 0.0], [0.0, 1.0], 0.0, 1.0),
        ([1.0, 2.0], [-1.0, -2.0], -1.0, 2.0),
        ([0.0, 0.0], [0.0, 0.0], 0.0, 1.0),
        ([1.0], [1.0, 0.0], None, None),
    ]
    input_df = spark.createDataFrame(
        [case[:2] for case in cases], "a array<float>, b array<float>"
    )
    metrics = F.array(
        vectors.cosine_similarity("a", "b"), vectors.cosine_distance("a", "b")
    )
    for (actual,), case in zip(
        collect_tuples(input_df.select(metrics)), cases, strict=True
    ):
        assert actual == pytest.approx(list(case[2:]))
