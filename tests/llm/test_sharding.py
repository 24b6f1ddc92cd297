"""Shards respect the size limit, split only when oversized and stay stable as the corpus grows."""

from collections import Counter

from pyspark.sql import functions as F

from firstsight.llm import queries
from firstsight.llm.sharding import build_directory
from tests.llm import plain

SIZE_EXPR = "octet_length(text)"


def make_documents(spark, count):
    return spark.range(count).selectExpr(
        "id AS doc_id", "repeat('é', int(id % 40)) AS text"
    )


def test_only_oversized_shards_split_and_all_hashes_are_covered(
    spark, without_broadcast
):
    docs = make_documents(spark, 3000)
    directory = build_directory(docs, F.expr(SIZE_EXPR), max_bytes=300)
    shards = {row.shard: row for row in directory.shards.collect()}
    assigned_df = directory.assign(docs)
    rows = assigned_df.collect()
    subtree_bytes = Counter()
    for row in rows:
        for shift in range(row.shard.bit_length()):
            subtree_bytes[row.shard >> shift] += len(row.text.encode())

    assert sorted(row.doc_id for row in rows) == list(range(3000))
    assert max(row.depth for row in shards.values()) > 8
    assert sum(2.0**-row.depth for row in shards.values()) == 1
    for shard_id, shard in shards.items():
        assert (
            shard.n_bytes
            == subtree_bytes[shard_id]
            <= 300
            < subtree_bytes[shard_id >> 1]
        )
        assert f"0b1{shard.prefix}" == bin(shard_id) and not shard.oversized
    assert not plain.uses_python_udf(assigned_df)


def test_corpus_growth_moves_rows_only_to_descendant_shards(spark):
    initial_df = make_documents(spark, 400)
    expanded_df = make_documents(spark, 520)
    before = build_directory(initial_df, F.expr(SIZE_EXPR), max_bytes=1200)
    after = build_directory(
        expanded_df, F.expr(SIZE_EXPR), max_bytes=1200, earlier=before.shards
    )
    old_shards = dict(before.assign(expanded_df).select("doc_id", "shard").collect())
    new_shards = dict(after.assign(expanded_df).select("doc_id", "shard").collect())
    assert all(
        bin(new_shards[doc_id]).startswith(bin(old_shards[doc_id]))
        for doc_id in range(520)
    )
    assert (
        0 < sum(old_shards[doc_id] == new_shards[doc_id] for doc_id in old_shards) < 520
    )


def test_write_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        (None, "abc"),
        (1, None),
        (2, ""),
        (3, "x" * 200_000),
        (4, "twice"),
        (4, "twice"),
    ]
    schema = "doc_id long, text string, shard string, hash string, row string"
    docs = spark.createDataFrame([(*row, "a", "b", "c") for row in rows], schema)
    directory = build_directory(docs, F.expr(SIZE_EXPR), max_bytes=10)
    written_df = directory.write(docs, str(tmp_path))
    assert plain.collect_multiset(written_df.drop("shard")) == plain.collect_multiset(
        docs.drop("shard")
    )
    shards = spark.read.parquet(str(tmp_path / "directory")).collect()
    assert [(s.n_rows, s.n_bytes) for s in shards if s.oversized] == [(1, 200_000)]
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == sum(
        s.n_rows > 0 for s in shards
    )


def test_write_parallelism_scales_with_corpus_size(spark, tmp_path):
    docs = make_documents(spark, 1000)
    directory = build_directory(docs, F.expr(SIZE_EXPR), max_bytes=1500)
    assert directory.write(docs, str(tmp_path), task_bytes=1500).count() == 1000
    task_ids = [file.name.split("-")[1] for file in tmp_path.glob("shards/*/*.parquet")]
    assert len(task_ids) == directory.shards.filter("n_rows > 0").count()
    assert len(set(task_ids)) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_empty_table_has_one_empty_shard(spark, tmp_path):
    directory = build_directory(
        make_documents(spark, 0), F.expr(SIZE_EXPR), max_bytes=10
    )
    assert plain.collect_multiset(directory.shards) == {(1, "", 0, 0, 0, False): 1}
    assert directory.write(make_documents(spark, 0), str(tmp_path)).collect() == []


def test_each_corpus_document_is_assigned_to_one_shard_within_size_limit(spark, corpus):
    rows = queries.document_shards(spark, corpus).collect()
    texts = plain.read_rows(corpus, "documents", "doc_id", "text")
    assert sorted(row[:2] for row in rows) == sorted(
        (n, len(text.encode())) for n, text in texts
    )
    assert all(row.shard_bytes <= 64 * 2**20 for row in rows)
