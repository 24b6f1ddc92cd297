"""Queries that run each training-data operator with production settings on a folder of tables.

The folder contains ``documents``, ``pages`` and ``embeddings`` as ``<name>.parquet``. Where an
operator returns full texts or lists of ids, its query returns their sizes and digests.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.llm import mixing
from firstsight.llm.bpe import encode_documents
from firstsight.llm.embedding_dedup import find_embedding_duplicates
from firstsight.llm.jaccard_join import jaccard_components
from firstsight.llm.language import train_language_model
from firstsight.llm.line_dedup import LineIndex
from firstsight.llm.neighbours import nearest_neighbours
from firstsight.llm.sharding import build_directory
from firstsight.llm.url_filter import classify_urls
from firstsight.session import create_scratch_folder

SHARD_BYTES = 64 << 20
URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def word_tokenizer_file(folder: str | None = None) -> str:
    """Return the tokenizer vocabulary path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_by_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Count the words sampled per document, with source weights 3, 1, 2 assigned round-robin.

    The mix has 1.5 times the word count of the corpus, with at most two epochs per source.
    """
    sizes = mixing.measure_documents(docs)
    weights = mixing.assign_cyclic_weights(sizes, [3, 1, 2])
    targets = mixing.compute_source_targets(sizes, weights, budget=1.5, max_epochs=2)
    return mixing.count_sampled_words(
        sizes, targets, mixing.mix_sources(sizes, targets)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, and its source's target."""
    return mix_by_cyclic_weights(_read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to shards of at most 64 MiB of text and return the shard assignments."""
    docs = _read_table(spark, folder, "documents")
    directory = build_directory(docs, F.octet_length("text"), SHARD_BYTES)
    sharded_docs = directory.write(docs, create_scratch_folder(spark, "shards"))
    shards = directory.shards.withColumnsRenamed(
        {"n_rows": "shard_rows", "n_bytes": "shard_bytes"}
    )
    assignments = sharded_docs.selectExpr(
        "doc_id", "bigint(nvl(octet_length(text), 0)) AS n_bytes", "shard"
    )
    return assignments.join(shards, "shard").select(
        "doc_id", "n_bytes", *shards.columns
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    pages = _read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, spark.sql(URL_RULES)).drop("url")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = _read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.95 and mark which one to keep in each."""
    return find_embedding_duplicates(
        _read_table(spark, folder, "embeddings"), threshold=0.95
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines seen in earlier documents and return line counts and a digest of the result."""
    docs = _read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated = LineIndex.build(docs).deduplicate(docs)
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = _read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(docs, word_tokenizer_file(), decode=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def jaccard_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_components(_read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = _read_table(spark, folder, "documents").selectExpr(
        "doc_id", "crc32(string(doc_id)) % 4 <=> 2 AS held_out", "text", "lang"
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return model.identify(docs.drop("lang")).drop("text")


def duckdb_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
