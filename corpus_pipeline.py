"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last returns the ``documents`` schema and drops any extra columns. Texts are never
truncated, and empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.llm.bpe import encode_documents
from firstsight.llm.jaccard_join import jaccard_components, deduplicate_by_component
from firstsight.llm.language import UNDETERMINED, train_language_model
from firstsight.llm.line_dedup import LineIndex
from firstsight.llm.queries import mix_by_cyclic_weights, word_tokenizer_file
from firstsight.llm.text import WORD_PATTERN
from firstsight.scale import aggregate
from firstsight.session import create_scratch_folder, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Prose in a trained language scores well above this threshold; other scripts and noise score below.
MIN_LANGUAGE_SCORE = 0.3


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and keep the documents it recognizes.

    Drops texts that are null, contain no letters or match no language. A null ``lang`` is filled
    with the prediction. Duplicate rows get the same result. If there are no labelled rows to train
    on, only texts without letters are dropped.
    """
    docs = docs.select(COLUMNS)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_recognized = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    recognized_docs = model.identify(docs).filter(is_recognized)
    return recognized_docs.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``.

    A shared line is kept only in the first document that contains it. A document is dropped only if
    this removes all its words; a null text is kept as an empty string. Rows with the same id count
    as one document, and rows with a null id keep all their lines.
    """
    docs = docs.select(COLUMNS)
    deduped = LineIndex.build(docs).deduplicate(docs)
    deduped = deduped.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return deduped.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the lowest id.

    Documents with no words or a null id are never treated as duplicates and are always kept.
    """
    docs = docs.select(COLUMNS)
    return deduplicate_by_component(docs, jaccard_components(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting each zero, one or two times.

    Texts are never truncated: the document that crosses a source's target size has its repeat count
    rounded to the nearest integer. Documents without words are never sampled, and a null source or
    id is a regular key value. Rows with the same id and source each use their average repeat count.
    """
    docs = docs.select(COLUMNS)
    join_key = F.struct("doc_id", "source").alias("key")
    allocations = mix_by_cyclic_weights(docs).filter("size > 0")
    repeat_counts = aggregate(
        allocations, [join_key], times="int(round(sum(taken) / sum(size)))"
    )
    sampled = docs.select("*", join_key).join(repeat_counts.filter("times > 0"), "key")
    return sampled.withColumn("epoch", F.explode(F.sequence(F.lit(1), "times"))).select(
        COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and the SHA-256 hash of the decoded text.

    Null or empty texts produce no tokens. Duplicate rows are encoded separately.
    """
    texts = docs.select("doc_id", "lang", "source", "text")
    return encode_documents(texts, word_tokenizer_file(), decode=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in ``sf_dir``.

    Each result is written as Parquet under ``spark.checkpoint.dir`` and read again, so losing an
    executor never repeats an earlier stage. A stage's working tables go once its result is written.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        checkpoint_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(checkpoint_dir, mode="append")
        docs = spark.read.schema(result.schema).parquet(checkpoint_dir)
    return docs
