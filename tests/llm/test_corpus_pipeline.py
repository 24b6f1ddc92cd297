"""Test each corpus pipeline stage on the previous stage's output. Injected documents are synthetic."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from firstsight import session
from firstsight.session import materialize
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_produces_expected_output(spark, corpus, tokenizer_folder):
    corpus_rows = plain.read_rows(corpus, "documents", *COLUMNS)[:300]
    words = plain.words(max((text for _, text, *_ in corpus_rows), key=len))[::-1]
    synthetic_docs = {
        5000: None,
        5001: "",
        5002: "12345 67890",
        5003: "日本語の文章です",
        5004: " ".join(words),
        5005: " ".join(words[3:]),
        5007: " ".join(words),
        5006: " ".join(words[::2]),
        None: " ".join(words[::3]),
    }
    rows = corpus_rows + [
        (doc_id, text, None, None, None) for doc_id, text in synthetic_docs.items()
    ]
    docs = spark.createDataFrame([*rows, rows[-2]], SCHEMA)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == COLUMNS
        conflicting_df = docs.selectExpr(
            "*", *(f"0 AS {name}" for name in ("score", "key", "ids", "row"))
        )
        docs = materialize(stage(spark, conflicting_df, corpus))
        stage_outputs.append(docs.collect())
    identified, line_deduped, doc_deduped, mixed, encoded = stage_outputs

    def get_id_text_pairs(records):
        return {(row.doc_id, row.text) for row in records if row.doc_id is not None}

    assert {row[0] for row in rows} - {row.doc_id for row in identified} == {
        5000,
        5001,
        5002,
        5003,
    }
    expected_rows = plain.deduplicate_lines(get_id_text_pairs(identified))
    assert get_id_text_pairs(line_deduped) == {
        row[:2] for row in expected_rows if plain.words(row[1])
    }
    assert 5007 not in {row.doc_id for row in line_deduped}
    assert all(row.n_chars == len(row.text) and row.lang for row in line_deduped)
    canonical_ids = {
        component
        for *_, component in plain.jaccard_components(get_id_text_pairs(line_deduped))
    }
    assert Counter(row.doc_id for row in doc_deduped) == Counter({*canonical_ids, None})
    assert 5005 not in canonical_ids

    words_before, words_after = (
        sum(len(plain.words(row.text)) for row in output)
        for output in (doc_deduped, mixed)
    )
    assert set(mixed) <= set(doc_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert 1.4 < words_after / words_before < 1.6
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / "word_bpe_49k.json"))
    expected_ids = {
        row.doc_id: tokenizer.encode(row.text, add_special_tokens=False).ids
        for row in mixed
    }
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.ids == expected_ids[row.doc_id] for row in encoded)


def test_empty_corpus_returns_no_rows(spark, tmp_path, tokenizer_folder):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_retains_only_stage_outputs(spark, tmp_path, tokenizer_folder, monkeypatch):
    texts = [
        "the quick brown fox\njumps over the dog",
        "the quick brown fox\nsleeps in the sun",
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(session, "_shared_folder", lambda _: str(tmp_path / "scratch"))
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {0, 1}
    output_names = [
        folder.name.split("-")[0] for folder in (tmp_path / "scratch").iterdir()
    ]
    assert sorted(output_names) == sorted(name for name, _ in corpus_pipeline.STAGES)


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = spark.createDataFrame(
        [(1, "Words", None, "a", 5), (2, "42", None, "a", 2)], SCHEMA
    )
    result_df = corpus_pipeline.identify_languages(spark, docs, "")
    assert [row.doc_id for row in result_df.collect()] == [1]
