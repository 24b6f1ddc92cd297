"""Tests for language identification on held-out texts. Small cases use synthetic languages."""

import random
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest

from firstsight.llm import queries
from firstsight.llm.language import train_language_model
from tests.llm import plain

SCHEMA = "lang string, text string"
# Use more than 8 languages so the language bitmask spans multiple bytes.
ALPHABETS = {
    f"l{n:02}": "abcdefghijklmnopqrstuvwxyzαβγδεζηθικλμ"[3 * n :][:5] for n in range(11)
}


def generate_text(lang, n_words, rng):
    return " ".join("".join(rng.choices(ALPHABETS[lang], k=5)) for _ in range(n_words))


def identify(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    predictions_df = model.identify(
        docs.selectExpr("*", "'x' AS score", "1 AS lang_pred")
    )
    return [(row.lang_pred, row.score) for row in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_text(lang, 400, rng)) for lang in ALPHABETS for _ in range(10)
    ]
    rows += [(None, "жжж"), ("l00", None), ("l00", ""), ("digits", "123"), *rows[:3]]
    return train_language_model(
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS n_docs")
    )


def test_identifies_all_languages_with_multibyte_mask(spark, model):
    rng = random.Random(1)
    predictions = identify(
        spark, model, [generate_text(lang, 8, rng).upper() for lang in ALPHABETS]
    )
    assert [lang for lang, _ in predictions] == list(model.languages) == list(ALPHABETS)
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(2)
    mixed_text = (
        f"{generate_text('l01', 20_000, rng)} {generate_text('l09', 30_000, rng)}"
    )
    texts = [None, "", "12 ½ -- 😀 \u0301", "жжж", mixed_text, "abc", "abc"]
    *no_letters, unknown, mixed, original, duplicate = identify(spark, model, texts)
    assert no_letters == [("und", 0.0)] * 3
    assert unknown[0] in ALPHABETS and unknown[1] < 0.3
    assert mixed == ("l09", pytest.approx(0.6, abs=0.03))
    assert original == duplicate and identify(spark, model, []) == []


def test_false_positive_correction_compensates_for_saturated_filter(spark, model):
    cells = model.cells.copy()
    rates = model.false_positive_rates.copy()
    cells[0] |= np.random.default_rng(0).random(cells.shape[1]) < 0.9
    rates[0] = (cells[0] & 1).mean() ** 3
    rng = random.Random(3)
    unseen_chars = "".join(map(chr, rng.choices(range(0x4E00, 0x9000), k=3000)))
    texts = [f"{generate_text('l05', 600, rng)} {unseen_chars}"]
    assert identify(spark, replace(model, cells=cells), texts)[0][0] == "l00"
    corrected = replace(model, cells=cells, false_positive_rates=rates)
    assert identify(spark, corrected, texts)[0][0] == "l05"


def test_untrained_model_predicts_undetermined(spark):
    untrained = train_language_model(spark.createDataFrame([], SCHEMA))
    assert identify(spark, untrained, ["abc"]) == [("und", 0.0)]


def test_held_out_accuracy_on_corpus(spark, corpus):
    labels = dict(plain.read_rows(corpus, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, corpus).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        n: crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
