"""Test that BPE token IDs and decoded text match the tokenizers library."""

import json
import sys
import unicodedata
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firstsight.llm import queries
from firstsight.llm.bpe import Codec, decode_documents, encode_documents
from firstsight.llm.bpe_vocabulary import Vocabulary
from tests.llm import plain

TEXT_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "'",
        "a",
        "aaa",
    ),
    *(
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "\u200b",
        "\x00",
        "e\u0301",
        "\u0323",
    ),
    *(
        "B",
        "İ",
        "ΟΔΟΣ",
        "ß",
        "ǅ",
        "12",
        "½",
        "٣",
        "!?",
        "中文",
        "😀",
        "\u1112\u1161\u11ab",
        "the",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request, tokenizer_folder):
    spec = (tokenizer_folder / request.param).read_text(encoding="utf-8")
    return Codec(Vocabulary(spec)), Tokenizer.from_str(spec)


def round_trip_with_library(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_equal_to_library(codecs, texts):
    codec, tokenizer = codecs
    ids = codec.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    results = zip(texts, ids.to_pylist(), codec.decode(ids).to_pylist(), strict=True)
    assert [
        text
        for text, *actual in results
        if tuple(actual) != round_trip_with_library(tokenizer, text)
    ] == []


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_edge_case_texts_match_library(codecs, texts):
    assert_equal_to_library(codecs, texts)


def test_all_assigned_characters_match_library(codecs):
    excluded_categories = ("Cn", "Co", "Cs")
    chars = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in excluded_categories
    ]
    texts = [
        " ".join(f"a{c}!" for c in chars[i : i + 50]) for i in range(0, len(chars), 50)
    ]
    assert_equal_to_library(codecs, texts)


def test_long_words_with_tied_merges_match_library(codecs):
    assert_equal_to_library(codecs, ["a" * 100_001, "ab" * 50_000])


def test_rejects_unsupported_settings(tokenizer_folder):
    spec = json.loads(
        (tokenizer_folder / "word_bpe_49k.json").read_text(encoding="utf-8")
    )
    for component in ("normalizer", "pre_tokenizer", "decoder"):
        with pytest.raises(ValueError, match="not supported"):
            Vocabulary(json.dumps(spec | {component: {"type": "Metaspace"}}))


def test_corpus_round_trip_matches_library(spark, corpus, tokenizer_folder):
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / "word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text in plain.read_rows(corpus, "documents", "doc_id", "text"):
        ids, decoded = round_trip_with_library(tokenizer, text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), decoded)
        )
        expected[doc_id, len(ids), *digests] += 1
    assert plain.collect_multiset(queries.bpe_round_trip(spark, corpus)) == expected


def test_edge_case_rows_round_trip_with_lossless_vocabulary(spark, tokenizer_folder):
    vocab_path = str(tokenizer_folder / "byte_bpe_50k.json")
    rows = [
        (None, "Grüße 😀"),
        (1, None),
        (2, ""),
        (3, " a\n"),
        (3, " a\n"),
        (4, "on " * 100_000),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.selectExpr("*", "'x' AS ids", "1 AS decoded")
    decoded_df = decode_documents(
        encode_documents(docs, vocab_path), vocab_path
    ).select("doc_id", "decoded")
    assert plain.collect_multiset(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert encode_documents(docs.limit(0), vocab_path, decode=True).collect() == []

    invalid_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    assert [
        row.decoded for row in decode_documents(invalid_df, vocab_path).collect()
    ] == ["", "ab"]
