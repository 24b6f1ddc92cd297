"""The prefix-filter join matches brute-force connected components and scales linearly on skew."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firstsight.llm import jaccard_join, queries
from firstsight.llm.adaptive_prefix import PrefixScheme
from firstsight.llm.jaccard_join import (
    jaccard_components,
    jaccard_pairs,
    deduplicate_by_component,
)
from firstsight.llm.linking import deal_tiles
from tests.llm import plain

SCHEMA = "doc_id long, text string"


def tokens(token_ids):
    """Encode IDs as a sorted token array in which larger IDs are more frequent."""
    return np.array([(n // 2 << 56) + n for n in sorted(token_ids)])


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = [f"e{rng.randrange(30)}"] * rng.randrange(
            2
        )
    return words


@given(
    st.lists(st.sets(st.integers(0, 24), max_size=24), min_size=2, max_size=8),
    st.sampled_from([50, 80, 100]),
)
def test_prefix_filter_has_no_false_negatives(excluded_sets, percent):
    sets = [set(range(25)) - excluded for excluded in excluded_sets]
    candidates = PrefixScheme(percent).candidates(
        [tokens(token_ids) for token_ids in sets]
    )
    for i, j in zip(*np.triu_indices(len(sets), 1)):
        if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            assert candidates[i, j]


def test_adaptive_prefix_extends_only_for_frequent_tokens_and_prunes_more_candidates():
    scheme, rare = PrefixScheme(80), np.arange(100)
    common = (20 << 56) + rare
    assert len(scheme.adaptive_prefix(rare)) == len(scheme.basic_prefix(common)) == 21
    assert len(scheme.adaptive_prefix(common)) == 28
    single_overlap_pair = [common, np.concatenate([common[:1], common[:79] + 1000])]
    assert PrefixScheme(80, max_matches=1).candidates(single_overlap_pair).any()
    assert not scheme.candidates(single_overlap_pair).any()


@pytest.mark.parametrize(
    ("percent", "width", "block_shingles"), [(80, 5, 1500), (60, 2, 250_000)]
)
def test_components_match_brute_force(
    spark, without_broadcast, percent, width, block_shingles
):
    rng = random.Random(4)

    def random_words(count):
        return [f"w{rng.randrange(400)}" for _ in range(count)]

    base = random_words(90)
    boilerplate = random_words(60)
    chain = [random_words(120)]
    for _ in range(50):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = [
        apply_random_edits(base, rng.randrange(7), rng) for _ in range(300)
    ] + chain
    texts += [boilerplate + random_words(rng.randrange(1, 40)) for _ in range(100)]
    for length in range(1, 120):
        texts += [
            original := random_words(length),
            original + random_words(rng.randrange(length // 3 + 1)),
        ]
    ids = rng.sample(range(-100, 5000), len(texts))
    rows = [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]
    components_df = jaccard_components(
        spark.createDataFrame(rows, SCHEMA), percent, width, block_shingles
    )
    assert plain.collect_multiset(components_df) == plain.jaccard_components(
        rows, percent, width
    )


def test_pairs_are_unique_and_exact_duplicates_link_to_first_occurrence(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(80)]
    texts = sorted(
        {" ".join(apply_random_edits(base, rng.randrange(4), rng)) for _ in range(80)}
    )
    expected = Counter(
        (id_a, id_b, len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(
            enumerate(map(plain.shingles, texts)), 2
        )
        if 5 * len(a & b) >= 4 * len(a | b)
    )
    rows = [*enumerate(texts), (100, texts[7]), (101, texts[7].upper()), (7, None)]
    pairs_df = jaccard_pairs(spark.createDataFrame(rows, SCHEMA), block_shingles=1000)
    assert plain.collect_multiset(pairs_df) == expected + Counter(
        [(7, 100, 1.0), (7, 101, 1.0)]
    )


def test_large_clique_is_compared_only_with_non_members(spark):
    members = spark.range(5000).selectExpr("id", "0 AS family", "1 AS weight")
    tiles = deal_tiles(
        members, ["family"], F.expr("if(id >= 20, 7, null)"), block_weight=100
    )
    sizes = [
        row["count"]
        for row in tiles.groupBy("low_block", "high_block").count().collect()
    ]
    assert sum(sizes) == 4980 + 20 * 51 and max(sizes) < 200


def test_corpus_components_match_brute_force(spark, corpus):
    expected = plain.jaccard_components(
        plain.read_rows(corpus, "documents", "doc_id", "text")
    )
    assert (
        plain.collect_multiset(queries.jaccard_near_duplicates(spark, corpus))
        == expected
    )


def test_handles_edge_case_documents(spark):
    long_text = " ".join(map(str, range(100_000)))
    cases = [
        *[(1, "a b c d e f g h", 4, 1), (2, "A b\tc d e f g h\ni", 5, 1)],
        (3, "a b c d e f g", 3, 3),
        *[(4, "x y", 1, 4), (4, "x y", 1, 4), (5, " X  y ", 1, 4), (6, "y x", 1, 6)],
        *[(7, None, 0, 7), (8, "", 0, 8), (9, " ", 0, 9), (None, "x y", 1, None)],
        *[
            (10, "É", 1, 10),
            (11, "é", 1, 11),
            (12, "z " * 5, 1, 12),
            (13, "z " * 50, 1, 12),
        ],
        *[(14, long_text, 99_996, 14), (15, f"new start {long_text}", 99_998, 14)],
    ]
    docs = spark.createDataFrame([case[:2] for case in cases], SCHEMA)
    docs = docs.selectExpr("*", "'x' AS id", "'y' AS size", "'z' AS row")
    components_df = jaccard_components(docs)
    assert plain.collect_multiset(components_df) == Counter(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )
    deduplicated_df = deduplicate_by_component(docs, components_df)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {case[3] for case in cases}
    )
    assert jaccard_components(docs.limit(0)).collect() == []


def test_unique_shingles_overestimated_by_sketch_do_not_trigger_comparisons(
    spark, monkeypatch
):
    compared_ids = set()

    def deal_tiles_spy(members, *args):
        compared_ids.update(row.id for row in members.collect())
        return deal_tiles(members, *args)

    monkeypatch.setattr(jaccard_join, "deal_tiles", deal_tiles_spy)
    monkeypatch.setattr(jaccard_join, "estimated_documents_of", lambda _: F.lit(10_000))
    texts = [" ".join(f"w{n}x{pos}" for pos in range(40)) for n in range(30)]
    rows = list(enumerate([*texts, texts[7] + " more"]))
    components_df = jaccard_components(spark.createDataFrame(rows, SCHEMA))
    assert plain.collect_multiset(components_df) == Counter(
        plain.jaccard_components(rows)
    )
    assert compared_ids == {7, 30}
