"""Source mixing meets per-source targets, respects epoch caps and interleaves sources evenly."""

from collections import Counter, defaultdict

import pytest

from firstsight.llm import mixing, queries
from tests.llm import plain

SCHEMA = "doc_id long, source string, text string, size string, row_id string"


def make_documents(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def compute_capped_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            remaining_budget -= 2 * sizes[name]
            del weights[name]


def test_corpus_mix_meets_source_targets(spark, corpus):
    mixed_df = queries.source_mix(spark, corpus)
    rows = {row.doc_id: row for row in mixed_df.collect()}
    sizes, sampled_words = Counter(), Counter()
    for doc_id, source, text in plain.read_rows(
        corpus, "documents", "doc_id", "source", "text"
    ):
        assert rows[doc_id].size == len(plain.words(text))
        assert 0 <= rows[doc_id].taken <= 2 * rows[doc_id].size
        sizes[source] += rows[doc_id].size
        sampled_words[source] += rows[doc_id].taken
    targets = compute_capped_targets(sizes)
    assert {row.source: row.target for row in rows.values()} == pytest.approx(targets)
    assert {row.source: row.source_size for row in rows.values()} == sizes
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    assert not plain.uses_python_udf(mixed_df)


def test_handles_edge_case_rows(spark):
    # Sources B, a, z and null have weights 3, 1, 2 and 3 and share a budget of 150,012 words.
    # Every source except null reaches its cap.
    rows = [
        (1, "a", "x\ty"),
        (1, "a", "x\ty"),
        (None, "B", "p\u00a0q r s t"),
        (3, "z", None),
    ]
    rows += [(4, "z", " \n"), (5, None, "w " * 100_000)]
    assert plain.collect_multiset(
        queries.mix_by_cyclic_weights(make_documents(spark, rows))
    ) == {
        (1, 2, 4, 8.0, 4, "a"): 2,
        (None, 4, 4, 8.0, 8, "B"): 1,
        (3, 0, 0, 0.0, 0, "z"): 1,
        (4, 0, 0, 0.0, 0, "z"): 1,
        (5, 100_000, 100_000, 149_996.0, 149_996, None): 1,
    }


def test_blocks_are_full_interleaved_and_independent_of_row_order(
    spark, without_broadcast
):
    rows = [
        (n, "hot" if n % 3 else f"s{n % 2}", "w " * (1 + n % 37)) for n in range(600)
    ]
    shares = {"hot": 0.5, "s0": 0.3, "s1": 0.2}
    weights = spark.createDataFrame(
        list(shares.items()), "source string, weight double"
    )

    def collect_spans(source_rows):
        sizes = mixing.measure_documents(make_documents(spark, source_rows))
        targets = mixing.compute_source_targets(
            sizes, weights, budget=1.0, max_epochs=3
        )
        return sorted(
            mixing.mix_sources(sizes, targets, block_words=16).drop("row_id").collect()
        )

    spans = collect_spans(rows)
    assert spans == collect_spans(rows[::-1])
    slot_sizes = Counter()
    slot_sources = {}
    doc_offsets = defaultdict(int)
    for span in spans:
        assert span.slot_offset == slot_sizes[span.slot]
        assert span.first_word == doc_offsets[span.doc_id, span.epoch]
        assert slot_sources.setdefault(span.slot, span.source) == span.source
        slot_sizes[span.slot] += span.n_words
        doc_offsets[span.doc_id, span.epoch] += span.n_words
    assert sum(n_words != 16 for n_words in slot_sizes.values()) <= len(shares)
    slots_per_source = Counter()
    for n_slots, source in enumerate(slot_sources.values(), 1):
        slots_per_source[source] += 1
        assert all(
            abs(slots_per_source[name] - n_slots * share) < 5
            for name, share in shares.items()
        )


def test_empty_input_returns_empty_mix(spark):
    assert queries.mix_by_cyclic_weights(make_documents(spark, [])).collect() == []
