"""Measure the effect of existing and candidate base rules on real messages."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.rewrite import (
    collapse_white_space,
    compile_chain,
    find,
    rewrite,
)
from firstsight.functions.rules import Rule
from firstsight.functions.text import truncate, compute_fingerprint
from firstsight.operators.profiles import build_rule_catalog
from firstsight.operators.sanitize import load_base_rules
from firstsight.scale import aggregate

Batches = Iterator[pa.RecordBatch]


def apply_rules_independently(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply each rule to the raw messages in isolation, with one row per event and matched rule."""

    def apply_each_rule(batches: Batches) -> Batches:
        chain = compile_chain(rules)
        for batch in batches:
            originals = batch["message"].to_numpy(zero_copy_only=False)
            for rule, compiled, hit in zip(
                rules, chain, find(batch["message"], chain).T
            ):
                results = [
                    compiled.regex.subn(rule.replacement, text)
                    for text in originals[hit]
                ]
                yield pa.record_batch(
                    {
                        "event_id": batch["event_id"].filter(hit),
                        "rule_pos": pa.repeat(rule.position, len(results)),
                        "rule_name": pa.repeat(rule.name, len(results)),
                        "matches": pa.array(
                            [count for _, count in results], pa.int32()
                        ),
                        "rewritten": pa.array(
                            [text for text, _ in results], pa.string()
                        ),
                    }
                )

    schema = "event_id bigint, rule_pos bigint, rule_name string, matches int, rewritten string"
    return events.select("event_id", "message").mapInArrow(apply_each_rule, schema)


def compute_hit_frequency(sanitized: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the count and percentage of messages affected by each rule that hits in the chain."""
    # The null position counts all messages. The window holds only one row per rule.
    hits = sanitized.selectExpr(
        "explode(array_append(rule_positions, null)) AS rule_pos"
    )
    hit_rates = aggregate(hits, ["rule_pos"], logs_affected="count(*)").selectExpr(
        "*", "100D * logs_affected / max(logs_affected) OVER () AS percent"
    )
    rule_names = build_rule_catalog(sanitized.sparkSession, rules).select(
        "rule_pos", "rule_name"
    )
    return rule_names.join(hit_rates, "rule_pos")


def analyze_shadowing(messages: DataFrame, base_rules: DataFrame) -> DataFrame:
    """Count the messages that each rule matches in isolation and at its position in the chain.

    ``hidden`` counts matches that earlier rules removed, and ``exposed`` counts those they created.
    """
    rules = load_base_rules(base_rules)

    def compare_matches(batches: Batches) -> Batches:
        chain = compile_chain(rules)
        positions = np.array([rule.position for rule in rules], np.int64)
        for batch in batches:
            isolated = find(batch["message"], chain)
            chained = rewrite(batch["message"], chain).hits
            any_match = isolated | chained
            yield pa.record_batch(
                {
                    "rule_pos": np.broadcast_to(positions, any_match.shape)[any_match],
                    "by_itself": isolated[any_match],
                    "at_turn": chained[any_match],
                }
            )

    match_flags = messages.select("message").mapInArrow(
        compare_matches, "rule_pos bigint, by_itself boolean, at_turn boolean"
    )
    counts = aggregate(
        match_flags,
        ["rule_pos"],
        alone="count_if(by_itself)",
        in_chain="count_if(at_turn)",
        hidden="count_if(by_itself AND NOT at_turn)",
        exposed="count_if(at_turn AND NOT by_itself)",
    )
    return (
        base_rules.select("rule_pos", "rule_name")
        .join(counts, "rule_pos", "left")
        .fillna(0)
    )


def run_ablation(messages: DataFrame, base_rules: DataFrame) -> DataFrame:
    """Return the exact pattern count without each rule, and its increase over the full chain.

    Omitting a rule only affects the messages it matched. So instead of one full run per rule, each
    such message is recorded as a delta: -1 for its baseline pattern and +1 for its new one. A
    pattern exists without the rule if its baseline message count plus its deltas is positive.
    """
    rules = load_base_rules(base_rules)

    def ablate_rules(batches: Batches) -> Batches:
        chain = compile_chain(rules)
        positions = [rule.position for rule in rules]
        for batch in batches:
            rewritten, hits = rewrite(batch["message"], chain)
            yield _build_ablation_batch(
                rewritten, None, [list(compress(positions, hit)) for hit in hits]
            )
            for idx, (rule, hit) in enumerate(zip(rules, hits.T)):
                ablated = rewrite(
                    batch["message"].filter(hit), chain[:idx] + chain[idx + 1 :]
                )
                yield _build_ablation_batch(
                    ablated.texts, rule.position, [[]] * len(ablated.texts)
                )

    variants = messages.select("message").mapInArrow(
        ablate_rules, "sanitized string, left_out bigint, matched array<bigint>"
    )
    # Fingerprints dominate the shuffle size, so encode them as binary and aggregate each
    # pattern's messages before exploding its negative deltas into separate rows.
    digest = F.unhex(compute_fingerprint("sanitized")).alias("digest")
    counts = aggregate(variants, [digest, "left_out", "matched"], messages="count(*)")
    deltas = counts.selectExpr(
        "*", "explode(array_append(matched, left_out)) AS rule_pos"
    )
    deltas = deltas.selectExpr(
        "digest", "rule_pos", "if(rule_pos <=> left_out, messages, -messages) AS change"
    )
    # This window holds each rule combination that produces a pattern once, regardless of its
    # message count. Keep the first row per pattern and rule, with the sum of their deltas.
    window_spec = "PARTITION BY digest ORDER BY rule_pos NULLS FIRST"
    net_deltas = deltas.selectExpr(
        "rule_pos",
        f"sum(if(rule_pos IS NULL, change, 0)) OVER ({window_spec}) AS usual",
        f"sum(change) OVER ({window_spec} RANGE CURRENT ROW) AS net",
        f"row_number() OVER ({window_spec}) = rank() OVER ({window_spec}) AS first_of_rule",
    ).filter("first_of_rule")
    pattern_counts = aggregate(
        net_deltas,
        ["rule_pos"],
        patterns="count_if(rule_pos IS NULL)",
        extra_patterns="count_if(usual + net > 0) - count_if(usual > 0)",
    )
    # This window holds only one row per rule, plus one for the full chain.
    return (
        base_rules.select("rule_pos", "rule_name")
        .join(pattern_counts, "rule_pos", "full")
        .fillna(0, ["patterns", "extra_patterns"])
        .selectExpr(
            "rule_pos",
            "rule_name",
            "sum(patterns) OVER () + extra_patterns AS unique_without",
            "extra_patterns",
        )
        .filter("rule_pos IS NOT NULL")
    )


def preview_change_impact(
    events: DataFrame, rules: Sequence[Rule], candidate: Rule, state: DataFrame
) -> DataFrame:
    """Preview the effect of appending ``candidate`` to the base rules.

    Returns one row per pattern that would receive events from another pattern, with the number of
    current patterns that merge into it and whether it would trigger a new-pattern alert.
    """
    candidate.checked()

    def rewrite_before_and_after(batches: Batches) -> Batches:
        current_chain = compile_chain(rules)
        candidate_chain = compile_chain([candidate])
        for batch in batches:
            old = rewrite(batch["message"], current_chain).texts
            new = rewrite(old, candidate_chain).texts
            yield pa.record_batch(
                [*map(collapse_white_space, (old, new))], ["old", "new"]
            )

    texts = events.select("message").mapInArrow(
        rewrite_before_and_after, "old string, new string"
    )
    pair_counts = aggregate(
        texts,
        [
            compute_fingerprint("new").alias("new_fingerprint"),
            truncate("new").alias("sanitized"),
            compute_fingerprint("old").alias("old_fingerprint"),
        ],
        events="count(*)",
    )
    affected = aggregate(
        pair_counts,
        ["new_fingerprint", "sanitized"],
        events="sum(events)",
        changed="sum(if(old_fingerprint != new_fingerprint, events, 0))",
        old_fingerprints="count(*)",
    ).filter("changed > 0")
    known = state.selectExpr("fingerprint AS new_fingerprint", "false AS would_alert")
    return affected.join(known, "new_fingerprint", "left").fillna(True, ["would_alert"])


def _build_ablation_batch(
    rewritten: pa.Array, left_out: int | None, matched: list[list[int]]
) -> pa.RecordBatch:
    """Build a batch of texts rewritten without the rule at ``left_out`` (None for the full chain).

    Each text adds one message to its pattern. Omitting a rule at one of its ``matched`` positions
    subtracts that message again.
    """
    return pa.record_batch(
        {
            "sanitized": collapse_white_space(rewritten),
            "left_out": pa.repeat(pa.scalar(left_out, pa.int64()), len(rewritten)),
            "matched": pa.array(matched, pa.list_(pa.int64())),
        }
    )
