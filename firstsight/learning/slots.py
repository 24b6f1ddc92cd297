"""Detect the variable parts of a cluster's messages and generate a rule that masks them.

A *slot* is a position in the messages, identified by a label (as in ``login=ann``) or else by the
preceding or following word. Detection uses only aggregations, so it scales to any cluster size.
"""

from __future__ import annotations

import hashlib
import re
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.learning.samples import CLUSTER_KEYS
from firstsight.scale import aggregate, evaluate_once

PLACEHOLDER = "<ID>"

# Token delimiters, as a character class body that works in both Java and Python regexes.
_DELIMITERS = r"""\s"',;<>(){}\[\]"""
_SEPARATOR = f"(?U)[{_DELIMITERS}][{_DELIMITERS}:=]*"
_TOKEN_CHARACTER = f"[^{_DELIMITERS}]"
_LABEL = r"^\W*\p{L}[\p{L}_]{2,}[=/]"
_FIXED_WORD = r"^\p{L}[\p{L}_.:=-]*$"
_RULE_FIELDS = ["rule_name", "pattern", "replacement"]


def find_variable_slots(samples: DataFrame) -> DataFrame:
    """Return slots with multiple values that occur in at least half of a cluster's distinct samples.

    ``low`` and ``high`` are the min and max values, so their common prefix is shared by all values.
    A slot is ``id_like`` if it has a label or every value contains a digit.
    """
    slot_keys = [*CLUSTER_KEYS, "distinct_before", "slot", "label", "before"]
    value_stats = aggregate(
        _extract_tokens_with_context(samples),
        [*slot_keys, "token"],
        samples="sum(samples)",
        least_after="min(after)",
        greatest_after="max(after)",
    )
    slots = aggregate(
        value_stats.filter("samples < distinct_before"),
        slot_keys,
        variants="count(*)",
        samples="sum(samples)",
        numeric=r"every(token RLIKE r'\d')",
        low="min(token)",
        high="max(token)",
        after="if(min(least_after) = max(greatest_after), min(least_after), '')",
    )
    return (
        slots.filter("variants > 1 AND 2 * samples >= distinct_before AND slot != ''")
        .withColumn("id_like", F.expr("numeric OR label != ''"))
        .filter("id_like OR before != '' OR after != ''")
    )


def build_slot_rules(slots: DataFrame) -> DataFrame:
    """Build one rule per cluster that masks its slots.

    Each slot occurs in at least half of the samples, so the number of slots collected per cluster
    is bounded by twice the number of tokens per sample.
    """
    slots_by_cluster = aggregate(
        slots,
        CLUSTER_KEYS,
        slots="collect_list(struct(id_like, numeric, before, low, high, after))",
    )
    rule_udf = F.arrow_udf(
        _generate_rules, ", ".join(f"{name} string" for name in _RULE_FIELDS)
    )
    rules = evaluate_once(slots_by_cluster, "rule", rule_udf("slots"))
    return rules.selectExpr(*CLUSTER_KEYS, "rule.*", "0 AS flags")


def _extract_tokens_with_context(samples: DataFrame) -> DataFrame:
    """Return each cluster's tokens with their ``label`` and the fixed text ``before`` and ``after``.

    Most tokens repeat across a cluster, so they are pre-aggregated into a ``samples`` count.
    """
    # Custom rules run on raw text, so placeholders in a sanitized sample cannot serve as anchors.
    text = F.regexp_replace("sample", r"<[\w-]+>", "<>")
    separators = F.regexp_extract_all(text, F.lit(_SEPARATOR), 0)
    tokenized = samples.withColumn("tokens", F.split(text, _SEPARATOR)).withColumns(
        {
            "words": F.transform(
                "tokens", lambda token: F.when(token.rlike(_FIXED_WORD), token)
            ),
            "gaps": F.transform(
                separators, lambda sep: F.when(~sep.contains("<>"), sep)
            ),
        }
    )
    # No part contains "<>", so it is a safe delimiter. Concatenating the parts into one string lets
    # array_distinct deduplicate by hashing instead of by pairwise comparison.
    contexts = tokenized.selectExpr(
        *CLUSTER_KEYS,
        "distinct_before",
        """explode(array_distinct(transform(tokens, (token, i) -> concat(
             coalesce(get(words, i - 1) || get(gaps, i - 1), ''), '<>', token, '<>',
             coalesce(get(gaps, i) || get(words, i + 1), ''))))) AS setting""",
    )
    context_counts = aggregate(contexts, contexts.columns, samples="count(*)")
    tokens = evaluate_once(
        context_counts, "parts", F.split("setting", "<>")
    ).selectExpr("*", "parts[0] AS before", "parts[1] AS token", "parts[2] AS after")
    tokens = evaluate_once(tokens, "label", F.regexp_extract("token", _LABEL, 0))
    return tokens.filter("token != label").withColumns(
        {
            "before": F.expr("if(label = '', before, '')"),
            "slot": F.expr("coalesce(nullif(label, ''), nullif(before, ''), after)"),
        }
    )


def _generate_rules(clusters: pa.Array) -> pa.Array:
    """Generate one rule per cluster, named after its pattern so relearning adds no duplicate."""
    rules = []
    for slots in clusters.to_pylist():
        preferred = [slot for slot in slots if slot["id_like"]] or slots
        branches = dict(sorted(map(_build_slot_pattern, preferred)))
        pattern = "|".join(branches)
        words = re.findall("[A-Z]{2,}", " ".join(branches.values()).upper())
        pattern_hash = hashlib.sha256(pattern.encode()).hexdigest()[:8].upper()
        groups = range(1, len(branches) + 1)
        backrefs = "".join(
            rf"\{group}" if group < 10 else rf"\g<{group}>" for group in groups
        )
        rules.append(
            ("_".join([*words, "ID", pattern_hash]), pattern, backrefs + PLACEHOLDER)
        )
    return pa.array(rules, pa.struct(dict.fromkeys(_RULE_FIELDS, pa.string())))


def _build_slot_pattern(slot: dict) -> tuple[str, str]:
    """Return a slot's regex and the fixed text before the value, which its only group captures."""
    prefix = _fixed_prefix(slot["low"], slot["high"])
    prefix_is_distinctive = re.search(r"[^\W\d]{3}", prefix)
    anchor = prefix if prefix_is_distinctive else slot["before"] + prefix

    if not anchor:
        boundary = f"(?<!{_TOKEN_CHARACTER})"
    else:
        boundary = r"\b" if re.match(r"\w", anchor) else ""
    needs_digit = slot["numeric"] and not prefix
    value = (
        rf"{_TOKEN_CHARACTER}*\d{_TOKEN_CHARACTER}*"
        if needs_digit
        else f"{_TOKEN_CHARACTER}+"
    )
    is_anchored = slot["id_like"] and (prefix_is_distinctive or slot["before"])
    lookahead = (
        f"(?={_escape_literal(slot['after'])})"
        if slot["after"] and not is_anchored
        else ""
    )
    return f"{boundary}({_escape_literal(anchor)}){value}{lookahead}", anchor


def _fixed_prefix(min_value: str, max_value: str) -> str:
    """Return the structural prefix, such as ``lease-`` or ``CASE``, ignoring coincidental overlap."""
    prefix = re.match(r"(?:.*\W)?", commonprefix([min_value, max_value])).group()
    letters = re.match(r"[^\W\d]{2,}(?=\d)", min_value[len(prefix) :])
    if letters and re.match(re.escape(prefix + letters.group()) + r"\d", max_value):
        return prefix + letters.group()
    return prefix


def _escape_literal(text: str) -> str:
    return r"\s+".join(map(re.escape, re.split(r"\s+", text)))
