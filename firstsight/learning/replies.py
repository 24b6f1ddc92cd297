"""Parse rules from language model replies and validate them against their cluster's samples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from firstsight.functions.rules import try_compile
from firstsight.functions.strict_json import integer_value, parse_object, string_value
from firstsight.functions.text import trim
from firstsight.learning.samples import CLUSTER_KEYS
from firstsight.scale import (
    aggregate,
    evaluate_once,
    top_n_per_group,
    lookup,
    repartition_if_small,
    with_row_number,
)
from firstsight.session import materialize

# Maximum number of proposal attempts before a cluster is left without a rule.
MAX_ATTEMPTS = 2

RULE_COLUMNS = ["rule_name", "pattern", "replacement", "flags"]
_REPLY_ORDER = ["replied_at", "reply_id"]


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace ``reply`` with its parsed rule columns, stripping any Markdown code fences.

    ``parsed`` is true if the reply is a single JSON object. Fields of the wrong JSON type are null.
    """
    without_opening_fence = F.regexp_replace(trim("reply"), r"\A(```json)?(```)?", "")
    json_text = trim(F.regexp_replace(without_opening_fence, r"```\z", ""))
    fields = ", ".join(f"{name} variant" for name in RULE_COLUMNS)
    columns = {
        "parsed": F.isnotnull("rule"),
        "rule_name": string_value("rule.rule_name"),
        "pattern": string_value("rule.pattern"),
        "replacement": string_value("rule.replacement"),
        "flags": integer_value("rule.flags", "int"),
    }
    parsed = evaluate_once(replies, "rule", parse_object(json_text, fields))
    return parsed.withColumns(columns).drop("reply", "rule")


def validate_replies(replies: DataFrame, members: DataFrame) -> DataFrame:
    """Parse the replies and add a ``verdict``, testing each pattern on all samples of its cluster.

    The verdict is ``unparsed``, ``incomplete``, ``bad_pattern``, ``matches_empty``, ``no_match`` or
    ``valid``. Patterns are deduplicated per cluster before testing.
    """
    rules = materialize(
        parse_replies(replies).withColumn(
            "on_empty", _match_patterns("pattern", "flags", F.lit(""))
        )
    )
    candidate_keys = [*CLUSTER_KEYS, "pattern", "flags"]
    candidates = rules.filter("NOT on_empty").select(*candidate_keys).distinct()
    candidate_samples = lookup(
        repartition_if_small(members), candidates, CLUSTER_KEYS, "pattern_id"
    )
    match_results = aggregate(
        candidate_samples.withColumn(
            "found", _match_patterns("pattern", "flags", "sample")
        ),
        candidate_keys,
        on_sample="some(found)",
    )
    verdict = F.expr(f"""CASE WHEN NOT parsed THEN 'unparsed'
                 WHEN {" OR ".join(f"{name} IS NULL" for name in RULE_COLUMNS)} THEN 'incomplete'
                 WHEN on_empty IS NULL THEN 'bad_pattern'
                 WHEN on_empty THEN 'matches_empty'
                 WHEN on_sample THEN 'valid'
                 ELSE 'no_match' END""")
    validated = lookup(
        rules, match_results, candidate_keys, "reply_id", "left"
    ).withColumn("verdict", verdict)
    return validated.drop("on_empty", "on_sample")


def review_replies(replies: DataFrame, members: DataFrame) -> DataFrame:
    """Return each reply's ``attempt`` number, verdict and whether it was accepted."""
    validated = validate_replies(
        with_row_number(replies, CLUSTER_KEYS, _REPLY_ORDER, "attempt"), members
    )
    # A cluster's eligible replies share a window partition; each ineligible reply gets its own.
    first_eligible = f"""attempt = min(attempt) OVER (
        PARTITION BY {", ".join(CLUSTER_KEYS)}, if(eligible, null, reply_id))"""
    return validated.selectExpr(
        "*", f"verdict = 'valid' AND attempt <= {MAX_ATTEMPTS} AS eligible"
    ).selectExpr(
        "reply_id",
        "int(attempt) AS attempt",
        "verdict",
        f"eligible AND {first_eligible} AS accepted",
    )


def select_accepted_rules(replies: DataFrame, members: DataFrame) -> DataFrame:
    """Return the first valid rule among each cluster's first two replies, with its ``reply_id``."""
    first_replies = top_n_per_group(
        replies, CLUSTER_KEYS, _REPLY_ORDER, MAX_ATTEMPTS, "attempt"
    )
    valid = validate_replies(first_replies, members).filter("verdict = 'valid'")
    accepted = top_n_per_group(valid, CLUSTER_KEYS, ["attempt"], 1, "choice")
    return accepted.select(*CLUSTER_KEYS, *RULE_COLUMNS, "reply_id")


@F.arrow_udf(BooleanType())
def _match_patterns(patterns: pa.Array, flags: pa.Array, texts: pa.Array) -> pa.Array:
    """Return whether each pattern matches within its text; null for missing or invalid patterns."""
    rules = list(zip(patterns.to_numpy(zero_copy_only=False), flags.to_pylist()))
    compiled = {
        rule: None if None in rule else try_compile(*rule) for rule in set(rules)
    }
    matches = [
        compiled[rule] and compiled[rule].search(text) is not None
        for rule, text in zip(rules, texts.to_numpy(zero_copy_only=False))
    ]
    return pa.array(matches, pa.bool_())
