"""Stream profiles: per-log-group custom rules that are applied before the base rules."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from firstsight.functions.rules import USABLE, Rule
from firstsight.functions.text import null_to_empty
from firstsight.operators.sanitize import Sanitizer
from firstsight.scale import aggregate, evaluate_once, salted_join
from firstsight.session import materialize
from firstsight.sources.tables import BASE_RULES

logger = logging.getLogger(__name__)


def custom_rules(profiles: DataFrame) -> DataFrame:
    """Return one row per custom rule, with its validation result in ``verdict``."""
    exploded = profiles.selectExpr(
        "stream_id", "posexplode(custom_rules) AS (rule_pos, rule)"
    )
    return evaluate_once(exploded, "verdict", _validate_rules("rule")).selectExpr(
        "stream_id",
        "rule_pos",
        "coalesce(rule.name, rule.rule_name) AS rule_name",
        "rule.pattern",
        "rule.replacement",
        "coalesce(rule.flags, 0) AS flags",
        "verdict",
    )


def log_invalid_rules(profiles: DataFrame) -> None:
    """Log the custom rules that sanitization skips, with one warning per reason."""
    skipped = aggregate(
        custom_rules(profiles).filter(F.col("verdict") != USABLE),
        ["verdict"],
        rules="count(*)",
        example="min(struct(stream_id, rule_pos))",
    )
    for reason, count, (stream_id, pos) in skipped.collect():
        logger.warning(
            "Skipping %d custom rules as %s, such as rule %d of %s",
            count,
            reason,
            pos,
            stream_id,
        )


def build_rule_catalog(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Convert a rule chain to a DataFrame with the schema of the base rule table."""
    return spark.range(1, numPartitions=1).select(F.inline(_rules_to_array(rules)))


def resolve_rule_chains(
    events: DataFrame, profiles: DataFrame, base_rules: Sequence[Rule]
) -> DataFrame:
    """Return the ordered rule chain that applies to each log group in ``events``."""
    valid_rules = aggregate(
        custom_rules(profiles).filter(F.col("verdict") == USABLE),
        ["stream_id"],
        custom="sort_array(collect_list(struct(rule_pos, rule_name, pattern, replacement, flags)))",
    )
    log_groups = events.select(null_to_empty("log_group").alias("stream_id")).distinct()
    chains = (
        log_groups.join(profiles.drop("custom_rules"), "stream_id", "left")
        .join(valid_rules, "stream_id", "left")
        .withColumns(
            {
                "custom": F.coalesce("custom", F.array()),
                "base": _rules_to_array(base_rules),
            }
        )
    )
    steps = chains.selectExpr(
        "*",
        "posexplode(concat(custom, if(NOT base_rules_enabled, array(), base))) AS (step, rule)",
    )
    return steps.selectExpr(
        "stream_id AS log_group",
        "step",
        "if(step < size(custom), 'custom', 'base') AS origin",
        "rule.rule_name",
        "rule.pattern",
        "rule.replacement",
        "coalesce(rule_version, 0) AS rule_version",
    )


def count_custom_rule_hits(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each valid custom rule, count its stream's events and those it matches in the chain."""
    sanitized = Sanitizer((), profiles).apply(events).filter("has_profile")
    # Sentinel position -1 counts the event itself, so one pass counts both events and hits.
    counts = aggregate(
        sanitized.selectExpr(
            "log_group AS stream_id",
            "explode(array_append(rule_positions, -1L)) AS rule_pos",
        ),
        ["stream_id", "rule_pos"],
        events="count(*)",
    )
    counts_by_stream = aggregate(
        counts,
        ["stream_id"],
        events="map_from_entries(collect_list(struct(rule_pos, events)))",
    )
    valid_rules = custom_rules(profiles).filter(F.col("verdict") == USABLE)
    return valid_rules.join(counts_by_stream, "stream_id", "left").selectExpr(
        "stream_id",
        "rule_pos",
        "rule_name",
        "coalesce(events[-1], 0) AS stream_events",
        "coalesce(events[rule_pos], 0) AS hits",
    )


def compare_pattern_counts(
    events: DataFrame, before: Sanitizer, after: Sanitizer
) -> DataFrame:
    """Return each log group's event count and exact pattern counts under two rule sets.

    The rule sets may only differ for log groups that have a profile in ``after``. All other groups
    are sanitized once.
    """
    after_df = after.apply(events).selectExpr(
        "log_group", "has_profile AS differs", "fingerprint AS after", "message"
    )
    compared = before.apply(after_df, F.expr("if(differs, message, null)")).selectExpr(
        "log_group",
        "differs AS has_profile",
        "coalesce(fingerprint, after) AS before",
        "after",
    )
    pair_counts = aggregate(compared, compared.columns, events="count(*)")
    return aggregate(
        pair_counts,
        ["log_group", "has_profile"],
        events="sum(events)",
        patterns_before="count(DISTINCT before)",
        patterns_after="count(DISTINCT after)",
    )


def extend_profiles(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Return all profiles with ``rules`` merged in and the number of new rules in ``rules_added``.

    Rules are appended in ``cluster_id`` order and retain that id. A rule is skipped if the profile
    or an earlier cluster already uses its name, so the merge is idempotent. A profile that gains
    rules has its version incremented, and a profile is created for any stream that lacks one.
    """
    existing_names = profiles.selectExpr(
        "stream_id",
        "explode(transform(custom_rules, r -> coalesce(r.name, r.rule_name))) AS rule_name",
    )
    deduplicated = aggregate(
        rules,
        ["stream_id", "rule_name"],
        first="""min(struct(cluster_id, struct(string(null) AS name, rule_name, pattern,
                                               replacement, flags, cluster_id) AS rule))""",
    )
    additions = aggregate(
        deduplicated.join(existing_names, ["stream_id", "rule_name"], "left_anti"),
        ["stream_id"],
        added="sort_array(collect_list(first)).rule",
    )
    return additions.join(profiles, "stream_id", "full").selectExpr(
        "stream_id",
        "concat(coalesce(custom_rules, array()), coalesce(added, array())) AS custom_rules",
        "coalesce(base_rules_enabled, true) AS base_rules_enabled",
        "coalesce(rule_version, 0) + int(added IS NOT NULL) AS rule_version",
        "coalesce(array_size(added), 0) AS rules_added",
    )


def compute_rule_gain(
    events: DataFrame, profiles: DataFrame, base_rules: Sequence[Rule], rules: DataFrame
) -> DataFrame:
    """Return pattern counts before and after adding ``rules``, for each stream that gains any."""
    extended = materialize(extend_profiles(profiles, rules).filter("rules_added > 0"))
    additions = extended.selectExpr("stream_id AS log_group", "rules_added")
    counts = compare_pattern_counts(
        salted_join(
            events.select("log_group", "message"), additions, ["log_group"], "left_semi"
        ),
        Sanitizer(base_rules, profiles),
        Sanitizer(base_rules, extended),
    )
    report = additions.join(counts.drop("has_profile"), "log_group", "left").fillna(0)
    return report.withColumnRenamed("log_group", "stream_id")


@F.arrow_udf(StringType())
def _validate_rules(stored: pa.Array) -> pa.Array:
    return pa.array(
        [Rule.from_stored(rule).verdict() for rule in stored.to_pylist()], pa.string()
    )


def _rules_to_array(rules: Sequence[Rule]) -> Column:
    records = [
        {"rule_pos": rule.position, "rule_name": rule.name, **rule._asdict()}
        for rule in rules
    ]
    return F.from_json(
        F.lit(json.dumps(records)), f"array<struct<{BASE_RULES.schema}>>"
    )
