"""Queries for sanitizing messages and measuring the impact of each rule and profile."""

from pyspark.sql import DataFrame, SparkSession

from firstsight.functions.rules import HEX_TOKEN_RULE, Rule
from firstsight.operators import profiles, rule_analysis
from firstsight.queries.dataset import Dataset
from firstsight.sources.tables import BASE_RULES, LOG_EVENTS, PROFILES, STATE


def sanitize_base(spark: SparkSession, folder: str) -> DataFrame:
    """Sanitize and fingerprint each event using only the base rules."""
    data = Dataset(spark, folder)
    sanitized = data.base_sanitizer().apply(data.events())
    return sanitized.select("event_id", "sanitized", "fingerprint", "rules_applied")


def sanitize_by_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sanitize each event using its log group's profile. Invalid rules are logged and skipped."""
    data = Dataset(spark, folder)
    profiles.log_invalid_rules(data.read(PROFILES))
    sanitized = data.stream_sanitizer().apply(data.events())
    return sanitized.select(
        "event_id", "rule_version", "sanitized", "fingerprint", "rules_applied"
    )


def profile_rules_load(spark: SparkSession, folder: str) -> DataFrame:
    """List every custom rule with its validation status and skip reason, if any."""
    rules = profiles.custom_rules(Dataset(spark, folder).read(PROFILES))
    return rules.drop("pattern", "replacement")


def effective_rule_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordered rules that apply to each active log group."""
    data = Dataset(spark, folder)
    return profiles.resolve_rule_chains(
        data.read(LOG_EVENTS), data.read(PROFILES), data.base_rules
    )


def rule_solo_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each base rule in isolation and report what it masks in each event."""
    data = Dataset(spark, folder)
    return rule_analysis.apply_rules_independently(data.events(), data.base_rules)


def rule_hit_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count the exported messages affected by each base rule."""
    data = Dataset(spark, folder)
    sanitized = data.base_sanitizer().apply(data.export_messages())
    return rule_analysis.compute_hit_frequency(sanitized, data.base_rules)


def rule_shadowing(spark: SparkSession, folder: str) -> DataFrame:
    """Find order-dependent matches that earlier rules shadow or introduce."""
    data = Dataset(spark, folder)
    return rule_analysis.analyze_shadowing(
        data.export_messages(), data.read(BASE_RULES)
    )


def rule_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each base rule's impact by the patterns that would appear if it were removed."""
    data = Dataset(spark, folder)
    return rule_analysis.run_ablation(data.export_messages(), data.read(BASE_RULES))


def rule_change_impact(
    spark: SparkSession, folder: str, candidate: Rule = HEX_TOKEN_RULE
) -> DataFrame:
    """Preview the fingerprints a candidate base rule would create and which of them would alert."""
    data = Dataset(spark, folder)
    return rule_analysis.preview_change_impact(
        data.events(), data.base_rules, candidate, data.read(STATE)
    )


def custom_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count each custom rule's hits in its stream to identify unused rules."""
    data = Dataset(spark, folder)
    return profiles.count_custom_rule_hits(data.events(), data.read(PROFILES))


def profile_compression_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each log group's pattern count with and without its profile."""
    data = Dataset(spark, folder)
    counts = profiles.compare_pattern_counts(
        data.events(), data.base_sanitizer(), data.stream_sanitizer()
    )
    return counts.selectExpr(
        "log_group",
        "has_profile",
        "events",
        "patterns_before AS base_patterns",
        "patterns_after AS stream_patterns",
        "events / patterns_after AS compression_ratio",
    )
