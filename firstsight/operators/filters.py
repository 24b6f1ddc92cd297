"""Filter log lines before they reach the fingerprinter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstsight.functions.strict_json import parse_object, string_value
from firstsight.functions.text import contains_any, null_to_empty, trim
from firstsight.operators.releases import with_release
from firstsight.scale import aggregate, evaluate_once, salted_join

# Phrases identifying known, harmless errors that are excluded by default.
DEFAULT_EXCLUSIONS = "Unable to upload to API,friendly_reason:"


def parse_exclusion_phrases(exclusions: str) -> list[str]:
    """Split a comma-separated list into trimmed, non-empty phrases."""
    return list(filter(None, map(str.strip, exclusions.split(","))))


def is_excluded(message: Column | str, exclusions: str = DEFAULT_EXCLUSIONS) -> Column:
    """Check whether a message contains any of the comma-separated phrases, ignoring case."""
    return contains_any(
        F.lower(message), map(str.lower, parse_exclusion_phrases(exclusions))
    )


def drop_excluded(events: DataFrame, exclusions: str = DEFAULT_EXCLUSIONS) -> DataFrame:
    return events.filter(~is_excluded("message", exclusions))


def filter_subscription_errors(
    lines: DataFrame, exclusions: str = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """Keep JSON lines whose top-level ``message`` contains ERROR and no exclusion phrase.

    This mirrors the log subscription filter applied at the source, so matching is case-sensitive.
    The extracted field is added as ``error_text``.
    """
    json_lines = lines.filter(F.col("message").rlike(r"^\s*\{"))
    parsed = evaluate_once(
        json_lines, "line", parse_object("message", "message variant")
    )
    columns = {
        "log_group": null_to_empty("log_group"),
        "error_text": string_value("line.message"),
    }
    errors = parsed.withColumns(columns).drop("line")
    text = F.col("error_text")
    return errors.filter(
        text.contains("ERROR")
        & ~contains_any(text, parse_exclusion_phrases(exclusions))
    )


def compute_ingest_counters(
    envelopes: DataFrame, exclusions: str = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """Count valid deliveries and their total, forwarded and excluded entries per log group."""
    excluded_entries = F.filter(
        "entries", lambda entry: is_excluded(entry["message"], exclusions)
    )
    valid_envelopes = envelopes.filter("reason IS NULL").withColumn(
        "silenced", F.size(excluded_entries)
    )
    return aggregate(
        valid_envelopes,
        ["log_group"],
        deliveries="count(*)",
        total="sum(size(entries))",
        forwarded="sum(size(entries)) - sum(silenced)",
        excluded="sum(silenced)",
    )


def with_exclusion_flag(
    events: DataFrame,
    deployments: DataFrame,
    initial_exclusions: str = DEFAULT_EXCLUSIONS,
) -> DataFrame:
    """Add an ``excluded`` flag using the exclusions of the deployment active at ingestion time.

    Events ingested before the first deployment use ``initial_exclusions``.
    """
    release_events = with_release(events, deployments)
    joined = salted_join(
        release_events, _parse_deployment_exclusions(deployments), ["deploy_id"], "left"
    )
    has_match = F.expr(
        "exists(phrases, phrase -> contains(lower(message), phrase)) IS TRUE"
    )
    excluded = F.when(
        F.isnull("deploy_id"), is_excluded("message", initial_exclusions)
    ).otherwise(has_match)
    return joined.select(*events.columns, excluded.alias("excluded"))


def count_exclusion_matches(events: DataFrame, deployments: DataFrame) -> DataFrame:
    """Count the events each configured phrase excluded while its deployment was active.

    ``matched_alone`` counts the events that matched only that phrase.
    """
    phrases = _parse_deployment_exclusions(deployments)
    lowercased = with_release(events, deployments).selectExpr(
        "deploy_id", "lower(message) AS text"
    )
    match_counts = aggregate(
        salted_join(lowercased, phrases, ["deploy_id"]),
        [
            "deploy_id",
            "phrases",
            F.expr("filter(phrases, p -> contains(text, p)) AS found"),
        ],
        events="count(*)",
    )
    phrase_counts = match_counts.unionByName(
        phrases.selectExpr("*", "array() AS found", "0L AS events")
    ).withColumn("phrase", F.explode("phrases"))
    return aggregate(
        phrase_counts,
        ["deploy_id", "phrase"],
        events_seen="sum(events)",
        matched="sum(if(array_contains(found, phrase), events, 0))",
        matched_alone="sum(if(found = array(phrase), events, 0))",
    )


def _parse_deployment_exclusions(deployments: DataFrame) -> DataFrame:
    phrases = F.transform(
        F.split("exclude_patterns", ","), lambda phrase: F.lower(trim(phrase))
    )
    return deployments.select(
        "deploy_id", F.array_remove(F.array_distinct(phrases), "").alias("phrases")
    )
