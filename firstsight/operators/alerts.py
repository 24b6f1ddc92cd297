"""Alerts for patterns that are seen for the first time."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.session import materialize

logger = logging.getLogger(__name__)

ALERT_TYPE = "NEW_ERROR_FINGERPRINT"
ALERT_TEXT_LENGTH = 512

# Takes fingerprint and untruncated sanitized_message; returns fingerprint plus enrichment columns.
Enricher = Callable[[DataFrame], DataFrame]


def build_alerts(
    new_sightings: DataFrame, enrichers: Sequence[Enricher] = ()
) -> DataFrame:
    """Build one alert per new sighting, with a ready-to-send ``subject`` and JSON ``body``."""
    alerts = enrich(new_sightings, enrichers).selectExpr(
        "fingerprint",
        f"'{ALERT_TYPE}' AS alert_type",
        "release_id",
        "concat('[', release_id, '] New Error Pattern Detected') AS subject",
        f"left(sanitized_message, {ALERT_TEXT_LENGTH}) AS sanitized_pattern",
        f"left(sample_message, {ALERT_TEXT_LENGTH}) AS sample_message",
        "rules_applied",
        "ai_enrichment",
        "first_seen",
        "log_group",
        "occurrences",
    )
    return alerts.selectExpr(
        "*",
        """to_json(struct(alert_type, release_id, fingerprint, sanitized_pattern, sample_message,
                          rules_applied, ai_enrichment)) AS body""",
    )


def enrich(patterns: DataFrame, enrichers: Sequence[Enricher]) -> DataFrame:
    """Add an ``ai_enrichment`` map of the non-null columns returned by the enrichers.

    Each enricher runs as a separate job on the untruncated ``sanitized`` text. Every pattern is
    returned exactly once, even if an enricher fails, drops rows or duplicates them.
    """
    if enrichers:
        patterns = materialize(patterns)
    enriched = patterns.selectExpr(
        "*", "cast(map() AS map<string, string>) AS ai_enrichment"
    )
    for enricher in enrichers:
        messages = patterns.selectExpr("fingerprint", "sanitized AS sanitized_message")
        try:
            enrichments = materialize(_to_enrichment_map(enricher(messages)))
        except Exception:
            logger.exception(
                "An enricher failed; the alerts go out without its fields."
            )
            continue
        merge_expr = """map_zip_with(ai_enrichment, coalesce(found, map()),
                                   (key, earlier, later) -> coalesce(later, earlier))"""
        enriched = (
            enriched.join(enrichments, "fingerprint", "left")
            .withColumn("ai_enrichment", F.expr(merge_expr))
            .drop("found")
        )
    return enriched


def _to_enrichment_map(df: DataFrame) -> DataFrame:
    names = [name for name in df.columns if name != "fingerprint"]
    values = F.array(*(df[name].cast("string") for name in names))
    non_null_map = F.map_filter(
        F.map_from_arrays(F.lit(names), values), lambda _, v: v.isNotNull()
    )
    return df.dropDuplicates(["fingerprint"]).select(
        "fingerprint", non_null_map.alias("found")
    )
