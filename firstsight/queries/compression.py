"""Queries for log-to-pattern compression ratios and the most frequent patterns."""

from pyspark.sql import DataFrame, SparkSession

from firstsight.functions.categories import categorize_message
from firstsight.operators import compression
from firstsight.operators.filters import drop_excluded
from firstsight.plans import reports
from firstsight.queries.dataset import Dataset
from firstsight.session import materialize
from firstsight.sources.tables import DEPLOYMENTS, LOG_EXPORTS


def compression_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary row of the compression report for the exported log files."""
    data = Dataset(spark, folder)
    snapshot = reports.write_compression_report(
        data.store(), data.scan(LOG_EXPORTS), data.base_rules
    )
    return snapshot.read(reports.SUMMARY)


def fingerprint_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pattern in the exports with its count, percentage and first three messages."""
    return compression.build_pattern_catalog(
        materialize(_sanitize_exports(Dataset(spark, folder)))
    )


def top_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent patterns in the exports, with truncated examples."""
    truncated = compression.truncate_for_display(
        _sanitize_exports(Dataset(spark, folder))
    )
    return compression.top_patterns(materialize(truncated))


def top_fingerprints_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent patterns per log group, after applying exclusions."""
    data = Dataset(spark, folder)
    fingerprinted = data.stream_sanitizer().apply(drop_excluded(data.events()))
    return compression.top_patterns_per_group(fingerprinted)


def compression_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute compression per day and release, flagging spikes in pattern cardinality."""
    data = Dataset(spark, folder)
    fingerprinted = data.base_sanitizer().apply(data.events())
    return compression.detect_pattern_explosions(fingerprinted, data.read(DEPLOYMENTS))


def category_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Compute compression per source category to show where the base rules normalize poorly."""
    data = Dataset(spark, folder)
    messages = data.export_messages().withColumn(
        "category", categorize_message("message")
    )
    return compression.compute_compression_stats(
        data.base_sanitizer().apply(messages), ["category"]
    )


def approx_daily_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct pattern counts using mergeable sketches."""
    data = Dataset(spark, folder)
    sketches = compression.build_daily_sketches(
        data.base_sanitizer().apply(data.events())
    )
    return compression.estimate_compression(sketches)


def approx_heavy_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters (patterns with at least 1% of events) without counting rare patterns."""
    data = Dataset(spark, folder)
    return compression.find_heavy_hitters(data.base_sanitizer().apply(data.events()))


def _sanitize_exports(data: Dataset) -> DataFrame:
    sanitized = data.base_sanitizer().apply(data.export_messages())
    return sanitized.select(
        "export_id", "entry_pos", "message", "sanitized", "fingerprint"
    )
