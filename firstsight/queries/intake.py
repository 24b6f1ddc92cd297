"""Queries for reading, decoding and filtering logs."""

from pyspark.sql import DataFrame, SparkSession

from firstsight.functions.categories import categorize_message
from firstsight.operators import filters
from firstsight.operators.releases import with_release
from firstsight.plans import ingest, reports
from firstsight.queries.dataset import Dataset
from firstsight.sources.envelopes import decode_envelopes
from firstsight.sources.events import convert_event_timestamps
from firstsight.sources.tables import (
    DEPLOYMENTS,
    LOG_ENVELOPES,
    LOG_EVENTS,
    LOG_EXPORTS,
)


def ingest_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest subscription deliveries and return the log events forwarded after exclusions."""
    data = Dataset(spark, folder)
    snapshot = ingest.ingest(
        data.store(), data.scan(LOG_ENVELOPES), data.batch(LOG_ENVELOPES)
    )
    return snapshot.read(ingest.FORWARDED_EVENTS).drop("received_at")


def envelope_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deliveries that cannot be decoded and the stage at which each failed."""
    data = Dataset(spark, folder)
    snapshot = ingest.quarantine(
        data.store(), data.scan(LOG_ENVELOPES), data.batch(LOG_ENVELOPES)
    )
    return snapshot.read(ingest.DEAD_DELIVERIES).drop("payload")


def ingest_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count deliveries and received, forwarded and excluded events per log group."""
    return filters.compute_ingest_counters(
        decode_envelopes(Dataset(spark, folder).scan(LOG_ENVELOPES))
    )


def export_messages_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported log files into one row per message, quarantining unreadable files."""
    data = Dataset(spark, folder)
    return reports.read_messages(data.store(), data.scan(LOG_EXPORTS))


def events_read_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log events that have a message, with times converted to timestamps."""
    return convert_event_timestamps(Dataset(spark, folder).read(LOG_EVENTS))


def subscription_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON log events that match the error subscription filter."""
    errors = filters.filter_subscription_errors(Dataset(spark, folder).scan(LOG_EVENTS))
    return errors.select("event_id", "log_group", "error_text")


def exclusions_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Count the events filtered out by each exclusion phrase while its deployment was active."""
    data = Dataset(spark, folder)
    return filters.count_exclusion_matches(data.events(), data.read(DEPLOYMENTS))


def release_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each log event to the deployment and release that were active when it arrived."""
    data = Dataset(spark, folder)
    attributed = with_release(data.read(LOG_EVENTS), data.read(DEPLOYMENTS))
    return attributed.select("event_id", "deploy_id", "release_id")


def message_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source category of each exported message."""
    messages = Dataset(spark, folder).export_messages()
    return messages.select(
        "export_id", "entry_pos", categorize_message("message").alias("category")
    )
