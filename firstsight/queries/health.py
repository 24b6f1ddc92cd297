"""Queries for handler health metrics and alarms."""

from pyspark.sql import DataFrame, SparkSession

from firstsight.operators import alarms
from firstsight.queries.dataset import Dataset
from firstsight.sources.tables import DEPLOYMENTS, INVOCATIONS


def error_alarm_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the notifications sent when a handler's error alarm fires or clears."""
    return alarms.error_transitions(Dataset(spark, folder).read(INVOCATIONS))


def error_rate_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Find five-minute windows in which more than 5% of a handler's live invocations failed."""
    return alarms.high_error_rates(Dataset(spark, folder).read(INVOCATIONS))


def duration_p99_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Find windows in which the fingerprinter's p99 duration reached ten seconds twice in a row."""
    return alarms.slow_windows(Dataset(spark, folder).read(INVOCATIONS))


def approx_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate hourly median and p99 handler durations for a dashboard."""
    return alarms.hourly_percentiles(Dataset(spark, folder).read(INVOCATIONS))


def dead_letter_depth_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which an environment's dead-letter queue was not empty."""
    return alarms.backlog_periods(Dataset(spark, folder).read(INVOCATIONS))


def dead_letter_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report each dead-letter queue's backlog to help decide whether to replay it."""
    return alarms.pending_dead_letters(Dataset(spark, folder).read(INVOCATIONS))


def canary_rollback_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check if each deployment needs a rollback based on its first five minutes in production."""
    data = Dataset(spark, folder)
    return alarms.canary_verdicts(data.read(DEPLOYMENTS), data.read(INVOCATIONS))
