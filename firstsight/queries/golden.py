"""Queries for golden samples and the regression gate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.operators import golden
from firstsight.plans import regression
from firstsight.queries.dataset import Dataset
from firstsight.sources.tables import GOLDEN_SAMPLES, LOG_EXPORTS


def golden_samples_build(spark: SparkSession, folder: str) -> DataFrame:
    """Save a seeded, stratified sample of 50 exported messages as the baseline and read it back."""
    data = Dataset(spark, folder)
    snapshot = regression.record_baseline(
        data.store(), data.scan(LOG_EXPORTS), data.base_rules
    )
    return snapshot.read(regression.BASELINE).withColumn(
        "export_id", F.expr("bigint(export_id)")
    )


def golden_regression_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check the current base rules against each stored suite to decide if they can be released."""
    data = Dataset(spark, folder)
    return regression.run_regression_gate(
        data.store(), data.read(GOLDEN_SAMPLES), data.base_rules
    )


def golden_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the golden samples whose fingerprint has changed, with diagnostic details."""
    data = Dataset(spark, folder)
    return golden.find_mismatches(data.scan(GOLDEN_SAMPLES), data.base_sanitizer())


def golden_category_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each suite's required categories for coverage and sample deduplication."""
    return golden.check_categories(Dataset(spark, folder).read(GOLDEN_SAMPLES))
