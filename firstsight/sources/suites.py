"""Read golden suites from JSON files, such as those kept alongside the rules in version control."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.sources.files import Location

_SUITE_SCHEMA = (
    "array<struct<category string, message string, expected_fingerprint string>>"
)


def read_suite_files(spark: SparkSession, location: str) -> DataFrame:
    """Read golden samples from files that each contain one suite as a JSON array.

    Fails fast on malformed files, because silently skipping a suite would hide regressions.
    """
    Location(spark, location).require("golden suites")
    files = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    samples = files.select(
        F.xxhash64("_metadata.file_path").alias("suite_id"),
        F.posexplode(F.from_json("value", _SUITE_SCHEMA, {"mode": "FAILFAST"})).alias(
            "place", "sample"
        ),
    )
    return samples.selectExpr(
        "xxhash64(suite_id, place) AS sample_id", "suite_id", "sample.*"
    )
