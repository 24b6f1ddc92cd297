"""Golden samples: messages with expected fingerprints, used to regression-test rule changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstsight.functions.categories import OTHER, categorize_message
from firstsight.functions.text import truncate
from firstsight.operators.sanitize import Sanitizer
from firstsight.scale import aggregate, top_n_per_group

SUITE_SIZE = 50
DEFAULT_SEED = 42
BASELINE_TEXT_LENGTH = 300
MISMATCH_TEXT_LENGTH = 200

# Samples drawn per category.
CATEGORY_QUOTAS = {
    "vpc_flow": 6,
    "unauthorized": 5,
    "mimecast": 7,
    "api_error": 4,
    "o365": 5,
    "timestamp_parse": 5,
    "dns": 5,
    "mssql": 2,
    "ms_auth": 7,
    "generic": 4,
}

# Categories that a suite must cover, and the minimum sample count for each.
REQUIRED_CATEGORIES = (
    "vpc_flow",
    "unauthorized",
    "mimecast",
    "api_error",
    "timestamp_parse",
    "dns",
    "ms_auth",
)
MIN_SAMPLES = 2

# Maximum number of distinct fingerprints allowed among the samples of these categories.
MAX_FINGERPRINTS = {"vpc_flow": 3, "unauthorized": 1}


def draw_stratified_samples(
    messages: DataFrame, sanitizer: Sanitizer, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a suite from export messages by category quota, filling the remainder from "other".

    Entries are ordered by a seeded hash of their export ID and position, so sampling is uniform and
    independent of row order. Only the sampled messages are sanitized.
    """
    candidates = messages.filter(
        "source_key = '@message' AND message != ''"
    ).withColumns(
        {
            "category": categorize_message("message"),
            "lot": F.xxhash64(F.lit(seed), "export_id", "entry_pos"),
        }
    )
    order = ["lot", "export_id", "entry_pos"]
    ranked = top_n_per_group(candidates, ["category"], order, SUITE_SIZE, "slot")
    within_quota = ranked.filter(
        F.col("slot") <= _lookup_by_category(CATEGORY_QUOTAS | {OTHER: SUITE_SIZE})
    )
    sampled = within_quota.orderBy(F.col("category") == OTHER, "slot").limit(SUITE_SIZE)
    return sanitizer.apply(sampled).select(
        "category",
        "slot",
        "export_id",
        "entry_pos",
        "message",
        F.col("fingerprint").alias("expected_fingerprint"),
        truncate("sanitized", BASELINE_TEXT_LENGTH).alias("sanitized"),
        "rules_applied",
    )


def find_mismatches(samples: DataFrame, sanitizer: Sanitizer) -> DataFrame:
    """Return samples whose fingerprint changed, or that lack a message or expected fingerprint."""
    mismatches = sanitizer.apply(samples).filter(
        "(fingerprint = expected_fingerprint) IS NOT TRUE"
    )
    return mismatches.select(
        "sample_id",
        "suite_id",
        "category",
        "expected_fingerprint",
        F.col("fingerprint").alias("actual_fingerprint"),
        truncate("sanitized", MISMATCH_TEXT_LENGTH).alias("sanitized"),
        "rules_applied",
    )


def check_categories(samples: DataFrame) -> DataFrame:
    """Check sample coverage and distinct fingerprint limits per suite and required category."""
    suites = samples.select("suite_id").distinct()
    required = suites.withColumn(
        "category", F.explode(F.lit(list(REQUIRED_CATEGORIES)))
    )
    counts = aggregate(
        samples,
        ["suite_id", "category"],
        samples="count(*)",
        fingerprints="count(DISTINCT expected_fingerprint)",
    )
    exceeds_limit = F.col("fingerprints") > _lookup_by_category(MAX_FINGERPRINTS)
    return (
        required.join(counts, ["suite_id", "category"], "left")
        .fillna(0, ["samples", "fingerprints"])
        .select(
            "suite_id",
            "category",
            "samples",
            (F.col("samples") >= MIN_SAMPLES).alias("covered"),
            "fingerprints",
            exceeds_limit.eqNullSafe(True).alias("fragmented"),
        )
    )


def evaluate_suites(samples: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Mark a suite ``passed`` if it is full-size, has no mismatches and passes category checks."""
    suite_sizes = aggregate(samples, ["suite_id"], samples="count(*)")
    mismatch_counts = aggregate(mismatches, ["suite_id"], mismatches="count(*)")
    fingerprint_aggs = {
        f"{category}_fingerprints": f"sum(if(category = '{category}', fingerprints, 0))"
        for category in MAX_FINGERPRINTS
    }
    category_checks = aggregate(
        check_categories(samples),
        ["suite_id"],
        thin_categories="sort_array(collect_list(if(covered, null, category)))",
        **fingerprint_aggs,
        sound="every(covered AND NOT fragmented)",
    )
    return (
        suite_sizes.join(mismatch_counts, "suite_id", "left")
        .fillna(0, ["mismatches"])
        .join(category_checks, "suite_id")
        .withColumn(
            "passed", F.expr(f"samples = {SUITE_SIZE} AND mismatches = 0 AND sound")
        )
        .drop("sound")
    )


def _lookup_by_category(mapping: dict[str, int]) -> Column:
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup_map, "category")
