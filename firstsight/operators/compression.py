"""Message-to-pattern compression ratios and pattern frequency statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstsight.functions.clock import utc_day
from firstsight.functions.text import truncate, truncate_with_ellipsis
from firstsight.operators.releases import with_release
from firstsight.scale import aggregate, top_n_per_group, salted_join
from firstsight.session import materialize

TOP_PATTERNS = 5
MAX_EXAMPLES = 3
DISPLAY_LENGTH = 120
# Fewer messages per pattern than this indicates that a variable value is no longer masked.
EXPLOSION_RATIO = 1.5

# Sketches of 2**16 registers have a standard error of 0.4%.
_SKETCH_BITS = 16
_EXPORT_ORDER = ["export_id", "entry_pos"]


def compute_compression_stats(
    fingerprinted: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute message count, exact distinct pattern count and their ratio, per group or overall.

    ``singletons`` counts patterns with a single message, and ``largest_pattern`` is the message
    count of the most frequent pattern.
    """
    return aggregate(
        aggregate(fingerprinted, [*keys, "fingerprint"], messages="count(*)"),
        keys,
        total_logs="coalesce(sum(messages), 0)",
        unique_fingerprints="count(*)",
        singletons="count_if(messages = 1)",
        largest_pattern="max(messages)",
        compression_ratio="try_divide(sum(messages), count(*))",
    )


def detect_pattern_explosions(
    fingerprinted: DataFrame, deployments: DataFrame, min_ratio: float = EXPLOSION_RATIO
) -> DataFrame:
    """Compute compression per UTC day and release, flagged ``exploded`` if below ``min_ratio``."""
    events = with_release(fingerprinted, deployments).withColumn(
        "day", utc_day("ingested_at")
    )
    ratios = compute_compression_stats(events, ["day", "release_id"]).drop(
        "singletons", "largest_pattern"
    )
    return ratios.withColumn("exploded", F.col("compression_ratio") < min_ratio)


def build_pattern_catalog(messages: DataFrame) -> DataFrame:
    """List each pattern in sanitized export messages with its count, share and first examples."""
    return (
        _compute_pattern_shares(messages)
        .drop("first")
        .join(_collect_examples(messages), "fingerprint")
    )


def truncate_for_display(fingerprinted: DataFrame) -> DataFrame:
    """Truncate texts to the display length plus one, so ``top_patterns`` can detect truncation."""
    columns = {
        name: truncate(name, DISPLAY_LENGTH + 1) for name in ("message", "sanitized")
    }
    return fingerprinted.withColumns(columns)


def top_patterns(messages: DataFrame, count: int = TOP_PATTERNS) -> DataFrame:
    """Return the most frequent patterns in sanitized export messages, truncated for display.

    Ties are broken by first occurrence. Examples are only collected for the top patterns.
    """
    order = [F.desc("occurrences"), "first"]
    top = _compute_pattern_shares(messages).orderBy(*order).limit(count)
    top = materialize(
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )
    examples = _collect_examples(
        salted_join(messages, top, ["fingerprint"], "left_semi")
    )
    return top.join(examples, "fingerprint").select(
        "rank",
        "fingerprint",
        "occurrences",
        "percent",
        truncate_with_ellipsis("sanitized", DISPLAY_LENGTH).alias("sanitized"),
        F.transform(
            "originals", lambda text: truncate_with_ellipsis(text, DISPLAY_LENGTH)
        ).alias("originals"),
    )


def top_patterns_per_group(
    fingerprinted: DataFrame, count: int = TOP_PATTERNS
) -> DataFrame:
    """Return each log group's most frequent patterns and their percentage of its events."""
    counts = materialize(
        aggregate(
            fingerprinted.withColumn("sanitized", truncate("sanitized")),
            ["log_group", "fingerprint"],
            occurrences="count(*)",
            first="min(struct(ingested_at, event_id))",
            sanitized="any_value(sanitized)",
        )
    )
    top = top_n_per_group(
        counts, ["log_group"], [F.desc("occurrences"), "first"], count, "rank"
    )
    totals = aggregate(counts, ["log_group"], events="sum(occurrences)")
    return top.join(totals, "log_group").selectExpr(
        "log_group",
        "rank",
        "fingerprint",
        "occurrences",
        "100D * occurrences / events AS percent",
        "sanitized",
    )


def build_daily_sketches(fingerprinted: DataFrame) -> DataFrame:
    """Compute the event count and a persistable HyperLogLog sketch of patterns per UTC day."""
    return aggregate(
        fingerprinted,
        [utc_day("ingested_at").alias("day")],
        total_logs="count(*)",
        sketch=f"hll_sketch_agg(fingerprint, {_SKETCH_BITS})",
    )


def estimate_compression(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct pattern counts using only the daily sketches."""
    return sketches.selectExpr(
        "day",
        "total_logs",
        "hll_sketch_estimate(sketch) AS approx_unique",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY day)) AS approx_unique_to_date",
    ).selectExpr("*", "total_logs / approx_unique AS approx_ratio")


def find_heavy_hitters(fingerprinted: DataFrame, share: float = 0.01) -> DataFrame:
    """Find patterns with at least ``share`` of all events, using a frequent-items sketch.

    Each task keeps a fixed number of counters, enough for an error below ``0.1 * share``. No heavy
    hitter is missed, and no pattern below ``0.8 * share`` is reported.
    """
    cutoff = 0.9 * share
    num_candidates = math.ceil(1.25 / share)
    num_counters = math.ceil(100 / share)
    summary = aggregate(
        fingerprinted,
        [],
        total_logs="count(*)",
        top=f"approx_top_k(fingerprint, {num_candidates}, {num_counters})",
    )
    counts = summary.selectExpr(
        "inline(top) AS (fingerprint, approx_count)", "total_logs"
    )
    return counts.filter(F.col("approx_count") >= F.col("total_logs") * cutoff)


def _compute_pattern_shares(messages: DataFrame) -> DataFrame:
    counts = aggregate(
        messages,
        ["fingerprint"],
        occurrences="count(*)",
        first=f"min(struct({', '.join(_EXPORT_ORDER)}))",
    )
    total = messages.selectExpr("count(*)").scalar()
    return counts.withColumn("percent", F.expr("100D * occurrences") / total)


def _collect_examples(messages: DataFrame) -> DataFrame:
    earliest = top_n_per_group(
        messages, ["fingerprint"], _EXPORT_ORDER, MAX_EXAMPLES, "place"
    )
    return aggregate(
        earliest,
        ["fingerprint"],
        sanitized="any_value(sanitized)",
        originals="sort_array(collect_list(struct(place, message))).message",
    )
