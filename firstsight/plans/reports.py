"""Build the compression report from exported log files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firstsight.functions.rules import DEFAULT_RULES, Rule
from firstsight.operators.compression import (
    TOP_PATTERNS,
    compute_compression_stats,
    truncate_for_display,
    top_patterns,
)
from firstsight.operators.rule_analysis import compute_hit_frequency
from firstsight.operators.sanitize import Sanitizer
from firstsight.session import materialize
from firstsight.sources.exports import (
    get_export_messages,
    parse_exports,
    get_malformed_exports,
)
from firstsight.sources.store import Changes, Snapshot, Store
from firstsight.sources.tables import Table

SUMMARY = Table(
    "compression_summary",
    "total_logs bigint, unique_fingerprints bigint, compression_ratio double,"
    " unreadable_files bigint",
)
TOP = Table(
    "top_patterns",
    "rank int, fingerprint string, occurrences bigint, percent double, sanitized string,"
    " originals array<string>",
)
RULE_HITS = Table(
    "rule_hits",
    "rule_pos bigint, rule_name string, logs_affected bigint, percent double",
)
UNREADABLE_EXPORTS = Table("unreadable_exports", "export_id string, body string")


def write_compression_report(
    store: Store,
    exports: DataFrame,
    base_rules: Sequence[Rule] = DEFAULT_RULES,
    top: int = TOP_PATTERNS,
) -> Snapshot:
    """Write the totals, the ``top`` patterns and rule hit rates, scanning the exports once."""
    sanitized = (
        Sanitizer(base_rules).apply(parse_exports(exports)).drop("rules_applied")
    )
    truncated = materialize(truncate_for_display(sanitized))
    messages = get_export_messages(truncated)
    malformed_exports = get_malformed_exports(truncated)
    malformed_count = malformed_exports.selectExpr("count(*)").scalar()
    report = {
        SUMMARY: compute_compression_stats(messages).withColumn(
            "unreadable_files", malformed_count
        ),
        TOP: top_patterns(messages, top),
        RULE_HITS: compute_hit_frequency(messages, base_rules),
        UNREADABLE_EXPORTS: malformed_exports,
    }
    return store.update(lambda _: Changes(replace=report))


def read_messages(store: Store, exports: DataFrame) -> DataFrame:
    """Return the exported messages and record malformed exports so they can be re-exported."""
    parsed = materialize(parse_exports(exports))
    store.update(
        lambda _: Changes(replace={UNREADABLE_EXPORTS: get_malformed_exports(parsed)})
    )
    return get_export_messages(parsed)
