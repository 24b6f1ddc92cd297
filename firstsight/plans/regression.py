"""Record a baseline of golden samples and regression-test rule changes against it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.rules import DEFAULT_RULES, Rule
from firstsight.operators import golden
from firstsight.operators.sanitize import Sanitizer
from firstsight.scale import aggregate, repartition_if_small
from firstsight.session import materialize
from firstsight.sources.exports import export_messages
from firstsight.sources.store import Changes, Snapshot, Store
from firstsight.sources.tables import Table

BASELINE = Table(
    "golden_baseline",
    "category string, slot int, export_id string, entry_pos int, message string,"
    " expected_fingerprint string, sanitized string, rules_applied array<string>",
    format="json",
)
BASELINE_COUNTS = Table("golden_counts", "category string, samples bigint")
MISMATCHES = Table(
    "golden_mismatches",
    "sample_id bigint, suite_id bigint, category string, expected_fingerprint string,"
    " actual_fingerprint string, sanitized string, rules_applied array<string>",
)
VERDICTS = Table(
    "golden_verdicts",
    "suite_id bigint, samples bigint, mismatches bigint, thin_categories array<string>,"
    " vpc_flow_fingerprints bigint, unauthorized_fingerprints bigint, passed boolean",
)


def record_baseline(
    store: Store,
    exports: DataFrame,
    base_rules: Sequence[Rule] = DEFAULT_RULES,
    seed: int = golden.DEFAULT_SEED,
) -> Snapshot:
    """Overwrite the JSON baseline with a new stratified sample and record counts per category."""
    samples = materialize(
        golden.draw_stratified_samples(
            export_messages(exports), Sanitizer(base_rules), seed
        )
    )
    counts = aggregate(samples, ["category"], samples="count(*)")
    return store.update(
        lambda _: Changes(replace={BASELINE: samples, BASELINE_COUNTS: counts})
    )


def read_baseline_suite(store: Store) -> DataFrame:
    """Read the store's baseline as a suite of golden samples."""
    snapshot = store.latest()
    if not snapshot.folders_of(BASELINE):
        raise FileNotFoundError(
            f"No golden baseline at {store.root}; record one first."
        )
    return snapshot.read(BASELINE).withColumns(
        {"sample_id": F.xxhash64("category", "slot"), "suite_id": F.expr("0L")}
    )


def run_regression_gate(
    store: Store, samples: DataFrame, base_rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Evaluate all suites with ``base_rules``, write mismatches and return per-suite results."""
    mismatches = materialize(
        golden.find_mismatches(repartition_if_small(samples), Sanitizer(base_rules))
    )
    results = {
        MISMATCHES: mismatches,
        VERDICTS: golden.evaluate_suites(samples, mismatches),
    }
    return store.update(lambda _: Changes(replace=results)).read(VERDICTS)


def all_suites_passed(suite_results: DataFrame) -> bool:
    """Return True if there is at least one suite and all suites passed."""
    return bool(suite_results.selectExpr("every(passed)").first()[0])
