"""Commands for previewing, evaluating and regression-testing changes to the base rules."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from firstsight.cli import common
from firstsight.cli.common import (
    BASE_RULES_OPTION,
    INPUT_OPTION,
    OUTPUT_OPTION,
    STORE_OPTION,
    option,
)
from firstsight.functions.rules import DEFAULT_RULES
from firstsight.operators.compression import TOP_PATTERNS
from firstsight.operators.golden import DEFAULT_SEED
from firstsight.operators.profiles import build_rule_catalog
from firstsight.operators.sanitize import Sanitizer
from firstsight.plans import regression, reports
from firstsight.sources.exports import read_export_files
from firstsight.sources.store import Store
from firstsight.sources.suites import read_suite_files
from firstsight.sources.tables import GOLDEN_SAMPLES

command = common.CommandGroup()


@command(OUTPUT_OPTION)
def default_rules(spark: SparkSession, args: Namespace) -> None:
    """List the built-in base rules, or save them as a table to customize."""
    common.save_or_print(build_rule_catalog(spark, DEFAULT_RULES), args)


@command(option("message", "the log lines to try", nargs="+"), BASE_RULES_OPTION)
def sanitize(spark: SparkSession, args: Namespace) -> None:
    """Apply the base rules to the given log messages and print the results."""
    messages = spark.createDataFrame(
        [(message,) for message in args.message], "message string"
    )
    patterns = Sanitizer(common.resolve_base_rules(spark, args)).apply(messages)
    common.print_rows(
        patterns.select("sanitized", "fingerprint", "rules_applied"), vertical=True
    )


@command(
    INPUT_OPTION,
    STORE_OPTION,
    BASE_RULES_OPTION,
    option("--top", "number of top patterns", type=int, default=TOP_PATTERNS),
)
def compression_report(spark: SparkSession, args: Namespace) -> None:
    """Report the compression the base rules achieve on a folder of exported JSON log files."""
    exports = read_export_files(spark, args.input)
    rules = common.resolve_base_rules(spark, args)
    report = reports.write_compression_report(
        Store(spark, args.store), exports, rules, args.top
    )
    common.print_rows(report.read(reports.SUMMARY))
    common.print_rows(report.read(reports.TOP).orderBy("rank"), vertical=True)
    common.print_rows(report.read(reports.RULE_HITS).orderBy(F.desc("logs_affected")))


@command(
    INPUT_OPTION,
    STORE_OPTION,
    BASE_RULES_OPTION,
    option("--seed", "seed of the draw", type=int, default=DEFAULT_SEED),
)
def record_baseline(spark: SparkSession, args: Namespace) -> None:
    """Record a baseline of golden samples from a folder of exported JSON log files."""
    exports = read_export_files(spark, args.input)
    rules = common.resolve_base_rules(spark, args)
    snapshot = regression.record_baseline(
        Store(spark, args.store), exports, rules, args.seed
    )
    common.print_rows(snapshot.read(regression.BASELINE_COUNTS).orderBy("category"))


@command(
    STORE_OPTION,
    BASE_RULES_OPTION,
    option("--samples", "table of golden suites (default: the store's baseline)"),
    option(
        "--suite-files",
        "file or folder of suites as JSON arrays, instead of that table",
    ),
)
def regression_gate(spark: SparkSession, args: Namespace) -> int:
    """Check the base rules against golden samples; fail unless every suite passes."""
    store = Store(spark, args.store)
    if args.suite_files:
        samples = read_suite_files(spark, args.suite_files)
    elif args.samples:
        samples = GOLDEN_SAMPLES.read_existing(spark, args.samples)
    else:
        samples = regression.read_baseline_suite(store)
    results = regression.run_regression_gate(
        store, samples, common.resolve_base_rules(spark, args)
    )
    common.print_rows(results.orderBy("passed", "suite_id"))
    return 0 if regression.all_suites_passed(results) else 1
