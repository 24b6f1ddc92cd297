"""Commands for batch pattern detection and fingerprint state maintenance."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from firstsight.cli import common
from firstsight.cli.common import (
    BASE_RULES_OPTION,
    BATCH_ID_OPTION,
    EXCLUDE_OPTION,
    INPUT_OPTION,
    MODEL_OPTION,
    STORE_OPTION,
    option,
)
from firstsight.functions.rules import Rule
from firstsight.learning.summaries import language_model_summary_enricher
from firstsight.learning.triage import saved_model_enricher
from firstsight.operators.releases import UNKNOWN_RELEASE
from firstsight.plans import ingest, maintenance
from firstsight.plans.detection import Detector
from firstsight.sources import tables
from firstsight.sources.store import Store

ALERT_OUTPUT_OPTION = option("--output", "folder to copy the alerts to, as JSON lines")
DETECTOR_OPTIONS = (
    INPUT_OPTION,
    STORE_OPTION,
    EXCLUDE_OPTION,
    BASE_RULES_OPTION,
    MODEL_OPTION,
    option(
        "--triage-model", "saved model that adds a category and a severity to alerts"
    ),
    option("--deployments", "table of deployments, to find the release in force"),
    option(
        "--release", "the release, if there is no such table", default=UNKNOWN_RELEASE
    ),
    option(
        "--ttl-hours",
        "time to live of new patterns (default: for ever)",
        type=common.hours,
    ),
    option("--no-profiles", "ignore the streams' custom rules", action="store_true"),
    option("--no-capture", "do not queue new patterns for mining", action="store_true"),
)

command = common.CommandGroup()


def build_detector(spark: SparkSession, args: Namespace) -> Detector:
    enrichers = []
    if args.triage_model:
        enrichers.append(saved_model_enricher(args.triage_model))
    if args.model:
        enrichers.append(language_model_summary_enricher(args.model))
    return Detector(
        Store(spark, args.store),
        common.resolve_base_rules(spark, args),
        deployments=args.deployments,
        release_id=args.release,
        exclusions=args.exclude,
        use_profiles=not args.no_profiles,
        capture_patterns=not args.no_capture,
        enrichers=enrichers,
        time_to_live=args.ttl_hours,
    )


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


@command(
    STORE_OPTION,
    option("--state", "table of known fingerprints"),
    option("--profiles", "table of stream profiles"),
    option("--patterns", "table of captured patterns"),
)
def adopt(spark: SparkSession, args: Namespace) -> None:
    """Publish existing Parquet tables as a store's state, profiles or patterns."""
    table_paths = {
        tables.STATE: args.state,
        tables.PROFILES: args.profiles,
        tables.PATTERNS: args.patterns,
    }
    Store(spark, args.store).adopt(
        {table: path for table, path in table_paths.items() if path}
    )


@command(INPUT_OPTION, STORE_OPTION, BATCH_ID_OPTION, EXCLUDE_OPTION)
def ingest_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Decode deliveries into individual events and print the counts."""
    deliveries, batch = common.read_input_batch(spark, args, tables.LOG_ENVELOPES)
    snapshot = ingest.ingest(Store(spark, args.store), deliveries, batch, args.exclude)
    counters = snapshot.read(ingest.INGEST_COUNTERS).filter(
        F.col("batch") == batch.source
    )
    totals = [F.sum(name).alias(name) for name in ("total", "forwarded", "excluded")]
    common.print_rows(counters.agg(*totals))


@command(*DETECTOR_OPTIONS, BATCH_ID_OPTION, ALERT_OUTPUT_OPTION)
def detect(spark: SparkSession, args: Namespace) -> None:
    """Detect new patterns in a batch of deliveries."""
    deliveries, batch = common.read_input_batch(spark, args, tables.LOG_ENVELOPES)
    build_detector(spark, args).process_deliveries(deliveries, batch, args.output)


@command(*DETECTOR_OPTIONS, BATCH_ID_OPTION)
def detect_events(spark: SparkSession, args: Namespace) -> None:
    """Detect new patterns in a batch of individual log events."""
    events, batch = common.read_input_batch(spark, args, tables.LOG_EVENTS)
    build_detector(spark, args).process_events(events, batch)


@command(*DETECTOR_OPTIONS, BATCH_ID_OPTION)
def count_events(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of log events into the state without alerting."""
    events, batch = common.read_input_batch(spark, args, tables.LOG_EVENTS)
    build_detector(spark, args).count_only(events, batch)


@command(*DETECTOR_OPTIONS)
def replay_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Replay pending dead letters from a table of handler invocations."""
    invocations = tables.INVOCATIONS.read_existing(spark, args.input)
    build_detector(spark, args).replay_dead_letters(invocations)


@command(*DETECTOR_OPTIONS)
def rebuild_state(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the state from a full event history, replacing the current state."""
    build_detector(spark, args).rebuild_state(
        common.read_input_table(spark, args, tables.LOG_EVENTS)
    )


@command(
    STORE_OPTION,
    option("--clock", "ISO 8601 time (default: the latest sighting)", type=utc_time),
)
def expire_state(spark: SparkSession, args: Namespace) -> None:
    """Drop fingerprints whose TTL has expired."""
    maintenance.expire_state(Store(spark, args.store), args.clock)


@command(
    STORE_OPTION,
    option(
        "--rule",
        "the rule",
        nargs=3,
        required=True,
        metavar=("NAME", "PATTERN", "REPLACE"),
    ),
)
def rekey_state(spark: SparkSession, args: Namespace) -> None:
    """Migrate the state after appending a rule to the base rules."""
    maintenance.rekey_state(Store(spark, args.store), Rule(*args.rule))
