"""Commands that stream from a folder of Parquet files. Each resumes from its checkpoint."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from firstsight.cli import common
from firstsight.cli.common import (
    BASE_RULES_OPTION,
    EXCLUDE_OPTION,
    INPUT_OPTION,
    STORE_OPTION,
    option,
)
from firstsight.cli.detection import (
    ALERT_OUTPUT_OPTION,
    DETECTOR_OPTIONS,
    build_detector,
)
from firstsight.operators.sanitize import Sanitizer
from firstsight.sources.store import Store
from firstsight.sources.tables import (
    INVOCATIONS,
    LOG_ENVELOPES,
    LOG_EVENTS,
    PROFILES,
    STATE,
    Table,
)
from firstsight.streaming import alarms, fingerprints, lifetimes
from firstsight.streaming.runner import (
    ProfileRefreshRunner,
    parquet_append_writer,
    default_batch_bytes,
    run_available_now,
)

TRIGGER_OPTIONS = (
    option("--interval", "time between micro-batches", default="1 minute"),
    option("--max-batch-bytes", "most input to take in one micro-batch", type=int),
    option("--once", "stop after what has arrived so far", action="store_true"),
)
APPEND_OUTPUT_OPTION = option("output", "Parquet folder to append to")

command = common.CommandGroup()


@command(*DETECTOR_OPTIONS, ALERT_OUTPUT_OPTION, *TRIGGER_OPTIONS)
def stream_detect(spark: SparkSession, args: Namespace) -> None:
    """Detect new patterns in incoming deliveries."""
    deliveries = _read_input_stream(spark, args, LOG_ENVELOPES)
    detector = build_detector(spark, args)
    _run_stream(
        fingerprints.detect_continuously(deliveries, detector, args.output), args
    )


@command(*DETECTOR_OPTIONS, *TRIGGER_OPTIONS)
def stream_watch(spark: SparkSession, args: Namespace) -> None:
    """Detect new patterns in error events from raw log groups, applying the active exclusions."""
    events = _read_input_stream(spark, args, LOG_EVENTS)
    detector = build_detector(spark, args)
    _run_stream(fingerprints.watch_log_groups(events, detector), args)


@command(
    INPUT_OPTION,
    STORE_OPTION,
    APPEND_OUTPUT_OPTION,
    BASE_RULES_OPTION,
    EXCLUDE_OPTION,
    *TRIGGER_OPTIONS,
)
def stream_fingerprints(spark: SparkSession, args: Namespace) -> None:
    """Append the pattern and fingerprint of each incoming log event to a folder."""
    store = Store(spark, args.store)
    events = _read_input_stream(spark, args, LOG_EVENTS)

    def build_writer(sanitizer: Sanitizer) -> DataStreamWriter:
        fingerprinted = fingerprints.fingerprinted_events(
            events, sanitizer, args.exclude
        )
        return parquet_append_writer(
            fingerprinted, args.output, store.progress_folder(args.command)
        )

    _run_with_profiles(build_writer, store, args)


@command(
    INPUT_OPTION,
    STORE_OPTION,
    APPEND_OUTPUT_OPTION,
    BASE_RULES_OPTION,
    EXCLUDE_OPTION,
    *TRIGGER_OPTIONS,
)
def stream_first_sights(spark: SparkSession, args: Namespace) -> None:
    """Append one alert to a folder per pattern not in the state, without updating the state."""
    store = Store(spark, args.store)
    events = _read_input_stream(spark, args, LOG_EVENTS)

    def build_writer(sanitizer: Sanitizer) -> DataStreamWriter:
        alerts = fingerprints.first_sights(
            events, sanitizer, store.read(STATE), args.exclude
        )
        return parquet_append_writer(
            alerts, args.output, store.progress_folder(args.command)
        )

    _run_with_profiles(build_writer, store, args)


@command(INPUT_OPTION, STORE_OPTION, BASE_RULES_OPTION, *TRIGGER_OPTIONS)
def stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Track first-seen time, last-seen time and count per pattern for incoming log events."""
    store = Store(spark, args.store)
    events = _read_input_stream(spark, args, LOG_EVENTS)
    _run_with_profiles(
        partial(fingerprints.keep_running_state, events, store=store), store, args
    )


@command(INPUT_OPTION, STORE_OPTION, BASE_RULES_OPTION, *TRIGGER_OPTIONS)
def stream_traffic(spark: SparkSession, args: Namespace) -> None:
    """Count incoming log events per log group and pattern, always using the latest profiles."""
    events = _read_input_stream(spark, args, LOG_EVENTS)
    rules = common.resolve_base_rules(spark, args)
    _run_stream(
        fingerprints.count_with_live_profiles(events, Store(spark, args.store), rules),
        args,
    )


@command(
    INPUT_OPTION,
    STORE_OPTION,
    BASE_RULES_OPTION,
    option(
        "--ttl-hours",
        "time to live (default: 72); 0 switches expiry off",
        type=common.hours,
        default=lifetimes.DEFAULT_TIME_TO_LIVE,
    ),
    *TRIGGER_OPTIONS,
)
def stream_lifetimes(spark: SparkSession, args: Namespace) -> None:
    """Alert on new patterns in incoming log events, and again when one recurs after its TTL."""
    store = Store(spark, args.store)
    events = _read_input_stream(spark, args, LOG_EVENTS)
    build_writer = partial(
        lifetimes.track_lifetimes, events, store=store, time_to_live=args.ttl_hours
    )
    _run_with_profiles(build_writer, store, args)


@command(
    INPUT_OPTION,
    STORE_OPTION,
    option(
        "--late-hours",
        "ignore records later than this, to bound the state",
        type=common.hours,
    ),
    *TRIGGER_OPTIONS,
)
def stream_alarms(spark: SparkSession, args: Namespace) -> None:
    """Raise error alarms from incoming handler invocation records."""
    store = Store(spark, args.store)
    invocations = _read_input_stream(spark, args, INVOCATIONS)
    _run_stream(
        alarms.raise_error_alarms(invocations, store, max_lateness=args.late_hours),
        args,
    )


def _read_input_stream(spark: SparkSession, args: Namespace, table: Table) -> DataFrame:
    return table.read_stream(
        spark, args.input, args.max_batch_bytes or default_batch_bytes(spark)
    )


def _run_with_profiles(
    build_writer: Callable[[Sanitizer], DataStreamWriter], store: Store, args: Namespace
) -> None:
    build_sanitizer = partial(Sanitizer, common.resolve_base_rules(store.spark, args))
    if args.once:
        run_available_now(build_writer(build_sanitizer(store.read(PROFILES))))
    else:
        trigger_kwargs = {"processingTime": args.interval}
        ProfileRefreshRunner(
            store,
            lambda profiles: build_writer(build_sanitizer(profiles)).trigger(
                **trigger_kwargs
            ),
        ).run()


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    if args.once:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=args.interval).start().awaitTermination()
