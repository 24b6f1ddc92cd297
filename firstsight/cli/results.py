"""Commands for reading store tables and running predefined queries."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from firstsight.cli import common
from firstsight.cli.common import INPUT_OPTION, OUTPUT_OPTION, STORE_OPTION, option
from firstsight.plans import (
    detection,
    ingest,
    maintenance,
    mining,
    regression,
    reports,
    rollout,
)
from firstsight.queries import all_queries
from firstsight.sources import arrivals
from firstsight.sources.store import Store
from firstsight.sources.tables import Table
from firstsight.streaming import alarms, fingerprints, lifetimes

_BATCH_JOBS = (
    arrivals,
    detection,
    ingest,
    maintenance,
    mining,
    regression,
    reports,
    rollout,
)
_JOBS = *_BATCH_JOBS, alarms, fingerprints, lifetimes
_TABLES = {
    value.name: value
    for job in _JOBS
    for value in vars(job).values()
    if isinstance(value, Table)
}

command = common.CommandGroup()


@command(
    STORE_OPTION,
    option("table", "the table to read (default: list the tables)", nargs="?"),
    option(
        "--version", "an earlier version of the store (default: the latest)", type=int
    ),
    OUTPUT_OPTION,
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Print or save a table that a job has published."""
    store = Store(spark, args.store)
    snapshot = store.latest() if args.version is None else store.as_of(args.version)
    table_listing = (
        f"Version {snapshot.version} holds: {', '.join(sorted(snapshot.folders))}"
    )
    if args.table is None:
        print(table_listing)
    elif args.table in snapshot.folders:
        common.save_or_print(snapshot.read(_TABLES[args.table]), args)
    else:
        raise ValueError(f"There is no table {args.table}. {table_listing}")


@command(
    option("name", "one of %(choices)s", choices=all_queries(), metavar="name"),
    INPUT_OPTION,
    OUTPUT_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of tables and print or save the result."""
    common.save_or_print(all_queries()[args.name](spark, args.input), args)
