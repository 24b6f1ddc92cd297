"""Command registration and shared CLI options."""

from __future__ import annotations

import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from firstsight.functions.rules import DEFAULT_RULES, Rule
from firstsight.operators.filters import DEFAULT_EXCLUSIONS
from firstsight.operators.sanitize import load_base_rules
from firstsight.scale import repartition_if_small
from firstsight.sources import tables
from firstsight.sources.arrivals import read_new_files
from firstsight.sources.files import Location
from firstsight.sources.store import Batch, Store

MAX_DISPLAY_ROWS = 50

Option = Callable[[ArgumentParser], object]
Command = Callable[[SparkSession, Namespace], int | None]


class CommandGroup:
    """Decorator that registers a function as a subcommand, using its name and docstring."""

    def __init__(self) -> None:
        self._options: dict[Command, Sequence[Option]] = {}

    def __call__(self, *options: Option) -> Callable[[Command], Command]:
        def register(handler: Command) -> Command:
            self._options[handler] = options
            return handler

        return register

    def add_to(self, subparsers) -> None:
        for handler, options in self._options.items():
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for add_option in options:
                add_option(parser)


def option(name: str, help_text: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def function_option(
    name: str, help_text: str, default: Callable | None = None
) -> Option:
    """Define an option whose value is the import path of a Python function."""
    kwargs = {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:FUNCTION",
        "default": default,
    }
    return option(name, help_text, **kwargs)


def hours(text: str) -> timedelta | None:
    """Parse a number of hours as a timedelta. Zero returns None, which disables the setting."""
    return timedelta(hours=float(text)) or None


INPUT_OPTION = option("input", "file or folder to read")
STORE_OPTION = option(
    "store", "folder of the store that holds the state and the results"
)
OUTPUT_OPTION = option(
    "--output", "new folder to write the result to (default: print its first rows)"
)
BATCH_ID_OPTION = option(
    "--batch-id", "name under which this input is applied once (default: its path)"
)
EXCLUDE_OPTION = option(
    "--exclude", "comma-separated phrases to silence", default=DEFAULT_EXCLUSIONS
)
BASE_RULES_OPTION = option(
    "--base-rules", "table of base rules (default: the built-in ones)"
)
MODEL_OPTION = function_option(
    "--model", "language model: a function from a prompt to its reply"
)


def read_input_table(
    spark: SparkSession, args: Namespace, table: tables.Table
) -> DataFrame:
    return repartition_if_small(table.read_existing(spark, args.input))


def read_input_batch(
    spark: SparkSession, args: Namespace, table: tables.Table
) -> tuple[DataFrame, Batch]:
    """Read unprocessed input files. Each command processes a file once, independently of others."""
    source = f"{args.command} {args.batch_id or Location(spark, args.input)}"
    df, batch = read_new_files(Store(spark, args.store), table, args.input, source)
    return repartition_if_small(df), batch


def resolve_base_rules(spark: SparkSession, args: Namespace) -> Sequence[Rule]:
    if not args.base_rules:
        return DEFAULT_RULES
    return load_base_rules(tables.BASE_RULES.read_existing(spark, args.base_rules))


def print_rows(df: DataFrame, vertical: bool = False) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False, vertical=vertical)


def save_or_print(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        print_rows(df)
