"""Detect new log patterns and learn rules that reduce their cardinality. Each command runs one job.

The exit status is 0 on success, 1 if the regression gate fails, and 2 if an input is missing or an
argument is invalid.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from firstsight.cli import detection, mining, results, rules, streams
from firstsight.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="firstsight", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for module in (detection, streams, mining, rules, results):
        module.command.add_to(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("firstsight").setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(), args) or 0
    except (FileNotFoundError, ValueError) as error:
        print(f"firstsight: {error}", file=sys.stderr)
        return 2
