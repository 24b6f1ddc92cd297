"""Read exported log files: JSON arrays of objects with an ``@message`` or ``message`` field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.functions.strict_json import parse_object_array
from firstsight.functions.text import trim
from firstsight.scale import evaluate_once
from firstsight.sources.files import Location

ENTRY_FIELDS = "`@message` string, message string"


def read_export_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each file under ``location`` as one row of ``export_id`` (path) and ``body`` (text)."""
    Location(spark, location).require("log exports")
    files = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    return files.selectExpr(
        "_metadata.file_path AS export_id", "make_valid_utf8(value) AS body"
    )


def export_messages(exports: DataFrame) -> DataFrame:
    """Return one row per entry that has a message, skipping malformed exports entirely."""
    return get_export_messages(parse_exports(exports))


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse exports once into a row per message, plus a row with each malformed export's ``body``.

    A non-empty ``@message`` takes precedence over ``message``. Trimming is applied afterwards, so
    a whitespace-only message is kept as "".
    """
    parsed = evaluate_once(exports, "entries", parse_object_array("body", ENTRY_FIELDS))
    flagged = parsed.withColumns(
        {
            "unreadable": F.isnull("entries"),
            "body": F.when(F.isnull("entries"), F.col("body")),
        }
    )
    entries = flagged.selectExpr(
        "export_id",
        "unreadable",
        "body",
        "posexplode_outer(entries) AS (entry_pos, entry)",
    )
    messages = entries.selectExpr(
        "* EXCEPT (entry)",
        "if(entry.`@message` != '', '@message', 'message') AS source_key",
        "if(entry.`@message` != '', entry.`@message`, entry.message) AS message",
    )
    return messages.filter("message != '' OR unreadable").withColumn(
        "message", trim("message")
    )


def get_export_messages(parsed_exports: DataFrame) -> DataFrame:
    return parsed_exports.filter("NOT unreadable").drop("unreadable", "body")


def get_malformed_exports(parsed_exports: DataFrame) -> DataFrame:
    """Return the exports whose body is not a single valid JSON array of objects."""
    return parsed_exports.filter("unreadable").select("export_id", "body")
