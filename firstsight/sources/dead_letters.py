"""Read and decode failed inputs from the handlers' dead-letter queues."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firstsight.functions.strict_json import parse_object
from firstsight.scale import evaluate_once
from firstsight.sources.envelopes import decode_envelopes

INGESTOR = "ingestor"
FINGERPRINTER = "fingerprinter"


def get_pending_dead_letters(invocations: DataFrame) -> DataFrame:
    """Return the distinct dead letters that were queued and not yet removed."""
    pending = invocations.filter(
        "dead_letter.queued_at IS NOT NULL AND dead_letter.removed_at IS NULL"
    )
    return pending.select(
        "invocation_id",
        "environment",
        "handler",
        "dead_letter.queued_at",
        "dead_letter.body",
    ).distinct()


def decode_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Parse dead letters into the decoded envelope schema, setting ``reason`` on failure.

    An ingestor dead letter contains a whole delivery; a fingerprinter one contains a single event.
    """
    payload = parse_object("body", "awslogs struct<data string>")["awslogs"]["data"]
    deliveries = dead_letters.filter(f"handler = '{INGESTOR}'").withColumn(
        "payload", payload
    )
    events = evaluate_once(
        dead_letters.filter(f"handler != '{INGESTOR}'"),
        "event",
        parse_object("body", "message string, logGroup string, logStream string"),
    ).selectExpr(
        *dead_letters.columns,
        f"""CASE WHEN handler != '{FINGERPRINTER}' THEN 'handler'
                 WHEN event IS NULL THEN 'json' END AS reason""",
        "coalesce(event.logGroup, '') AS log_group",
        "coalesce(event.logStream, '') AS log_stream",
        """if(reason IS NULL,
              array(struct(bigint(null) AS event_ms, coalesce(event.message, '') AS message)),
              array()) AS entries""",
    )
    return decode_envelopes(deliveries).drop("payload").unionByName(events)
