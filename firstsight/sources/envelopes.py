"""Decode subscription deliveries: base64-encoded, gzipped JSON envelopes of log events."""

from __future__ import annotations

import base64
import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from firstsight.functions.strict_json import (
    has_null,
    integer_value,
    is_json,
    parse_object,
)
from firstsight.functions.text import null_to_empty, trim
from firstsight.scale import aggregate, evaluate_once

_ENVELOPE_SCHEMA_TEMPLATE = "logGroup string, logStream string, logEvents array<struct<timestamp {}, message string>>"

# Payloads can expand 100x when decompressed, so return them to Spark in batches of about this size.
_DECOMPRESSED_BATCH_BYTES = 16 << 20
_FAILURE_COLUMNS = ["delivery_id", "received_at", "reason", "payload"]


def decode_envelopes(deliveries: DataFrame) -> DataFrame:
    """Decode the ``payload`` of each row, keeping the other columns.

    A valid payload is parsed into ``log_group``, ``log_stream`` and ``entries``, then set to null.
    A malformed one is kept for replay, and ``reason`` records the stage at which it failed:
    ``missing``, ``encoding``, ``json`` or ``shape``.
    """
    schema = StructType([*deliveries.schema, StructField("content", BinaryType())])
    text = F.expr("try_validate_utf8(string(content))")
    parsed = evaluate_once(
        deliveries.mapInArrow(_decompress_batches, schema),
        "envelope",
        F.coalesce(
            parse_object(text, _ENVELOPE_SCHEMA_TEMPLATE.format("variant")),
            _parse_without_variants(text),
        ),
    )
    is_valid = F.col("envelope").isNotNull() & ~has_null(
        "envelope.logEvents"
    ).eqNullSafe(True)
    reason = (
        F.when(is_valid, None)
        .when(trim(null_to_empty("payload")) == "", "missing")
        .when(F.isnull("content"), "encoding")
        .when(is_json(text), "shape")
        .otherwise("json")
    )
    entries = F.transform(
        "envelope.logEvents",
        lambda entry: F.struct(
            integer_value(entry["timestamp"]).alias("event_ms"),
            null_to_empty(entry["message"]).alias("message"),
        ),
    )
    return parsed.withColumns({"reason": reason, "entries": entries}).selectExpr(
        *(name for name in deliveries.columns if name != "payload"),
        "reason",
        "if(reason IS NULL, null, payload) AS payload",
        "coalesce(envelope.logGroup, '') AS log_group",
        "coalesce(envelope.logStream, '') AS log_stream",
        "coalesce(if(reason IS NULL, entries, null), array()) AS entries",
    )


def explode_entries(envelopes: DataFrame) -> DataFrame:
    """Explode decoded envelopes into one row per entry, with a zero-based ``entry_pos``."""
    entries = envelopes.selectExpr("*", "posexplode(entries) AS (entry_pos, entry)")
    return entries.select("*", "entry.*").drop("reason", "payload", "entries", "entry")


def explode_entries_with_failures(envelopes: DataFrame) -> DataFrame:
    """Like ``explode_entries``, but also emit a ``failure`` row for each malformed delivery.

    This produces both the events and the dead letters in one pass over the deliveries.
    """
    entries = envelopes.selectExpr(
        "*",
        f"if(reason IS NULL, null, struct({', '.join(_FAILURE_COLUMNS)})) AS failure",
        "posexplode_outer(entries) AS (entry_pos, entry)",
    ).filter("failure IS NOT NULL OR entry IS NOT NULL")
    return entries.select("*", "entry.*").drop("reason", "payload", "entries", "entry")


def get_malformed_deliveries(envelopes: DataFrame) -> DataFrame:
    """Return the distinct deliveries that failed to decode, with their raw payloads."""
    return aggregate(
        envelopes.filter("reason IS NOT NULL"), _FAILURE_COLUMNS, copies="count(*)"
    )


def _parse_without_variants(text: Column) -> Column:
    """Parse envelopes with timestamps a variant cannot represent, e.g. objects with duplicate keys.

    This slower fallback parses twice: strictly to validate the envelope, then permissively to
    extract the integer timestamps.
    """
    envelope = parse_object(text, _ENVELOPE_SCHEMA_TEMPLATE.format("string"))
    timestamps = F.from_json(text, "logEvents array<struct<timestamp bigint>>")[
        "logEvents"
    ]
    entries = F.zip_with(
        envelope["logEvents"],
        F.coalesce(timestamps["timestamp"], F.array()),
        lambda entry, timestamp: entry.withField(
            "timestamp", timestamp.cast("variant")
        ),
    )
    return envelope.withField("logEvents", entries)


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, payload in enumerate(batch["payload"].to_pylist(), 1):
            contents.append(_decompress_payload(payload))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _DECOMPRESSED_BATCH_BYTES or end == batch.num_rows:
                chunk = batch[end - len(contents) : end]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _decompress_payload(payload: str | None) -> bytes | None:
    try:
        return gzip.decompress(
            base64.b64decode("".join((payload or "").split()), validate=True)
        )
    except (ValueError, OSError, EOFError, zlib.error):
        return None
