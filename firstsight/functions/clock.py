"""UTC timestamp expressions. Epoch arithmetic makes them independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MAX_EPOCH_MILLIS = 253_402_300_799_999


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned window of length ``seconds``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert a producer's epoch milliseconds to a timestamp; null if negative or after year 9999."""
    return F.timestamp_millis(F.when(millis.between(0, _MAX_EPOCH_MILLIS), millis))


def format_iso8601(timestamp: Column | str) -> Column:
    """Format as ISO 8601, e.g. 2026-03-02T05:03:22.250000+00:00, omitting the fraction if zero."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    whole_seconds = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    micros = F.pmod(F.unix_micros(timestamp), 1_000_000)
    fraction = F.when(micros != 0, F.lpad(micros.cast("string"), 6, "0"))
    datetime_str = F.concat_ws(".", F.translate(whole_seconds, " ", "T"), fraction)
    return F.concat(datetime_str, F.lit("+00:00"))
