"""Tests that an invalid timestamp does not affect the rest of its envelope. Deliveries are synthetic."""

import base64
import gzip

import pytest

from firstsight.sources.envelopes import decode_envelopes
from tests.rows import collect_records


def decode_test_envelope(spark, entries):
    body = f'{{"logGroup": "api", "logEvents": [{", ".join(entries)}]}}'
    payload = base64.b64encode(gzip.compress(body.encode())).decode()
    (row,) = collect_records(
        decode_envelopes(spark.sql("SELECT :p AS payload", {"p": payload}))
    )
    return row


@pytest.mark.parametrize("odd", ['{"a": 1, "a": 2}', '[{"a": 1, "a": 2}]', '{"a": 1}'])
def test_only_integer_timestamps_are_parsed(spark, odd):
    timestamps = ["7", odd, '"8"', "9.5", "null", "99999999999999999999", "-10"]
    row = decode_test_envelope(
        spark, [f'{{"timestamp": {ts}, "message": "m"}}' for ts in timestamps]
    )
    assert (row["reason"], row["log_group"]) == (None, "api")
    assert row["entries"] == [
        dict(event_ms=ms, message="m") for ms in [7, *[None] * 5, -10]
    ]


@pytest.mark.parametrize("entry", ["null", "3"])
def test_invalid_timestamp_does_not_mask_non_object_entry(spark, entry):
    assert (
        decode_test_envelope(spark, ['{"timestamp": {"a": 1, "a": 2}}', entry])[
            "reason"
        ]
        == "shape"
    )
