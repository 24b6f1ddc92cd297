"""Small input tables that cover edge cases.

All data is synthetic, including the log lines, model replies and corrupted payloads.
"""

import base64
import gzip
import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from firstsight.functions.rules import DEFAULT_RULES
from tests.plain_tables import sanitize
from tests.rows import at

HOT_LOG_GROUP = "/app/hot"
LOG_GROUPS = [HOT_LOG_GROUP] * 3 + [
    "/app/bare",
    "/App/Hot",
    "/app/no-base",
    "/app/broken",
    "/app/é😀",
    "",
    None,
]
NAN, INF = float("nan"), float("inf")

KEYWORD_LINES = {
    "vpc_flow": '{"feed":"AWS_CloudWatch_VPCFlow","rawmsg":"2 eni-0a1b2c3d %d"}',
    "unauthorized": "UnauthorizedException for mimecast from 10.0.0.%d",
    "mimecast": "Mimecast page %d unauthorized",
    "api_error": "cloudint.api Generic Error %d",
    "o365": "cloudint.duo tenant %d",
    "timestamp_parse": "Unable to get timestamp of %d",
    "dns": '{"QuestionName":"h%d.example.net"}',
    "mssql": "MSSQL page %d",
    "ms_auth": "AADSTS7000%d",
    "generic": "helix worker %d",
}
EDGE_CASE_LINES = [
    None,
    "",
    " \t \x1c",
    "a\x1fb c\x85d\ve​f\r\n",
    "count ٣٤٥٦٧٨ é1234567 x²12345 12345́ K.example.com",
    'port\x1c8080 {"n":٤٢} "rawmsg":"<VPC-FLOW-RECORD>"',
    "UNABLE TO UPLOAD TO api and Friendly_Reason: both",
    "heartbeat  probe near the CAFÉ (50%)",
    "heartbeat probe in the café",
    "😀" * 600 + " " + "x" * 600 + " tail 0123456789abcdef",
    "😀" * 600 + " " + "x" * 600 + " other tail",
    "Call chain:\n"
    + "  at step (/opt/a/b.py line 7)\n" * 3000
    + "end "
    + "a." * 900
    + "com",
    ' \n{"message":"ERROR \\u00e9 \\"quoted\\""}\t',
    '{"message":"\\u0045RROR escaped", "level": {"message": 1}}',
    '{"message":"ERROR then prose"} trailing',
    '{"message":"ERROR twice"}{"message":"ERROR twice"}',
    '{"message":"ERROR cut',
    '{"message":["ERROR"]}',
    '[{"message":"ERROR in array"}]',
    '{"Message":"ERROR case", "inner":{"message":"ERROR nested"}}',
    "{'message':'ERROR single quotes'}",
    '{"message":"ERROR friendly_reason: x"}',
    '{"message":"ERROR FRIENDLY_REASON: x"}',
]


def pack(content):
    """Encode content as a gzipped, base64-encoded log subscription payload."""
    raw = content if isinstance(content, bytes) else json.dumps(content).encode()
    return base64.b64encode(gzip.compress(raw)).decode()


def make_envelope(log_group, *messages):
    return pack(
        {"logGroup": log_group, "logEvents": [{"message": text} for text in messages]}
    )


def stored(vector):
    return np.asarray(vector, "<f4").tobytes()


def make_custom_rule(name, pattern, replacement, flags=0, rule_name=None):
    return dict(
        name=name,
        rule_name=rule_name,
        pattern=pattern,
        replacement=replacement,
        flags=flags,
    )


def reply(name, pattern, replacement="<ID>", flags=0):
    return json.dumps(
        dict(rule_name=name, pattern=pattern, replacement=replacement, flags=flags)
    )


def write(output_dir):
    int32, string = pa.int32(), pa.string()
    rule_type = pa.struct(
        dict(
            name=string,
            rule_name=string,
            pattern=string,
            replacement=string,
            flags=int32,
        )
    )
    column_types = dict.fromkeys(["flags", "rule_version", "top_k"], int32)
    column_types |= {
        "custom_rules": pa.list_(rule_type),
        "vector": pa.list_(pa.float32()),
    }
    for builder in _BUILDERS:
        rng = random.Random(builder.__name__)
        header, *rows = builder(rng)
        rng.shuffle(rows)
        columns = {
            name: pa.array(values, column_types.get(name))
            for name, values in zip(header.split(), zip(*rows))
        }
        pq.write_table(pa.table(columns), output_dir / f"{builder.__name__}.parquet")


def _random_log_line(luck):
    return luck.choice(
        [
            f"2026-03-02T10:00:{luck.randrange(60):02}.123Z pool drained"
            f" at 10.0.0.{luck.randrange(9)}",
            f"2026-03-02 10:00:00,{luck.randrange(1000):03} pool drained at 10.0.1.1",
            f"worker could not renew the lock on lease-{luck.getrandbits(40):010x};"
            " batch abandoned",
            f"attempt {luck.randrange(4)} of 5 for sess-{luck.getrandbits(32):08x}",
            luck.choice(list(KEYWORD_LINES.values())[:7]) % luck.randrange(5),
        ]
    )


def _base_pattern(message):
    return sanitize(message, [rule[:4] for rule in DEFAULT_RULES])


def log_events(luck):
    yield "event_id ingested_at event_ms log_group log_stream message"
    event_times_ms = [
        None,
        0,
        -1,
        1772409600123,
        253402300799999,
        253402300800000,
        2**63 - 1,
    ]
    for i, message in enumerate(
        EDGE_CASE_LINES * 3 + [_random_log_line(luck) for _ in range(400)]
    ):
        ingested_at = at(hours=luck.choice([0, 1, 2, 72, 73, 146.5, 153, 168]))
        ingested_at = ingested_at.replace(microsecond=luck.choice([0, 0, 1, 250_000]))
        row = (
            2**40 - i,
            ingested_at,
            luck.choice(event_times_ms),
            luck.choice(LOG_GROUPS),
        )
        yield from [(*row, luck.choice([None, "s"]), message)] * luck.choice(
            [1, 1, 1, 3]
        )


def log_envelopes(luck):
    yield "delivery_id received_at payload"
    valid_payload = make_envelope(HOT_LOG_GROUP, "line broken over rows")
    entries = [
        {"timestamp": timestamp, "message": message}
        for timestamp, message in zip(
            [5, 1.0, "7", None, True, 2**70], [7, 1.5, False, None, [1], "x"]
        )
    ]
    payloads = [
        *[
            None,
            "",
            " \n",
            "plain text",
            "é",
            valid_payload[:-12],
            valid_payload + "!",
            "====",
            "aGVsbG8=",
        ],
        *map(
            pack,
            [b"", b"nope", b'{"a":"\xff"}', b'{"logEvents":[]} x', b'{"logEvents":[{}'],
        ),
        *map(pack, [[], [{}], 5, None, "x", {"logEvents": {}}, {"logEvents": ""}]),
        *map(
            pack,
            [
                {"logEvents": [{"message": "a"}, None]},
                {"logEvents": [{"message": "a"}, 1]},
            ],
        ),
        *map(
            pack,
            [
                {},
                {"logEvents": None, "logGroup": None},
                {"logEvents": [{}], "logGroup": 5},
            ],
        ),
        pack(
            {"messageType": "CONTROL_MESSAGE", "logStream": "s", "logEvents": entries}
        ),
        f" {valid_payload[:20]}\r\n{valid_payload[20:]} ",
        make_envelope(HOT_LOG_GROUP, *EDGE_CASE_LINES),
        *(
            make_envelope(
                luck.choice(LOG_GROUPS), *(_random_log_line(luck) for _ in range(9))
            )
            for _ in range(25)
        ),
    ]
    for delivery_id, payload in enumerate(payloads):
        yield from [(delivery_id, at(hours=luck.randrange(4)), payload)] * luck.choice(
            [1, 1, 2]
        )


def log_exports(luck):
    yield "export_id body"
    mixed_field_records = [
        {"@message": a, "message": b}
        for a in (None, "", " ", 0, "a")
        for b in (None, "", " b ")
    ]
    bodies = [
        *[
            "",
            "[]",
            "null",
            "{}",
            '{"@message":"a"}',
            '[{"@message":"a"},',
            '[{"@message":"a"}] x',
        ],
        *[
            '[{"@message":"a"},null]',
            '[{"@message":"a"},"b"]',
            '[[{"@message":"a"}]]',
            "[{}]",
        ],
        json.dumps(mixed_field_records, indent=2),
        json.dumps(
            [{"@message": line} for line in EDGE_CASE_LINES], ensure_ascii=False
        ),
        *(
            json.dumps([{"@message": _random_log_line(luck)} for _ in range(30)])
            for _ in range(6)
        ),
    ]
    yield from enumerate(bodies)


def base_rules(luck):
    yield "rule_pos rule_name pattern replacement flags"
    yield from ((2 * rule.position, *rule[:4]) for rule in DEFAULT_RULES)
    yield 99, "UUID", "never[ ]matches", "$0", 0
    yield 7, "BROKEN", "(", "", 0


def stream_profiles(luck):
    yield "stream_id custom_rules base_rules_enabled rule_version"
    valid_rules = [
        make_custom_rule("ATTEMPT", r"attempt \d+ of (\d+)", r"attempt $N of \1", None),
        make_custom_rule(
            None, r"(?P<lead>SESS-)[0-9a-f]{8}", r"\g<lead><é>", 2, rule_name="SESSION"
        ),
        make_custom_rule("ATTEMPT", r"\$N  # the placeholder from above", "#", 64),
        make_custom_rule("FRAMES", r"^\s+at .*$", "", 8),
    ]
    invalid_rules = [
        None,
        make_custom_rule(None, "a", "b"),
        make_custom_rule("TAKEN", None, "b"),
        make_custom_rule("OPEN", "[a", "b"),
        make_custom_rule("GROUP", "(a)", r"\2"),
        make_custom_rule("NAMED", "(a)", r"\g<x>"),
        make_custom_rule("ESCAPE", "a", r"\q"),
        make_custom_rule("", r"\d*", "-", rule_name="IGNORED"),
    ]
    yield HOT_LOG_GROUP, valid_rules, None, 3
    yield "/app/no-base", [], False, None
    yield "/app/broken", invalid_rules, True, 1
    yield "", [make_custom_rule("CHAIN", "call chain.*", "<CHAIN>", 18)], True, 2
    yield "/app/idle", valid_rules[:1], True, 9
    yield "/app/é😀", None, None, None


def deployments(luck):
    yield "deploy_id deployed_at release_id exclude_patterns"
    yield 5, at(hours=1), "1.0", " Heartbeat Probe ,,café,CAFÉ,(50%) "
    yield 7, at(hours=72), "1.1-rc", "pool"
    yield 9, at(hours=72), "it's \\1.1", None
    yield 2, at(hours=146), "1.0", "pool,drained,lease"
    yield 3, at(hours=160), "1.2", ""
    yield 4, at(hours=165), "1.3", "friendly_reason:"


def known_fingerprints(luck):
    yield (
        "fingerprint first_seen last_seen occurrence_count sample_message sanitized_message"
        " release_id ttl category_label severity_label"
    )
    latest = at(hours=100)
    now = int(latest.timestamp())
    messages = [
        "",
        EDGE_CASE_LINES[9],
        "id deadbeef00",
        "id 00c0ffee",
        "id <HEX-TOKEN>",
    ]
    patterns = {
        _base_pattern(m)[:2]: m
        for m in messages + [_random_log_line(luck) for _ in range(30)]
    }
    for (sanitized, fingerprint), message in patterns.items():
        yield (
            fingerprint,
            at(hours=luck.choice([-30, -0.5, 0, 2])),
            luck.choice([at(hours=2), latest]),
            luck.choice([1, 1, 2**33]),
            message[:1024],
            sanitized[:1024],
            luck.choice(["0.9", "1.0"]),
            luck.choice([None, now - 1, now, now + 1, 2**62]),
            luck.choice([None, "AUTH", "NETWORK", "auth"]),
            luck.choice([None, "unheard of"]),
        )


def _vector_at_angle(degrees, scale=1.0):
    return [
        scale * np.cos(np.radians(degrees)),
        scale * np.sin(np.radians(degrees)),
        0.0,
    ]


def unknown_patterns(luck):
    yield "pattern_id stream_id message sanitized_message captured_at status embedding cluster_id"
    # Two dense clusters that share the border point at 45 degrees, then a sparse chain of points.
    angles = [0, 3, 6, 14, 45, 76, 84, 87, 90, 150, 175, 200, 225, 262, 304]
    vectors = [_vector_at_angle(angle, luck.choice([1, 8])) for angle in angles]
    vectors += [[0, 0, 1]] * 4 + [
        [0, 0, 2],
        [0, 0, 0],
        [0, 0, 0],
        [1e-30, 0, 0],
        [1e-30, 0, 0],
    ]
    vectors += [[3e38, 3e38], [1, 1], [1], [-1], [NAN, 1, 0], [1, -INF, 0], []]
    embeddings = [*map(stored, vectors), None, stored([1, 0, 0])[:-1]]
    rows = [
        (stream, "EMBEDDED", e)
        for stream in (HOT_LOG_GROUP, "/app/bare")
        for e in embeddings
    ]
    statuses = ["UNPROCESSED", "UNPROCESSED", "PROCESSED", "embedded"]
    rows += [
        (luck.choice([HOT_LOG_GROUP, "", "/app/broken"]), s, e)
        for s in statuses
        for e in embeddings
    ]
    rows += [(HOT_LOG_GROUP, "UNPROCESSED", None)] * 510
    for i, (stream, status, embedding) in enumerate(rows):
        message = luck.choice(
            [None, "", " ", "?!", *(_random_log_line(luck) for _ in range(9))]
        )
        sanitized = luck.choice([None, "", _base_pattern(message or "").sanitized])
        cluster_id = (
            "lease"
            if "lease" in (message or "")
            else luck.choice([None, None, "mixed"])
        )
        pattern_id = luck.choice(["a", "Z", "é", "～", "😀"]) + str(i)
        captured_at = luck.choice([None, at(hours=-i)])
        yield pattern_id, stream, message, sanitized, captured_at, status, embedding, cluster_id
    yield "p1", "/app/new", "line one\nline two " + "é" * 300, None, None, "PROCESSED", b"", "lone"


def store_requests(luck):
    yield (
        "request_id requested_at action stream_id pattern_id message sanitized_message vector"
        " status cluster_id top_k min_score"
    )
    vectors = [
        None,
        [],
        [1.0, None],
        [NAN],
        [0.0] * 3,
        [0.0, 0.0, 5.0],
        [1.0, 1.0],
        _vector_at_angle(4),
    ]
    for request_id in range(260):
        row = (
            request_id,
            at(hours=luck.randrange(3)),
            luck.choice(["upsert", "update_status", "search", "search", "UPSERT"]),
            luck.choice([None, "/app/new", "/app/new", HOT_LOG_GROUP]),
            luck.choice([None, "p1", "p2", "p3"]),
            luck.choice([None, "😀" * 1100]),
            luck.choice([None, f"text {request_id}"]),
            luck.choice(vectors),
            luck.choice([None, "PROCESSED", "UNPROCESSED"]),
            luck.choice([None, None, f"c{request_id}"]),
            luck.choice([None, -1, 0, 1, 3, 2**31 - 1]),
            luck.choice([None, None, -1.0, 0.0, 0.7, 0.999, 2.0]),
        )
        yield from [row] * luck.choice([1, 2])


def rule_replies(luck):
    yield "reply_id stream_id cluster_id replied_at reply"
    lease_reply = reply("LEASE", r"(lease-)\w+", r"\1<ID>")
    edge_case_replies = [
        *[
            None,
            "",
            "```",
            "null",
            f"[{lease_reply}]",
            f"Try {lease_reply}",
            f"{lease_reply} ok?",
            lease_reply[:-1],
            "{}",
        ],
        *[
            f"```json```{lease_reply}",
            f"```JSON{lease_reply}```",
            f"```json {lease_reply}``` ```",
        ],
        *[reply("A", "a", flags=flags) for flags in ("0", 1.0, True, None, 2**31)],
        *[reply(5, "a"), reply("A", None), '{"Rule_Name":"A","pattern":"a","extra":1}'],
        *[reply("BAD", "("), reply("EMPTY", "x*"), reply("NONE", "zebra"), lease_reply],
    ]
    replies_by_cluster = {
        (HOT_LOG_GROUP, "lease"): [
            reply("EMPTY", "(?:)"),
            f"\x1c```json\n{lease_reply}\n```\n",
            lease_reply,
        ],
        (HOT_LOG_GROUP, "mixed"): [
            reply("LEASE", "POOL", flags=2),
            reply("SECOND", "pool"),
        ],
        ("/app/bare", "lease"): [f"```{lease_reply}```"],
        ("/app/bare", "mixed"): [reply("LOST_GROUP", "pool", r"\3")],
        ("/app/broken", "lease"): [reply("TAKEN", "lease")],
        ("/app/new", "lone"): [reply("LONG", "é{300}")],
        ("", "lease"): edge_case_replies,
        ("/app/nowhere", "lease"): [lease_reply],
    }
    replies = [
        (key, n, text)
        for key, texts in replies_by_cluster.items()
        for n, text in enumerate(texts)
    ]
    for reply_id, (key, attempt, text) in enumerate(replies):
        yield reply_id, *key, at(hours=attempt // 2), text


def golden_samples(luck):
    yield "sample_id suite_id category message expected_fingerprint"
    messages = [
        (category, line % n)
        for category, line in KEYWORD_LINES.items()
        for n in range(5)
    ]
    valid_samples = [
        (category, text, _base_pattern(text).fingerprint) for category, text in messages
    ]
    edge_cases = [
        (None, None, None),
        ("dns", "", hashlib.sha256(b"").hexdigest()),
        ("DNS", "a", hashlib.sha256(b"a").hexdigest().upper()),
        ("dns", EDGE_CASE_LINES[9], None),
        *(
            (category, "a", str(n))
            for category in ("vpc_flow", "unauthorized")
            for n in range(4)
        ),
    ]
    suites = [
        valid_samples,
        valid_samples[1:],
        valid_samples[5:] + valid_samples[-5:],
        edge_cases,
        edge_cases[:1],
    ]
    samples = [
        (suite_id, *sample) for suite_id, suite in enumerate(suites) for sample in suite
    ]
    yield from ((sample_id, *sample) for sample_id, sample in enumerate(samples))


def invocations(luck):
    yield "invocation_id started_at environment handler qualifier duration_ms failed dead_letter"
    bodies = [
        *[
            None,
            "{",
            "[]",
            "{}",
            '{"awslogs":5}',
            '{"awslogs":{"data":"x"}}',
            '{"message":7}',
        ],
        json.dumps({"message": "friendly_reason: kept", "logGroup": None}),
        json.dumps({"message": "attempt 1 of 5", "logGroup": HOT_LOG_GROUP}),
        json.dumps(
            {
                "awslogs": {
                    "data": make_envelope(
                        HOT_LOG_GROUP, "", "friendly_reason: no", "id 00c0ffee"
                    )
                }
            }
        ),
    ]
    for invocation_id in range(1500):
        started_at = at(
            minutes=luck.choice([55, 60, 60, 60, 60, 64.99, 65, 70, 80, 72 * 60])
        )
        queued_at = at(seconds=luck.randrange(0, 9000, 30))
        removed_at = queued_at + (at(seconds=luck.choice([-70, 0, 20, 60, 100])) - at())
        environment = luck.choice(["prod", "prod", "prod", "dev"])
        dead_letter = {
            "queued_at": luck.choice([queued_at, queued_at, queued_at, None]),
            "removed_at": (
                removed_at if environment == "dev" else luck.choice([None, at(days=20)])
            ),
            "body": luck.choice(bodies),
        }
        row = (
            invocation_id,
            started_at,
            environment,
            luck.choice(["fingerprinter", "fingerprinter", "ingestor", "cron"]),
            luck.choice(["LIVE", "LIVE", "LIVE", "live", None]),
            luck.choice(
                [None, NAN, INF, 10000.0, *(luck.uniform(0, 10400) for _ in range(30))]
            ),
            luck.random() < 0.2,
            dead_letter if luck.random() < 0.2 else None,
        )
        yield from [row] * luck.choice([1, 1, 2])


_BUILDERS = [
    log_events,
    log_envelopes,
    log_exports,
    base_rules,
    stream_profiles,
    deployments,
    known_fingerprints,
    unknown_patterns,
    store_requests,
    rule_replies,
    golden_samples,
    invocations,
]
