"""Input tables as Python lists, with row-by-row reference implementations that do not use Spark."""

import base64
import gzip
import hashlib
import json
import math
import re
import struct
from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace as Record
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq


class Pattern(NamedTuple):
    sanitized: str
    fingerprint: str
    rules_applied: list
    turns: list


def sanitize(message, rules):
    """Apply (name, pattern, replacement, flags) rules in order and fingerprint the result."""
    applied_indices = []
    for index, (_, pattern, replacement, flags) in enumerate(rules):
        if re.search(pattern, message, flags):
            message = re.sub(pattern, replacement, message, flags=flags)
            applied_indices.append(index)
    text = " ".join(message.split())
    names = [rules[index][0] for index in applied_indices]
    return Pattern(
        text, hashlib.sha256(text.encode()).hexdigest(), names, applied_indices
    )


def parse_rule(row):
    if row is None:
        return None, None, None, 0
    name = row["name"] if row.get("name") is not None else row["rule_name"]
    return name, row["pattern"], row["replacement"], row["flags"] or 0


def raises_error(func, *args):
    try:
        func(*args)
    except Exception:
        return True
    return False


def rule_verdict(rule):
    _, pattern, replacement, flags = rule
    if None in rule:
        return "incomplete"
    if raises_error(re.compile, pattern, flags):
        return "bad_pattern"
    return (
        "bad_replacement"
        if raises_error(re.compile(pattern, flags).sub, replacement, "")
        else "usable"
    )


def filter_usable_rules(rules):
    return [rule for rule in rules if rule_verdict(rule) == "usable"]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def is_excluded(message):
    return (
        "unable to upload to api" in message.lower()
        or "friendly_reason:" in message.lower()
    )


def to_json_text(value):
    if value is None or isinstance(value, str):
        return value or ""
    return json.dumps(value, separators=(",", ":"))


def json_or_none(text, expected_type):
    value = None if raises_error(json.loads, text) else json.loads(text)
    return value if type(value) is expected_type else None


def all_objects(values):
    return isinstance(values, list) and all(isinstance(value, dict) for value in values)


def decode_payload(payload):
    """Return (None, envelope), or (failure reason, None) if the payload cannot be decoded."""
    if not isinstance(payload, str) or not payload.strip():
        return "missing", None
    try:
        content = gzip.decompress(
            base64.b64decode(re.sub(r"\s", "", payload), validate=True)
        )
    except Exception:
        return "encoding", None
    if raises_error(lambda: json.loads(content.decode())):
        return "json", None
    envelope = json.loads(content)
    if not isinstance(envelope, dict):
        return "shape", None
    entries = [] if envelope.get("logEvents") is None else envelope["logEvents"]
    if not all_objects(entries):
        return "shape", None
    return None, Record(
        log_group=to_json_text(envelope.get("logGroup")),
        log_stream=to_json_text(envelope.get("logStream")),
        messages=[to_json_text(entry.get("message")) for entry in entries],
        stamps=[entry.get("timestamp") for entry in entries],
    )


def decode(embedding):
    if not embedding or len(embedding) % 4:
        return None
    return valid_vector_or_none(struct.unpack(f"<{len(embedding) // 4}f", embedding))


def valid_vector_or_none(vector):
    is_valid = vector and all(
        value is not None and math.isfinite(value) for value in vector
    )
    return list(vector) if is_valid else None


def normalize_vector(vector):
    norm = max(math.hypot(*vector), 1e-10)
    return [value / norm for value in vector]


def find_similar_pairs(patterns, eps):
    """Yield (a, b, similarity) for all pairs within cosine distance ``eps``, by brute force."""
    for same_dim in group_by(patterns, lambda p: len(p.embedding)).values():
        same_dim.sort(key=lambda p: p.pattern_id)
        unit_vectors = np.array(
            [normalize_vector(decode(p.embedding)) for p in same_dim]
        )
        similarity = unit_vectors @ unit_vectors.T
        for a, b in zip(*np.nonzero(np.triu(1 - similarity <= eps, 1))):
            yield same_dim[a], same_dim[b], float(similarity[a, b])


def find_neighbours(patterns, eps):
    neighbours = {p.pattern_id: set() for p in patterns}
    for a, b, _ in find_similar_pairs(patterns, eps):
        neighbours[a.pattern_id].add(b.pattern_id)
        neighbours[b.pattern_id].add(a.pattern_id)
    return neighbours


def find_connected_components(neighbours, nodes):
    """Return the connected components among ``nodes``, ordered by their smallest member."""
    components, unvisited = [], set(nodes)
    for node in sorted(nodes):
        frontier, component = {node} & unvisited, set()
        while frontier:
            component |= frontier
            unvisited -= frontier
            frontier = (
                set().union(*(neighbours[member] for member in frontier)) & unvisited
            )
        components += [component] if component else []
    return components


def find_clusters(patterns, eps=0.15):
    neighbours = find_neighbours(patterns, eps)
    return find_connected_components(
        neighbours, [node for node, adjacent in neighbours.items() if adjacent]
    )


class PlainTables:
    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        rows = [
            Record(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows

    @cached_property
    def base_by_position(self):
        rules = {row.rule_pos: parse_rule(vars(row)) for row in self.base_rules}
        return {
            pos: rules[pos]
            for pos in sorted(rules)
            if filter_usable_rules([rules[pos]])
        }

    @cached_property
    def base(self):
        return list(self.base_by_position.values())

    @cached_property
    def profiles(self):
        return {profile.stream_id: profile for profile in self.stream_profiles}

    @cached_property
    def known(self):
        return {row.fingerprint: row for row in self.known_fingerprints}

    def custom_rules(self, stream_id):
        stored_rules = (
            self.profiles[stream_id].custom_rules
            if stream_id in self.profiles
            else None
        )
        return [parse_rule(rule) for rule in stored_rules or []]

    def uses_base(self, stream_id):
        return (
            stream_id not in self.profiles
            or self.profiles[stream_id].base_rules_enabled is not False
        )

    def version(self, stream_id):
        return stream_id in self.profiles and self.profiles[stream_id].rule_version or 0

    def chain(self, stream_id, new_rules=()):
        stream_rules = filter_usable_rules([*self.custom_rules(stream_id), *new_rules])
        return stream_rules + self.base if self.uses_base(stream_id) else stream_rules

    def deployment_at(self, timestamp):
        deployed = [row for row in self.deployments if row.deployed_at <= timestamp]
        return max(
            deployed, key=lambda row: (row.deployed_at, row.deploy_id), default=None
        )

    def release_at(self, timestamp):
        return getattr(self.deployment_at(timestamp), "release_id", "unknown")

    def event(self, sort_key, log_group, message):
        pattern = sanitize(message, self.chain(log_group))
        return Record(
            order=sort_key,
            time=sort_key[0],
            group=log_group,
            message=message,
            **pattern._asdict(),
        )

    @cached_property
    def events(self):
        """Non-empty log events in arrival order, with their stream and ``base`` patterns."""
        events = []
        for row in sorted(
            self.log_events, key=lambda row: (row.ingested_at, row.event_id)
        ):
            if row.message:
                sort_key = row.ingested_at, row.event_id
                event = self.event(sort_key, row.log_group or "", row.message)
                event.id, event.base = row.event_id, sanitize(row.message, self.base)
                events.append(event)
        return events

    @cached_property
    def deliveries(self):
        return [(row, *decode_payload(row.payload)) for row in self.log_envelopes]

    @cached_property
    def delivered_events(self):
        events = [
            self.event(
                (row.received_at, row.delivery_id, pos), envelope.log_group, message
            )
            for row, _, envelope in self.deliveries
            for pos, message in enumerate(envelope.messages if envelope else [])
            if message and not is_excluded(message)
        ]
        return sorted(events, key=lambda event: event.order)

    @cached_property
    def exported(self):
        """Exported messages in export order, with their base patterns."""
        messages = []
        for export in sorted(self.log_exports, key=lambda export: export.export_id):
            entries = json_or_none(export.body, list)
            for pos, entry in enumerate(entries if all_objects(entries) else []):
                key = "@message" if to_json_text(entry.get("@message")) else "message"
                if text := to_json_text(entry.get(key)):
                    pattern = sanitize(text.strip(), self.base)._asdict()
                    entry_id = (export.export_id, pos)
                    message = Record(
                        address=entry_id, key=key, message=text.strip(), **pattern
                    )
                    messages.append(message)
        return messages

    @cached_property
    def with_vectors(self):
        return [
            pattern for pattern in self.unknown_patterns if decode(pattern.embedding)
        ]

    @cached_property
    def embedded_by_stream(self):
        embedded = [p for p in self.with_vectors if p.status == "EMBEDDED"]
        return group_by(embedded, lambda p: p.stream_id)

    @cached_property
    def cluster_samples(self):
        members = [p for p in self.unknown_patterns if p.cluster_id is not None]
        return {
            cluster_key: [p.sanitized_message or p.message or "" for p in patterns]
            for cluster_key, patterns in group_by(
                members, lambda p: (p.stream_id, p.cluster_id)
            ).items()
        }

    @cached_property
    def judged_replies(self):
        results = []
        replies_by_cluster = group_by(
            self.rule_replies, lambda r: (r.stream_id, r.cluster_id)
        )
        for cluster_key, replies in replies_by_cluster.items():
            already_accepted = False
            replies.sort(key=lambda r: (r.replied_at, r.reply_id))
            for attempt, row in enumerate(replies, 1):
                verdict, rule = _validate_reply(
                    row.reply, self.cluster_samples.get(cluster_key, [])
                )
                accepted = verdict == "valid" and attempt <= 2 and not already_accepted
                already_accepted |= accepted
                outcome = dict(
                    attempt=attempt, verdict=verdict, accepted=accepted, rule=rule
                )
                results.append(Record(**vars(row), **outcome))
        return results

    @cached_property
    def gained_rules(self):
        """Accepted rules by stream, excluding rule names the stream already has."""
        new_rules = defaultdict(list)
        accepted = [row for row in self.judged_replies if row.accepted]
        for row in sorted(accepted, key=lambda row: row.cluster_id):
            existing_rules = self.custom_rules(row.stream_id) + new_rules[row.stream_id]
            if row.rule[0] not in [rule[0] for rule in existing_rules]:
                new_rules[row.stream_id].append(row.rule)
        return dict(new_rules)


def _validate_reply(reply, samples):
    text = re.fullmatch(
        r"(?s)(?:```json)?(?:```)?(.*?)(?:```)?", (reply or "").strip()
    )[1]
    fields = json_or_none(text.strip(), dict)
    if fields is None:
        return "unparsed", None
    rule = tuple(
        fields.get(key) for key in ("rule_name", "pattern", "replacement", "flags")
    )
    if list(map(type, rule)) != [str, str, str, int] or abs(rule[3]) >= 2**31:
        return "incomplete", rule
    if rule_verdict(rule) == "bad_pattern":
        return "bad_pattern", rule
    search = re.compile(rule[1], rule[3]).search
    if search(""):
        return "matches_empty", rule
    return "valid" if any(map(search, samples)) else "no_match", rule
