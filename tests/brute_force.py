"""Brute-force reference implementations of the deterministic queries.

Each implementation is named after its query, takes ``PlainTables`` and yields rows in column order.
"""

import re
import struct
from collections import Counter
from datetime import timedelta
from functools import cmp_to_key

from firstsight.functions.categories import CATEGORY_KEYWORDS
from tests import plain_tables as plain
from tests.plain_tables import group_by, is_excluded, sanitize
from tests.rows import at

HEX_TOKEN = ("HEX_TOKEN", r"\b[0-9a-f]{8,}\b", "<HEX-TOKEN>", 0)
REQUIRED_CATEGORIES = (
    "vpc_flow unauthorized mimecast api_error timestamp_parse dns ms_auth".split()
)


def group_by_fingerprint(events):
    return group_by(events, lambda event: event.fingerprint)


def group_by_log_group(events):
    return group_by(events, lambda event: event.group)


def group_by_new_fingerprint(t, events):
    return {
        key: members
        for key, members in group_by_fingerprint(events).items()
        if key not in t.known
    }


def distinct(patterns):
    return len({pattern.fingerprint for pattern in patterns})


def deduplicate_by(rows, key):
    return {getattr(row, key): row for row in rows}.values()


def category(message):
    text = message.lower()
    matching = (
        name
        for name, keywords in CATEGORY_KEYWORDS
        if all(word in text for word in keywords)
    )
    return next(matching, "other")


def ingest_envelopes(t):
    for row, _, envelope in t.deliveries:
        for position, message in enumerate(envelope.messages if envelope else []):
            timestamp = envelope.stamps[position]
            timestamp = (
                timestamp if type(timestamp) is int and abs(timestamp) < 2**63 else None
            )
            if not is_excluded(message):
                source = envelope.log_group, envelope.log_stream
                yield row.delivery_id, position, *source, timestamp, message


def envelope_quarantine(t):
    failures = Counter(
        (row.delivery_id, row.received_at, error)
        for row, error, _ in t.deliveries
        if error
    )
    return [(*delivery, count) for delivery, count in failures.items()]


def ingest_counters(t):
    decoded = [envelope for *_, envelope in t.deliveries if envelope]
    for group, envelopes in group_by(
        decoded, lambda envelope: envelope.log_group
    ).items():
        excluded = [
            is_excluded(message)
            for envelope in envelopes
            for message in envelope.messages
        ]
        yield group, len(envelopes), len(excluded), excluded.count(
            False
        ), excluded.count(True)


def sanitize_base(t):
    return [(event.id, *event.base[:3]) for event in t.events]


def sanitize_by_stream(t):
    for e in t.events:
        yield e.id, t.version(e.group), e.sanitized, e.fingerprint, e.rules_applied


def profile_rules_load(t):
    for stream in t.profiles:
        for position, rule in enumerate(t.custom_rules(stream)):
            yield stream, position, rule[0], rule[3], plain.rule_verdict(rule)


def effective_rule_chains(t):
    for group in {row.log_group or "" for row in t.log_events}:
        num_custom = len(plain.filter_usable_rules(t.custom_rules(group)))
        for step, rule in enumerate(t.chain(group)):
            yield group, step, "custom" if step < num_custom else "base", *rule[
                :3
            ], t.version(group)


def rule_solo_rewrites(t):
    for event in t.events:
        for position, (name, pattern, replacement, flags) in t.base_by_position.items():
            rewritten, matches = re.subn(
                pattern, replacement, event.message, flags=flags
            )
            if matches:
                yield event.id, position, name, matches, rewritten


def rule_hit_frequency(t):
    for step, (position, rule) in enumerate(t.base_by_position.items()):
        if hits := sum(step in message.turns for message in t.exported):
            yield position, rule[0], hits, 100 * hits / len(t.exported)


def rule_shadowing(t):
    for row in t.base_rules:
        standalone_hits = chain_hits = set()
        if rule := t.base_by_position.get(row.rule_pos):
            step = list(t.base_by_position).index(row.rule_pos)
            standalone_hits = {
                m.address for m in t.exported if re.search(rule[1], m.message, rule[3])
            }
            chain_hits = {m.address for m in t.exported if step in m.turns}
        hit_sets = (
            standalone_hits,
            chain_hits,
            standalone_hits - chain_hits,
            chain_hits - standalone_hits,
        )
        yield row.rule_pos, row.rule_name, *map(len, hit_sets)


def rule_ablation(t):
    for row in t.base_rules:
        other_rules = [
            rule
            for position, rule in t.base_by_position.items()
            if position != row.rule_pos
        ]
        ablated_count = distinct(sanitize(m.message, other_rules) for m in t.exported)
        yield row.rule_pos, row.rule_name, ablated_count, ablated_count - distinct(
            t.exported
        )


def rule_change_impact(t):
    mappings = [
        (sanitize(e.message, [*t.base, HEX_TOKEN]), e.base.fingerprint)
        for e in t.events
    ]
    for (text, new_key), members in group_by(
        mappings, lambda mapping: mapping[0][:2]
    ).items():
        old_keys = [old_key for _, old_key in members]
        if changed := len(old_keys) - old_keys.count(new_key):
            yield new_key, text[:1024], len(old_keys), changed, len(
                set(old_keys)
            ), new_key not in t.known


def custom_rule_hits(t):
    events = group_by_log_group(t.events)
    for stream in t.profiles:
        rules = [
            (position, r)
            for position, r in enumerate(t.custom_rules(stream))
            if plain.filter_usable_rules([r])
        ]
        for step, (position, rule) in enumerate(rules):
            hits = sum(step in event.turns for event in events[stream])
            yield stream, position, rule[0], len(events[stream]), hits


def profile_compression_gain(t):
    for group, events in group_by_log_group(t.events).items():
        counts = len(events), distinct(e.base for e in events), distinct(events)
        yield group, group in t.profiles, *counts, len(events) / distinct(events)


def detect_new_patterns(t):
    for fingerprint, (first, *rest) in group_by_new_fingerprint(
        t, t.delivered_events
    ).items():
        origin = first.time, first.group, t.release_at(first.time)
        texts = first.sanitized[:512], first.message[:512]
        yield fingerprint, *origin, *texts, first.rules_applied, 1 + len(rest)


def fingerprint_events(t):
    seen = set(t.known)
    for event in t.events:
        yield event.id, "ok", event.fingerprint, event.fingerprint not in seen, event.rules_applied
        seen.add(event.fingerprint)
    for row in t.log_events:
        if not row.message:
            yield row.event_id, "skipped", None, False, None


def get_pending_dead_letters(t):
    """Yield each run with a pending dead letter and its (log group, message) pairs, or None if malformed."""
    for run in deduplicate_by(t.invocations, "invocation_id"):
        dead_letter = run.dead_letter
        if not dead_letter or not dead_letter["queued_at"] or dead_letter["removed_at"]:
            continue
        body = plain.json_or_none(dead_letter["body"], dict)
        records = None
        if run.handler == "fingerprinter" and body is not None:
            records = [
                (
                    plain.to_json_text(body.get("logGroup")),
                    plain.to_json_text(body.get("message")),
                )
            ]
        elif (
            run.handler == "ingestor" and body and isinstance(body.get("awslogs"), dict)
        ):
            if envelope := plain.decode_payload(body["awslogs"].get("data"))[1]:
                records = [
                    (envelope.log_group, message) for message in envelope.messages
                ]
        yield run, records


def dead_letter_backlog(t):
    queues = group_by(
        get_pending_dead_letters(t),
        lambda entry: (entry[0].environment, entry[0].handler),
    )
    for queue, entries in queues.items():
        oldest = min(run.dead_letter["queued_at"] for run, _ in entries)
        decoded = [records for _, records in entries if records is not None]
        yield *queue, len(entries), oldest, len(entries) - len(decoded), sum(
            map(len, decoded)
        )


def post_deploy_patterns(t):
    for key, occurrences in group_by_new_fingerprint(t, t.events).items():
        first = occurrences[0]
        deployment = t.deployment_at(occurrences[0].time)
        if deployment and first.time - deployment.deployed_at < timedelta(minutes=30):
            details = first.time, first.group, len(occurrences), first.sanitized[:1024]
            yield deployment.deploy_id, deployment.release_id, key, *details


def dead_letter_replay(t):
    events = [
        t.event([run.dead_letter["queued_at"]], group, text)
        for run, records in get_pending_dead_letters(t)
        for group, text in records or []
        if text and not (run.handler == "ingestor" and is_excluded(text))
    ]
    for key, occurrences in group_by_fingerprint(events).items():
        stored_count = t.known[key].occurrence_count if key in t.known else 0
        yield key, len(occurrences), min(
            e.time for e in occurrences
        ), key not in t.known, len(occurrences) + stored_count


def merge_state(t, state, events):
    events_by_key = group_by_fingerprint(events)
    for key in state.keys() | events_by_key.keys():
        times = [event.time for event in events_by_key[key]]
        if row := state.get(key):
            stats = (
                row.first_seen,
                max([row.last_seen, *times]),
                row.occurrence_count + len(times),
            )
            details = row.sample_message, row.sanitized_message, row.release_id, row.ttl
            yield key, *stats, *details, "updated" if times else "unchanged"
        else:
            first = events_by_key[key][0]
            details = (
                first.message[:1024],
                first.sanitized[:1024],
                t.release_at(first.time),
                None,
            )
            yield key, min(times), max(times), len(times), *details, "inserted"


def state_rebuild(t):
    return [row[:7] for row in merge_state(t, {}, t.events)]


def state_upsert(t):
    return merge_state(t, t.known, t.events)


def known_pattern_recurrence(t):
    for key, occurrences in group_by_fingerprint(t.events).items():
        if row := t.known.get(key):
            stats = (
                len(occurrences),
                len(group_by_log_group(occurrences)),
                occurrences[0].time,
                occurrences[-1].time,
            )
            yield key, row.release_id, row.occurrence_count, *stats


def state_rekey(t):
    rekeyed = []
    for row in sorted(
        t.known_fingerprints, key=lambda row: (row.first_seen, row.fingerprint)
    ):
        resanitized = sanitize(row.sanitized_message, [HEX_TOKEN])
        if resanitized.turns and len(row.sanitized_message) < 1024:
            rekeyed.append((resanitized.fingerprint, resanitized.sanitized, row))
        else:
            rekeyed.append((row.fingerprint, row.sanitized_message, row))
    for key, entries in group_by(rekeyed, lambda entry: entry[0]).items():
        (_, text, oldest), rows = entries[0], [entry[2] for entry in entries]
        stats = max(row.last_seen for row in rows), sum(
            row.occurrence_count for row in rows
        )
        details = oldest.sample_message, text[:1024], oldest.release_id
        yield key, oldest.first_seen, *stats, *details, len(rows)


def release_new_pattern_counts(t):
    release_by_key = {
        key: t.release_at(events[0].time)
        for key, events in group_by_new_fingerprint(t, t.events).items()
    }
    release_by_key |= {key: row.release_id for key, row in t.known.items()}
    event_counts = Counter(event.fingerprint for event in t.events)
    for release, keys in group_by(release_by_key, release_by_key.get).items():
        stored_count = sum(key in t.known for key in keys)
        yield release, stored_count, len(keys) - stored_count, sum(
            event_counts[key] for key in keys
        )


def release_pattern_diff(t):
    events = group_by(
        t.events, lambda e: getattr(t.deployment_at(e.time), "deploy_id", None)
    )
    previous_id, previous_keys = None, set()
    for row in sorted(t.deployments, key=lambda row: (row.deployed_at, row.deploy_id)):
        if keys := set(group_by_fingerprint(events[row.deploy_id])):
            counts = (
                len(keys - previous_keys),
                len(keys & previous_keys),
                len(previous_keys - keys),
            )
            yield row.deploy_id, row.release_id, previous_id, *counts
            previous_id, previous_keys = row.deploy_id, keys


def compression_report(t):
    num_malformed = sum(
        not plain.all_objects(plain.json_or_none(e.body, list)) for e in t.log_exports
    )
    total = len(t.exported)
    unique = distinct(t.exported)
    yield total, unique, total / unique if total else None, num_malformed


def fingerprint_frequency(t):
    for key, occurrences in group_by_fingerprint(t.exported).items():
        percent = 100 * len(occurrences) / len(t.exported)
        yield key, len(occurrences), percent, occurrences[0].sanitized, [
            m.message for m in occurrences[:3]
        ]


def top_fingerprints(t):
    def truncate(text):
        return text[:120] + " …" * (len(text) > 120)

    top = sorted(fingerprint_frequency(t), key=lambda row: -row[1])[:5]
    for rank, (*stats, sanitized, samples) in enumerate(top, 1):
        yield rank, *stats, truncate(sanitized), list(map(truncate, samples))


def top_fingerprints_per_group(t):
    for group, events in group_by_log_group(
        e for e in t.events if not is_excluded(e.message)
    ).items():
        top = sorted(
            group_by_fingerprint(events).items(), key=lambda item: -len(item[1])
        )[:5]
        for rank, (key, occurrences) in enumerate(top, 1):
            percent = 100 * len(occurrences) / len(events)
            yield group, rank, key, len(occurrences), percent, occurrences[0].sanitized[
                :1024
            ]


def compression_guard(t):
    for key, events in group_by(
        t.events, lambda e: (e.time.date(), t.release_at(e.time))
    ).items():
        unique = distinct(event.base for event in events)
        yield *key, len(events), unique, len(events) / unique, len(
            events
        ) / unique < 1.5


def category_compression(t):
    for name, messages in group_by(t.exported, lambda m: category(m.message)).items():
        sizes = [
            len(occurrences) for occurrences in group_by_fingerprint(messages).values()
        ]
        yield name, sum(sizes), len(sizes), sizes.count(1), max(sizes), sum(
            sizes
        ) / len(sizes)


def golden_mismatches(t):
    for row in t.golden_samples:
        expected = row.sample_id, row.suite_id, row.category, row.expected_fingerprint
        if row.message is None:
            yield *expected, None, None, None
        elif (
            actual := sanitize(row.message, t.base)
        ).fingerprint != row.expected_fingerprint:
            yield *expected, actual.fingerprint, actual.sanitized[
                :200
            ], actual.rules_applied


def golden_regression_gate(t):
    failures = Counter(row[1] for row in golden_mismatches(t))
    for suite, samples in group_by(t.golden_samples, lambda row: row.suite_id).items():
        by_category = group_by(samples, lambda row: row.category)
        underrepresented = sorted(
            name for name in REQUIRED_CATEGORIES if len(by_category[name]) < 2
        )
        vpc_flow_count, unauthorized_count = (
            len({s.expected_fingerprint for s in by_category[name]} - {None})
            for name in REQUIRED_CATEGORIES[:2]
        )
        categories_valid = (
            not underrepresented and vpc_flow_count <= 3 and unauthorized_count <= 1
        )
        passed = len(samples) == 50 and not failures[suite] and categories_valid
        yield suite, len(samples), failures[
            suite
        ], underrepresented, vpc_flow_count, unauthorized_count, passed


def get_write_requests(t, action):
    requests = list(deduplicate_by(t.store_requests, "request_id"))
    requests.sort(key=lambda r: (r.requested_at, r.request_id))
    return [
        r
        for r in requests
        if r.action == action and None not in (r.stream_id, r.pattern_id)
    ]


def as_hex(embedding):
    return None if embedding is None else embedding.hex().upper()


def vector_as_hex(vector):
    return as_hex(struct.pack(f"<{len(vector)}f", *vector))


def pattern_upsert(t):
    table = {}
    for p in t.unknown_patterns:
        state = p.captured_at, p.status, as_hex(p.embedding), p.cluster_id
        table[p.stream_id, p.pattern_id] = p.message, p.sanitized_message, *state
    for r in get_write_requests(t, "upsert"):
        if plain.valid_vector_or_none(r.vector):
            texts = (r.message or "")[:1024], (r.sanitized_message or "")[:1024]
            state = r.requested_at, "UNPROCESSED", vector_as_hex(r.vector), None
            table[r.stream_id, r.pattern_id] = *texts, *state
    return [(*key, *row) for key, row in table.items()]


def pattern_status_update(t):
    table = {
        (p.stream_id, p.pattern_id): (
            p.status,
            p.cluster_id,
            as_hex(p.embedding),
            p.captured_at,
            0,
        )
        for p in t.unknown_patterns
    }
    for r in get_write_requests(t, "update_status"):
        if r.status is not None:
            key = r.stream_id, r.pattern_id
            _, cluster_id, embedding, captured_at, num_updates = table.get(
                key, (None, None, None, None, 0)
            )
            cluster_id = cluster_id if r.cluster_id is None else r.cluster_id
            embedding = (
                vector_as_hex(r.vector)
                if plain.valid_vector_or_none(r.vector)
                else embedding
            )
            table[key] = r.status, cluster_id, embedding, captured_at, num_updates + 1
    return [(*key, *row) for key, row in table.items()]


def embedding_decode(t):
    for pattern in t.with_vectors:
        vector = plain.decode(pattern.embedding)
        yield pattern.pattern_id, len(vector), sum(
            v * v for v in vector
        ) ** 0.5, plain.normalize_vector(vector)


def similar_pairs(t, eps=0.15):
    for stream, patterns in t.embedded_by_stream.items():
        for a, b, similarity in plain.find_similar_pairs(patterns, eps):
            yield a.pattern_id, b.pattern_id, stream, similarity


def rank_search_candidates(t):
    """Yield each search's request ID, top_k and all (score, pattern) candidates by descending score."""

    def compare(a, b):
        if abs(a[0] - b[0]) > 1e-12:
            return b[0] - a[0]
        return -1 if a[1].pattern_id < b[1].pattern_id else 1

    stored = [
        (plain.normalize_vector(plain.decode(p.embedding)), p) for p in t.with_vectors
    ]
    for r in deduplicate_by(t.store_requests, "request_id"):
        if r.action == "search" and plain.valid_vector_or_none(r.vector):
            query, min_score = plain.normalize_vector(r.vector), (
                0.85 if r.min_score is None else r.min_score
            )
            same_dimension = [(u, p) for u, p in stored if len(u) == len(query)]
            scored = [(sum(map(float.__mul__, u, query)), p) for u, p in same_dimension]
            ranked = sorted(
                (hit for hit in scored if hit[0] >= min_score), key=cmp_to_key(compare)
            )
            yield r.request_id, max(10 if r.top_k is None else r.top_k, 0), ranked


def similar_search(t):
    for request_id, top_k, candidates in rank_search_candidates(t):
        for rank, (score, pattern) in enumerate(candidates[:top_k], 1):
            yield request_id, rank, pattern.pattern_id, pattern.stream_id, score


def pattern_clusters(t, eps=0.15):
    for stream, patterns in t.embedded_by_stream.items():
        clusters = enumerate(plain.find_clusters(patterns, eps))
        assignments = {
            pattern_id: (label, len(members))
            for label, members in clusters
            for pattern_id in members
        }
        yield from (
            (p.pattern_id, stream, *assignments.get(p.pattern_id, (-1, None)))
            for p in patterns
        )


def pattern_clusters_dense(t, min_points=4):
    for stream, patterns in t.embedded_by_stream.items():
        adjacency = plain.find_neighbours(patterns, 0.15)
        core = [
            pattern_id
            for pattern_id, neighbours in adjacency.items()
            if len(neighbours) + 1 >= min_points
        ]
        clusters = enumerate(plain.find_connected_components(adjacency, core))
        labels = {
            pattern_id: label for label, members in clusters for pattern_id in members
        }
        for pattern_id, neighbours in adjacency.items():
            label = min(
                (
                    labels[other]
                    for other in neighbours | {pattern_id}
                    if other in labels
                ),
                default=-1,
            )
            role = (
                "core" if pattern_id in labels else "noise" if label < 0 else "border"
            )
            yield pattern_id, stream, len(neighbours), role, label


def cluster_eps_sweep(t):
    for stream, patterns in t.embedded_by_stream.items():
        for percent in (5, 10, 15, 20, 25):
            sizes = [
                len(members) for members in plain.find_clusters(patterns, percent / 100)
            ]
            noise = len(patterns) - sum(sizes)
            yield stream, percent, len(sizes), sum(sizes), noise, max(sizes, default=0)


def rule_reply_validate(t):
    return [
        (row.reply_id, row.attempt, row.verdict, row.accepted)
        for row in t.judged_replies
    ]


def profile_rules_merge(t):
    for stream in t.profiles.keys() | t.gained_rules.keys():
        new_rules = t.gained_rules.get(stream, [])
        rules = t.custom_rules(stream) + new_rules
        rule_columns = [rule[0] for rule in rules], [rule[1] for rule in rules]
        yield stream, *rule_columns, len(new_rules), t.version(stream) + bool(
            new_rules
        ), t.uses_base(stream)


def mined_rule_gain(t):
    for stream, new_rules in t.gained_rules.items():
        if new_rules:
            events, chain = group_by_log_group(t.events)[stream], t.chain(
                stream, new_rules
            )
            distinct_after = distinct(
                sanitize(event.message, chain) for event in events
            )
            yield stream, len(new_rules), len(events), distinct(events), distinct_after


def stream_fingerprints(t):
    for e in t.events:
        if not is_excluded(e.message):
            yield e.id, e.group, e.fingerprint, e.sanitized[:1024], e.rules_applied


def stream_running_state(t):
    return [row[:4] for row in state_rebuild(t)]


def stream_realert_after_expiry(t):
    for key, occurrences in group_by_fingerprint(t.events).items():
        times = [event.time for event in occurrences]
        while times:
            expires_at = times[0] + timedelta(hours=72)
            window_times = [time for time in times if time < expires_at]
            yield key, window_times[0], expires_at, window_times[-1], len(window_times)
            times = times[len(window_times) :]


def stream_profile_refresh(t):
    for group, events in group_by_log_group(
        e for e in t.events if e.time < at(days=7)
    ).items():
        yield "before", group, 0, len(events), distinct(event.base for event in events)
    for group, events in group_by_log_group(
        e for e in t.events if e.time >= at(days=7)
    ).items():
        yield "after", group, t.version(group), len(events), distinct(events)


def watch_log_groups(t):
    def is_delivered(event):
        text = (plain.json_or_none(event.message, dict) or {}).get("message")
        ignored_phrases = "Unable to upload to API", "friendly_reason:"
        return (
            isinstance(text, str)
            and "ERROR" in text
            and not any(p in text for p in ignored_phrases)
        )

    def is_suppressed(event):
        if (deployment := t.deployment_at(event.time)) is None:
            return is_excluded(event.message)
        phrases = map(str.strip, (deployment.exclude_patterns or "").lower().split(","))
        return any(phrase and phrase in event.message.lower() for phrase in phrases)

    filtered = [
        event for event in t.events if is_delivered(event) and not is_suppressed(event)
    ]
    for key, occurrences in group_by_fingerprint(filtered).items():
        if row := t.known.get(key):
            count = len(occurrences) + row.occurrence_count
            yield key, len(occurrences), count, row.first_seen, row.release_id, 0
        else:
            yield key, len(occurrences), len(occurrences), occurrences[
                0
            ].time, t.release_at(occurrences[0].time), 1


def mined_rule_rollout(t):
    rekeyed = []
    for event in t.events:
        if event.fingerprint in t.known and (
            new_rules := t.gained_rules.get(event.group)
        ):
            resanitized = sanitize(event.message, t.chain(event.group, new_rules))
            rekeyed += (
                []
                if resanitized.fingerprint in t.known
                else [(resanitized, t.known[event.fingerprint])]
            )
    for row in t.known.values():
        yield row.fingerprint, row.first_seen, row.release_id, row.sanitized_message, 0, 0
    for (key, text), mappings in group_by(
        rekeyed, lambda m: (m[0].fingerprint, m[0].sanitized)
    ).items():
        sources = {
            (old.first_seen, old.fingerprint, old.release_id) for _, old in mappings
        }
        first_seen, _, release = min(sources)
        yield key, first_seen, release, text[:1024], len(sources), len(mappings)


def mined_rule_lineage(t):
    members = group_by(t.unknown_patterns, lambda p: (p.stream_id, p.cluster_id))
    accepted = sorted(
        (r for r in t.judged_replies if r.accepted), key=lambda r: r.cluster_id
    )
    for stream, replies in group_by(accepted, lambda r: r.stream_id).items():
        names = [rule[0] for rule in t.custom_rules(stream)]
        for r in replies:
            name, pattern, replacement, flags = r.rule
            if name in names:
                continue
            regex = re.compile(pattern, flags)
            lineage = stream, r.cluster_id, name, len(names), r.reply_id
            names.append(name)
            for p in members[stream, r.cluster_id]:
                sample = p.sanitized_message or p.message or ""
                rewritten = (
                    regex.sub(replacement, sample)
                    if plain.filter_usable_rules([r.rule])
                    else None
                )
                yield p.pattern_id, *lineage, sample, bool(
                    regex.search(sample)
                ), rewritten


def stale_state_audit(t):
    patterns_by_message = group_by(t.unknown_patterns, lambda p: p.message)
    for key, row in t.known.items():
        matches = patterns_by_message[row.sample_message]
        if not matches:
            yield key, None, None, None, "no_stream"
            continue
        first = min(
            matches,
            key=lambda p: (not p.captured_at, p.captured_at or at(), p.pattern_id),
        )
        current_key = sanitize(row.sample_message, t.chain(first.stream_id)).fingerprint
        status = (
            "current"
            if current_key == key
            else "superseded" if current_key in t.known else "stale"
        )
        result = (
            (None, "cut") if len(row.sample_message) >= 1024 else (current_key, status)
        )
        yield key, first.stream_id, t.version(first.stream_id), *result


def replayed_store(t):
    """Replay the store requests in order and return all search hits and the final table state."""
    table = {(p.pattern_id, p.stream_id): vars(p) for p in t.unknown_patterns}
    hits = []
    columns = "message", "sanitized_message", "captured_at", "status", "cluster_id"
    requests = deduplicate_by(t.store_requests, "request_id")
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        key = (r.pattern_id, r.stream_id)
        vector = plain.valid_vector_or_none(r.vector)
        embedding = vector and bytes.fromhex(vector_as_hex(vector))
        if r.action == "upsert" and None not in key and vector:
            texts = (r.message or "")[:1024], (r.sanitized_message or "")[:1024]
            values = *texts, r.requested_at, "UNPROCESSED"
            table[key] = dict(zip(columns, values), embedding=embedding)
        elif r.action == "update_status" and None not in (*key, r.status):
            updates = dict(
                status=r.status, cluster_id=r.cluster_id, embedding=embedding
            )
            table[key] = table.get(key, {}) | {
                k: v for k, v in updates.items() if v is not None
            }
        elif r.action == "search" and vector:
            query = plain.normalize_vector(vector)
            min_score = r.min_score
            scored = []
            for row_key, row in table.items():
                if len(stored := plain.decode(row.get("embedding")) or []) == len(
                    query
                ):
                    score = sum(
                        map(float.__mul__, plain.normalize_vector(stored), query)
                    )
                    scored += (
                        [(score, row_key)]
                        if score >= (0.85 if min_score is None else min_score)
                        else []
                    )
            scored.sort(key=lambda hit: (-round(hit[0], 11), hit[1]))
            top_k = max(10 if r.top_k is None else r.top_k, 0)
            for rank, (score, row_key) in enumerate(scored[:top_k], 1):
                projected = map(table[row_key].get, columns)
                hits.append((r.request_id, rank, score, *row_key[::-1], *projected))
    return hits, table


def store_request_replay(t):
    return replayed_store(t)[0]
