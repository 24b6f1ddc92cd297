"""Convert messages to patterns by masking variable tokens and hashing the result."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstsight.functions.batches import (
    coalesce_batches,
    group_indices_by_value,
    split_large_batches,
)
from firstsight.functions.rewrite import (
    RuleChain,
    collapse_white_space,
    compile_chain,
    rewrite,
    rewrite_list,
)
from firstsight.functions.rules import DEFAULT_RULES, USABLE, Rule
from firstsight.functions.text import compute_fingerprint, null_to_empty
from firstsight.scale import (
    MAX_BROADCAST_BYTES,
    aggregate,
    collect_if_small,
    evaluate_once,
    repartition_by_keys,
    lookup,
    salted_join,
    union_by_name,
)
from firstsight.session import materialize

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = "sanitized string, rules_applied array<string>, rule_positions array<bigint>, rule_version int"
_PROFILE_CACHE_SIZE = 4096
_EVENTS_PER_SALT = 100_000


def load_base_rules(base_rules: DataFrame) -> tuple[Rule, ...]:
    """Load the valid rules from a base rule table in order, logging and skipping invalid ones."""
    rows = collect_if_small(base_rules)
    if rows is None:
        raise ValueError(
            f"Every task runs all base rules; {MAX_BROADCAST_BYTES} bytes is the limit."
        )
    valid_rules = []
    for row in sorted(rows, key=lambda row: row.rule_pos):
        try:
            valid_rules.append(Rule.from_stored(row.asDict(), row.rule_pos).checked())
        except ValueError as exc:
            logger.warning("Skipping a base rule. %s", exc)
    return tuple(valid_rules)


class Sanitizer:
    """Applies each stream's custom rules, if ``profiles`` are given, and then the base rules.

    Profiles that fit within ``max_shipped_bytes`` are shipped in the task closure to avoid a
    shuffle. Larger ones are co-partitioned with their events, so each task receives a profile once.
    A streaming DataFrame cannot be sorted, so large profiles are joined to its rows instead.
    """

    def __init__(
        self,
        base_rules: Sequence[Rule] = DEFAULT_RULES,
        profiles: DataFrame | None = None,
        max_shipped_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.base_rules = tuple(rule.checked() for rule in base_rules)
        self._shipped: dict[str, str] | None = {}
        if profiles is not None:
            self._profiles = profiles.selectExpr(
                "stream_id AS _stream",
                "to_json(struct(custom_rules, base_rules_enabled, rule_version)) AS _profile",
            )
            rows = collect_if_small(self._profiles, max_shipped_bytes)
            self._shipped = None if rows is None else dict(rows)

    def apply(self, df: DataFrame, text: Column | str = "message") -> DataFrame:
        """Sanitize the untruncated ``text`` column of a batch or streaming DataFrame.

        Adds ``sanitized``, its ``fingerprint``, the names and positions of the rules that matched
        (``rules_applied``, ``rule_positions``), ``has_profile`` and the profile's ``rule_version``.
        A null text has no pattern, so the first four columns are null.
        """
        sanitize = _sanitize_udf(self.base_rules, self._shipped)
        if self._shipped is not None:
            stream_id = null_to_empty("log_group") if self._shipped else F.lit("")
            results = evaluate_once(df, "_result", sanitize(text, stream_id))
        elif df.isStreaming:
            keyed = df.withColumn("_stream", null_to_empty("log_group"))
            joined = salted_join(keyed, self._profiles, ["_stream"], "left")
            results = evaluate_once(
                joined, "_result", sanitize(text, null_to_empty("_profile"))
            )
        else:
            results = _sanitize_by_stream(df, text, self._profiles, self.base_rules)
        columns = {
            "sanitized": F.expr("_result.sanitized"),
            "fingerprint": compute_fingerprint("_result.sanitized"),
            "rules_applied": F.expr("_result.rules_applied"),
            "rule_positions": F.expr("_result.rule_positions"),
            "has_profile": F.expr("_result.rule_version IS NOT NULL"),
            "rule_version": F.expr("coalesce(_result.rule_version, 0)"),
        }
        return results.withColumns(columns).drop("_result", "_stream", "_profile")


class _CompiledProfile(NamedTuple):
    """An executor-side stream profile with its valid rules compiled."""

    rules: RuleChain
    base_rules_enabled: bool
    version: int

    @classmethod
    def parse(cls, profile_json: str) -> _CompiledProfile:
        parsed = json.loads(profile_json)
        rules = (
            Rule.from_stored(rule, i)
            for i, rule in enumerate(parsed.get("custom_rules", []))
        )
        return cls(
            compile_chain(rule for rule in rules if rule.verdict() == USABLE),
            parsed.get("base_rules_enabled", True),
            parsed.get("rule_version", 0),
        )


def _sanitize_udf(
    base_rules: Sequence[Rule], profiles_by_stream: dict[str, str] | None
) -> Callable[..., Column]:
    """Build a sanitization UDF that takes a text and a profile key.

    The key is a stream id in ``profiles_by_stream``, or the profile JSON if that mapping is None.
    """

    def sanitize(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        base_chain = compile_chain(base_rules)

        @lru_cache(_PROFILE_CACHE_SIZE)
        def get_profile(key: str) -> _CompiledProfile | None:
            profile_json = (
                key if profiles_by_stream is None else profiles_by_stream.get(key)
            )
            return _CompiledProfile.parse(profile_json) if profile_json else None

        coalesced = coalesce_batches(
            pa.table(pair, ["text", "key"]) for pair in batches
        )
        for batch in split_large_batches(coalesced, "text"):
            streams = [
                (indices, get_profile(key))
                for key, indices in group_indices_by_value(batch["key"])
            ]
            yield _sanitize_batch(batch["text"], streams, base_chain)

    return F.arrow_udf(sanitize, _RESULT_SCHEMA)


def _sanitize_by_stream(
    df: DataFrame, text: Column | str, profiles: DataFrame, base_rules: Sequence[Rule]
) -> DataFrame:
    """Add ``_result`` by co-partitioning each profile with its events and sorting it before them.

    Skewed streams are salted in proportion to their event count, and only their profiles are
    replicated.
    """
    events = df.withColumn("_stream", null_to_empty("log_group"))
    salts = aggregate(
        events, ["_stream"], _salts=f"ceil(count(*) / {_EVENTS_PER_SALT})"
    )
    salts = materialize(salts)
    hash_cols = f"`{'`, `'.join(df.columns)}`"
    salted = lookup(
        events, materialize(salts.filter("_salts > 1")), ["_stream"], hash_cols, "left"
    )
    salted = salted.select(
        "_stream",
        F.expr(f"pmod(xxhash64({hash_cols}), coalesce(_salts, 1)) AS _salt"),
        F.struct(*df.columns).cast(df.schema.toNullable()).alias("_row"),
        (F.col(text) if isinstance(text, str) else text).alias("_text"),
    )
    replicas = profiles.join(salts, "_stream").selectExpr(
        "_stream", "explode(sequence(0, _salts - 1)) AS _salt", "_profile"
    )

    def sanitize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_chain, cache = compile_chain(base_rules), {}
        for batch in split_large_batches(batches, "_text"):
            incoming = batch.select(["_stream", "_profile"]).drop_null().to_pylist()
            cache |= {
                row["_stream"]: _CompiledProfile.parse(row["_profile"])
                for row in incoming
            }
            if len(event_rows := batch.filter(batch["_profile"].is_null())):
                streams = [
                    (indices, cache.get(key))
                    for key, indices in group_indices_by_value(event_rows["_stream"])
                ]
                result = _sanitize_batch(event_rows["_text"], streams, base_chain)
                yield pa.record_batch({"_row": event_rows["_row"], "_result": result})
            last_stream = batch["_stream"][-1].as_py()
            cache = {last_stream: cache.get(last_stream)}

    ordered = repartition_by_keys(
        union_by_name([salted, replicas]), ["_stream", "_salt"]
    ).sortWithinPartitions("_stream", F.isnull("_profile"))
    schema = ordered.selectExpr(
        "_row", f"CAST(null AS struct<{_RESULT_SCHEMA}>) AS _result"
    ).schema
    return ordered.mapInArrow(sanitize, schema.toNullable()).select("_row.*", "_result")


def _sanitize_batch(
    texts: pa.Array,
    streams: Sequence[tuple[np.ndarray, _CompiledProfile | None]],
    base_chain: RuleChain,
) -> pa.StructArray:
    """Apply each stream's custom rules to its rows, then the base rules where they are enabled."""
    versions = np.full(len(texts), None)
    base_mask = np.array(texts.is_valid())
    chains = []
    for indices, profile in streams:
        if profile:
            chains.append((indices, profile.rules))
            base_mask[indices] &= profile.base_rules_enabled
            versions[indices] = profile.version
    results = _run_chains(texts.fill_null(""), chains, base_chain, base_mask)
    return pa.StructArray.from_arrays(
        [*results, pa.array(versions, pa.int32())],
        ["sanitized", "rules_applied", "rule_positions", "rule_version"],
        mask=texts.is_null(),
    )


def _run_chains(
    texts: pa.Array,
    chains: Sequence[tuple[np.ndarray, RuleChain]],
    base_chain: RuleChain,
    base_mask: np.ndarray,
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Apply each chain to its rows, then ``base_chain`` to the rows selected by ``base_mask``.

    Returns the sanitized texts and the names and positions of the rules that matched each row.
    """
    current = texts.to_numpy(zero_copy_only=False)
    rules, matches = [], []
    for indices, chain in chains:
        strings = current[indices].tolist()
        for compiled, hit_indices in zip(chain, rewrite_list(strings, chain)):
            if hit_indices:
                matches.append(
                    [indices[hit_indices], np.full(len(hit_indices), len(rules))]
                )
                rules.append(compiled.rule)
        current[indices] = np.array(strings, object)

    rewritten, hits = rewrite(pa.array(current[base_mask], pa.string()), base_chain)
    current[base_mask] = rewritten.to_numpy(zero_copy_only=False)
    hit_indices, rule_indices = np.nonzero(hits)
    matches.append([np.flatnonzero(base_mask)[hit_indices], rule_indices + len(rules)])
    rules += [compiled.rule for compiled in base_chain]

    matched_rows, matched_rules = np.hstack(matches)
    rules_by_row = matched_rules[np.argsort(matched_rows, kind="stable")]
    end_offsets = np.cumsum(np.bincount(matched_rows, minlength=len(texts)))
    offsets = pa.array(np.append(0, end_offsets), pa.int32())
    names = pa.array([rule.name for rule in rules], pa.string())
    positions = pa.array([rule.position for rule in rules], pa.int64())
    return (
        collapse_white_space(pa.array(current, pa.string())),
        pa.ListArray.from_arrays(offsets, names.take(rules_by_row)),
        pa.ListArray.from_arrays(offsets, positions.take(rules_by_row)),
    )
