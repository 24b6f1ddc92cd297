"""The fingerprint state: when each pattern was first and last seen, and how often."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.clock import DAY, period_start
from firstsight.functions.rules import Rule
from firstsight.functions.text import MAX_STORED_LENGTH, truncate
from firstsight.operators.sanitize import Sanitizer
from firstsight.scale import aggregate, lookup, with_row_number
from firstsight.session import materialize


def count_occurrences(fingerprinted: DataFrame) -> DataFrame:
    """Aggregate first and last ingestion time and event count by fingerprint (batch or stream)."""
    return aggregate(
        fingerprinted,
        ["fingerprint"],
        first_seen="min(ingested_at)",
        last_seen="max(ingested_at)",
        occurrence_count="count(*)",
    )


def summarize_occurrences(
    fingerprinted: DataFrame,
    tie_breakers: Sequence[str] = ("event_id",),
    keys: Sequence[str] = ("fingerprint",),
    whole_text: bool = False,
) -> DataFrame:
    """Return each fingerprint's occurrence statistics and the details of its first event.

    Events are ordered by ``ingested_at``, then ``tie_breakers``. Partial aggregation leaves one row
    per fingerprint and task before the shuffle, however frequent a pattern is. Texts are truncated
    to the stored length; ``whole_text`` also keeps the untruncated ``sanitized`` column.
    """
    first_event = F.struct(
        F.col("ingested_at").alias("first_seen"),
        *tie_breakers,
        "log_group",
        truncate("message").alias("sample_message"),
        truncate("sanitized").alias("sanitized_message"),
        "rules_applied",
        *(["sanitized"] if whole_text else []),
    )
    return aggregate(
        fingerprinted.select(*keys, "ingested_at", first_event.alias("event")),
        keys,
        first="min(event)",
        last_seen="max(ingested_at)",
        occurrences="count(*)",
    ).select(*keys, "first.*", "last_seen", "occurrences")


def summarize_occurrences_by_line(
    line_index: DataFrame,
    events: DataFrame,
    sanitizer: Sanitizer,
    whole_text: bool = False,
) -> DataFrame:
    """Like ``summarize_occurrences``, but from a text-free index, with each first event's ``line``.

    ``line_index`` holds the ``line``, ``event_id``, ``ingested_at`` and ``fingerprint`` of the
    ``events``. Only the first event of each pattern is sanitized again to recover its details.
    """
    counts = materialize(
        aggregate(
            line_index.filter("fingerprint IS NOT NULL"),
            ["fingerprint"],
            first="min(struct(ingested_at, event_id, line))",
            last_seen="max(ingested_at)",
            occurrences="count(*)",
        )
    )
    is_first = [
        events[key].eqNullSafe(counts["first"][key])
        for key in ("event_id", "ingested_at")
    ]
    earliest = sanitizer.apply(
        events.join(counts.select("first"), is_first, "left_semi")
    )
    details = summarize_occurrences(earliest, whole_text=whole_text).drop(
        "last_seen", "occurrences"
    )
    totals = counts.select("fingerprint", "first.line", "last_seen", "occurrences")
    return details.join(totals, "fingerprint")


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial occurrence summaries into one row per fingerprint."""
    detail_cols = summaries.drop("fingerprint", "last_seen", "occurrences").columns
    return aggregate(
        summaries,
        ["fingerprint"],
        first=f"min(struct({', '.join(detail_cols)}))",
        last_seen="max(last_seen)",
        occurrences="sum(occurrences)",
    ).select("fingerprint", "first.*", "last_seen", "occurrences")


def filter_new_fingerprints(df: DataFrame, state: DataFrame) -> DataFrame:
    """Return the rows whose fingerprint is not in the state."""
    return df.join(state.select("fingerprint"), "fingerprint", "left_anti")


def build_state_upserts(
    state: DataFrame,
    summaries: DataFrame,
    source: str,
    time_to_live: timedelta | None = None,
) -> DataFrame:
    """Build the state rows to upsert from occurrence summaries.

    An existing pattern has its count increased and keeps its sample and release. Only the
    ``source`` that created it can move its ``first_seen`` earlier, so streaming results do not
    depend on micro-batch boundaries. A new pattern expires ``time_to_live`` after it was first
    seen, or never if that is None.
    """
    ttl_seconds = "null" if time_to_live is None else int(time_to_live.total_seconds())
    stored = state.selectExpr("fingerprint", "struct(*) AS stored")
    merged = summaries.withColumn("source", F.lit(source)).join(
        stored, "fingerprint", "left"
    )
    return merged.selectExpr(
        "fingerprint",
        """if(stored IS NULL OR stored.created_by = source,
              least(stored.first_seen, first_seen), stored.first_seen) AS first_seen""",
        "greatest(stored.last_seen, last_seen) AS last_seen",
        "coalesce(stored.occurrence_count, 0) + occurrences AS occurrence_count",
        "coalesce(stored.sample_message, sample_message) AS sample_message",
        "coalesce(stored.sanitized_message, sanitized_message) AS sanitized_message",
        "coalesce(stored.release_id, release_id) AS release_id",
        f"if(stored IS NULL, unix_seconds(first_seen) + {ttl_seconds}, stored.ttl) AS ttl",
        "stored.category_label",
        "stored.severity_label",
        "if(stored IS NULL, source, stored.created_by) AS created_by",
        "source AS updated_by",
    )


def find_recurring_patterns(state: DataFrame, fingerprinted: DataFrame) -> DataFrame:
    """Return the known patterns that recur, with event count, log group count and time range."""
    per_group = aggregate(
        fingerprinted,
        ["fingerprint", "log_group"],
        events="count(*)",
        first="min(ingested_at)",
        last="max(ingested_at)",
    )
    observed = aggregate(
        per_group,
        ["fingerprint"],
        events="sum(events)",
        log_groups="count(*)",
        returned_at="min(first)",
        latest_at="max(last)",
    )
    stored = state.selectExpr(
        "fingerprint", "release_id", "occurrence_count AS stored_count"
    )
    return stored.join(observed, "fingerprint")


def drop_expired(state: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Keep rows whose ``ttl`` is null or after ``as_of`` (default: the latest ``last_seen``)."""
    now = F.lit(as_of) if as_of else state.selectExpr("max(last_seen)").scalar()
    return state.filter(F.isnull("ttl") | (F.col("ttl") > F.unix_seconds(now)))


def with_new_keys(state: DataFrame, added_rule: Rule) -> DataFrame:
    """Recompute each state row's text and fingerprint after appending a base rule.

    The previous key is kept as ``old_fingerprint``. A text at the maximum stored length may have
    been truncated, so its new fingerprint cannot be determined and the row is left unchanged.
    """
    stored = state.withColumnRenamed("fingerprint", "old_fingerprint")
    is_affected = (
        f"length(sanitized_message) < {MAX_STORED_LENGTH} AND size(rules_applied) > 0"
    )
    columns = {
        "fingerprint": F.expr(f"if({is_affected}, fingerprint, old_fingerprint)"),
        "sanitized_message": truncate(
            F.expr(f"if({is_affected}, sanitized, sanitized_message)")
        ),
    }
    rewritten = Sanitizer([added_rule]).apply(stored, "sanitized_message")
    return rewritten.withColumns(columns).select("old_fingerprint", *state.columns)


def merge_duplicate_fingerprints(rekeyed: DataFrame) -> DataFrame:
    """Merge rows that share a fingerprint, summing counts and keeping the oldest row's sample.

    The merged row takes the latest expiry (none if any row never expires) and the oldest non-null
    labels.
    """
    order = "struct(first_seen, old_fingerprint)"
    return aggregate(
        rekeyed,
        ["fingerprint"],
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
        occurrence_count="sum(occurrence_count)",
        oldest=f"min_by(struct(sample_message, sanitized_message, release_id, created_by), {order})",
        ttl="if(count(ttl) = count(*), max(ttl), null)",
        category_label=f"min_by(category_label, {order}) FILTER (WHERE category_label IS NOT NULL)",
        severity_label=f"min_by(severity_label, {order}) FILTER (WHERE severity_label IS NOT NULL)",
    ).select("*", "oldest.*")


def find_moved_patterns(
    state: DataFrame, events: DataFrame, before: Sanitizer, after: Sanitizer
) -> DataFrame:
    """Map each known ``old_fingerprint`` to any ``fingerprint`` that would alert under new rules.

    Custom rules run on raw text, so the mapping is derived from events, which are counted in
    ``moved_events``. The original state row is included as ``source``.
    """
    old = before.apply(events).selectExpr(
        "log_group", "message", "fingerprint AS old_fingerprint"
    )
    changed = after.apply(old).filter("fingerprint != old_fingerprint")
    mappings = aggregate(
        changed.withColumns(
            {"message": truncate("message"), "sanitized": truncate("sanitized")}
        ),
        ["old_fingerprint", "fingerprint"],
        moved_events="count(*)",
        sample_message="min(message)",
        sanitized_message="min(sanitized)",
    )
    sources = state.selectExpr("fingerprint AS old_fingerprint", "struct(*) AS source")
    return filter_new_fingerprints(mappings.join(sources, "old_fingerprint"), state)


def build_migrated_state_rows(mappings: DataFrame) -> DataFrame:
    """Build state rows for moved patterns so that they do not alert as new.

    Each row inherits the ``first_seen``, release and labels of its oldest source. Counts start at 0
    because the source rows remain in the state with their own counts.
    """
    fields = "source.first_seen, source.release_id, source.category_label, source.severity_label"
    return aggregate(
        mappings,
        ["fingerprint"],
        oldest=f"min_by(struct({fields}), struct(source.first_seen, old_fingerprint))",
        last_seen="max(source.last_seen)",
        sample_message="min(sample_message)",
        sanitized_message="min(sanitized_message)",
        ttl="if(count(source.ttl) = count(*), max(source.ttl), null)",
    ).selectExpr("*", "oldest.*", "0 AS occurrence_count")


def audit_fingerprints(
    state: DataFrame, patterns: DataFrame, sanitizer: Sanitizer
) -> DataFrame:
    """Recompute each stored sample's fingerprint with the rules of the first stream to capture it.

    The ``verdict`` is ``no_stream`` if it was never captured, ``cut`` if it may be truncated,
    ``current`` if the fingerprint is unchanged, ``superseded`` if another row has the recomputed
    fingerprint, and otherwise ``stale``, meaning that the message would alert again.
    """
    captures = aggregate(
        patterns.filter("message IS NOT NULL"),
        [F.expr("unhex(sha2(message, 256)) AS digest")],
        log_group="min_by(stream_id, struct(captured_at IS NULL, captured_at, pattern_id))",
    )
    samples = state.selectExpr(
        "fingerprint AS stored",
        "sample_message",
        "unhex(sha2(sample_message, 256)) AS digest",
    )
    can_audit = (
        f"log_group IS NOT NULL AND length(sample_message) < {MAX_STORED_LENGTH}"
    )
    captured = lookup(samples, captures, ["digest"], "stored", "left")
    recomputed = materialize(
        sanitizer.apply(
            captured, F.expr(f"if({can_audit}, sample_message, '')")
        ).selectExpr(
            "stored",
            "log_group",
            "rule_version",
            f"if({can_audit}, fingerprint, null) fingerprint",
        )
    )
    known = state.selectExpr("fingerprint", "true AS is_known")
    return lookup(recomputed, known, ["fingerprint"], "stored", "left").selectExpr(
        "stored AS fingerprint",
        "log_group AS stream_id",
        "if(log_group IS NULL, null, rule_version) AS rule_version",
        "fingerprint AS present_fingerprint",
        """CASE WHEN log_group IS NULL THEN 'no_stream'
                WHEN fingerprint IS NULL THEN 'cut'
                WHEN fingerprint = stored THEN 'current'
                WHEN is_known THEN 'superseded'
                ELSE 'stale' END AS verdict""",
    )


def rank_new_patterns_since(
    state: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Rank patterns first seen at or after ``since`` by frequency, counting them in ``day_total``.

    ``since`` defaults to the start of the UTC day on which the latest pattern appeared.
    """
    latest_day = state.select(period_start(F.max("first_seen"), DAY))
    recent = state.filter(
        F.col("first_seen") >= (F.lit(since) if since else latest_day.scalar())
    )
    detail_cols = ["first_seen", "occurrence_count", "release_id", "sanitized_message"]
    order = [F.desc("occurrence_count"), "first_seen", "fingerprint"]
    ranked = with_row_number(
        recent.select("fingerprint", *detail_cols), [], order, "rank"
    )
    return ranked.selectExpr(
        "fingerprint", "rank", *detail_cols, "group_rows AS day_total"
    )


def find_uncaptured_patterns(state: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return stored patterns for which neither the sanitized nor the original text was captured.

    Texts are matched by SHA-256, so only digests are shuffled. Stored texts are truncated, so many
    rows may share a digest and skew the join.
    """

    def explode_digests(df: DataFrame, raw_col: str, *keep_cols: str) -> DataFrame:
        digests = (
            f"array(unhex(sha2(sanitized_message, 256)), unhex(sha2({raw_col}, 256)))"
        )
        return df.selectExpr(*keep_cols, f"posexplode({digests}) AS (kind, digest)")

    captured = lookup(
        explode_digests(state, "sample_message", "fingerprint"),
        explode_digests(patterns, "message").distinct(),
        ["kind", "digest"],
        spread_by="fingerprint",
    )
    stored = state.select("fingerprint", "first_seen", "occurrence_count", "release_id")
    return stored.join(captured, "fingerprint", "left_anti")
