"""Replay history as if detection and nightly rule mining had been running all along."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.clock import utc_day
from firstsight.functions.rules import Rule
from firstsight.learning.embedding import embed_pending_patterns
from firstsight.operators.patterns import capture_new_patterns, filter_ready_to_cluster
from firstsight.operators.profiles import extend_profiles
from firstsight.operators.releases import with_release
from firstsight.operators.sanitize import Sanitizer
from firstsight.operators.state import (
    filter_new_fingerprints,
    summarize_occurrences,
    count_occurrences,
)
from firstsight.plans.mining import Miner
from firstsight.scale import aggregate, repartition_by_range, union_by_name
from firstsight.session import materialize, create_scratch_folder
from firstsight.sources.events import get_non_empty_events
from firstsight.sources.tables import PATTERNS, PROFILES, STATE, Table

# Fingerprints already alerted on during the replay, partitioned by day.
_ALERTED = Table("alerted", "fingerprint string, day date")


def replay_history(
    log_events: DataFrame,
    base_rules: Sequence[Rule],
    deployments: DataFrame,
    miner: Miner,
) -> DataFrame:
    """Return alert counts with and without mining, and the number of rules added, per UTC day.

    Each day uses the rules mined through the previous night. The first nightly run also processes
    the store's backlog. This is a dry run: it reads the miner's store but does not modify it.
    """
    snapshot = miner.store.latest()
    initial_fingerprints = snapshot.read(STATE).select("fingerprint")
    profiles = snapshot.read(PROFILES)
    events = get_non_empty_events(log_events).select(
        "event_id", "ingested_at", "log_group", "message"
    )
    # History is stored in time order, so each day would run on only one or two tasks. Range
    # partitioning by stream uses all cores, and no task has to prepare every stream's rules.
    events = repartition_by_range(events, "log_group", "event_id")
    events = materialize(
        events.withColumn("day", utc_day("ingested_at")), partition_by=["day"]
    )
    daily_stats = materialize(
        aggregate(events, ["day"], events="count(*)", closed_at="max(ingested_at)")
    )

    baseline_alerts = filter_new_fingerprints(
        count_occurrences(Sanitizer(base_rules, profiles).apply(events)),
        initial_fingerprints,
    )
    metric_dfs = [
        baseline_alerts.select(
            utc_day("first_seen").alias("day"), F.lit(1).alias("unmined")
        ),
        daily_stats.selectExpr("day", "0 AS alerts", "0 AS rules_added"),
    ]
    stored_patterns = snapshot.read(PATTERNS)
    alerted_path = create_scratch_folder(log_events.sparkSession, "alerted")
    backlog = [stored_patterns, embed_pending_patterns(stored_patterns, miner.embedder)]
    for (day,) in sorted(daily_stats.select("day").collect()):
        day_events = Sanitizer(base_rules, profiles).apply(
            events.filter(F.col("day") == day)
        )
        known_fingerprints = initial_fingerprints.union(
            _ALERTED.read(log_events.sparkSession, alerted_path).select("fingerprint")
        )
        new_patterns = union_by_name(
            [
                capture_new_patterns(
                    filter_new_fingerprints(
                        summarize_occurrences(day_events), known_fingerprints
                    )
                ),
                stored_patterns.limit(0),
            ]
        )
        embed_pending_patterns(new_patterns, miner.embedder).write.parquet(
            f"{alerted_path}/day={day}"
        )
        embedded = PATTERNS.read(log_events.sparkSession, f"{alerted_path}/day={day}")
        ready_patterns = materialize(
            filter_ready_to_cluster(union_by_name([embedded, *backlog]))
        )
        _, rules = miner.learn(ready_patterns, run=str(day))
        extended_profiles = materialize(extend_profiles(profiles, rules))

        metric_dfs.append(
            extended_profiles.select(F.lit(day).alias("day"), "rules_added")
        )
        profiles = extended_profiles.drop("rules_added")
        backlog = []

    metric_dfs.append(
        _ALERTED.read(log_events.sparkSession, alerted_path).selectExpr(
            "day", "1 AS alerts"
        )
    )
    counts = aggregate(
        union_by_name(metric_dfs),
        ["day"],
        alerts="sum(alerts)",
        alerts_without_mining="count(unmined)",
        rules_added="sum(rules_added)",
    )
    report = with_release(daily_stats, deployments, "closed_at").select(
        "day", "release_id", "events"
    )
    return report.join(counts, "day").orderBy("day")
