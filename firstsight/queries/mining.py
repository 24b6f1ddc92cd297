"""Queries for mining custom rules from captured patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.functions.vectors import decode_embedding
from firstsight.learning import replies, samples
from firstsight.learning.proposers import slot_proposer
from firstsight.learning.rule_learning import (
    learn_rules,
    build_learning_report,
    build_rule_lineage,
)
from firstsight.operators import patterns
from firstsight.operators.profiles import compute_rule_gain
from firstsight.plans.backfill import replay_history
from firstsight.plans.mining import NEW_CLUSTERS, PROFILE_GROWTH, Miner, merge_rules
from firstsight.plans.rollout import MOVED_PATTERNS, roll_out
from firstsight.queries.dataset import Dataset
from firstsight.scale import aggregate, lookup
from firstsight.session import materialize
from firstsight.sources.tables import (
    DEPLOYMENTS,
    LOG_EVENTS,
    PATTERNS,
    PROFILES,
    RULE_REPLIES,
    STATE,
)


def mine_rules_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job and report what it embedded, clustered and learned per pending stream."""
    report = Miner(Dataset(spark, folder).store(PATTERNS, PROFILES)).run("all")
    return report.drop("rules_generated")


def embed_pending_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the pending patterns and return them. Failures stay pending until the next run."""
    attempted = Miner(Dataset(spark, folder).store(PATTERNS)).embed()
    vector = decode_embedding(
        F.when(F.col("status") == patterns.EMBEDDED, F.col("embedding"))
    )
    return attempted.withColumn("embedding", vector).selectExpr(
        "pattern_id",
        "stream_id",
        "status",
        "array_size(embedding) AS dimension",
        "embedding",
    )


def cluster_and_generate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Run the clustering step and return the pattern table joined to this run's new clusters."""
    snapshot = Miner(Dataset(spark, folder).store(PATTERNS, PROFILES)).cluster()
    updated = snapshot.read(PATTERNS).select(
        "pattern_id", "stream_id", "status", "cluster_id"
    )
    joined = lookup(
        updated, snapshot.read(NEW_CLUSTERS), samples.CLUSTER_KEYS, "pattern_id", "left"
    )
    return joined.select(*updated.columns, "first_member", "cluster_size")


def cluster_prompt_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored cluster's member IDs and the samples for its rule generation prompt."""
    members = _members(Dataset(spark, folder))
    return samples.collect_member_ids(members).join(
        samples.format_prompt_samples(members), samples.CLUSTER_KEYS
    )


def rule_reply_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the proposed rule from each raw model reply."""
    parsed = replies.parse_replies(Dataset(spark, folder).read(RULE_REPLIES))
    return parsed.select("reply_id", "parsed", *replies.RULE_COLUMNS)


def rule_reply_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every proposed rule and identify the accepted rule for each cluster."""
    data = Dataset(spark, folder)
    return replies.review_replies(data.read(RULE_REPLIES), _members(data))


def profile_rules_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profiles with the accepted rules appended."""
    data = Dataset(spark, folder)
    merged = merge_rules(data.store(PROFILES), _load_accepted_rules(data))
    profiles = merged.read(PROFILES).join(
        merged.read(PROFILE_GROWTH), "stream_id", "left"
    )
    return profiles.withColumn(
        "rules", F.coalesce("custom_rules", F.array())
    ).selectExpr(
        "stream_id",
        "transform(rules, rule -> coalesce(rule.name, rule.rule_name)) AS rule_names",
        "rules.pattern AS rule_patterns",
        "coalesce(rules_added, 0) AS rules_added",
        "coalesce(rule_version, 0) AS rule_version",
        "coalesce(base_rules_enabled, true) AS base_rules_enabled",
    )


def mined_rule_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each merged rule to its cluster's samples, with the rule's output for each sample."""
    data = Dataset(spark, folder)
    accepted_rules = materialize(_load_accepted_rules(data))
    profiles = merge_rules(data.store(PROFILES), accepted_rules).read(PROFILES)
    return build_rule_lineage(profiles, _members(data), accepted_rules)


def mined_rule_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """Roll out the accepted rules and return the state with migrated pattern and event counts."""
    data = Dataset(spark, folder)
    snapshot = roll_out(
        data.store(PROFILES, STATE),
        _load_accepted_rules(data),
        data.scan(LOG_EVENTS),
        data.base_rules,
    )
    migration_counts = aggregate(
        snapshot.read(MOVED_PATTERNS),
        ["fingerprint"],
        sources="count(*)",
        moved_events="sum(moved_events)",
    )
    state = snapshot.read(STATE)
    state = state.select("fingerprint", "first_seen", "release_id", "sanitized_message")
    return state.join(migration_counts, "fingerprint", "left").fillna(0)


def rule_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a rule that masks each stored cluster's variable parts, without using a model."""
    members = _members(Dataset(spark, folder))
    return build_learning_report(
        members, learn_rules(members, slot_proposer(plain_words=True))
    )


def mined_rule_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much the accepted rules reduce the pattern count in their streams' events."""
    data = Dataset(spark, folder)
    return compute_rule_gain(
        data.events(), data.read(PROFILES), data.base_rules, _load_accepted_rules(data)
    )


def rule_mining_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the history day by day with nightly mining to measure the drop in alert volume."""
    data = Dataset(spark, folder)
    miner = Miner(data.store(STATE, PATTERNS, PROFILES))
    return replay_history(
        data.scan(LOG_EVENTS), data.base_rules, data.read(DEPLOYMENTS), miner
    )


def _members(data: Dataset) -> DataFrame:
    return samples.get_cluster_members(data.read(PATTERNS))


def _load_accepted_rules(data: Dataset) -> DataFrame:
    return replies.select_accepted_rules(data.read(RULE_REPLIES), _members(data))
