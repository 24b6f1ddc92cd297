"""Daily job that mines new custom rules from captured patterns across all streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.text import deterministic_id
from firstsight.functions.vectors import is_valid_embedding
from firstsight.learning.embedding import (
    Embedder,
    embed_pending_patterns,
    count_embedding_results,
    hashed_words,
)
from firstsight.learning.proposers import Proposer, slot_proposer
from firstsight.learning.rule_learning import learn_rules
from firstsight.learning.samples import get_cluster_members
from firstsight.operators.patterns import (
    EMBEDDED,
    PROCESSED,
    filter_by_status,
    pending_streams,
    filter_ready_to_cluster,
)
from firstsight.operators.profiles import extend_profiles
from firstsight.scale import aggregate, lookup, repartition_if_small, union_by_name
from firstsight.session import materialize
from firstsight.similarity.clusters import with_clusters
from firstsight.sources.store import Changes, Snapshot, Store
from firstsight.sources.tables import PATTERNS, PROFILES, Table

# Each table holds results from only the latest run of its step.
EMBEDDING_REPORT = Table(
    "embedding_report", "stream_id string, embedded bigint, failed bigint"
)
MINING_REPORT = Table(
    "mining_report",
    "stream_id string, embedded bigint, failed bigint, processed bigint, stuck bigint,"
    " clusters bigint, rules_generated bigint, rules_added bigint, rule_version int",
)
NEW_CLUSTERS = Table(
    "new_clusters",
    "stream_id string, cluster_id string, first_member string, cluster_size bigint",
)
PROFILE_GROWTH = Table("profile_growth", "stream_id string, rules_added int")

ACTIONS = ("all", "list", "embed", "cluster")

# Takes patterns with valid embeddings and adds first_member and cluster_size (null for noise).
Clusterer = Callable[[DataFrame], DataFrame]


def merge_rules(store: Store, rules: DataFrame) -> Snapshot:
    """Append rules to their streams' profiles, retrying if the profiles change concurrently."""

    def plan_changes(snapshot: Snapshot) -> Changes:
        extended_profiles = extend_profiles(snapshot.read(PROFILES), rules)
        changed_profiles = materialize(extended_profiles.filter("rules_added > 0"))
        return Changes(
            add={PROFILES: changed_profiles}, replace={PROFILE_GROWTH: changed_profiles}
        )

    return store.update(plan_changes)


@dataclass(frozen=True)
class Miner:
    """Embeds and clusters a store's patterns, then adds the learned rules to its profiles.

    Detection may capture new patterns concurrently, but no other job should modify stored patterns.
    """

    store: Store
    embedder: Embedder = hashed_words
    proposer: Proposer = field(default_factory=slot_proposer)
    clusterer: Clusterer = with_clusters

    def run(self, action: str = "all", stream_id: str | None = None) -> DataFrame:
        """Run the full job or one step, for one or all streams, and return a per-stream report."""
        match action:
            case "all":
                return self.embed_and_cluster(stream_id).read(MINING_REPORT)
            case "list":
                return pending_streams(_read_patterns(self.store.latest(), stream_id))
            case "embed":
                return count_embedding_results(self.embed(stream_id))
            case "cluster":
                return (
                    self.cluster(stream_id)
                    .read(MINING_REPORT)
                    .drop("embedded", "failed")
                )
        raise ValueError(
            f"The action must be one of {', '.join(ACTIONS)}, not {action!r}."
        )

    def embed(self, stream_id: str | None = None) -> DataFrame:
        """Store embeddings for pending patterns and return those patterns, including failures."""
        embedding_results = self._attempt_embedding(
            _read_patterns(self.store.latest(), stream_id)
        )
        changes = Changes(
            add={PATTERNS: filter_by_status(embedding_results, EMBEDDED)},
            replace={EMBEDDING_REPORT: count_embedding_results(embedding_results)},
        )
        self.store.update(lambda _: changes)
        return embedding_results

    def cluster(self, stream_id: str | None = None) -> Snapshot:
        """Cluster the embedded patterns and commit the clusters and learned rules."""
        snapshot = self.store.latest()
        return self._learn_and_publish(
            filter_by_status(_read_patterns(snapshot, stream_id), EMBEDDED), snapshot
        )

    def embed_and_cluster(self, stream_id: str | None = None) -> Snapshot:
        """Run embedding and clustering for streams with pending patterns, in a single commit."""
        snapshot = self.store.latest()
        stored_patterns = _read_patterns(snapshot, stream_id)
        embedding_results = self._attempt_embedding(stored_patterns)
        embedding_counts = count_embedding_results(embedding_results)
        stream_ids = embedding_counts.select("stream_id")
        previously_embedded = lookup(
            filter_by_status(stored_patterns, EMBEDDED),
            stream_ids,
            ["stream_id"],
            "pattern_id",
            "semi",
        )
        embedded = materialize(
            previously_embedded.unionByName(
                filter_by_status(embedding_results, EMBEDDED)
            )
        )
        return self._learn_and_publish(embedded, snapshot, [embedding_counts])

    def learn(self, ready_patterns: DataFrame, run: str) -> tuple[DataFrame, DataFrame]:
        """Return the processed patterns and their clusters' rules, without committing either.

        Cluster IDs are derived partly from ``run`` to keep them unique across runs.
        """
        new_cluster_id = deterministic_id("stream_id", "first_member", F.lit(run))
        in_cluster = F.isnotnull("first_member")
        column_updates = {
            "status": F.lit(PROCESSED),
            "cluster_id": F.when(in_cluster, new_cluster_id).otherwise(
                F.col("cluster_id")
            ),
        }
        processed = materialize(
            self.clusterer(ready_patterns).withColumns(column_updates)
        )
        return processed, learn_rules(
            get_cluster_members(processed.filter(in_cluster)), self.proposer
        )

    def _attempt_embedding(self, stored_patterns: DataFrame) -> DataFrame:
        """Embed pending patterns, materializing the result to avoid repeated costly model calls."""
        return materialize(
            embed_pending_patterns(repartition_if_small(stored_patterns), self.embedder)
        )

    def _learn_and_publish(
        self,
        embedded: DataFrame,
        start: Snapshot,
        upstream_counts: Sequence[DataFrame] = (),
    ) -> Snapshot:
        """Learn rules and commit them in the same version that marks their patterns processed."""
        processed, rules = self.learn(
            filter_ready_to_cluster(embedded), run=f"version {start.version}"
        )
        clusters = processed.filter("pattern_id = first_member")
        invalid_embeddings = embedded.filter(~is_valid_embedding("embedding"))

        def plan_changes(snapshot: Snapshot) -> Changes:
            profiles = materialize(extend_profiles(snapshot.read(PROFILES), rules))
            report = _sum_by_stream(
                *upstream_counts,
                processed.selectExpr("stream_id", "1 AS processed"),
                invalid_embeddings.selectExpr("stream_id", "1 AS stuck"),
                clusters.selectExpr("stream_id", "1 AS clusters"),
                rules.selectExpr("stream_id", "1 AS rules_generated"),
            )
            return Changes(
                add={PATTERNS: processed, PROFILES: profiles.filter("rules_added > 0")},
                replace={
                    NEW_CLUSTERS: clusters,
                    MINING_REPORT: report.join(profiles, "stream_id", "left").fillna(0),
                },
            )

        return self.store.update(plan_changes)


def _read_patterns(snapshot: Snapshot, stream_id: str | None) -> DataFrame:
    patterns = snapshot.read(PATTERNS)
    return (
        patterns
        if stream_id is None
        else patterns.filter(F.col("stream_id") == stream_id)
    )


def _sum_by_stream(*counts: DataFrame) -> DataFrame:
    all_counts = union_by_name(counts)
    sum_exprs = {
        name: f"sum({name})" for name in all_counts.columns if name != "stream_id"
    }
    return aggregate(all_counts, ["stream_id"], **sum_exprs)
