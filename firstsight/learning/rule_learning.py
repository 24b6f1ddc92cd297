"""Learn at most one validated rewrite rule for each cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from firstsight.functions.rules import USABLE, Rule, try_compile
from firstsight.learning.proposers import Proposer
from firstsight.learning.replies import MAX_ATTEMPTS, RULE_COLUMNS
from firstsight.learning.samples import CLUSTER_KEYS
from firstsight.scale import (
    aggregate,
    evaluate_once,
    repartition_by_keys,
    lookup,
    split_skewed_groups,
    repartition_if_small,
)
from firstsight.session import materialize

# Clusters up to this size are co-located by one shuffle, whose partitioning all later steps reuse.
MAX_COLLECTED_MEMBERS = 10_000

_CLUSTER_AGGREGATES = {"distinct_before": "count(*)", "first_sample": "min(sample)"}
_REWRITE_SCHEMA = (
    StructType().add("matched", BooleanType()).add("rewritten", StringType())
)


def learn_rules(
    members: DataFrame, proposer: Proposer, max_gathered: int = MAX_COLLECTED_MEMBERS
) -> DataFrame:
    """Return one row per cluster with a learned rule, and its distinct sample count after rewrite.

    A proposal must be complete and usable, not match the empty string, match a sample, merge some
    samples if there are several, and preserve every word common to all of them. It is tested on
    every sample. If it fails, the proposer is retried once. Clusters with more than
    ``max_gathered`` members are treated as skewed and stay distributed across tasks throughout.
    """
    regular_members, skewed_members = split_skewed_groups(
        members, CLUSTER_KEYS, max_gathered, "pattern_id"
    )
    cluster_window = Window.partitionBy(*CLUSTER_KEYS)
    regular_samples = _deduplicate_samples(
        repartition_by_keys(regular_members, CLUSTER_KEYS)
    ).withColumns(
        {
            name: F.expr(sql).over(cluster_window)
            for name, sql in _CLUSTER_AGGREGATES.items()
        }
    )
    learned_rules = list(
        _iter_proposal_attempts(regular_samples, proposer, _join_sort_merge)
    )
    if skewed_members is not None:
        samples = materialize(_deduplicate_samples(skewed_members))
        samples = _join_salted(
            samples, aggregate(samples, CLUSTER_KEYS, **_CLUSTER_AGGREGATES)
        )
        learned_rules += _iter_proposal_attempts(
            repartition_if_small(materialize(samples)), proposer, _join_salted
        )
    return reduce(DataFrame.union, learned_rules)


def build_learning_report(members: DataFrame, learned_rules: DataFrame) -> DataFrame:
    """Report each cluster's size, rule (if any) and distinct sample counts before and after it."""
    clusters = aggregate(
        members,
        CLUSTER_KEYS,
        members="count(*)",
        distinct_before="count(DISTINCT sample)",
    )
    report = clusters.join(learned_rules, CLUSTER_KEYS, "left")
    return report.withColumn(
        "distinct_after", F.coalesce("distinct_after", "distinct_before")
    )


def build_rule_lineage(
    profiles: DataFrame, members: DataFrame, replies: DataFrame
) -> DataFrame:
    """Join each mined rule in the profiles to its cluster's members and apply it to their samples.

    ``replies`` provides each cluster's accepted ``reply_id``, which is null for other rules.
    """
    custom_rules = profiles.selectExpr(
        "stream_id", "posexplode(custom_rules) AS (rule_pos, rule)"
    )
    mined = custom_rules.select("stream_id", "rule_pos", "rule.*").filter(
        "cluster_id IS NOT NULL"
    )
    mined = materialize(
        mined.join(replies.select(*CLUSTER_KEYS, "reply_id"), CLUSTER_KEYS, "left")
    )
    lineage = apply_rules_to_samples(
        lookup(repartition_if_small(members), mined, CLUSTER_KEYS, "pattern_id")
    )
    provenance_columns = ["rule_name", "rule_pos", "reply_id"]
    return lineage.select(
        "pattern_id",
        *CLUSTER_KEYS,
        *provenance_columns,
        "sample",
        "matched",
        "rewritten",
    )


def apply_rules_to_samples(samples_with_rules: DataFrame) -> DataFrame:
    """Apply each row's rule to its ``sample``, adding ``matched`` and ``rewritten`` columns.

    ``rewritten`` is null if the rule is unusable or matches the empty string.
    """
    results = evaluate_once(
        samples_with_rules,
        "result",
        _rewrite_samples(F.struct(*RULE_COLUMNS), "sample"),
    )
    return results.select(*samples_with_rules.columns, "result.*")


def _deduplicate_samples(members: DataFrame) -> DataFrame:
    return aggregate(members, [*CLUSTER_KEYS, "sample"], pattern_id="min(pattern_id)")


def _join_sort_merge(samples: DataFrame, facts: DataFrame) -> DataFrame:
    return samples.join(facts.hint("merge"), CLUSTER_KEYS)


def _join_salted(samples: DataFrame, facts: DataFrame) -> DataFrame:
    return lookup(samples, materialize(facts), CLUSTER_KEYS, "pattern_id")


def _iter_proposal_attempts(
    samples: DataFrame,
    proposer: Proposer,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield the valid rules from each attempt. ``join_fn`` joins samples to per-cluster data."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        proposals = proposer(samples, attempt).select(*CLUSTER_KEYS, *RULE_COLUMNS)
        evaluated = materialize(_evaluate_proposals(join_fn(samples, proposals)))
        yield evaluated.filter("valid").drop("valid")
        rejected = evaluated.filter("NOT valid").select(*CLUSTER_KEYS)
        if attempt == MAX_ATTEMPTS or rejected.isEmpty():
            return
        samples = join_fn(samples, rejected)


def _evaluate_proposals(samples_with_rules: DataFrame) -> DataFrame:
    """Return each proposal's ``valid`` flag and its ``distinct_after`` count of rewritten texts.

    Any word common to all samples appears in the first one. Each sample therefore reports which of
    the first sample's words are absent before (``lacks``) and after (``loses``) the rewrite. A word
    that appears in ``loses`` but never in ``lacks`` is a common word the rule wrongly removed.
    """
    proposal_keys = [*CLUSTER_KEYS, *RULE_COLUMNS, "distinct_before"]
    findings = apply_rules_to_samples(samples_with_rules).selectExpr(
        *proposal_keys,
        "matched AND rewritten IS NOT NULL AS matched",
        """explode(map(
             'becomes', array(rewritten),
             'lacks', array_except(split(first_sample, ' '), split(sample, ' ')),
             'loses', array_except(split(first_sample, ' '), split(rewritten, ' '))
           )) AS (finding, texts)""",
    )
    by_text = aggregate(
        findings.withColumn("text", F.explode("texts")),
        [*proposal_keys, "text"],
        matched="some(matched)",
        is_result="some(finding = 'becomes')",
        is_harmed="some(finding = 'loses') AND NOT some(finding = 'lacks')",
    )
    return aggregate(
        by_text,
        proposal_keys,
        distinct_after="count_if(is_result)",
        valid="""some(matched) AND NOT some(is_harmed)
                 AND count_if(is_result) < greatest(distinct_before, 2)""",
    ).drop("distinct_before")


@F.arrow_udf(_REWRITE_SCHEMA)
def _rewrite_samples(stored_rules: pa.Array, samples: pa.Array) -> pa.Array:
    rules = list(map(Rule, *(field.to_pylist() for field in stored_rules.flatten())))
    complete_rules = [rule for rule in set(rules) if rule.verdict() != "incomplete"]
    regexes = {rule: try_compile(rule.pattern, rule.flags) for rule in complete_rules}
    usable_rules = {rule for rule in complete_rules if rule.verdict() == USABLE}
    results = []
    for rule, sample in zip(rules, samples.to_pylist()):
        regex = regexes.get(rule)
        if rule in usable_rules and not regex.search(""):
            rewritten, match_count = regex.subn(rule.replacement, sample)
            results.append((match_count > 0, rewritten))
        else:
            results.append((bool(regex and regex.search(sample)), None))
    return pa.array(
        results, pa.struct({"matched": pa.bool_(), "rewritten": pa.string()})
    )
