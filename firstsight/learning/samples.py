"""Sample texts from stored clusters, used to generate and validate rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firstsight.scale import aggregate, top_n_per_group

CLUSTER_KEYS = ["stream_id", "cluster_id"]

# Limits on the number and length of cluster samples in a language model prompt.
MAX_PROMPT_SAMPLES = 10
PROMPT_SAMPLE_LENGTH = 200


def get_cluster_members(patterns: DataFrame) -> DataFrame:
    """Return clustered patterns with a ``sample``: the sanitized message, or else the original."""
    return patterns.filter("cluster_id IS NOT NULL").selectExpr(
        *CLUSTER_KEYS,
        "pattern_id",
        "coalesce(nullif(sanitized_message, ''), message, '') AS sample",
    )


def format_prompt_samples(members: DataFrame) -> DataFrame:
    """Format the samples of each cluster's first members as a bulleted ``sample_text``."""
    lines = members.selectExpr(
        *CLUSTER_KEYS,
        "pattern_id",
        f"concat('- ', left(sample, {PROMPT_SAMPLE_LENGTH})) AS line",
    )
    return aggregate(
        top_n_per_group(
            lines, CLUSTER_KEYS, ["pattern_id"], MAX_PROMPT_SAMPLES, "place"
        ),
        CLUSTER_KEYS,
        sample_text=r"array_join(sort_array(collect_list(struct(place, line))).line, '\n')",
    )


def collect_member_ids(members: DataFrame) -> DataFrame:
    """Collect each cluster's pattern IDs into a sorted array.

    The array grows with the cluster, so this is for inspection only; mining never builds it.
    """
    return aggregate(
        members,
        CLUSTER_KEYS,
        members="count(*)",
        member_ids="sort_array(collect_list(pattern_id))",
    )
