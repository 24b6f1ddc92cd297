"""Strategies for proposing a rewrite rule for each cluster."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.learning.models import LanguageModel, query_model
from firstsight.learning.replies import parse_replies
from firstsight.learning.samples import CLUSTER_KEYS, format_prompt_samples
from firstsight.learning.slots import build_slot_rules, find_variable_slots
from firstsight.scale import top_n_per_group
from firstsight.session import materialize

# Takes the clusters' distinct samples, as rows of (stream_id, cluster_id, pattern_id, sample,
# distinct_before), and the attempt number. Returns at most one row per cluster, as (stream_id,
# cluster_id, rule_name, pattern, replacement, flags). Clusters without a proposal are not retried.
Proposer = Callable[[DataFrame, int], DataFrame]

RULE_PROMPT = """These log lines come from one statement in the code and differ in changing values:

%s

Write one rewrite rule that turns the changing values into a placeholder such as <ID> and keeps all
other text. Use the syntax of Python's re module; the pattern must not match an empty text. Reply
with one JSON object that has the keys rule_name (capitals, digits and underscores), pattern,
replacement and flags (an integer), and with nothing else."""


def language_model_proposer(model: LanguageModel) -> Proposer:
    """Create a proposer that prompts a model with each cluster's first samples to get a rule."""

    def propose(samples: DataFrame, attempt: int) -> DataFrame:
        reply = query_model(model, F.format_string(RULE_PROMPT, "sample_text"))
        # Materialize the replies first: recomputing them costs money and may give a different rule.
        return parse_replies(
            materialize(format_prompt_samples(samples).withColumn("reply", reply))
        )

    return propose


def slot_proposer(plain_words: bool = False) -> Proposer:
    """Create a proposer that masks each cluster's variable slots, using all samples and no model.

    The first attempt masks all such slots, and the second only the one with the most variants.

    Values must look like IDs, meaning they have a digit or a label. With ``plain_words``, a cluster
    with no such slot may mask an ordinary word between two constant ones, which can hide genuinely
    new messages.
    """

    def propose(samples: DataFrame, attempt: int) -> DataFrame:
        slots = find_variable_slots(samples)
        if not plain_words:
            slots = slots.filter("id_like")
        if attempt > 1:
            order_by = [F.desc("id_like"), F.desc("variants"), "before", "low", "after"]
            slots = top_n_per_group(slots, CLUSTER_KEYS, order_by, 1, "place")
        return build_slot_rules(slots)

    return propose
