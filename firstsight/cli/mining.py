"""Commands for updating, searching and mining captured patterns."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from firstsight.cli import common
from firstsight.cli.common import (
    BASE_RULES_OPTION,
    BATCH_ID_OPTION,
    INPUT_OPTION,
    MODEL_OPTION,
    OUTPUT_OPTION,
    STORE_OPTION,
    option,
)
from firstsight.learning import triage
from firstsight.learning.embedding import hashed_words
from firstsight.learning.proposers import language_model_proposer, slot_proposer
from firstsight.learning.replies import select_accepted_rules
from firstsight.learning.samples import get_cluster_members
from firstsight.operators.patterns import filter_valid_embeddings
from firstsight.plans import maintenance, mining, rollout
from firstsight.similarity.clusters import (
    DEFAULT_MIN_POINTS,
    with_clusters,
    with_hashed_clusters,
)
from firstsight.similarity.pairs import DEFAULT_EPS
from firstsight.similarity.search import (
    SearchIndex,
    exact_search,
    parse_search_requests,
)
from firstsight.sources.store import Store
from firstsight.sources.tables import (
    LOG_EVENTS,
    PATTERNS,
    RULE_REPLIES,
    STATE,
    STORE_REQUESTS,
)

command = common.CommandGroup()


@command(
    STORE_OPTION,
    option("--action", "the step to run", choices=mining.ACTIONS, default="all"),
    option("--stream", "the one stream to work on (default: all)"),
    option(
        "--eps", "cosine distance between neighbours", type=float, default=DEFAULT_EPS
    ),
    option(
        "--min-points",
        "patterns that make a cluster",
        type=int,
        default=DEFAULT_MIN_POINTS,
    ),
    option(
        "--recall",
        "find links by hashing, each with this chance (default: exact)",
        type=float,
    ),
    common.function_option(
        "--embedder", "a function from texts to vectors", hashed_words
    ),
    MODEL_OPTION,
)
def mine(spark: SparkSession, args: Namespace) -> None:
    """Learn custom rules from the captured patterns."""
    proposer = language_model_proposer(args.model) if args.model else slot_proposer()
    miner = mining.Miner(
        Store(spark, args.store), args.embedder, proposer, _build_clusterer(args)
    )
    common.print_rows(miner.run(args.action, args.stream))


@command(INPUT_OPTION, STORE_OPTION)
def merge_replies(spark: SparkSession, args: Namespace) -> None:
    """Validate a table of model replies and append the accepted rules to the profiles."""
    store = Store(spark, args.store)
    replies = RULE_REPLIES.read_existing(spark, args.input)
    rules = select_accepted_rules(replies, get_cluster_members(store.read(PATTERNS)))
    common.print_rows(mining.merge_rules(store, rules).read(mining.PROFILE_GROWTH))


@command(
    INPUT_OPTION,
    STORE_OPTION,
    option("events", "recent log lines to find the moves in"),
    BASE_RULES_OPTION,
)
def roll_out_rules(spark: SparkSession, args: Namespace) -> None:
    """Like merge-replies, but keep known patterns from alerting under their new fingerprints."""
    store = Store(spark, args.store)
    replies = RULE_REPLIES.read_existing(spark, args.input)
    rules = select_accepted_rules(replies, get_cluster_members(store.read(PATTERNS)))
    events = LOG_EVENTS.read_existing(spark, args.events)
    snapshot = rollout.roll_out(
        store, rules, events, common.resolve_base_rules(spark, args)
    )
    common.print_rows(snapshot.read(rollout.MOVED_PATTERNS))


@command(INPUT_OPTION, STORE_OPTION, BATCH_ID_OPTION)
def upsert_patterns(spark: SparkSession, args: Namespace) -> None:
    """Apply the upserts in a table of requests."""
    requests, batch = common.read_input_batch(spark, args, STORE_REQUESTS)
    maintenance.upsert_patterns(Store(spark, args.store), requests, batch)


@command(INPUT_OPTION, STORE_OPTION, BATCH_ID_OPTION)
def update_statuses(spark: SparkSession, args: Namespace) -> None:
    """Apply the status updates in a table of requests."""
    requests, batch = common.read_input_batch(spark, args, STORE_REQUESTS)
    maintenance.update_pattern_statuses(Store(spark, args.store), requests, batch)


@command(INPUT_OPTION, STORE_OPTION, BATCH_ID_OPTION)
def replay_requests(spark: SparkSession, args: Namespace) -> None:
    """Replay a table of requests in order and store each search's hits with their texts."""
    requests, batch = common.read_input_batch(spark, args, STORE_REQUESTS)
    maintenance.replay_store_requests(Store(spark, args.store), requests, batch)


@command(STORE_OPTION, option("index", "new folder to save the index in"))
def build_index(spark: SparkSession, args: Namespace) -> None:
    """Index the stored embeddings for approximate search."""
    patterns = filter_valid_embeddings(Store(spark, args.store).read(PATTERNS))
    SearchIndex.build(patterns).save(args.index)


@command(
    INPUT_OPTION,
    STORE_OPTION,
    option("--index", "saved index to use instead of an exact scan"),
    OUTPUT_OPTION,
)
def search(spark: SparkSession, args: Namespace) -> None:
    """Find the most similar patterns for each search in a table of requests."""
    searches = parse_search_requests(STORE_REQUESTS.read_existing(spark, args.input))
    if args.index:
        hits = SearchIndex.load(spark, args.index).search(searches)
    else:
        patterns = filter_valid_embeddings(Store(spark, args.store).read(PATTERNS))
        hits = exact_search(patterns, searches)
    common.save_or_print(hits, args)


@command(STORE_OPTION, option("model_location", "new folder to save the model in"))
def train_triage(spark: SparkSession, args: Namespace) -> None:
    """Train a category and severity model on the state's labels and print held-out accuracy."""
    state = Store(spark, args.store).read(STATE)
    model = triage.TriageModel.train(state)
    model.save(args.model_location)
    common.print_rows(triage.held_out_accuracy(model.predict(state)))


def _build_clusterer(args: Namespace) -> mining.Clusterer:
    if args.recall is None:
        return partial(with_clusters, eps=args.eps, min_points=args.min_points)
    if args.min_points != DEFAULT_MIN_POINTS or not 0 < args.recall < 1:
        raise ValueError(
            "--recall must lie between 0 and 1, and does not go with --min-points."
        )
    return partial(with_hashed_clusters, eps=args.eps, recall=args.recall)
