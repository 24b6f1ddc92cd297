"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

1. Deduplicate documents with identical shingle sets, keeping the minimum id.
2. Build an inverted index of the remaining documents' rarest shingles. For each shingle that
   similar documents could share, pick a leader and assign all its documents to that leader's group.
3. Within each group, extend every document's prefix according to a cost estimate. Pairs that share
   the required number of prefix tokens are verified against their full sets.

Oversized groups are first compared block by block, which connects a cluster of near-duplicates in
linear time. Only the documents outside the group's largest component are then compared with all
others, so no link that would change a component is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstsight.llm.adaptive_prefix import PrefixScheme
from firstsight.llm.linking import deal_tiles, filter_by_ids, map_tiles, merge_stars
from firstsight.llm.shingles import ShingleOrder, count_shingles, estimated_documents_of
from firstsight.llm.text import WORD_PATTERN, slice_batches, to_utf8_bytes
from firstsight.scale import aggregate, lookup, repartition_if_small
from firstsight.session import materialize
from firstsight.similarity.components import merge_roots

_DOCS_PER_BLOCK = 500
_POSTINGS_PER_SALT = 256
_STAR_SCHEMA = "id long, root long"
_PAIR_TYPE = pa.struct(
    {"doc_a": pa.int64(), "doc_b": pa.int64(), "jaccard": pa.float64()}
)


def jaccard_components(
    docs: DataFrame, percent: int = 80, width: int = 5, block_shingles: int = 250_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum connected id).

    Each document is represented by the set of ``width``-word shingles in its full ``text``, with
    A-Z lowercased; a shorter text forms a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``percent`` / 100. Shingles are compared by 56-bit hashes.

    Null texts and texts without words have no links. Rows with a null id have no links and a null
    component. Rows that share an id, including duplicate rows, are all returned and belong to the
    same component. Other columns are ignored, and empty input produces empty output.
    """
    prefix_join = _PrefixJoin(docs, percent, width, block_shingles)
    components = merge_stars(prefix_join.stars().union(prefix_join.copies))
    return prefix_join.signed.join(components, "id", "left").selectExpr(
        "id AS doc_id", "size AS n_shingles", "coalesce(component, id) AS component_id"
    )


def jaccard_pairs(
    docs: DataFrame, percent: int = 80, width: int = 5, block_shingles: int = 250_000
) -> DataFrame:
    """Return the links behind ``jaccard_components`` as ``doc_a`` < ``doc_b`` and ``jaccard``.

    Documents with identical shingle sets are represented by the one with the minimum id, which is
    paired with each of the others. Every link between distinct sets is listed, so unlike the
    components, the output grows quadratically with the size of a near-duplicate cluster.
    """
    prefix_join = _PrefixJoin(docs, percent, width, block_shingles)
    pairs = prefix_join.pairs().union(prefix_join.copies.selectExpr("root", "id", "1D"))
    return pairs.filter("doc_a < doc_b").distinct()


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep one row with the minimum id per component, plus all rows with a null id."""
    non_null_components = components.filter("doc_id IS NOT NULL")
    id_stats = aggregate(
        non_null_components,
        ["doc_id"],
        kept="max(doc_id = component_id)",
        n_rows="count(*)",
    )
    ids_to_dedup = materialize(id_stats.filter("NOT kept OR n_rows > 1"))
    unique_docs = filter_by_ids(docs, ids_to_dedup.select("doc_id"), "left_anti")
    repeated_ids = ids_to_dedup.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = filter_by_ids(docs, repeated_ids).selectExpr(
        "doc_id", "text", "struct(*) AS row"
    )
    deduplicated_docs = aggregate(
        repeated_docs, ["doc_id"], row="max_by(row, struct(text))"
    )
    return unique_docs.unionByName(deduplicated_docs.select("row.*"))


class _PrefixJoin:
    """Join state: materialized signatures, exact-duplicate edges and candidate groups."""

    def __init__(self, docs: DataFrame, percent: int, width: int, block_shingles: int):
        if not 0 < percent <= 100 or width < 1:
            raise ValueError("percent must be from 1 to 100, and width at least 1.")
        texts = repartition_if_small(docs.selectExpr("bigint(doc_id) AS id", "text"))
        self._order = count_shingles(texts, width)
        self._scheme = PrefixScheme(percent)
        self._block_shingles = block_shingles
        self.signed = materialize(_compute_signatures(texts, self._order, self._scheme))
        valid_signatures = self.signed.filter("size > 0 AND id IS NOT NULL")

        digests = valid_signatures.select("id", "digest")
        duplicate_roots = aggregate(
            digests, ["digest"], root="min(id)", n="count(*)"
        ).filter("n > 1")
        self.copies = lookup(
            digests, materialize(duplicate_roots), ["digest"], "id"
        ).select("id", "root")
        distinct_signatures = aggregate(
            valid_signatures, ["digest", "size"], id="min(id)", prefix="first(prefix)"
        )
        self._members = materialize(
            _build_candidate_groups(distinct_signatures, percent, block_shingles)
        )
        self._texts = materialize(
            filter_by_ids(texts, self._members.select("id").distinct())
        )

    def stars(self) -> DataFrame:
        """Return star edges (``id``, ``root``) with the same connectivity as all in-group links."""
        # Put all non-leaders in one clique, so an oversized group's tiles each hold one block
        # plus the leader.
        non_leader_clique = F.when(F.col("id") != F.col("leader"), 0)
        singletons = self._members.withColumn("component", F.col("id"))
        star_edges = materialize(
            self._compare(
                singletons, self._texts, non_leader_clique, _tile_stars, _STAR_SCHEMA
            )
        )
        group_weights = aggregate(self._members, ["leader"], total="sum(weight)")
        oversized_groups = materialize(
            group_weights.filter(f"total > {self._block_shingles}")
        )
        if oversized_groups.isEmpty():
            return star_edges
        pending_members = lookup(
            self._members, oversized_groups, ["leader"], "id", "left_semi"
        )
        labelled_members = pending_members.join(merge_stars(star_edges), "id", "left")
        labelled_members = materialize(
            labelled_members.withColumn("component", F.coalesce("component", "id"))
        )
        texts = filter_by_ids(self._texts, labelled_members.select("id").distinct())
        return star_edges.union(
            self._compare(
                labelled_members, texts, F.col("component"), _tile_stars, _STAR_SCHEMA
            )
        )

    def pairs(self) -> DataFrame:
        """Return all in-group links, repeated for each tile that contains both documents."""
        no_clique = F.lit(None).cast("int")
        schema = "doc_a long, doc_b long, jaccard double"
        return self._compare(self._members, self._texts, no_clique, _tile_pairs, schema)

    def _compare(
        self,
        members: DataFrame,
        texts: DataFrame,
        clique: Column,
        tile_func: Callable,
        schema: str,
    ) -> DataFrame:
        # Repartition by id so that deduplication and the join share one shuffle of the texts.
        distinct_texts = (
            texts.filter(F.col("text").rlike(WORD_PATTERN)).repartition("id").distinct()
        )
        tiles = deal_tiles(members, ["leader"], clique, self._block_shingles).join(
            distinct_texts, "id"
        )
        return map_tiles(
            tiles, ["leader"], partial(tile_func, self._order, self._scheme), schema
        )


def _compute_signatures(
    texts: DataFrame, order: ShingleOrder, scheme: PrefixScheme
) -> DataFrame:
    """Compute the ``size``, ``digest`` and basic ``prefix`` of each document's shingle set."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [order.tokens(text) for text in to_utf8_bytes(batch["text"])]
            prefixes = [scheme.basic_prefix(tokens) for tokens in shingle_sets]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": [len(tokens) for tokens in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(tokens) for tokens in shingle_sets
                    ],
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                }
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        "id long, size long, digest binary, prefix array<long>",
    )


def _build_candidate_groups(
    signatures: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Build groups (``leader``, ``id``, ``weight``) so that every linked pair shares at least one.

    The position of the first token that two sets share bounds their overlap, and therefore the
    maximum size of a matching set. A posting is dropped if no other posting of its token satisfies
    this positional filter. Frequent tokens are instead salted across window partitions and keep all
    their postings. In a large corpus the sketch misclassifies many unique tokens as frequent, so an
    exact count filters those out.
    """
    postings = signatures.selectExpr(
        "id", "size", "posexplode(prefix) AS (position, token)"
    )
    n_salts = F.floor(estimated_documents_of("token") / _POSTINGS_PER_SALT) + 1
    size_window = Window.partitionBy(
        "token", F.pmod(F.xxhash64("id"), n_salts)
    ).orderBy("size", "id")
    max_match_size = F.expr(f"(size - position) * {100 + percent} DIV {percent} - size")
    has_prior_candidate = F.max(max_match_size).over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= F.col("size")
    is_candidate = (
        (n_salts > 1)
        | has_prior_candidate
        | (F.lead("size").over(size_window) <= max_match_size)
    )
    candidates = materialize(
        postings.withColumn("useful", is_candidate).filter("useful").drop("useful")
    )

    # The document with the fewest rarer shingles is most likely the original of its cluster.
    leaders = aggregate(
        candidates, ["token"], leader="min(struct(position, id)).id", n="count(*)"
    )
    leaders = leaders.filter("n > 1").drop("n")
    min_weight = -(-block_shingles // _DOCS_PER_BLOCK)
    weight_expr = f"least(greatest(size, {min_weight}), {block_shingles}) AS weight"
    return (
        lookup(candidates, leaders, ["token"], "id")
        .selectExpr("leader", "id", weight_expr)
        .distinct()
    )


def _tile_stars(order: ShingleOrder, scheme: PrefixScheme, tile: pa.Table) -> pa.Table:
    """Return star edges for the existing components that are merged by links in this tile."""
    _, first_indices, inverse = np.unique(
        tile["component"], return_index=True, return_inverse=True
    )
    ids = tile["id"].to_numpy()
    roots = first_indices[inverse]
    if len(first_indices) > 1:
        for index, matches, _ in scheme.links(
            list(map(order.tokens, to_utf8_bytes(tile["text"]))), roots
        ):
            merge_roots(roots, np.full(len(matches), index), matches)
    is_merged = np.isin(roots, roots[roots != first_indices[inverse]])
    return pa.table({"id": ids[is_merged], "root": ids[roots[is_merged]]})


def _tile_pairs(order: ShingleOrder, scheme: PrefixScheme, tile: pa.Table) -> pa.Table:
    ids = tile["id"].to_numpy()
    shingle_sets = list(map(order.tokens, to_utf8_bytes(tile["text"])))
    pairs = [
        (ids[index], match_id, similarity)
        for index, matches, similarities in scheme.links(
            shingle_sets, np.arange(len(shingle_sets))
        )
        for match_id, similarity in zip(ids[matches], similarities)
    ]
    return pa.Table.from_struct_array(pa.array(pairs, _PAIR_TYPE))
