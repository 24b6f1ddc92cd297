"""Connected components for graphs of any size and diameter."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from firstsight.functions.batches import with_columns
from firstsight.scale import aggregate, lookup
from firstsight.session import materialize

# Maximum number of edges to resolve locally in a single task.
MAX_EDGES_PER_TASK = 250_000


def connected_components(
    links: DataFrame, scope: Sequence[str], task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Given edges (``id``, ``root``), return each node with its component's minimum id as ``root``.

    Each value of ``scope`` is a separate graph. While any graph has more than ``task_links`` edges,
    nodes are contracted into pseudo-randomly chosen neighbours. Each pass roughly halves even a
    long chain, so the number of passes is logarithmic.
    """
    return _resolve_components(
        materialize(_to_undirected_edges(links, scope)),
        list(scope),
        task_links,
        depth=0,
    )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorized union-find in place, setting ``roots`` to each component's minimum node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _resolve_components(
    links: DataFrame, scope: list[str], task_links: int, depth: int
) -> DataFrame:
    if (
        aggregate(links, scope, links="count(*)")
        .filter(f"links > {task_links}")
        .isEmpty()
    ):
        return links.groupBy(*scope).applyInArrow(
            _resolve_components_locally, links.schema
        )

    hub_candidates = links.selectExpr(
        *scope, "stack(4, id, id, id, root, root, root, root, id) AS (node, choice)"
    )
    hubs = materialize(
        aggregate(
            hub_candidates,
            [*scope, "node"],
            hub=f"min_by(choice, xxhash64({depth}, choice))",
        )
    )
    hub_edges = _relabel_endpoint(
        materialize(_relabel_endpoint(links, hubs, scope)), hubs, scope
    )
    contracted = materialize(
        _to_undirected_edges(hub_edges.filter("id != root"), scope)
    )
    hub_roots = _resolve_components(
        contracted, scope, task_links, depth + 1
    ).withColumnRenamed("id", "hub")
    members = materialize(
        lookup(hubs, hub_roots, [*scope, "hub"], "node", "left").selectExpr(
            *scope, "node AS id", "coalesce(root, hub) AS component"
        )
    )
    roots = aggregate(members, [*scope, "component"], root="min(id)")
    return lookup(members, roots, [*scope, "component"], "id").select(
        *scope, "id", "root"
    )


def _relabel_endpoint(links: DataFrame, hubs: DataFrame, scope: list[str]) -> DataFrame:
    """Replace ``id`` with its hub and swap the endpoints, so a second call relabels the other."""
    joined = lookup(links, hubs.withColumnRenamed("node", "id"), [*scope, "id"], "root")
    return joined.selectExpr(*scope, "root AS id", "hub AS root").distinct()


def _to_undirected_edges(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    ordered = links.selectExpr(
        *scope, "greatest(id, root) AS id", "least(id, root) AS root"
    )
    return ordered.distinct()


def _resolve_components_locally(links: pa.Table) -> pa.Table:
    nodes = pc.unique(
        pa.chunked_array(links["id"].chunks + links["root"].chunks)
    ).sort()
    roots = np.arange(len(nodes))
    merge_roots(
        roots,
        *(pc.index_in(links[column], nodes).to_numpy() for column in ("id", "root")),
    )
    scope_rows = links.take(np.zeros(len(nodes), np.int64))
    return with_columns(scope_rows, id=nodes, root=nodes.take(roots))
