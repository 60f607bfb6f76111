"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.seeded import random_sort_key
from sluicebox.operators.blocks import Block, map_groups
from sluicebox.operators.graph.edges import (
    symmetrize_edges,
    relabel_edges,
    to_undirected_edges,
)
from sluicebox.operators.joins import join_aggregate
from sluicebox.runtime import frees_scratch, materialize, compute_rows_per_task


@frees_scratch
def connected_components(
    edges: DataFrame, by: Sequence[str] = (), task_edges: int | None = None
) -> DataFrame:
    """Return ``(node, component)`` for every edge endpoint, using the smallest node as the component id.

    Each contraction maps every node to the lowest-hash node among itself and its neighbours, which removes a constant
    fraction of the nodes regardless of path length. Once no graph has more than ``task_edges`` edges, each is
    finished in a single task. With ``by``, each group is a separate graph. ``edges`` is read more than once.
    """
    remaining_edges = edges.select(*by, "src", "dst")
    total_edges, max_edges = _count_edges(remaining_edges, by)
    task_edges = task_edges or compute_rows_per_task(edges.sparkSession, total_edges)
    contractions = []
    while max_edges > task_edges:
        leaders = materialize(
            _choose_leaders(remaining_edges, by, seed=len(contractions))
        )
        remaining_edges = materialize(
            to_undirected_edges(
                relabel_edges(remaining_edges, leaders, "leader", by), by=by
            )
        )
        contractions.append(leaders)
        _, max_edges = _count_edges(remaining_edges, by)

    labels = _finish_components_locally(remaining_edges, by)
    for leaders in reversed(contractions):
        propagated = join_aggregate(
            leaders, labels.withColumnRenamed("node", "leader"), [*by, "leader"], "left"
        )
        labels = propagated.select(
            *by, "node", F.coalesce("component", "leader").alias("component")
        )
    labels = materialize(labels)
    return (
        materialize(relabel_by_min_node(labels, "component", by))
        if contractions
        else labels
    )


def relabel_by_min_node(
    labels: DataFrame, label_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Replace each label in ``label_column`` with the smallest ``node`` that has that label."""
    min_nodes = labels.groupBy(*by, label_column).agg(F.min("node").alias("_name"))
    return join_aggregate(labels, min_nodes, [*by, label_column]).select(
        *by, "node", F.col("_name").alias(label_column)
    )


def block_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[root]


class DisjointSets:
    """In-memory union-find. The root of each set is its smallest member."""

    def __init__(self) -> None:
        self._parent: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of the set containing ``node``."""
        while node in self._parent:
            parent = self._parent[node]
            self._parent[node] = node = self._parent.get(parent, parent)
        return node

    def union(self, node_a: int, node_b: int) -> tuple[int, int]:
        """Merge two nodes' sets and return their previous roots, sorted. The roots are equal if already merged."""
        min_root, max_root = sorted((self.find(node_a), self.find(node_b)))
        if min_root != max_root:
            self._parent[max_root] = min_root
        return min_root, max_root


def _count_edges(edges: DataFrame, by: Sequence[str]) -> tuple[int, int]:
    """Return the total edge count and the edge count of the largest graph."""
    total_edges, max_edges = (
        edges.groupBy(*by).count().agg(F.sum("count"), F.max("count")).first()
    )
    return total_edges or 0, max_edges or 0


def _choose_leaders(edges: DataFrame, by: Sequence[str], seed: int) -> DataFrame:
    edges_by_node = symmetrize_edges(edges).groupBy(*by, F.col("src").alias("node"))
    min_hash_neighbours = edges_by_node.agg(
        F.min_by("dst", random_sort_key(seed, "dst")).alias("best")
    )
    leader = F.when(
        random_sort_key(seed, "best") < random_sort_key(seed, "node"), F.col("best")
    )
    return min_hash_neighbours.select(
        *by, "node", F.coalesce(leader, "node").alias("leader")
    )


def _finish_components_locally(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    def label_components(graph: Block) -> Block:
        nodes, components = block_components(graph["src"], graph["dst"])
        group_keys = {column: np.repeat(graph[column][:1], len(nodes)) for column in by}
        return {**group_keys, "node": nodes, "component": components}

    schema = edges.toDF(*by, "node", "component").schema.toDDL()
    return map_groups(edges, by or [F.lit(True)], label_components, schema)
