"""Exact DBSCAN (Ester, Kriegel, Sander and Xu 1996) that avoids materializing all pairs within dense regions."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import Block
from sluicebox.operators.graph.components import block_components, connected_components
from sluicebox.operators.joins import join_aggregate
from sluicebox.operators.neighbours.search import within_radius
from sluicebox.operators.neighbours.tiling import Tiling, distinct_points
from sluicebox.runtime import materialize_next_state, materialize

FOREST_POINTS = 2**19


def dbscan(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Cluster points with DBSCAN and return ``(id, role, cluster_id)``, where role is core, border or noise.

    A point's neighbour count includes the point itself and its duplicates. The cluster id is the smallest core
    point id in the cluster. A border point adjacent to several clusters is assigned the smallest cluster id.
    """
    unique_points = materialize(distinct_points(points))
    tiling = Tiling(unique_points)
    core_ids = _find_core_ids(tiling, radius, min_points).withColumn(
        "is_core", F.lit(True)
    )
    unique_points = materialize_next_state(
        unique_points, unique_points.join(core_ids, "id", "left").fillna(False)
    )
    tiling.close()

    tiling = Tiling(unique_points.filter("is_core"), tiling.pivots)
    edges = materialize(
        _build_cluster_edges(tiling, unique_points.filter("NOT is_core"), radius)
    )
    tiling.close()
    clusters = connected_components(edges.filter("is_core")).toDF("dst", "cluster_id")
    assignments = (
        edges.join(clusters, "dst")
        .groupBy(F.col("src").alias("id"))
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    role = (
        F.when(F.col("is_core"), "core")
        .when(F.isnotnull("cluster_id"), "border")
        .otherwise("noise")
    )
    labelled = unique_points.join(assignments, "id", "left").select(
        "vector", role.alias("role"), "cluster_id"
    )
    return join_aggregate(points, labelled, "vector").select("id", "role", "cluster_id")


def _find_core_ids(tiling: Tiling, radius: float, min_points: int) -> DataFrame:
    def count_neighbours(queries: Block, tile: Block) -> Block:
        return {
            "id": queries["id"],
            "n_near": within_radius(queries, tile, radius) @ tile["weight"],
        }

    def get_search_radii(tile: Block) -> np.ndarray:
        """Return 0 for points that are already core within their own tile, so they skip searching other cells."""
        return np.where(count_neighbours(tile, tile)["n_near"] >= min_points, 0, radius)

    counts = (
        tiling.search(get_search_radii, count_neighbours, "id long, n_near long")
        .groupBy("id")
        .sum("n_near")
    )
    return counts.filter(F.col("sum(n_near)") >= min_points).select("id")


def _build_cluster_edges(
    core_tiling: Tiling, others: DataFrame, radius: float
) -> DataFrame:
    """Return spanning forest edges between core points, plus edges from non-core points to their core neighbours.

    The forest search compares each pair of cells only once. Non-core points have few neighbours, so all of their
    edges are kept.
    """

    def find_core_edges(queries: Block, tile: Block) -> Block:
        return dict(
            zip(
                ("src", "dst"),
                _spanning_forest(
                    queries["id"], tile["id"], within_radius(queries, tile, radius)
                ),
            )
        )

    def find_border_edges(queries: Block, tile: Block) -> Block:
        rows, columns = np.nonzero(within_radius(queries, tile, radius))
        return {
            "src": queries["id"][rows],
            "dst": tile["id"][columns],
            "is_core": queries["is_core"][rows],
        }

    schema = "src long, dst long, is_core boolean"
    forest = core_tiling.search(
        lambda _: radius,
        find_core_edges,
        schema,
        once=True,
        combine=_merge_spanning_forests,
    ).distinct()
    return forest.union(
        core_tiling.search(lambda _: radius, find_border_edges, schema, others)
    )


def _merge_spanning_forests(forests: Iterator[Block]) -> Iterator[Block]:
    """Merge a task's forests so that each point has one edge, regardless of how many cells it is compared with.

    The buffer is flushed whenever the merged forest exceeds ``FOREST_POINTS``.
    """

    def merge_edges(edges: list[np.ndarray]) -> Block:
        nodes, roots = block_components(*np.hstack(edges))
        return {"src": nodes, "dst": roots, "is_core": np.full(len(nodes), True)}

    buffer, n_unmerged = [empty_edges := np.empty((2, 0), np.int64)], 0
    for forest in forests:
        buffer.append(np.stack([forest["src"], forest["dst"]]))
        if (n_unmerged := n_unmerged + len(forest["src"])) > FOREST_POINTS:
            forest, n_unmerged = merge_edges(buffer), 0
            buffer = [np.stack([forest["src"], forest["dst"]])]
            if len(forest["src"]) > FOREST_POINTS:
                buffer = [empty_edges]
                yield forest
    yield merge_edges(buffer)


def _spanning_forest(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the connected components of a dense bipartite graph as ``(nodes, roots)``.

    Starts with one edge per node, then adds only the edges that connect different components.
    """
    if not adjacency.any():
        return left[:0], left[:0]
    left = left[adjacency.any(axis=1)]
    adjacency = adjacency[adjacency.any(axis=1)]
    right = right[adjacency.any(axis=0)]
    adjacency = adjacency[:, adjacency.any(axis=0)]
    first_neighbours = np.concatenate(
        [right[adjacency.argmax(axis=1)], left[adjacency.argmax(axis=0)]]
    )
    nodes, roots = block_components(np.concatenate([left, right]), first_neighbours)
    left_roots = roots[np.searchsorted(nodes, left)]
    right_roots = roots[np.searchsorted(nodes, right)]
    rows, columns = np.nonzero(adjacency & (left_roots[:, None] != right_roots))
    return block_components(
        np.concatenate([nodes, left_roots[rows]]),
        np.concatenate([roots, right_roots[columns]]),
    )
