"""Spectral clustering of a sparse affinity graph by multilevel contraction (based on Dhillon, Guan and Kulis 2007)."""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import NoTrainingRows, numpy_column, to_block
from sluicebox.operators.dense import exact_distances, squared_norms
from sluicebox.operators.graph.contraction import (
    contract_graph,
    select_merges_by_volume,
)
from sluicebox.operators.graph.edges import symmetrize_edges, relabel_edges
from sluicebox.operators.joins import join_node_attributes, join_aggregate
from sluicebox.operators.neighbours.search import nearest_neighbours, explode_neighbours
from sluicebox.operators.neighbours.tiling import distinct_points
from sluicebox.runtime import DEFAULT_SEED, frees_scratch, materialize

log = logging.getLogger(__name__)

# Clamp affinities to at least exp(-300) so that the product of two does not underflow to zero.
MAX_EXPONENT = 300


@frees_scratch
def affinity_graph(
    points: DataFrame, gamma: float = 1.0, n_neighbours: int = 15
) -> DataFrame:
    """Return symmetric nearest-neighbour edges ``(src, dst, weight)``, weighted by exp(-gamma * squared distance).

    Duplicate points are collapsed into one node with their smallest id and their summed edge weights. A self-loop
    holds the affinity between the duplicates.
    """
    unique_points = materialize(distinct_points(points))
    knn_edges = explode_neighbours(
        nearest_neighbours(unique_points, n_neighbours)
    ).selectExpr("id src", "neighbour_id dst", "distance")
    endpoint_templates = {"src": "src_{}", "dst": "dst_{}"}
    with_node_weights = join_node_attributes(
        symmetrize_edges(knn_edges).distinct(),
        unique_points.select("id", "weight"),
        "id",
        endpoint_templates,
    )
    affinity = f"src_weight * dst_weight * exp(-least({gamma}D * distance * distance, {MAX_EXPONENT})) AS weight"
    return with_node_weights.selectExpr("src", "dst", affinity).union(
        unique_points.selectExpr("id", "id", "weight * (weight - 1D)")
    )


@frees_scratch
def spectral_clusters(
    points: DataFrame,
    k: int,
    graph: DataFrame | None = None,
    n_groups: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``(id, cluster)`` for k clusters with a low normalised cut in the points' :func:`affinity_graph`.

    Nodes are merged along the edges with the highest volume-normalised weight until at most ``n_groups`` remain.
    Contraction preserves the cut of every partition of the groups, so the clusters are computed from the leading
    eigenvectors of the contracted graph (Shi and Malik 2000). If the graph has more than ``n_groups`` connected
    components, each extra component is assigned as a whole to the nearest group, which cuts no edges.
    """

    def select_merges(edges: DataFrame) -> DataFrame:
        volumes = materialize(_node_volumes(edges))
        candidate_edges = edges.filter(f"src != dst AND {volumes.count() > n_groups}")
        with_volumes = join_node_attributes(
            candidate_edges, volumes, "src", {"src": "src_{}", "dst": "dst_{}"}
        )
        return select_merges_by_volume(
            with_volumes,
            F.expr("float(weight / src_volume + weight / dst_volume)"),
            seed,
        )

    edges, groups = contract_graph(
        affinity_graph(points) if graph is None else graph, select_merges
    )
    top_group_ids = np.sort(
        [
            row.src
            for row in _node_volumes(edges)
            .orderBy(F.desc("volume"), "src")
            .take(n_groups)
        ]
    )
    if not len(top_group_ids):
        raise NoTrainingRows
    local_edges = to_block(
        edges.filter(F.col("src").isin(top_group_ids.tolist())).toArrow()
    )
    weights = np.zeros((len(top_group_ids),) * 2)
    weights[
        top_group_ids.searchsorted(local_edges["src"]),
        top_group_ids.searchsorted(local_edges["dst"]),
    ] = local_edges["weight"]

    unique_points = materialize(
        distinct_points(points).join(groups.withColumnRenamed("node", "id"), "id")
    )
    representatives = unique_points.join(
        _node_volumes(edges), F.expr("id = src"), "left_semi"
    )
    is_top_group = F.col("id").isin(top_group_ids.tolist())
    landmarks = to_block(representatives.filter(is_top_group).orderBy("id").toArrow())[
        "vector"
    ]
    labels = np.array(_spectral_partition(weights, k))
    if n_extra_components := representatives.filter(~is_top_group).count():
        log.warning(
            "%d components beyond the %d largest are placed by distance",
            n_extra_components,
            n_groups,
        )
    nearest_label = numpy_column(
        lambda vectors: labels[exact_distances(vectors, landmarks).argmin(axis=1)],
        "int",
        "vector",
    )
    group_labels = materialize(
        representatives.select(
            F.col("id").alias("group"), nearest_label.alias("cluster")
        )
    )
    clusters = unique_points.join(group_labels, "group").select("vector", "cluster")
    return join_aggregate(points, clusters, "vector").select("id", "cluster")


def normalized_cuts(graph: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``(cluster, volume, cut_share)`` for each cluster.

    ``cut_share`` is the fraction of the cluster's edge weight that goes to other clusters. Its sum over all
    clusters is the normalised cut.
    """
    edges_by_cluster = relabel_edges(
        graph, clusters.withColumnRenamed("id", "node"), "cluster"
    ).groupBy(F.col("src").alias("cluster"))
    cut_share = F.expr(
        "try_divide(sum(if(src = dst, 0, weight)), sum(weight)) AS cut_share"
    )
    return edges_by_cluster.agg(F.sum("weight").alias("volume"), cut_share)


def _node_volumes(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.sum("weight").alias("volume"))


def _spectral_partition(weights: np.ndarray, k: int) -> list[int]:
    """Assign clusters from the leading eigenvectors using pivoted QR decomposition (Damle, Minden and Ying 2019)."""
    inv_sqrt_degrees = 1 / np.sqrt(weights.sum(axis=1) + np.exp(-2 * MAX_EXPONENT))
    embedding = np.linalg.eigh(
        weights * np.outer(inv_sqrt_degrees, inv_sqrt_degrees)
    ).eigenvectors[:, -k:]
    residual, pivots = embedding.copy(), []
    for _ in range(embedding.shape[1]):
        pivots.append(squared_norms(residual).argmax())
        direction = residual[pivots[-1]] / np.linalg.norm(residual[pivots[-1]])
        residual -= np.outer(residual @ direction, direction)
    u, _, vt = np.linalg.svd(embedding[sorted(pivots)].T)
    return np.abs(embedding @ u @ vt).argmax(axis=1).tolist()
