"""HDBSCAN (Campello, Moulavi and Sander 2013), which selects the most stable clusters across all density levels."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import Block, map_groups, take
from sluicebox.operators.clustering.dendrogram import children, merge_tree, merged_size
from sluicebox.operators.clustering.single_linkage import spanning_tree
from sluicebox.operators.graph.components import connected_components
from sluicebox.operators.joins import with_totals
from sluicebox.operators.neighbours.search import nearest_neighbours
from sluicebox.runtime import materialize_next_state, frees_scratch, materialize

MIN_MERGE_HEIGHT = 1e-9
STEPS_PER_BAND = 1_000_000

# Merge steps are numbered from 1, so 0 is available as a sentinel for the root's parent.
_ROOT_PARENT_ID = 0


@frees_scratch
def density_clusters(
    points: DataFrame,
    min_points: int = 10,
    min_size: int = 10,
    band_steps: int = STEPS_PER_BAND,
) -> DataFrame:
    """Cluster points with HDBSCAN and return ``(id, core_distance, cluster_id)``.

    The cluster id is the smallest point id in the cluster, or null for noise. The core distance is the distance
    to the ``min_points``-th nearest point, counting the point itself. Edges of equal length are cut together,
    and the root cluster is never selected.
    """
    if min_points < 2 or min_size < 2:
        raise ValueError("min_points and min_size must be at least 2")
    core_distance = F.get("neighbours.distance", min_points - 2).alias("core_distance")
    with_core_distance = materialize(
        nearest_neighbours(points, min_points - 1).select("id", "vector", core_distance)
    )
    merges = merge_tree(
        spanning_tree(with_core_distance.dropna(), floor="core_distance")
    )

    nodes = _build_cluster_nodes(merges, min_size)
    rejected_clusters = _add_descendant_stability(
        _build_cluster_tree(nodes), band_steps
    ).filter(
        (F.col("below") > F.col("stability")) | (F.col("parent") == _ROOT_PARENT_ID)
    )
    # Undo a cluster's merges only if it and all its ancestors were rejected in favour of their descendants.
    rejected_components = connected_components(
        rejected_clusters.selectExpr("cluster AS src", "parent AS dst")
    )
    removed_nodes = nodes.join(
        rejected_components.filter(F.col("component") == _ROOT_PARENT_ID),
        F.col("cluster") == F.col("node"),
    )
    retained_edges = merges.join(removed_nodes, "step", "left_anti").selectExpr(
        "left_id AS src", "right_id AS dst"
    )

    components = with_totals(
        connected_components(materialize(retained_edges)),
        ["component"],
        size=F.count("*"),
    )
    assignments = components.filter(F.col("size") >= min_size).selectExpr(
        "node AS id", "component AS cluster_id"
    )
    return with_core_distance.select("id", "core_distance").join(
        assignments, "id", "left"
    )


def _density(height: str) -> Column:
    return 1 / F.greatest(height, F.lit(MIN_MERGE_HEIGHT))


def _build_cluster_nodes(merges: DataFrame, min_size: int) -> DataFrame:
    """Return the merges of at least ``min_size`` points, each with its parent, cluster and stability contribution."""
    sized_merges = merges.select(
        "step", "height", F.col("left_id").alias("name"), merged_size().alias("size")
    )
    parents = children(merges).toDF("parent", "parent_height", "name", "size")
    nodes = materialize(
        sized_merges.filter(F.col("size") >= min_size)
        .join(parents, ["name", "size"], "left")
        .fillna({"parent": _ROOT_PARENT_ID, "parent_height": float("inf")})
        .withColumn("is_tied", F.col("height") == F.col("parent_height"))
    )

    # Connected merges at the same height form one event. A cluster splits at an event only if it has
    # more than one child of at least min_size points.
    events = _parent_link_components(nodes, F.col("is_tied")).toDF("parent", "event")
    with_child_counts = with_totals(
        nodes.join(events, "parent", "left"),
        ["event"],
        n_parts=F.count_if(~F.col("is_tied")),
    )
    in_parent_cluster = F.isnotnull("event") & (
        F.col("is_tied") | (F.col("n_parts") == 1)
    )
    clusters = _parent_link_components(
        materialize(with_child_counts), in_parent_cluster
    ).toDF("step", "cluster")
    stability = F.col("size") * (_density("height") - _density("parent_height"))
    return materialize(
        nodes.join(clusters, "step").select(
            "step", "parent", "cluster", stability.alias("stability")
        )
    )


def _parent_link_components(nodes: DataFrame, is_linked: Column) -> DataFrame:
    target = F.when(is_linked, F.col("parent")).otherwise(F.col("step"))
    return connected_components(
        nodes.select(F.col("step").alias("src"), target.alias("dst"))
    )


def _build_cluster_tree(nodes: DataFrame) -> DataFrame:
    """Return the condensed tree as ``(cluster, parent, stability)``.

    A cluster's id is its first merge step, so children sort before their parents.
    """
    clusters = nodes.groupBy("cluster").agg(
        F.max_by("parent", "step").alias("step"), F.sum("stability").alias("stability")
    )
    with_parents = clusters.join(
        nodes.selectExpr("step", "cluster AS parent"), "step", "left"
    )
    return with_parents.fillna({"parent": _ROOT_PARENT_ID}).select(
        "cluster", "parent", "stability"
    )


def _add_descendant_stability(tree: DataFrame, band_steps: int) -> DataFrame:
    """Add ``below``, the maximum total stability obtainable from each cluster's descendants.

    Clusters are grouped into bands of ``band_steps`` consecutive ids. In each iteration, every band resolves, in id
    order, the clusters whose children are all resolved. This repeats until no unresolved clusters remain.
    """
    tree = materialize(tree.withColumn("below", F.lit(None).cast("double")))
    while not tree.filter("below IS NULL").isEmpty():
        child_stats = tree.groupBy(F.col("parent").alias("cluster")).agg(
            F.count_if(F.isnull("below")).alias("n_open"),
            F.sum(F.when(F.isnotnull("below"), F.greatest("stability", "below"))).alias(
                "below"
            ),
        )
        pending = (
            tree.filter("below IS NULL")
            .drop("below")
            .join(child_stats, "cluster", "left")
            .fillna(0)
        )
        updated = map_groups(
            pending,
            [F.floor(F.col("cluster") / band_steps)],
            _resolve_band_stability,
            tree.schema.toDDL(),
        )
        tree = materialize_next_state(tree, tree.dropna().unionByName(updated))
    return tree


def _resolve_band_stability(band: Block) -> Block:
    band = take(band, np.argsort(band["cluster"]))
    row_by_cluster = {
        cluster: row for row, cluster in enumerate(band["cluster"].tolist())
    }
    for row, parent in enumerate(band["parent"].tolist()):
        if not band["n_open"][row] and parent in row_by_cluster:
            band["below"][row_by_cluster[parent]] += max(
                band["stability"][row], band["below"][row]
            )
            band["n_open"][row_by_cluster[parent]] -= 1
    return {**band, "below": np.ma.masked_where(band["n_open"] > 0, band["below"])}
