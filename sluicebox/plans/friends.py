"""Jobs that analyse the structure of the friend graph."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.graph.components import connected_components
from sluicebox.operators.graph.diameter import diameter_bounds
from sluicebox.operators.graph.edges import (
    symmetrize_edges,
    degrees,
    to_undirected_edges,
)
from sluicebox.operators.graph.link_scores import arcs_with_degree, nearby_pairs
from sluicebox.operators.graph.paths import shortest_routes
from sluicebox.operators.graph.spanning import hide_edges
from sluicebox.operators.joins import with_totals
from sluicebox.plans import check_data
from sluicebox.runtime import DEFAULT_SEED, map_concurrently, materialize
from sluicebox.sources.tables import read_table


def read_friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read friendships as deduplicated, undirected ``(src, dst)`` edges."""
    return materialize(
        to_undirected_edges(
            read_table(spark, data_dir, "friendships"), "user_id", "friend_id"
        )
    )


def count_components(edges: DataFrame) -> int:
    """Count the connected components that have at least one edge."""
    return connected_components(edges).filter("node = component").count()


def components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed user's degree and connected component, and whether the whole graph is connected."""
    edges = read_friend_edges(spark, data_dir)
    endpoints = read_table(spark, data_dir, "friendships").selectExpr(
        "explode(array(user_id, friend_id)) AS node"
    )
    node_stats = degrees(edges).join(connected_components(edges), "node")
    users = endpoints.dropna().distinct().join(node_stats, "node", "left")
    membership = materialize(
        users.selectExpr(
            "node user_id",
            "coalesce(degree, 0) degree",
            "coalesce(component, node) component_id",
        )
    )
    with_size = with_totals(membership, ["component_id"], component_size=F.count("*"))
    return with_size.withColumn(
        "is_connected",
        membership.agg(F.min("component_id") == F.max("component_id")).scalar(),
    )


def shortest_paths(
    spark: SparkSession, data_dir: str, source: int | None = None
) -> DataFrame:
    """Return the distance and one shortest path from ``source`` to every reachable user.

    ``source`` defaults to the user with the highest degree.
    """
    edges = read_friend_edges(spark, data_dir)
    if source is None and (
        max_degree_row := degrees(edges).orderBy(F.desc("degree"), "node").first()
    ):
        source = max_degree_row.node
    return shortest_routes(edges, source).toDF(
        "user_id", "hops", "previous_id", "route"
    )


def diameter_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on each component's diameter. The lower bound is guaranteed to be at least 2/3 of the diameter."""
    edges = read_friend_edges(spark, data_dir)
    membership = connected_components(edges)
    by_component = membership.join(degrees(edges), "node").groupBy("component")
    component_sizes = by_component.agg(
        F.count("*").alias("n_users"), F.expr("sum(degree) div 2 AS n_edges")
    )
    bounds = diameter_bounds(edges, membership, Fraction(2, 3))
    return component_sizes.join(bounds, "component").withColumnRenamed(
        "component", "component_id"
    )


def overlap_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse two-hop path matrix: for each user, the users with mutual friends and the count for each."""
    pairs = symmetrize_edges(
        nearby_pairs(arcs_with_degree(read_friend_edges(spark, data_dir))).filter(
            "src < dst"
        )
    )
    entry = F.when(F.col("n_common") > 0, F.struct("dst", "n_common"))
    sparse_rows = pairs.groupBy("src").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return sparse_rows.selectExpr(
        "src AS user_id", "entries.dst AS other_ids", "entries.n_common AS n_paths"
    )


def held_out_edges(
    spark: SparkSession,
    data_dir: str,
    n_hidden: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag random edges (10% by default) as held out for testing, without splitting any connected component."""
    edges = read_friend_edges(spark, data_dir)
    flagged = hide_edges(
        edges, edges.count() // 10 if n_hidden is None else n_hidden, seed
    )
    n_before, n_after = map_concurrently(
        spark, count_components, [edges, flagged.filter(~F.col("is_hidden"))]
    )
    check_data(
        n_before == n_after, f"hiding edges turned {n_before} components into {n_after}"
    )
    return flagged.toDF("node1", "node2", "is_hidden")
