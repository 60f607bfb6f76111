"""Shortest paths in unweighted, undirected graphs, computed with one join per hop."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.graph.components import connected_components
from sluicebox.operators.graph.edges import symmetrize_edges, degrees
from sluicebox.operators.joins import join_node_attributes, union_all
from sluicebox.runtime import drop_materialized, frees_scratch, materialize

MAX_LANDMARKS = 16
LANDMARK_DEGREE = 256


def breadth_first_search(
    edges: DataFrame, sources: DataFrame, by: Sequence[str] = ()
) -> list[DataFrame]:
    """Run BFS from every ``source`` at once, returning one ``(source, node, hops, previous)`` DataFrame per depth.

    ``previous`` is the smallest neighbour that is one hop closer to the source.
    """
    layers = [materialize(_first_layer(sources, by))]
    while not (layer := materialize(_next_layer(edges, layers[-2:], by))).isEmpty():
        layers.append(layer)
    return layers


@frees_scratch
def shortest_routes(edges: DataFrame, source: int | None) -> DataFrame:
    """Return ``(node, hops, previous, route)`` for each reachable node, breaking ties by smallest predecessor."""
    source_df = (
        edges.sparkSession.range(1)
        .select(F.lit(source).cast("long").alias("source"))
        .dropna()
    )
    layers = breadth_first_search(edges, source_df)
    routes = union_all(layers).selectExpr(
        "node", "hops", "previous", "array_compact(array(previous, node)) AS route"
    )
    # Pointer jumping: each join prepends the route of a route's first node, doubling the number of hops covered.
    for _ in range(max(len(layers) - 2, 0).bit_length()):
        routes = materialize(routes)
        prefixes = routes.selectExpr(
            "node AS head", "slice(route, 1, size(route) - 1) AS earlier"
        )
        joined = routes.withColumn("head", F.col("route")[0]).join(prefixes, "head")
        routes = joined.withColumn("route", F.concat("earlier", "route")).select(
            *routes.columns
        )
    return routes


@frees_scratch
def pair_distances(
    edges: DataFrame, pairs: DataFrame, landmark_degree: int = LANDMARK_DEGREE
) -> DataFrame:
    """Add the exact distance ``hops`` to unique ``(src, dst)`` pairs with ``src != dst``; null if no path exists.

    Uses bidirectional BFS. The highest-degree nodes would blow up nearby frontiers, so they serve as landmarks
    that are searched from once and then excluded (Farhan, Wang, Lin and McKay 2019). A shortest path either
    passes through a landmark, which gives an upper bound, or avoids all of them.
    """
    with_components = join_node_attributes(
        pairs, connected_components(edges), "node", {"src": "src_{}", "dst": "dst_{}"}
    )
    connected_pairs = with_components.filter("src_component = dst_component").select(
        "src", "dst"
    )
    hubs = (
        degrees(edges)
        .filter(F.col("degree") >= landmark_degree)
        .orderBy(F.desc("degree"), "node")
    )
    landmarks = [row.node for row in hubs.take(MAX_LANDMARKS)]
    unresolved = materialize(_with_landmark_bounds(edges, connected_pairs, landmarks))
    non_landmark_edges = edges.filter(
        ~F.col("src").isin(landmarks) & ~F.col("dst").isin(landmarks)
    )

    resolved = [unresolved.limit(0)]
    layers = [_first_layer(_endpoint_sources(unresolved).distinct(), ())]
    for radius in itertools.count(1):
        if unresolved.isEmpty():
            break
        active_layers = [
            layer.join(_endpoint_sources(unresolved), "source", "left_semi")
            for layer in layers[-2:]
        ]
        layers.append(materialize(_next_layer(non_landmark_edges, active_layers, ())))
        flagged = materialize(
            _mark_resolved_pairs(unresolved, layers[-2], layers[-1], radius)
        )
        drop_materialized(*layers[:-2])
        resolved.append(flagged.filter("is_settled").drop("is_settled"))
        unresolved = flagged.filter(~F.col("is_settled")).drop("is_settled")
    return pairs.join(union_all(resolved), ["src", "dst"], "left")


def _first_layer(sources: DataFrame, by: Sequence[str]) -> DataFrame:
    return sources.selectExpr(
        *by, "source", "source AS node", "0 AS hops", "CAST(NULL AS long) AS previous"
    )


def _next_layer(
    edges: DataFrame, last_layers: Sequence[DataFrame], by: Sequence[str]
) -> DataFrame:
    """Expand the frontier by one hop. In an undirected graph, visited neighbours can only be in the last two layers."""
    arcs = symmetrize_edges(edges.select(*by, "src", "dst")).withColumnRenamed(
        "src", "node"
    )
    neighbours = (
        last_layers[-1]
        .join(arcs, [*by, "node"])
        .selectExpr(*by, "source", "dst node", "hops + 1 hops", "node previous")
    )
    candidates = union_all(
        [
            neighbours.withColumn("is_new", F.lit(True)),
            union_all(last_layers).withColumn("is_new", F.lit(False)),
        ]
    )
    deduplicated = candidates.groupBy(*by, "source", "node").agg(
        *(F.min(name).alias(name) for name in ("hops", "previous", "is_new"))
    )
    return deduplicated.filter("is_new").drop("is_new")


def _endpoint_sources(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(src, dst)) AS source")


def _with_landmark_bounds(
    edges: DataFrame, pairs: DataFrame, landmarks: list[int]
) -> DataFrame:
    """Add ``hops``, the length of the shortest path through any landmark, or null if there is none."""
    if not landmarks:
        return pairs.withColumn("hops", F.lit(None).cast("int"))
    sources = edges.sparkSession.range(1).select(
        F.explode(F.lit(landmarks).cast("array<long>")).alias("source")
    )
    hops_by_node = union_all(breadth_first_search(edges, sources)).groupBy("node")
    distance_maps = materialize(
        hops_by_node.agg(
            F.map_from_entries(F.collect_list(F.struct("source", "hops"))).alias(
                "reach"
            )
        )
    )
    with_distances = join_node_attributes(
        pairs, distance_maps, "node", {"src": "src_{}", "dst": "dst_{}"}
    )
    path_lengths = F.map_values(
        F.map_zip_with(
            "src_reach", "dst_reach", lambda _, src_hops, dst_hops: src_hops + dst_hops
        )
    )
    return with_distances.select("src", "dst", F.array_min(path_lengths).alias("hops"))


def _mark_resolved_pairs(
    pairs: DataFrame, previous_layer: DataFrame, frontier: DataFrame, radius: int
) -> DataFrame:
    """Flag pairs whose searches have met, that have an empty frontier, or whose bound no unexplored path can beat."""
    src_frontier = pairs.select("src", "dst").join(
        frontier.selectExpr("source AS src", "node"), "src"
    )
    dst_layers = previous_layer.union(frontier).selectExpr(
        "source AS dst", "node", "hops"
    )
    intersections = (
        src_frontier.join(dst_layers, ["dst", "node"])
        .groupBy("src", "dst")
        .agg((F.min("hops") + radius).alias("met"))
    )
    with_frontier_sizes = join_node_attributes(
        pairs,
        frontier.groupBy("source").count(),
        "source",
        {"src": "src_{}", "dst": "dst_{}"},
    )
    hops = F.least("hops", "met")
    is_resolved = (
        F.coalesce(hops <= 2 * radius + 1, F.lit(False))
        | F.isnull("src_count")
        | F.isnull("dst_count")
    )
    return with_frontier_sizes.join(intersections, ["src", "dst"], "left").select(
        "src", "dst", hops.alias("hops"), is_resolved.alias("is_settled")
    )
