"""Diameters of undirected graphs, without computing all-pairs shortest paths."""

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import Block, map_groups
from sluicebox.operators.graph.components import block_components
from sluicebox.operators.graph.edges import degrees
from sluicebox.operators.graph.paths import breadth_first_search
from sluicebox.operators.joins import join_aggregate, union_all
from sluicebox.operators.ordering import top_k_per_group
from sluicebox.runtime import (
    materialize_next_state,
    drop_materialized,
    repartition_by_keys,
    frees_scratch,
    materialize,
)

MAX_EDGES_PER_TASK = 200_000
MAX_SOURCES_PER_SWEEP = 32
SOURCES_PER_BITMAP = 128


@frees_scratch
def diameter_bounds(
    edges: DataFrame,
    components: DataFrame,
    ratio: Fraction = Fraction(1),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a guaranteed ``lower_bound`` and ``upper_bound`` on the diameter of each component.

    The lower bound is the distance between ``from_id`` and ``to_id``. Each BFS tightens both bounds on every node's
    eccentricity (Takes and Kosters 2011). Sweeps from the most peripheral and most central nodes continue until the
    lower bound reaches ``floor(ratio * upper_bound)``; a ratio of 1 gives exact diameters.
    """
    group_keys = [*by, "component"]
    initial_bounds = {
        "at_least": F.lit(0),
        "at_most": F.lit(2**31 - 1),
        "to_id": F.lit(None).cast("long"),
    }
    nodes = materialize(
        components.join(degrees(edges, by), [*by, "node"]).withColumns(initial_bounds)
    )
    converged = []
    for sweep in itertools.count(1):
        candidates = nodes.filter("to_id IS NULL")
        n_sources = min(2**sweep, MAX_SOURCES_PER_SWEEP)
        peripheral = top_k_per_group(
            candidates,
            group_keys,
            [F.desc("at_most"), F.desc("at_least"), "degree", "node"],
            n_sources,
        )
        central = top_k_per_group(
            candidates,
            group_keys,
            ["at_least", F.desc("degree"), "node"],
            n_sources // 2,
        )
        layers = breadth_first_search(
            edges,
            peripheral.union(central).selectExpr(*by, "node AS source").distinct(),
            by,
        )
        nodes = materialize_next_state(
            nodes, _tighten_eccentricity_bounds(nodes, union_all(layers), by)
        )
        drop_materialized(*layers)

        farthest_pair = F.max(
            F.when(F.isnotnull("to_id"), F.struct("at_most", "node", "to_id"))
        ).alias("longest")
        upper_bound = F.least(F.max("at_most"), 2 * F.min("at_most")).alias(
            "upper_bound"
        )
        bounds = materialize(
            nodes.groupBy(*group_keys)
            .agg(farthest_pair, upper_bound)
            .selectExpr(
                *group_keys,
                "longest.at_most lower_bound",
                "upper_bound",
                "longest.node from_id",
                "longest.to_id",
            )
        )
        is_tight = (F.col("lower_bound") + 1) * ratio.denominator > F.col(
            "upper_bound"
        ) * ratio.numerator
        converged.append(bounds.filter(is_tight))
        if bounds.filter(~is_tight).isEmpty():
            return union_all(converged)
        nodes = nodes.join(bounds.filter(~is_tight), group_keys, "left_semi")


def diameters(
    edges: DataFrame, components: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(graph, diameter)`` with the exact maximum finite distance in each ``graph`` of an edge table.

    Graphs with at most ``task_edges`` edges are each processed in a single task. Larger graphs use the distributed
    :func:`diameter_bounds`.
    """
    small_graphs = materialize(
        edges.groupBy("graph").count().filter(F.col("count") <= task_edges)
    )
    schema = f"{edges.select('graph').schema.toDDL()}, diameter int"
    local_diameters = map_groups(
        repartition_by_keys(edges.join(small_graphs, "graph", "left_semi"), "graph"),
        ["graph"],
        _compute_local_diameter,
        schema,
    )
    large_components = components.join(small_graphs, "graph", "left_anti")
    if large_components.isEmpty():
        return local_diameters
    bounds = diameter_bounds(
        materialize(edges.join(small_graphs, "graph", "left_anti")),
        large_components,
        by=["graph"],
    )
    return local_diameters.union(bounds.groupBy("graph").agg(F.max("lower_bound")))


def _tighten_eccentricity_bounds(
    nodes: DataFrame, distances: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Tighten the bounds using the triangle inequality, and set ``to_id`` of each BFS source to a farthest node."""
    farthest = distances.groupBy(*by, "source").agg(
        F.max(F.struct("hops", "node")).alias("far")
    )
    sweep_bounds = (
        join_aggregate(distances, farthest, [*by, "source"])
        .groupBy(*by, "node")
        .agg(
            F.expr("max(greatest(hops, far.hops - hops)) AS low"),
            F.expr("min(far.hops + hops) AS high"),
            F.expr("max(if(hops = 0, far.node, NULL)) AS found"),
        )
    )
    updated_columns = {
        "at_least": F.greatest("at_least", "low"),
        "at_most": F.least("at_most", "high"),
        "to_id": F.coalesce("to_id", "found"),
    }
    return (
        nodes.join(sweep_bounds, [*by, "node"])
        .withColumns(updated_columns)
        .select(*nodes.columns)
    )


def _compute_local_diameter(graph: Block) -> Block:
    """Compute the diameter by bit-parallel BFS, starting from the nodes farthest from their component's hub.

    The hub is the highest-degree node. Two nodes within depth d of it are at most 2d apart, so the search stops once
    the remaining nodes cannot exceed the longest distance found (Crescenzi et al. 2013).
    """
    nodes, endpoints = np.unique(
        np.stack([graph["src"], graph["dst"]]), return_inverse=True
    )
    src, dst = np.hstack([endpoints, endpoints[::-1]])
    order = np.argsort(src)
    dst, offsets = dst[order], np.searchsorted(src[order], np.arange(len(nodes)))

    def compute_max_hops(visited: np.ndarray) -> np.ndarray:
        """Propagate source bits along the edges and return the last hop at which each node receives a new bit."""
        max_hops = np.zeros(len(nodes), int)
        for hops in itertools.count(1):
            next_visited = visited | np.bitwise_or.reduceat(visited[dst], offsets)
            if not (changed := (next_visited != visited).any(axis=1)).any():
                return max_hops
            visited, max_hops[changed] = next_visited, hops

    by_degree = np.argsort(-np.bincount(src))
    hubs = by_degree[
        np.unique(block_components(*endpoints)[1][by_degree], return_index=True)[1]
    ]
    depth = compute_max_hops(np.isin(np.arange(len(nodes)), hubs)[:, None])

    diameter = 0
    for sources in np.array_split(
        np.argsort(-depth), math.ceil(len(nodes) / SOURCES_PER_BITMAP)
    ):
        if diameter >= 2 * depth[sources[0]]:
            break
        bit_indices = np.arange(len(sources), dtype=np.uint64)
        bitmaps = np.zeros((len(nodes), math.ceil(len(bit_indices) / 64)), np.uint64)
        bitmaps[sources, bit_indices // 64] = 1 << bit_indices % 64
        diameter = max(diameter, compute_max_hops(bitmaps).max())
    return {"graph": graph["graph"][:1], "diameter": [diameter]}
