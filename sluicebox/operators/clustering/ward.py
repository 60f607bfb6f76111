"""Exact Ward linkage by merging all reciprocal nearest neighbours in each round (Sumengen et al. 2021).

Ward linkage is reducible: a merged cluster is never closer to a third cluster than the nearer of its two children.
Reciprocal nearest neighbours would therefore also be merged by the sequential algorithm, and a cluster's nearest
neighbour can be cached until one of the two is merged.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import Block, map_groups, take
from sluicebox.operators.joins import union_all
from sluicebox.operators.neighbours.search import (
    find_lowest_cost_links,
    filter_queries_in_range,
)
from sluicebox.operators.neighbours.tiling import (
    TILE_ROWS,
    TopKSpec,
    Tiling,
    choose_pivots,
    distinct_points,
)
from sluicebox.operators.ordering import row_numbers, top_k_per_group
from sluicebox.runtime import (
    materialize_next_state,
    drop_materialized,
    frees_scratch,
    materialize,
    compute_rows_per_task,
)

_MERGE_COLUMNS = ("left_id", "right_id", "height", "left_size", "right_size")
_MERGE_SCHEMA = (
    "left_id long, right_id long, height double, left_size long, right_size long"
)

# A merge must sort after the one that created its right child, even if floating-point error makes their heights tie.
_ONE_PLUS_EPSILON = 1 + 2**-52


@frees_scratch
def ward_linkage(points: DataFrame, task_clusters: int | None = None) -> DataFrame:
    """Compute the Ward dendrogram, with one row per merge.

    For clusters of sizes a and b, the merge height is sqrt(2ab / (a + b)) times the distance between their centroids.
    Once at most ``task_clusters`` clusters remain, a single task computes the remaining merges.
    """
    unique_points = materialize(distinct_points(points))
    merges = [_merge_duplicate_points(points, unique_points)]
    clusters = state = unique_points.selectExpr(
        "id", "vector", "weight AS size", "0D AS height", "true AS seeks"
    )
    cached_neighbours = unique_points.selectExpr(
        "bigint(id)", "bigint(id) AS partner", "0D AS cost"
    ).limit(0)
    n_clusters = clusters.count()
    task_clusters = task_clusters or compute_rows_per_task(
        points.sparkSession, n_clusters, TILE_ROWS, 2 * TILE_ROWS
    )
    pivots, n_clusters_at_refresh = None, math.inf

    while n_clusters > task_clusters:
        if n_clusters < n_clusters_at_refresh / 4:
            pivots = choose_pivots(clusters)
            n_clusters_at_refresh = n_clusters
        tiling = Tiling(clusters, pivots)
        neighbours = materialize(_nearest_partners(tiling).union(cached_neighbours))
        tiling.close()
        pairs = materialize(_reciprocal_pairs(neighbours))
        cached_neighbours = materialize_next_state(
            cached_neighbours, _retain_valid_neighbours(neighbours, pairs)
        )
        state = materialize_next_state(
            state, _apply_merges(pairs, clusters.drop("seeks"), cached_neighbours)
        )
        merges.append(
            materialize(state.filter("right_id IS NOT NULL").select(*_MERGE_COLUMNS))
        )
        drop_materialized(neighbours, pairs)
        clusters = state.select(clusters.columns)
        n_clusters = clusters.count()

    if n_clusters > 1:
        merges.append(
            materialize(
                map_groups(
                    clusters, [F.lit(True)], _finish_merges_locally, _MERGE_SCHEMA
                )
            )
        )
    numbered = row_numbers(
        union_all(merges), ["height", "left_id", "left_size"], "step"
    )
    return materialize(numbered.select("step", *_MERGE_COLUMNS))


def _merge_duplicate_points(points: DataFrame, unique_points: DataFrame) -> DataFrame:
    """Merge duplicate points into the one with the smallest id, one at a time in id order."""
    representatives = unique_points.filter("weight > 1").selectExpr(
        "vector", "id AS left_id"
    )
    duplicates = (
        points.join(representatives, "vector")
        .filter("id != left_id")
        .selectExpr("left_id", "id AS right_id")
    )
    numbered = row_numbers(duplicates, ["right_id"], "left_size", by=["left_id"])
    return numbered.selectExpr(
        "left_id", "right_id", "0D AS height", "left_size", "1L AS right_size"
    )


def _ward_cost(squares: np.ndarray, left: Block, right: Block) -> np.ndarray:
    return np.where(
        left["id"] == right["id"],
        np.inf,
        squares / (0.5 / left["size"] + 0.5 / right["size"]),
    )


def _nearest_partners(tiling: Tiling) -> DataFrame:
    """Return the nearest neighbour as ``(id, partner, cost)`` for each cluster whose ``seeks`` flag is set."""
    min_cluster_sizes = np.maximum(tiling.extremes("size")[0], 1)

    def compute_search_radius(tile: Block) -> np.ndarray:
        """Return the distance within which a singleton, the lowest-cost case, could beat the best match in the tile."""
        query_indices = np.flatnonzero(tile["seeks"])
        radius = np.where(tile["seeks"], np.inf, -1)
        rows, _, heights = find_lowest_cost_links(
            take(tile, query_indices), tile, _ward_cost
        )
        radius[query_indices[rows]] = heights * np.sqrt(
            0.5 / tile["size"][query_indices[rows]] + 0.5
        )
        return radius

    def compute_cell_radii(queries: Block) -> np.ndarray:
        """Return the search radius per cell, which shrinks as the cell's minimum cluster size grows."""
        inverse_size = 1 / queries["size"][:, None]
        return queries["radius"][:, None] * np.sqrt(
            (inverse_size + 1 / min_cluster_sizes) / (inverse_size + 1)
        )

    def find_candidates(queries: Block, tile: Block) -> Block:
        queries = filter_queries_in_range(queries, tile)
        rows, columns, heights = find_lowest_cost_links(queries, tile, _ward_cost)
        within_radius = (
            heights * np.sqrt(0.5 / queries["size"][rows] + 0.5)
            <= queries["radius"][rows]
        )
        return take(
            {
                "id": queries["id"][rows],
                "partner": tile["id"][columns],
                "cost": heights,
            },
            within_radius,
        )

    top_k_spec = TopKSpec(["id"], ["cost", "partner"])
    schema = "id long, partner long, cost double"
    candidates = tiling.search(
        compute_search_radius,
        find_candidates,
        schema,
        leading=top_k_spec,
        reach_by_cell=compute_cell_radii,
    )
    return top_k_per_group(candidates, *top_k_spec).drop("rank")


def _reciprocal_pairs(neighbours: DataFrame) -> DataFrame:
    pairs = neighbours.groupBy(
        F.least("id", "partner").alias("left_id"),
        F.greatest("id", "partner").alias("right_id"),
    )
    return pairs.agg(F.count("*").alias("n_sides"), F.min("cost").alias("cost")).filter(
        "n_sides = 2"
    )


def _explode_pair_ids(pairs: DataFrame, name: str) -> DataFrame:
    return pairs.selectExpr(f"explode(array(left_id, right_id)) AS {name}").hint(
        "shuffle_hash"
    )


def _retain_valid_neighbours(neighbours: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the nearest-neighbour links in which neither cluster is being merged.

    Rounding error can produce a cycle with no reciprocal pair. If there are no pairs, drop all links to force a
    new search.
    """
    if pairs.isEmpty():
        return neighbours.limit(0)
    for join_key in ("partner", "id"):
        neighbours = neighbours.join(
            _explode_pair_ids(pairs, join_key), join_key, "left_anti"
        )
    return neighbours.select("id", "partner", "cost")


def _apply_merges(
    pairs: DataFrame, clusters: DataFrame, cached_neighbours: DataFrame | None = None
) -> DataFrame:
    """Return the next round's clusters, with the merge columns populated for newly merged ones.

    All joins reuse a single shuffle of the centroids. ``seeks`` is set for every cluster without an entry in
    ``cached_neighbours``.
    """
    clusters = clusters.filter("id IS NOT NULL")
    unmerged = clusters.join(_explode_pair_ids(pairs, "id"), "id", "left_anti")
    if cached_neighbours is not None:
        unmerged = unmerged.join(
            cached_neighbours.selectExpr("id", "false AS seeks").hint("shuffle_hash"),
            "id",
            "left",
        )
    merged = _compute_merged_clusters(pairs, clusters).selectExpr(
        "*", "left_id AS id", "left_size + right_size AS size"
    )
    return union_all([unmerged, merged.withColumn("seeks", F.lit(True))]).fillna(
        {"seeks": True}
    )


def _compute_merged_clusters(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        joined = (
            pairs.hint("shuffle_hash")
            .join(clusters, F.expr(f"{side}_id = id"))
            .drop("id")
        )
        pairs = joined.withColumnsRenamed(
            {column: f"{side}_{column}" for column in ("vector", "size", "height")}
        )
    right_weight = F.col("right_size") / (F.col("left_size") + F.col("right_size"))
    centroid = F.zip_with(
        "left_vector",
        "right_vector",
        lambda left, right: left + (right - left) * right_weight,
    )
    height = F.greatest(
        "cost", "left_height", F.col("right_height") * _ONE_PLUS_EPSILON
    )
    return pairs.withColumn("height", height).select(
        *_MERGE_COLUMNS, centroid.alias("vector")
    )


def _finish_merges_locally(clusters: Block) -> Block:
    clusters = take(clusters, np.argsort(clusters["id"]))
    merges = []
    while len(clusters["id"]) > 1:
        rows, neighbours, costs = find_lowest_cost_links(clusters, clusters, _ward_cost)
        left_rows = rows[(neighbours[neighbours] == rows) & (rows < neighbours)]
        left = take(clusters, left_rows)
        right = take(clusters, neighbours[left_rows])
        heights = np.max(
            [costs[left_rows], left["height"], right["height"] * _ONE_PLUS_EPSILON],
            axis=0,
        )
        merges.append((left["id"], right["id"], heights, left["size"], right["size"]))

        sizes = left["size"] + right["size"]
        clusters["vector"][left_rows] += (right["vector"] - left["vector"]) * (
            right["size"] / sizes
        )[:, None]
        clusters["size"][left_rows], clusters["height"][left_rows] = sizes, heights
        clusters = take(clusters, np.delete(rows, neighbours[left_rows]))
    return dict(zip(_MERGE_COLUMNS, map(np.concatenate, zip(*merges))))
