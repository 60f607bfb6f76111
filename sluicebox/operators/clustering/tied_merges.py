"""Break ties between single-linkage merges of equal height by cluster id.

When three or more clusters merge at the same height (a *tie group*), the cluster with the smallest id repeatedly
absorbs its neighbour with the smallest id. A spanning tree contains only some of the edges that determine this
order, so all tied edges are recovered with a neighbour search.
"""

import heapq
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import Block, map_groups
from sluicebox.operators.clustering.dendrogram import children, name_histories
from sluicebox.operators.dense import squared_distances
from sluicebox.operators.graph.components import connected_components
from sluicebox.operators.joins import join_aggregate
from sluicebox.operators.neighbours.tiling import (
    Tiling,
    distinct_points,
    paired_squared_distances,
    screening_error_bound,
)
from sluicebox.operators.ordering import row_numbers, running_sums
from sluicebox.runtime import materialize

MAX_TIED_LINKS = 5_000_000


def break_merge_ties_by_id(points: DataFrame, merges: DataFrame) -> DataFrame:
    """Reorder tied merges so that smaller cluster ids merge first, preserving the clusters at every height.

    Merges at height 0 are skipped because they are already in this order.
    """
    tied_heights = (
        merges.filter("height > 0").groupBy("height").count().filter("count > 1")
    )
    if tied_heights.isEmpty():
        return merges
    tied_merges = materialize(merges.join(tied_heights, "height", "left_semi"))
    members = connected_components(
        tied_merges.selectExpr("height", "left_id AS src", "right_id AS dst"),
        ["height"],
    )
    members = members.toDF("height", "name", "left_id")
    links = materialize(
        _find_tied_links(points, merges, members.filter("name != left_id"))
    )
    group_keys = ["height", "left_id"]
    if (
        not links.groupBy(group_keys)
        .count()
        .filter(F.col("count") > MAX_TIED_LINKS)
        .isEmpty()
    ):
        raise ValueError(
            f"over {MAX_TIED_LINKS} equal links meet; use merge_tree, which leaves their order open"
        )

    sizes = children(tied_merges).groupBy("height", "name").agg(F.min("size"))
    ordered_merges = map_groups(
        links,
        group_keys,
        _order_tied_merges,
        "height double, left_id long, right_id long, turn long",
    )
    for side in ("left", "right"):
        ordered_merges = join_aggregate(
            ordered_merges,
            sizes.toDF("height", f"{side}_id", f"{side}_size"),
            ["height", f"{side}_id"],
        )
    with_running_size = running_sums(
        materialize(ordered_merges), ["turn"], group_keys, taken_in=F.col("right_size")
    )
    rebuilt_merges = with_running_size.withColumn(
        "left_size", F.expr("left_size + taken_in - right_size")
    ).select(merges.columns[1:])
    all_merges = (
        merges.join(tied_heights, "height", "left_anti")
        .select(rebuilt_merges.columns)
        .union(rebuilt_merges)
    )
    return row_numbers(all_merges, ["height", "left_id", "left_size"], "step").select(
        merges.columns
    )


def _find_tied_links(
    points: DataFrame, merges: DataFrame, absorbed: DataFrame
) -> DataFrame:
    """Pair each absorbed cluster with every ``other`` cluster whose distance from it equals its merge height."""

    def find_ties(queries: Block, tile: Block) -> Block:
        deviations = np.abs(
            squared_distances(queries["vector"], tile["vector"])
            - queries["height"][:, None] ** 2
        )
        rows, columns = np.nonzero(
            deviations <= screening_error_bound(queries, tile)[:, None]
        )
        is_tied = (
            np.sqrt(paired_squared_distances(queries, tile, rows, columns))
            == queries["height"][rows]
        )
        return {
            **{name: queries[name][rows[is_tied]] for name in column_names},
            "id": tile["id"][columns[is_tied]],
        }

    column_names = absorbed.columns
    unique_points = materialize(distinct_points(points).select("id", "vector"))
    histories = name_histories(points, {"single": merges})
    memberships = unique_points.join(histories, "id").selectExpr(
        "vector", "inline(arrays_zip(names, heights)) (name, since)"
    )
    query_points = memberships.join(absorbed, "name").filter("since < height")
    matches = Tiling(unique_points).search(
        lambda block: block["height"],
        find_ties,
        f"{absorbed.schema.toDDL()}, id long",
        query_points,
    )
    other_cluster_expr = (
        "names[size(filter(heights, since -> since < height)) - 1] AS other"
    )
    return (
        matches.distinct()
        .join(histories, "id")
        .selectExpr(*column_names, other_cluster_expr)
        .filter("name != other")
        .distinct()
    )


def _order_tied_merges(links: Block) -> Block:
    neighbours = defaultdict(list)
    root_id = links["left_id"][0].item()
    for src, dst in zip(links["name"].tolist(), links["other"].tolist()):
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    heap, order = [root_id], []
    while heap:
        if (cluster_id := heapq.heappop(heap)) in neighbours:
            order.append(cluster_id)
            for dst in neighbours.pop(cluster_id):
                heapq.heappush(heap, dst)
    key_columns = {
        name: links[name][:1].repeat(len(order) - 1) for name in ("height", "left_id")
    }
    return {**key_columns, "right_id": order[1:], "turn": np.arange(len(order) - 1)}
