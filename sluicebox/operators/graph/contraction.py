"""Multilevel contraction of a weighted graph by merging nodes into their neighbours."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.seeded import random_sort_key
from sluicebox.operators.graph.edges import relabel_edges
from sluicebox.runtime import drop_materialized, materialize


def contract_graph(
    arcs: DataFrame,
    select_merges: Callable[[DataFrame], DataFrame],
    by: Sequence[str] = (),
    broadcasts: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Contract ``(src, dst, weight)`` arcs repeatedly until ``select_merges`` returns no ``(node, goal)`` rows.

    Returns the contracted arcs, whose self-loops hold each merged node's internal weight, and the ``group`` of each
    original node. With ``broadcasts=False``, merges are never broadcast via the driver, however few there are.
    """
    groups = arcs.selectExpr(*by, "src AS node", "src AS group").distinct()
    current_arcs = arcs
    while not (merges := materialize(select_merges(current_arcs))).isEmpty():
        relabelled = relabel_edges(
            current_arcs,
            merges if broadcasts else merges.hint("shuffle_hash"),
            "goal",
            by,
        )
        contracted = relabelled.groupBy(*by, "src", "dst").agg(
            F.sum("weight").alias("weight")
        )
        previous_arcs = current_arcs
        current_arcs = materialize(contracted)
        if previous_arcs is not arcs:
            drop_materialized(previous_arcs)
        groups_with_targets = groups.join(
            merges.withColumnRenamed("node", "group").hint("shuffle_hash"),
            [*by, "group"],
            "left",
        )
        groups = groups_with_targets.selectExpr(
            *by, "node", "coalesce(goal, group) AS group"
        )
    return current_arcs, groups


def select_merges_by_volume(
    candidates: DataFrame, score: Column, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(node, goal)`` for each ``src`` whose highest-scoring candidate ``dst`` has a larger volume.

    ``candidates`` must include ``src_volume`` and ``dst_volume``. Volume ties are broken by hash, so if two nodes
    select each other, only one of them moves.
    """
    src_hash = random_sort_key(seed, "src")
    dst_hash = random_sort_key(seed, "dst")
    is_dst_larger = F.struct("src_volume", src_hash) < F.struct(
        F.col("dst_volume").alias("src_volume"), dst_hash
    )
    best_candidate = F.max(
        F.struct(
            score,
            src_hash.bitwiseXOR(dst_hash),
            "dst",
            is_dst_larger.alias("is_upwards"),
        )
    ).alias("best")
    selected = (
        candidates.groupBy(*by, "src").agg(best_candidate).filter("best.is_upwards")
    )
    return selected.selectExpr(*by, "src AS node", "best.dst AS goal")
