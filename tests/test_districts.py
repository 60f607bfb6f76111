import math

import numpy as np

from sluicebox.operators.neighbours import tiling
from sluicebox.operators.neighbours.tiling import TopKSpec, Tiling
from sluicebox.runtime import get_task_slots
from tests.shuffles import shuffles_less_than
from tests.support import make_points_df

VECTORS = np.random.default_rng(0).normal(size=(3000, 32))


def n_pairs(index: Tiling) -> int:
    counts_df = index.search(
        lambda _: np.inf, lambda a, b: {"n": [len(a["id"]) * len(b["id"])]}, "n long"
    )
    return counts_df.groupBy().sum("n").first()[0]


def test_queries_are_not_shuffled_once_per_cell(spark):
    index = Tiling(make_points_df(spark, VECTORS), VECTORS[:60])
    with shuffles_less_than(spark, 25 * VECTORS.nbytes):
        assert n_pairs(index) == len(VECTORS) ** 2


def test_cell_split_across_partitions_is_compared_with_each_query_once(
    spark, monkeypatch
):
    for name, value in {
        "DISTRICT_BYTES": 100_000,
        "MAX_CELLS": 4,
        "INNER_CELL_ROWS": 40,
    }.items():
        monkeypatch.setattr(tiling, name, value)
    assert (
        n_pairs(Tiling(make_points_df(spark, VECTORS), VECTORS[:3]))
        == len(VECTORS) ** 2
    )


def test_keeps_only_top_k_matches_per_query():
    blocks = [
        {"id": np.array([2, 1, 2]), "cost": np.array(costs)}
        for costs in ([5, 4, 3], [1, 9, 7], [8, 2, 6])
    ]
    (top_k,) = TopKSpec(["id"], ["cost"], 2).of(iter(blocks))
    assert list(zip(top_k["id"], top_k["cost"])) == [(1, 2), (1, 4), (2, 1), (2, 3)]


def test_points_are_not_reshuffled_to_search_their_own_partition(spark):
    index = Tiling(make_points_df(spark, VECTORS), VECTORS[:60])
    result_df = index.search(
        lambda _: 0, lambda queries, _: queries, "id long, vector array<double>"
    )
    n_replicas = math.ceil(get_task_slots(spark) / len(set(index._districts[0])))
    with shuffles_less_than(spark, (n_replicas + 0.5) * VECTORS.nbytes):
        assert sorted(result_df.collect()) == list(enumerate(VECTORS.tolist()))


def test_partition_pairs_are_compared_in_one_direction_only(spark):
    index = Tiling(make_points_df(spark, VECTORS), VECTORS[:60])
    partition_ids = index._districts[0][tiling._nearest_pivot(VECTORS, VECTORS[:60])]

    def get_partition_pair(queries, tile):
        return {
            "guest": partition_ids[queries["id"][:1]],
            "host": partition_ids[tile["id"][:1]],
        }

    pairs = set(
        index.search(
            lambda _: np.inf, get_partition_pair, "guest long, host long", once=True
        ).collect()
    )
    n_partitions = len(set(partition_ids))
    assert (
        len(pairs)
        == len(set(map(frozenset, pairs)))
        == n_partitions * (n_partitions + 1) // 2
    )
