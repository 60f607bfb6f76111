import numpy as np
import pytest

from sluicebox.operators.neighbours import search, tiling
from sluicebox.operators.neighbours.search import (
    closest_within,
    nearest_neighbours,
    explode_neighbours,
    pairs_within,
)
from sluicebox.operators.neighbours.tiling import Tiling, choose_pivots
from tests.support import (
    assert_same_rows,
    distance_matrix,
    get_executed_plan,
    make_points_df,
)


def brute_force_neighbours(ids, vectors, k):
    for query_id, distances in zip(ids, distance_matrix(vectors)):
        ranked = sorted(
            (round(d, 9), neighbour_id, d)
            for neighbour_id, d in zip(ids, distances)
            if neighbour_id != query_id
        )
        for rank, (_, neighbour_id, distance) in enumerate(ranked[:k], start=1):
            yield query_id, rank, neighbour_id, distance


def lattice_with_copies(generator):
    """Return integer grid points with many tied distances; a third duplicate one point, and one is a far outlier."""
    return np.vstack(
        [generator.integers(0, 7, (400, 3)), np.full((200, 3), 2), [[900, -900, 0]]]
    ).astype(float)


@pytest.mark.parametrize(
    "make", [lattice_with_copies, lambda generator: generator.normal(size=(500, 12))]
)
def test_nearest_neighbours_match_brute_force(spark, make):
    generator = np.random.default_rng(1)
    vectors = make(generator)
    ids = generator.permutation(len(vectors)) * 3 - 50
    result_df = explode_neighbours(
        nearest_neighbours(make_points_df(spark, vectors, ids), 7)
    )
    assert_same_rows(result_df.collect(), brute_force_neighbours(ids, vectors, 7))
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


def test_neighbours_match_brute_force_with_subdivided_cells_and_small_tiles(
    spark, monkeypatch
):
    for name, value in {"MAX_CELLS": 4, "INNER_CELL_ROWS": 10, "TILE_ROWS": 20}.items():
        monkeypatch.setattr(tiling, name, value)
    monkeypatch.setattr(search, "FEW_CELLS", 0)
    vectors = lattice_with_copies(np.random.default_rng(6))
    result_df = explode_neighbours(
        nearest_neighbours(make_points_df(spark, vectors), 14)
    )
    assert_same_rows(
        result_df.collect(), brute_force_neighbours(range(len(vectors)), vectors, 14)
    )


@pytest.mark.parametrize("n_points", [0, 1, 3])
def test_returns_all_other_points_when_k_exceeds_point_count(spark, n_points):
    rows = nearest_neighbours(make_points_df(spark, np.eye(3)[:n_points]), 5).collect()
    assert [len(row.neighbours) for row in rows] == [n_points - 1] * n_points


def test_approximate_neighbours_have_high_recall(spark):
    generator = np.random.default_rng(2)
    vectors = generator.normal(size=(3000, 5)) @ generator.normal(size=(5, 16))
    distances = distance_matrix(vectors)
    kth_distances = np.sort(distances, axis=1)[:, 5]
    rows = explode_neighbours(
        nearest_neighbours(make_points_df(spark, vectors), 5, recall=0.96)
    ).collect()
    assert len(rows) == 5 * len(vectors)
    assert all(
        row.distance == pytest.approx(distances[row.id, row.neighbour_id])
        for row in rows
    )
    assert (
        np.mean([row.distance <= kth_distances[row.id] + 1e-9 for row in rows]) > 0.95
    )
    assert any(row.distance > kth_distances[row.id] + 1e-9 for row in rows)


def test_pairs_within_radius_is_inclusive(spark):
    vectors = np.unique(
        np.random.default_rng(3).integers(0, 12, (500, 3)), axis=0
    ).astype(float)
    distances = distance_matrix(vectors)
    expected = [
        (i, j, distances[i, j]) for i, j in zip(*np.nonzero(distances <= 3)) if i < j
    ]
    assert_same_rows(
        pairs_within(make_points_df(spark, vectors), 3.0).collect(), expected
    )


def test_projection_lower_bound_keeps_all_high_dimensional_pairs(spark):
    vectors = np.random.default_rng(7).normal(size=(300, 90)) / np.arange(1, 91) ** 0.5
    distances = distance_matrix(vectors)
    expected = [
        (i, j, distances[i, j]) for i, j in zip(*np.nonzero(distances <= 2.3)) if i < j
    ]
    assert len(expected) > 100
    assert_same_rows(
        pairs_within(make_points_df(spark, vectors), 2.3).collect(), expected
    )


@pytest.mark.parametrize("max_cells", [tiling.MAX_CELLS, 4])
def test_cell_pairs_can_be_compared_in_one_direction_only(
    spark, monkeypatch, max_cells
):
    def count_ordered_pairs(queries, tile):
        return {"n": [(2 - queries["is_home"]).sum() * len(tile["id"])]}

    monkeypatch.setattr(tiling, "MAX_CELLS", max_cells)
    monkeypatch.setattr(tiling, "INNER_CELL_ROWS", 40)
    index = Tiling(
        make_points_df(spark, np.random.default_rng(8).normal(size=(500, 3)))
    )
    assert (
        index.search(lambda _: np.inf, count_ordered_pairs, "n long", once=True)
        .groupBy()
        .sum("n")
        .first()[0]
        == 500**2
    )


def test_finds_closest_target_within_radius(spark):
    generator = np.random.default_rng(4)
    targets = generator.integers(0, 30, (300, 2)).astype(float)
    queries = generator.integers(-5, 35, (200, 2))
    result_df = closest_within(
        Tiling(make_points_df(spark, targets)), make_points_df(spark, queries), 2.0
    )
    distances = np.linalg.norm(queries[:, None] - targets, axis=2)
    expected = [
        (i, row.argmin(), row.min())
        for i, row in enumerate(distances)
        if row.min() <= 2
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("max_cells", [tiling.MAX_CELLS, 10])
def test_search_prunes_cells_outside_radius(spark, monkeypatch, max_cells):
    monkeypatch.setattr(tiling, "MAX_CELLS", max_cells)
    monkeypatch.setattr(tiling, "INNER_CELL_ROWS", 40)
    points_df = make_points_df(
        spark, np.random.default_rng(5).uniform(0, 100, (4000, 2))
    )
    index = Tiling(points_df, choose_pivots(points_df, cell_rows=50))
    counts_df = index.search(
        lambda _: 1.0, lambda a, b: {"n": [len(a["id"]) * len(b["id"])]}, "n long"
    )
    assert counts_df.groupBy().sum("n").first()[0] < 0.05 * 4000**2
