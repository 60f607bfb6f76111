import numpy as np
import pytest
from sluicebox.operators.neighbours.hashing import HyperplaneLSH
from sluicebox.plans import embeddings
from tests.support import assert_matches_sql


def brute_force_knn(points: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for query_id, query in enumerate(queries):
        distances = np.sqrt(((points - query) ** 2).sum(axis=1))
        nearest_ids = np.argsort(distances, stable=True)[:k].tolist()
        rows += [
            (query_id, rank, point_id, float(distances[point_id]))
            for rank, point_id in enumerate(nearest_ids, 1)
        ]
    return rows


def test_lsh_buckets_are_ordered_by_distance():
    lsh = HyperplaneLSH.draw(np.ones(9), 1, 6, seed=1)
    vectors = np.random.default_rng(0).normal(size=(700, 9))
    projections = (vectors - 1) @ lsh.normals[0].T
    bucket_bits = np.arange(64)[:, None] >> np.arange(6) & 1
    distances = np.sqrt(
        (((projections[:, None] > 0) != bucket_bits) * projections[:, None] ** 2).sum(
            axis=2
        )
    )
    assert (lsh.buckets(vectors, 11) == distances.argsort(axis=1)[:, :11]).all()
    pairs_in_radius = [
        pair
        for chunk in lsh.buckets_within(vectors, np.full(700, 2.5))
        for pair in zip(*chunk)
    ]
    assert sorted(pairs_in_radius) == list(zip(*np.nonzero(distances <= 2.5)))


def test_search_matches_sql_and_stored_index_is_reusable(
    spark, small_dir, make_tables, tmp_path
):
    neighbours_df = embeddings.index_and_search(
        spark, small_dir, str(tmp_path), recall=1
    )
    assert_matches_sql(neighbours_df, embeddings.NEAREST_INDEXED_SQL, small_dir)
    invalid_vectors = [
        None,
        [1.0] * 63,
        [None] * 64,
        [float("nan")] * 64,
        [float("inf")] * 64,
    ]
    query_dir = make_tables(
        embeddings=[
            (i, vector, None) for i, vector in enumerate([[0.0] * 64, *invalid_vectors])
        ]
    )
    rows = embeddings.search_stored_index(
        spark, query_dir, str(tmp_path), k=3
    ).collect()
    assert sorted(row[:2] for row in rows) == [(0, 1), (0, 2), (0, 3)]
