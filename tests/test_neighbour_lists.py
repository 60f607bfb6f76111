import numpy as np

from sluicebox.operators.neighbours.search import nearest_neighbours
from sluicebox.operators.neighbours.tiling import Tiling
from tests.support import distance_matrix, make_points_df


def test_search_emits_one_row_per_point_not_per_neighbour(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(50, 4))
    original_search = Tiling.search
    captured_dfs = []
    monkeypatch.setattr(
        Tiling,
        "search",
        lambda *args, **kwargs: captured_dfs.append(original_search(*args, **kwargs))
        or captured_dfs[-1],
    )
    rows = (
        nearest_neighbours(make_points_df(spark, vectors), 9)
        .select("id", "neighbours.neighbour_id")
        .collect()
    )
    assert sorted(rows) == list(
        enumerate(distance_matrix(vectors).argsort(axis=1)[:, 1:10].tolist())
    )
    assert [df.count() for df in captured_dfs] == [len(vectors)]
