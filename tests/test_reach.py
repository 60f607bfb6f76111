import numpy as np

from sluicebox.operators.neighbours.search import filter_queries_in_range


def test_keeps_only_queries_with_tile_point_within_radius():
    queries, tile = np.random.default_rng(0).integers(1, 11, (2, 700, 9)).astype(float)
    min_distances = np.array(
        [np.linalg.norm(tile - query, axis=1).min() for query in queries]
    )
    ids = np.arange(len(queries))
    radius = np.choose(ids % 3, [min_distances - 0.001, min_distances, np.inf])
    in_range = filter_queries_in_range(
        {"id": ids, "vector": queries, "radius": radius}, {"vector": tile}
    )
    assert in_range["id"].tolist() == ids[ids % 3 > 0].tolist()
