import heapq
import random

import numpy as np
from sluicebox.plans import segments
from sluicebox.plans.customers import load_customer_vectors
from tests.support import assert_same_rows, distance_matrix


def prim_reference_ordering(
    ids: list[int], vectors: np.ndarray, radius: float, min_points: int
) -> list[tuple]:
    """Compute reachability with Prim's algorithm, rooting each tree at the unvisited core point with the lowest ID.

    `ids` must be sorted in ascending order.
    """
    distances = distance_matrix(vectors)
    core_dist = np.sort(distances, axis=1)[:, min_points - 1]
    core_points = np.flatnonzero(core_dist <= radius).tolist()
    visited = {}
    for root in core_points:
        heap = [(0, 0, 0, None, None, root)]
        while heap:
            *_, reach_dist, parent, point = heapq.heappop(heap)
            if point not in visited:
                visited[point] = (
                    float(core_dist[point]),
                    reach_dist,
                    parent,
                    ids[root],
                )
                for other in (
                    other
                    for other in core_points
                    if other not in visited and distances[point, other] <= radius
                ):
                    reach_dist = float(
                        max(distances[point, other], core_dist[point], core_dist[other])
                    )
                    heapq.heappush(
                        heap,
                        (
                            round(reach_dist, 9),
                            *sorted((point, other)),
                            reach_dist,
                            ids[point],
                            other,
                        ),
                    )
    for point in set(range(len(ids))) - set(core_points):
        reach_dists = {
            other: float(max(distances[point, other], core_dist[other]))
            for other in core_points
        }
        best = min(
            (other for other in reach_dists if reach_dists[other] <= radius),
            key=lambda i: round(reach_dists[i], 9),
            default=None,
        )
        visited[point] = (
            (None,) * 4
            if best is None
            else (None, reach_dists[best], ids[best], visited[best][3])
        )
    return [(ids[point], *row) for point, row in visited.items()]


def test_density_reachability_matches_sequential_reference(spark, small_dir):
    ids, vectors = zip(
        *sorted(
            load_customer_vectors(spark, small_dir).select("id", "vector").collect()
        )
    )
    expected = prim_reference_ordering(list(ids), np.array(vectors), 3.0, 33)
    assert any(row[2] for row in expected)
    assert_same_rows(
        segments.density_reachability(spark, small_dir).collect(), expected
    )
