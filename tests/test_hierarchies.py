"""Test hierarchical and density-based clustering against naive reference implementations."""

import itertools

import numpy as np
import pytest
from sluicebox.operators.clustering.dbscan import dbscan
from sluicebox.operators.clustering.density import density_clusters
from sluicebox.operators.clustering.ward import ward_linkage
from tests.support import assert_same_rows, distance_matrix, make_points_df


@pytest.fixture(scope="module")
def vectors():
    """Return Gaussian blobs of varying density, two of them close together, plus noise and duplicate points."""
    generator = np.random.default_rng(7)
    blobs = [
        ((0, 0), 0.2, 25),
        ((1.5, 0), 0.2, 20),
        ((9, 9), 1.0, 30),
        ((-8, 7), 0.5, 12),
        ((0, 0), 9.0, 15),
    ]
    points = np.vstack(
        [generator.normal(centre, sd, (n, 2)) for centre, sd, n in blobs]
    )
    return generator.permutation(
        np.vstack([points, np.tile(points[50], (7, 1)), points[:2]])
    )


def naive_agglomerative_merges(vectors, linkage_fn):
    clusters = {i: [i] for i in range(len(vectors))}
    heights = {
        pair: linkage_fn([pair[0]], [pair[1]])
        for pair in itertools.combinations(clusters, 2)
    }
    for step in range(1, len(vectors)):
        left, right = min(heights, key=lambda pair: (round(heights[pair], 12), pair))
        yield step, left, right, heights[left, right], len(clusters[left]), len(
            clusters[right]
        )
        clusters[left] += clusters.pop(right)
        heights = {
            pair: (
                linkage_fn(clusters[pair[0]], clusters[pair[1]])
                if left in pair
                else height
            )
            for pair, height in heights.items()
            if right not in pair
        }


def reference_single_linkage(vectors):
    distances = distance_matrix(vectors)
    return list(
        naive_agglomerative_merges(
            vectors, lambda a, b: float(distances[np.ix_(a, b)].min())
        )
    )


def reference_ward_linkage(vectors):
    def ward_distance(a, b):
        centroid_distance = np.linalg.norm(
            vectors[a].mean(axis=0) - vectors[b].mean(axis=0)
        )
        return float(
            np.sqrt(2 * len(a) * len(b) / (len(a) + len(b))) * centroid_distance
        )

    return list(naive_agglomerative_merges(vectors, ward_distance))


def find_connected_components(nodes, adjacency):
    unvisited = set(nodes)
    while unvisited:
        component, frontier = set(), {min(unvisited)}
        while frontier:
            component |= frontier
            frontier = {
                node
                for node in unvisited - component
                if adjacency[list(frontier), node].any()
            }
        unvisited -= component
        yield sorted(component)


def reference_hdbscan_clusters(vectors, min_points, min_size):
    """Return (id, core distance, HDBSCAN cluster) for each point.

    Lower the mutual reachability threshold one edge at a time, accumulating each cluster's stability
    until it splits or falls below the minimum size.
    """
    distances = distance_matrix(vectors)
    core_distances = np.sort(distances, axis=1)[:, min_points - 1]
    reachability = np.maximum(
        distances, np.maximum.outer(core_distances, core_distances)
    )

    def select_clusters(initial_members, birth_distance):
        members, stability = initial_members, 0.0
        for threshold in np.unique(
            reachability[np.ix_(initial_members, initial_members)][
                reachability[np.ix_(initial_members, initial_members)] < birth_distance
            ]
        )[::-1]:
            if threshold > bottleneck_distance(members):
                continue
            components = [
                group
                for group in find_connected_components(
                    members, reachability < threshold
                )
                if len(group) >= min_size
            ]
            remaining = components[0] if len(components) == 1 else []
            stability += (len(members) - len(remaining)) * (
                1 / max(threshold, 1e-9) - 1 / birth_distance
            )
            if not remaining:
                child_results = [
                    select_clusters(component, threshold) for component in components
                ]
                child_stability = sum(score for score, _ in child_results)
                if stability >= child_stability and birth_distance < np.inf:
                    return stability, [initial_members]
                return child_stability, [
                    cluster for _, selected in child_results for cluster in selected
                ]
            members = remaining

    minimax = reachability.copy()
    for via in range(len(vectors)):
        minimax = np.minimum(minimax, np.maximum.outer(minimax[:, via], minimax[via]))

    def bottleneck_distance(members):
        return minimax[members[0], members].max()

    labels = {
        member: cluster[0]
        for cluster in select_clusters(list(range(len(vectors))), np.inf)[1]
        for member in cluster
    }
    return [(i, core_distances[i], labels.get(i)) for i in range(len(vectors))]


def test_ward_linkage_with_distributed_steps(spark, vectors):
    assert_same_rows(
        ward_linkage(make_points_df(spark, vectors), task_clusters=30).collect(),
        reference_ward_linkage(vectors),
    )


@pytest.mark.parametrize("linkage", [ward_linkage])
def test_duplicate_points_merge_at_height_zero(spark, linkage):
    merges_df = linkage(make_points_df(spark, np.ones((3, 2)), [9, 4, 6]))
    assert_same_rows(merges_df.collect(), [(1, 4, 6, 0.0, 1, 1), (2, 4, 9, 0.0, 2, 1)])


def test_density_clusters_match_reference_hdbscan(spark, vectors):
    expected = reference_hdbscan_clusters(vectors, 4, 5)
    assert len({cluster for *_, cluster in expected}) > 3
    assert_same_rows(
        density_clusters(make_points_df(spark, vectors), 4, 5, band_steps=30).collect(),
        expected,
    )


def test_core_distance_is_null_with_too_few_points(spark):
    assert_same_rows(
        density_clusters(make_points_df(spark, np.eye(2))).collect(),
        [(0, None, None), (1, None, None)],
    )


@pytest.mark.parametrize("min_points", [9, 10_000])
def test_dbscan_matches_reference(spark, min_points):
    generator = np.random.default_rng(8)
    vectors = np.vstack(
        [generator.integers(0, 36, (600, 2)), np.full((300, 2), 50)]
    ).astype(float)
    within_eps = distance_matrix(vectors) <= 2
    core_points = np.flatnonzero(within_eps.sum(axis=1) >= min_points).tolist()
    core_labels = {
        member: group[0]
        for group in find_connected_components(core_points, within_eps)
        for member in group
    }
    expected = []
    for i in range(len(vectors)):
        cluster = min(
            (core_labels[core] for core in core_points if within_eps[i, core]),
            default=None,
        )
        expected.append(
            (
                i,
                (
                    "core"
                    if i in core_labels
                    else "noise" if cluster is None else "border"
                ),
                cluster,
            )
        )
    assert_same_rows(
        dbscan(make_points_df(spark, vectors), 2.0, min_points).collect(), expected
    )
