import itertools

import pytest

from sluicebox.operators.graph.components import connected_components
from sluicebox.operators.graph.paths import pair_distances
from sluicebox.plans import friends, friends_sql, music, music_sql
from tests.graphs import (
    make_edge_case_graph,
    compute_components,
    compute_diameter,
    compute_bfs_distances,
    build_adjacency,
)
from tests.support import assert_matches_sql, assert_same_rows, run_sql

JOBS = [
    (friends.components, friends_sql.COMPONENTS),
    (friends.overlap_lists, friends_sql.OVERLAP_LISTS),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, dirty_dir, job, sql):
    assert_matches_sql(job(spark, dirty_dir), sql, dirty_dir)


def test_contraction_handles_long_paths_and_multiple_graphs(spark):
    graphs = {
        "path": list(itertools.pairwise(range(400))),
        "mixed": [*make_edge_case_graph(), (99, 99)],
    }
    edges_df = spark.createDataFrame(
        [(name, *edge) for name, edges in graphs.items() for edge in edges],
        "graph string, src long, dst long",
    )
    expected = [
        (name, *label)
        for name, edges in graphs.items()
        for label in compute_components(edges).items()
    ]
    assert_same_rows(
        connected_components(edges_df, ["graph"], task_edges=60).collect(), expected
    )


def test_shortest_paths_break_ties_by_smallest_predecessor(spark, make_tables):
    neighbours = build_adjacency(make_edge_case_graph())
    hops = compute_bfs_distances(neighbours, 20)
    paths = {20: [20]}
    for node in sorted(hops, key=hops.get)[1:]:
        paths[node] = [
            *paths[
                min(other for other in neighbours[node] if hops[other] < hops[node])
            ],
            node,
        ]
    expected = [
        (node, hops[node], path[-2] if hops[node] else None, path)
        for node, path in paths.items()
    ]
    assert_same_rows(
        friends.shortest_paths(
            spark, make_tables(friendships=make_edge_case_graph())
        ).collect(),
        expected,
    )


def test_pair_distances_with_landmarks(spark):
    graph = [*make_edge_case_graph(), (21, 1), (22, 23)]
    neighbours = build_adjacency(graph)
    pairs = [
        (a, b)
        for a, b in itertools.permutations([*neighbours, 777], 2)
        if (a + b) % 3 == 0
    ]
    edges_df, pairs_df = (
        spark.createDataFrame(rows, "src long, dst long") for rows in (graph, pairs)
    )
    expected = [(a, b, compute_bfs_distances(neighbours, a).get(b)) for a, b in pairs]
    assert_same_rows(
        pair_distances(edges_df, pairs_df, landmark_degree=10).collect(), expected
    )


def test_distances_to_suggested_friends(spark, dirty_dir):
    neighbours = build_adjacency(run_sql(friends_sql.FRIEND_ARCS, dirty_dir)[1])
    user_artists = dict(
        run_sql(
            "SELECT user_id, list(artist_id) FROM listens WHERE weight >= 0 GROUP BY ALL",
            dirty_dir,
        )[1]
    )
    expected = []
    for user, rank, candidate, _ in run_sql(music_sql.FRIEND_SUGGESTIONS, dirty_dir)[1]:
        if rank == 1:
            hops = compute_bfs_distances(neighbours, user).get(candidate)
            mutual_friend = (
                min(neighbours[user] & neighbours[candidate]) if hops == 2 else None
            )
            shared_artist = min(set(user_artists[user]) & set(user_artists[candidate]))
            expected.append(
                (
                    user,
                    candidate,
                    hops,
                    1 / (hops or len(neighbours) + 1),
                    shared_artist,
                    mutual_friend,
                )
            )
    assert_same_rows(music.suggestion_distances(spark, dirty_dir).collect(), expected)


def test_diameter_bounds_contain_exact_diameter(spark, make_tables):
    graph = make_edge_case_graph()
    labels = compute_components(graph)
    rows = friends.diameter_estimates(spark, make_tables(friendships=graph)).collect()
    assert sorted(row.component_id for row in rows) == sorted(set(labels.values()))
    for row in rows:
        subgraph = [edge for edge in graph if labels[edge[0]] == row.component_id]
        assert (row.n_users, row.n_edges) == (
            len(build_adjacency(subgraph)),
            len(subgraph),
        )
        assert (
            2 * compute_diameter(subgraph) // 3
            <= row.lower_bound
            <= compute_diameter(subgraph)
            <= row.upper_bound
            <= 2 * row.lower_bound
        )
        assert (
            compute_bfs_distances(build_adjacency(subgraph), row.from_id)[row.to_id]
            == row.lower_bound
        )


def test_edge_holdout_preserves_connectivity_and_ignores_input_order(
    spark, make_tables
):
    graph = make_edge_case_graph()
    rows = friends.held_out_edges(spark, make_tables(friendships=graph)).collect()
    reversed_df = friends.held_out_edges(
        spark, make_tables(friendships=[edge[::-1] for edge in graph[::-1]] + graph[:9])
    )
    assert sum(row.is_hidden for row in rows) == len(graph) // 10 and sorted(
        rows
    ) == sorted(reversed_df.collect())

    train_edges = (
        friends.held_out_edges(spark, make_tables(friendships=graph), n_hidden=1000)
        .filter("NOT is_hidden")
        .collect()
    )
    assert (
        compute_components(row[:2] for row in train_edges) == compute_components(graph)
        and len(train_edges) == len(compute_components(graph)) - 3
    )


@pytest.mark.parametrize(
    "job", [friends.shortest_paths, friends.diameter_estimates, friends.held_out_edges]
)
def test_graph_without_valid_edges_returns_no_rows(spark, make_tables, job):
    assert job(spark, make_tables(friendships=[(1, 1), (2, None)])).collect() == []
