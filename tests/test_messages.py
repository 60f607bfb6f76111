import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest

from sluicebox.operators.change_points import change_points
from sluicebox.operators.graph.communities import map_communities
from sluicebox.operators.graph.components import connected_components
from sluicebox.operators.graph.diameter import diameters
from sluicebox.plans import messages, messages_sql
from sluicebox.runtime import materialize
from sluicebox.session import session_settings
from sluicebox.sources.outputs import OutputFolder
from tests.graphs import (
    make_edge_case_graph,
    compute_code_length,
    compute_components,
    compute_diameter,
    make_random_graph,
    search_min_code_length,
)
from tests.support import assert_matches_sql, assert_same_rows, run_sql

JOBS = [
    (messages.prepare_network, messages_sql.PREPARED_EDGES),
    (messages.weighted_edges, messages_sql.WEIGHTED_EDGES),
    (messages.person_summaries, messages_sql.PERSON_SUMMARIES),
    (messages.ego_networks, messages_sql.EGO_NETWORKS),
]
parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS]
)


def make_graph_dfs(spark, graphs):
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = materialize(
        spark.createDataFrame(rows, "graph string, src long, dst long").repartition(2)
    )
    return edges_df, connected_components(edges_df, ["graph"])


def brute_force_change_points(series):
    """Find the lowest-cost segmentation by evaluating every subset of candidate change points."""
    squared_diffs = np.subtract.outer(series, series) ** 2
    kernel = np.exp(
        -np.clip(
            squared_diffs
            / (np.median(squared_diffs[np.triu_indices(len(series), 1)]) or 1),
            0.01,
            100,
        )
    )
    np.fill_diagonal(kernel, 1)

    def penalized_cost(bounds):
        return sum(
            b - a - kernel[a:b, a:b].sum() / (b - a) + 4
            for a, b in itertools.pairwise(bounds)
        )

    candidates = range(5, len(series) - 1, 5)
    segmentations = [
        (0, *subset, len(series))
        for n in range(len(candidates) + 1)
        for subset in itertools.combinations(candidates, n)
    ]
    best = min(segmentations, key=lambda bounds: round(penalized_cost(bounds), 9))
    return [
        (b, series[a:b].mean(), series[b:c].mean())
        for a, b, c in zip(best, best[1:], best[2:])
    ]


@parametrize_jobs
def test_job_matches_sql(spark, dirty_dir, job, sql):
    assert_matches_sql(job(spark, dirty_dir), sql, dirty_dir)


@parametrize_jobs
def test_job_matches_sql_on_boundary_values(spark, make_tables, job, sql):
    log = [
        (dt.datetime(1997, 12, 31, 23, 59, 59), 1, 9, "aa", "only.invalid"),
        (dt.datetime(1998, 1, 1), 2, 1, None, "zz"),
        (dt.datetime(2002, 6, 21, 19, 40, 19), 1, 2, None, None),
        (None, 3, 1, None, None),
        (dt.datetime(2001, 7, 25), 4, 4, "self", "self"),
        *[(dt.datetime(2001, 7, 25, 23, 59, 59), 1, 4, None, None)] * 2,
        *[(dt.datetime(2001, 7, 24, 23, 59, 59), 1, 5, None, None)] * 4,
        *[(dt.datetime(2001, 7, 26), 1, 3, None, "")] * 9,
    ]
    data_dir = make_tables(message_log=log)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_weekly_metrics_from_prepared_edges(spark, dirty_dir, tmp_path):
    messages.prepare_network(spark, dirty_dir, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    rows = messages.weekly_topology(
        spark, "", output.root, edges_dir=output.latest("edges")
    ).collect()
    edges_by_week = defaultdict(list)
    for week, *edge, _ in run_sql(messages_sql.WEEKLY_COUNTS, dirty_dir)[1]:
        edges_by_week[week].append(edge)
    expected = []
    for week, edges in edges_by_week.items():
        labels = compute_components(edges)
        metrics = (
            len(labels),
            len(edges),
            2 * len(edges) / len(labels),
            len(set(labels.values())),
            compute_diameter(edges),
        )
        expected.append((week, *metrics))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(row.n_components <= row.n_communities < row.n_people for row in rows)

    change_points_df = messages.network_change_points(spark, dirty_dir).drop("week_end")
    report_df = (
        output.read_report("change_points")
        .filter("metric != 'n_communities'")
        .select(*change_points_df.columns)
    )
    assert_same_rows(change_points_df.collect(), report_df.collect())


def test_diameters_are_exact_for_large_and_small_graphs(spark):
    graphs = {
        "large": make_random_graph(120, 400, seed=2),
        "small": make_random_graph(30, 35, seed=3),
    }
    result_df = diameters(*make_graph_dfs(spark, graphs), task_edges=100)
    assert dict(result_df.collect()) == {
        name: compute_diameter(edges) for name, edges in graphs.items()
    }


def test_single_task_pruned_search_finds_exact_diameter(spark):
    graphs = {
        str(n_edges): make_random_graph(600, n_edges, seed=n_edges)
        for n_edges in (300, 500, 800, 2500)
    }
    graphs["ring"] = [*itertools.pairwise(range(301)), (0, 300)]
    result_df = diameters(*make_graph_dfs(spark, graphs))
    assert dict(result_df.collect()) == {
        name: compute_diameter(edges) for name, edges in graphs.items()
    }


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_recovers_planted_communities_and_reaches_local_optimum(spark, n_partitions):
    generator = np.random.default_rng(4)
    pairs = itertools.permutations(range(96), 2)
    team_edges = [
        (a, b)
        for a, b in pairs
        if generator.random() < (0.4 if a // 16 == b // 16 else 0.01)
    ]
    graphs = {
        "teams": team_edges,
        "clique": list(itertools.combinations(range(9), 2)),
        "sparse": make_random_graph(60, 80, 1),
    }
    settings = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        rows = map_communities(*make_graph_dfs(spark, graphs)).collect()
    planted = [
        *(("teams", n, n // 16 * 16) for n in range(96)),
        *(("clique", n, 0) for n in range(9)),
    ]
    assert_same_rows([row for row in rows if row.graph != "sparse"], planted)

    edges = graphs["sparse"]
    labels = {row.node: row.community for row in rows if row.graph == "sparse"}
    candidates = [
        {**labels, node: labels[neighbour]}
        for edge in edges
        for node, neighbour in (edge, edge[::-1])
    ]
    assert (
        min(compute_code_length(edges, candidate) for candidate in candidates)
        >= compute_code_length(edges, labels) - 1e-9
    )


def test_distributed_communities_match_single_task_result(spark):
    graphs = {
        str(seed): make_random_graph(60, 80 + 10 * seed, seed) for seed in range(12)
    }
    graphs["awkward"] = make_edge_case_graph()
    graphs["parallel"] = (
        make_random_graph(50, 70, 20) + make_random_graph(50, 70, 20)[::3]
    )
    graphs["clique"] = list(itertools.combinations(range(9), 2))
    graphs["still small"] = list(itertools.pairwise(range(5)))
    graph_dfs = make_graph_dfs(spark, graphs)
    assert_same_rows(
        map_communities(*graph_dfs, task_arcs=10).collect(),
        map_communities(*graph_dfs).collect(),
    )


def test_spark_job_count_for_small_graphs_is_bounded_regardless_of_iterations(spark):
    graph_dfs = make_graph_dfs(
        spark, {str(seed): make_random_graph(500, 900, seed) for seed in range(20)}
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "communities")
    try:
        map_communities(*graph_dfs)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("communities"))
        <= 10
    )


def test_empty_graph_returns_no_communities(spark):
    result_df = map_communities(*make_graph_dfs(spark, {}))
    assert result_df.columns == ["graph", "node", "community"] and result_df.isEmpty()


def test_community_code_length_is_within_10_percent_of_reference(spark, small_dir):
    rows = messages.community_migration(spark, small_dir).collect()
    for column, start_date in (
        ("community_id", "1998-01-01"),
        ("later_community_id", "2001-07-26"),
    ):
        sql = f"SELECT DISTINCT from_id, to_id FROM ({messages_sql.PREPARED_EDGES}) WHERE sent_at >= '{start_date}'"
        edges, labels = (
            run_sql(sql, small_dir)[1],
            {row.person_id: row[column] for row in rows if row[column] is not None},
        )
        assert labels.keys() == compute_components(edges).keys() and all(
            labels[label] == label <= node for node, label in labels.items()
        )
        assert compute_code_length(edges, labels) <= compute_code_length(
            edges, compute_components(edges)
        )
        assert (
            compute_code_length(edges, labels)
            <= 1.1 * search_min_code_length(edges)
            < compute_code_length(edges, compute_components(edges))
        )


def test_weekly_code_length_is_within_10_percent_of_reference(spark, small_dir):
    edges_by_week = defaultdict(list)
    labels = defaultdict(dict)
    for week, *edge, _ in run_sql(messages_sql.WEEKLY_COUNTS, small_dir)[1]:
        edges_by_week[str(week)].append(tuple(edge))
    for week, node, community in map_communities(
        *make_graph_dfs(spark, edges_by_week)
    ).collect():
        labels[week][node] = community
    assert (
        max(
            compute_code_length(edges, labels[week]) / search_min_code_length(edges)
            for week, edges in edges_by_week.items()
        )
        <= 1.1
    )


def test_community_flows_track_members_after_split(spark, make_tables):
    def make_clique(members, year):
        return [
            (dt.datetime(year, 1, 1), *pair)
            for pair in itertools.combinations(members, 2)
        ]

    log = (
        make_clique(range(1, 8), 2001)
        + make_clique(range(11, 16), 2001)
        + make_clique([1, 2, 3, 4], 2002)
        + make_clique([7, 11, 12], 2002)
    )
    flows_df = messages.community_flows(spark, make_tables(message_log=log))
    assert_same_rows(
        flows_df.collect(),
        [
            (1, 1, 4, 7, 4, 4 / 7, [1, 2, 3, 4]),
            (1, None, 2, 7, None, 2 / 7, [5, 6]),
            (1, 7, 1, 7, 3, 1 / 7, [7]),
            (11, 7, 2, 5, 3, 0.4, [11, 12]),
            (11, None, 3, 5, None, 0.6, [13, 14, 15]),
        ],
    )


def test_sender_becoming_inactive_has_one_change_point(spark, make_tables):
    mondays = [dt.datetime(2001, 1, 1) + dt.timedelta(weeks=week) for week in range(40)]
    log = [(day, 1, 2) for day in mondays] + [(day, 2, 1) for day in mondays[:20]] * 6
    change_points_df = messages.sender_change_points(
        spark, make_tables(message_log=log)
    )
    assert change_points_df.columns == [
        "from_id",
        "position",
        "week_end",
        "mean_before",
        "mean_after",
    ]
    assert change_points_df.collect() == [(2, 20, dt.date(2001, 5, 27), 6.0, 0.0)]


def test_change_points_match_brute_force(spark):
    generator = np.random.default_rng(5)
    rates = generator.choice([0.0, 0.3, 4.0, 30.0], (40, 3)).repeat(
        [10, 15, 11], axis=1
    )
    series = np.vstack([generator.poisson(rates), np.full(36, 7)]).astype(float)
    rows = [
        (key, 2 * week, value)
        for key, values in enumerate(series.tolist())
        for week, value in enumerate(values)
        if value
    ]
    result_df = change_points(
        spark.createDataFrame(rows, "key long, week int, value double"), "key", "week"
    )
    expected = [
        (key, pos, 2 * pos, *means)
        for key, values in enumerate(series)
        for pos, *means in brute_force_change_points(values)
    ]
    assert len(expected) > 20
    assert_same_rows(result_df.collect(), expected)
