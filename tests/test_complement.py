import itertools
from collections import Counter

import pytest

from sluicebox.operators.graph import complement
from sluicebox.operators.graph.complement import build_complement_graph
from sluicebox.plans import friends_sql, music
from tests.graphs import make_edge_case_graph, build_adjacency
from tests.support import assert_matches_sql, get_executed_plan

ISOLATED_NODES = [17, 18, 1000]
HUB_NODE = 45
NODES = sorted({*itertools.chain(*make_edge_case_graph()), *ISOLATED_NODES, HUB_NODE})
EDGES = make_edge_case_graph() + [
    (node, HUB_NODE) for node in NODES if node != HUB_NODE
]
NON_NEIGHBOURS = {
    node: sorted(set(NODES) - {node} - neighbours)
    for node, neighbours in build_adjacency(EDGES).items()
}


def build_complement(spark, nodes, edges):
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    return build_complement_graph(
        nodes_df, spark.createDataFrame(edges, "src long, dst long")
    )


@pytest.fixture(scope="module")
def unlinked(spark):
    return build_complement(spark, [*ISOLATED_NODES, 17, None], EDGES)


def test_expanded_runs_match_brute_force_without_cross_join(
    spark, unlinked, monkeypatch
):
    monkeypatch.setattr(complement, "PAIRS_PER_STRETCH", 7)
    pairs = unlinked.pairs(unlinked.line)
    assert sorted(map(tuple, pairs.collect())) == [
        (node, other) for node in NODES for other in NON_NEIGHBOURS[node]
    ]
    assert unlinked.runs.count() <= 2 * len(EDGES) + 2 * len(NODES)
    assert not any(
        join in get_executed_plan(pairs) for join in ("Cartesian", "NestedLoop")
    )


def test_select_and_rank_are_inverse(spark, unlinked):
    expected = [
        (node, position, other)
        for node in NODES
        for position, other in enumerate(NON_NEIGHBOURS[node])
    ]
    positions = spark.createDataFrame(
        list(itertools.product(NODES, range(-1, 60))), "node long, position long"
    )
    assert sorted(map(tuple, unlinked.select(positions).collect())) == expected
    pairs = spark.createDataFrame(
        list(itertools.product(NODES, [*NODES, 19])), "node long, other long"
    )
    assert (
        sorted(
            map(
                tuple,
                unlinked.rank(pairs).select("node", "position", "other").collect(),
            )
        )
        == expected
    )


def test_samples_are_distinct_non_neighbours(unlinked):
    samples = unlinked.sample(30).collect()
    assert len({(row.node, row.other) for row in samples}) == len(samples)
    assert all(row.other in NON_NEIGHBOURS[row.node] for row in samples)
    assert Counter(row.node for row in samples) == +Counter(
        {node: min(30, len(others)) for node, others in NON_NEIGHBOURS.items()}
    )


def test_star_graph_has_uniform_samples_and_linear_run_count(spark):
    star_complement = build_complement_graph(
        spark.range(30_000).toDF("node"),
        spark.range(1, 10_000).selectExpr("0L src", "3 * id dst"),
    )
    assert star_complement.runs.count() < 80_000
    assert (
        star_complement.runs.groupBy().sum("size").first()[0]
        == 30_000 * 29_999 - 2 * 9999
    )
    decile_counts = (
        star_complement.sample(3)
        .selectExpr("other div 3000 AS tenth")
        .groupBy("tenth")
        .count()
        .collect()
    )
    assert len(decile_counts) == 10 and all(
        abs(count - 9000) < 400 for _, count in decile_counts
    )


@pytest.mark.parametrize(("nodes", "edges"), [([], []), ([4], []), ([], [(1, 2)])])
def test_empty_complement_has_no_runs(spark, nodes, edges):
    assert build_complement(spark, nodes, edges).runs.count() == 0


def test_jobs_match_sql(spark, dirty_dir):
    ranges = music.non_friend_ranges(spark, dirty_dir)
    assert_matches_sql(ranges, friends_sql.NON_FRIEND_RANGES, dirty_dir)
    user = ranges.orderBy("n_non_friends").first()
    non_friend_ids = {
        row.other_id
        for row in music.get_non_friend_pairs(
            spark, dirty_dir, [user.user_id]
        ).collect()
    }
    samples = (
        music.sampled_non_friends(spark, dirty_dir)
        .filter(f"user_id = {user.user_id}")
        .collect()
    )
    assert (
        len(non_friend_ids) == user.n_non_friends
        and len({row.other_id for row in samples} & non_friend_ids) == 5
    )
