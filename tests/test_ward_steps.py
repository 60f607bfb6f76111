import numpy as np

from sluicebox.operators.clustering import ward
from sluicebox.runtime import materialize
from tests.shuffles import shuffles_less_than
from tests.support import assert_same_rows, get_executed_plan, make_points_df


def test_ward_step_shuffles_centroids_once_without_broadcast(spark):
    vectors = np.random.default_rng(0).normal(size=(2000, 32))
    clusters_df = materialize(
        make_points_df(spark, vectors).selectExpr("*", "1L AS size", "0D AS height")
    )
    pairs_df = materialize(
        spark.range(100).selectExpr(
            "id AS left_id", "id + 100 AS right_id", "1D AS cost"
        )
    )
    next_clusters_df = ward._apply_merges(pairs_df, clusters_df)
    with shuffles_less_than(spark, 1.5 * vectors.nbytes):
        assert "Broadcast" not in get_executed_plan(next_clusters_df)
    ids, centroids = zip(*sorted(next_clusters_df.select("id", "vector").collect()))
    assert ids == (*range(100), *range(200, 2000))
    assert np.allclose(
        centroids, [*(vectors[:100] + vectors[100:200]) / 2, *vectors[200:]]
    )


def test_nearest_neighbour_is_recomputed_only_after_cluster_or_neighbour_merges(
    spark, monkeypatch
):
    points_df = make_points_df(spark, np.random.default_rng(0).normal(size=(200, 8)))
    original_search = ward._nearest_partners
    neighbours_by_round = []

    def search_spy(tiling):
        nearest_df = materialize(original_search(tiling))
        neighbours_by_round.append(
            {row.id: row.partner for row in nearest_df.collect()}
        )
        return nearest_df

    monkeypatch.setattr(ward, "_nearest_partners", search_spy)
    assert_same_rows(
        ward.ward_linkage(points_df, task_clusters=130).collect(),
        ward.ward_linkage(points_df).collect(),
    )
    first_round, second_round = neighbours_by_round[:2]
    merged_ids = {i for i, j in first_round.items() if first_round[j] == i}
    assert set(second_round) == {
        i
        for i, j in first_round.items()
        if j in merged_ids and (i not in merged_ids or i < j)
    }
