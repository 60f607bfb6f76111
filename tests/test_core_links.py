import numpy as np

from sluicebox.operators.clustering import dbscan
from sluicebox.operators.graph.components import block_components
from sluicebox.operators.neighbours.tiling import Tiling
from tests.support import make_points_df


def test_core_point_has_one_edge_per_task_regardless_of_cell_count(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 8))
    core_points = make_points_df(spark, vectors).selectExpr("*", "true AS is_core")
    index = Tiling(core_points, vectors[:100])
    edges = dbscan._build_cluster_edges(index, core_points.limit(0), 100.0)
    assert edges.select("src").distinct().count() == len(vectors)
    assert edges.count() <= 16 * len(vectors)


def test_flushing_full_spanning_forests_preserves_connectivity(monkeypatch):
    monkeypatch.setattr(dbscan, "FOREST_POINTS", 20)
    src, dst = np.random.default_rng(1).integers(0, 300, (2, 30, 5))
    forests = list(
        dbscan._merge_spanning_forests(
            {"src": src_batch, "dst": dst_batch}
            for src_batch, dst_batch in zip(src, dst)
        )
    )
    merged_edges = (
        np.concatenate([forest[endpoint] for forest in forests])
        for endpoint in ("src", "dst")
    )
    assert len(forests) > 1
    assert np.array_equal(
        block_components(*merged_edges), block_components(src.ravel(), dst.ravel())
    )
