"""Tests for the segmentation jobs on real customer features, checked against NumPy."""

import numpy as np
import pytest

from sluicebox.operators.blocks import TrainingRows
from sluicebox.operators.clustering.kmeans import fit_kmeans, run_kmeans_restarts
from sluicebox.operators.clustering.mixture import fit_mixtures
from sluicebox.operators.clustering.spectral import spectral_clusters
from sluicebox.operators.graph.edges import symmetrize_edges
from sluicebox.plans import customers, segments
from sluicebox.runtime import map_concurrently
from sluicebox.sources.outputs import OutputFolder
from tests.support import distance_matrix, make_points_df


@pytest.fixture(scope="module")
def cloud(spark, small_dir):
    points_pdf = (
        customers.load_customer_vectors(spark, small_dir).orderBy("id").toPandas()
    )
    return points_pdf["id"].to_numpy(), np.stack(points_pdf["vector"])


def to_pandas_by_customer_id(df):
    return df.toPandas().sort_values("customer_id", ignore_index=True)


def exact_silhouettes(vectors, labels):
    distances = distance_matrix(vectors)
    labels = np.unique(labels, return_inverse=True)[1]
    membership = labels[:, None] == np.arange(labels.max() + 1)
    mean_distances = (
        distances @ membership / np.maximum(membership.sum(axis=0) - membership, 1)
    )
    intra = mean_distances[membership]
    inter = np.where(membership, np.inf, mean_distances).min(axis=1)
    return np.where(
        membership.sum(axis=0)[labels] > 1,
        (inter - intra) / np.maximum(intra, inter),
        0,
    )


def converged_kmeans_cost(vectors, k, rng):
    centres = rng.choice(vectors, k, replace=False)
    for _ in range(50):
        squared_distances = ((vectors[:, None] - centres) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centres = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_kmeans_cost_is_close_to_best_random_restart(spark, small_dir, cloud):
    _, vectors = cloud
    result = to_pandas_by_customer_id(segments.kmeans_segments(spark, small_dir))
    centres = np.array(
        [vectors[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(vectors[:, None] - centres, axis=2)
    rng = np.random.default_rng(0)
    assert np.allclose(
        result.distance, distances[np.arange(len(vectors)), result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.99
    assert (result.distance**2).sum() <= 1.01 * min(
        converged_kmeans_cost(vectors, 5, rng) for _ in range(20)
    )


def test_kmeans_sweep_metrics_are_consistent_with_centres(spark, small_dir, cloud):
    _, vectors = cloud
    sweep = (
        segments.kmeans_sweep(spark, small_dir)
        .toPandas()
        .sort_values("k", ignore_index=True)
    )
    assert sweep.k.tolist() == list(range(2, 20))
    for row in sweep.itertuples():
        distances = np.linalg.norm(vectors[:, None] - np.stack(row.centres), axis=2)
        assert row.cost == pytest.approx((distances.min(axis=1) ** 2).sum())
        assert row.mean_distance == pytest.approx(distances.min(axis=1).mean())
        assert row.mean_silhouette == pytest.approx(
            exact_silhouettes(vectors, distances.argmin(axis=1)).mean()
        )
    slope = (sweep.cost.iloc[-1] - sweep.cost[0]) / 17
    chord_distances = abs(
        sweep.cost - sweep.cost[0] - slope * (sweep.k - 2)
    ) / np.hypot(1, slope)
    assert np.allclose(sweep.chord_distance, chord_distances)
    assert sweep.index[sweep.is_elbow].tolist() == [chord_distances.idxmax()]
    assert sweep.index[sweep.is_best_silhouette].tolist() == [
        sweep.mean_silhouette.idxmax()
    ]


def test_silhouettes_of_small_segments_are_exact(spark, small_dir, cloud):
    result = to_pandas_by_customer_id(segments.segment_silhouettes(spark, small_dir))
    assert np.allclose(
        result.silhouette, exact_silhouettes(cloud[1], result.segment), atol=1e-6
    )
    assert np.allclose(
        result.segment_mean, result.groupby("segment").silhouette.transform("mean")
    )


def test_every_kmeans_restart_converges_and_finds_tiny_distant_cluster(spark):
    points_df = spark.range(60_000).selectExpr(
        "id", "array(if(id < 3, 5000, id % 2 * 10) + hash(id) / 3e9) AS vector"
    )
    with TrainingRows(points_df) as rows:
        (runs,) = run_kmeans_restarts(rows, [3], n_starts=5, seed=1)
    for run in runs:
        assert (
            np.sort(run.means[:, 0]) == pytest.approx([0, 10, 5000], abs=1)
            and run.gain <= 1e-4 * run.cost
        )


def test_soft_segments_have_valid_probabilities(spark, small_dir):
    result = to_pandas_by_customer_id(segments.soft_segments(spark, small_dir))
    probabilities = np.stack(result.probabilities)
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert (
        probabilities.argmax(axis=1) == result.segment
    ).all() and result.segment.nunique() == 4


def test_mixture_recovers_known_components(spark):
    rng = np.random.default_rng(2)
    covariance = [[2.0, 1.2], [1.2, 1.0]]
    vectors = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 3000),
            rng.normal([6, -4], 0.5, (1000, 2)),
        ]
    )
    with TrainingRows(make_points_df(spark, vectors)) as rows:
        (model,) = fit_mixtures(rows, [2], n_starts=2)
    largest_idx = model.weights.argmax()
    assert model.weights[largest_idx] == pytest.approx(0.75, abs=0.01)
    assert np.allclose(model.covariances[largest_idx], covariance, atol=0.15)
    assert np.allclose(model.means[1 - largest_idx], [6, -4], atol=0.1)


def test_fewer_distinct_points_than_clusters(spark):
    points_df = make_points_df(spark, np.repeat([[0, 1], [3, 1]], 20, axis=0))
    with TrainingRows(points_df) as rows:
        (kmeans,), (mixture,) = fit_kmeans(rows, [5]), fit_mixtures(rows, [4])
    assert kmeans.cost == pytest.approx(0) and len(kmeans.centres) == 2
    probability_rows = points_df.select(mixture.probabilities()).distinct().collect()
    assert [(len(row[0]), sum(row[0])) for row in probability_rows] == [
        (4, pytest.approx(1))
    ] * 2


def test_mixture_sweep_flags_best_silhouette(spark, small_dir, cloud):
    sweep = to_pandas_by_customer_id(segments.mixture_sweep(spark, small_dir))
    expected = {
        k: exact_silhouettes(cloud[1], group.component).mean()
        for k, group in sweep.groupby("k")
    }
    assert list(expected) == list(range(2, 10)) and max(expected.values()) > 0.1
    assert np.allclose(sweep.mean_silhouette, sweep.k.map(expected), atol=1e-6)
    assert (sweep.is_best == (sweep.k == max(expected, key=expected.get))).all()


def test_medoids_are_locally_optimal_under_swaps(spark, small_dir, cloud):
    ids, vectors = cloud
    result = to_pandas_by_customer_id(
        segments.representative_customers(spark, small_dir)
    )
    distances = distance_matrix(vectors)
    medoids = np.searchsorted(ids, np.unique(result.medoid_id))
    assert len(medoids) == 5 and np.allclose(
        result.distance, distances[:, medoids].min(axis=1)
    )
    for removed_idx in range(5):
        remaining_distances = distances[:, np.delete(medoids, removed_idx)].min(axis=1)
        assert (
            np.minimum(distances, remaining_distances).sum(axis=1).min()
            >= 0.99 * result.distance.sum()
        )


def test_spectral_clusters_separate_rings(spark):
    rng = np.random.default_rng(3)
    angles = rng.uniform(0, 2 * np.pi, 1200)
    radii = np.repeat([1.5, 6.0], 600)
    vectors = (
        np.column_stack([np.cos(angles), np.sin(angles)])
        * rng.normal(radii, 0.1)[:, None]
    )
    clusters_df = spectral_clusters(make_points_df(spark, vectors), 2).selectExpr(
        "id < 600 AS inner", "cluster"
    )
    assert sorted(row.cluster for row in clusters_df.distinct().collect()) == [0, 1]


def test_excess_connected_components_merge_into_nearest_group(spark, caplog):
    chains = [[offset + 0.01 * i, 0] for offset in (0, 10_000) for i in range(20)]
    pairs = [
        [offset + 0.5 * i, 10 * row]
        for offset in (0, 10_000)
        for row in range(1, 151)
        for i in range(2)
    ]
    points_df = make_points_df(spark, np.array(chains + pairs))
    edges = [(i, i + 1, 1.0) for i in [*range(19), *range(20, 39), *range(40, 640, 2)]]
    graph = symmetrize_edges(
        spark.createDataFrame(edges, "src long, dst long, weight double")
    )
    grouped = (
        spectral_clusters(points_df, 2, graph, n_groups=2)
        .join(points_df, "id")
        .groupBy("cluster", points_df.vector[0] > 99)
    )
    assert [row["count"] for row in grouped.count().collect()] == [
        320,
        320,
    ] and "300 components" in caplog.text


def test_spectral_normalized_cut_is_near_optimal_and_no_worse_than_kmeans(
    spark, small_dir, cloud, tmp_path
):
    result = to_pandas_by_customer_id(
        segments.spectral_segments(spark, small_dir, str(tmp_path))
    )
    assert (
        list(result) == ["customer_id", "cluster"]
        and result.customer_id.tolist() == cloud[0].tolist()
    )
    affinity = np.exp(-(distance_matrix(cloud[1]) ** 2).clip(max=300)) - np.eye(
        len(result)
    )

    def normalized_cut(labels):
        membership = labels.to_numpy() == np.arange(5)[:, None]
        return (
            ((membership @ affinity) * ~membership).sum(axis=1)
            / (membership @ affinity).sum(axis=1)
        ).sum()

    inv_sqrt_degree = affinity.sum(axis=1) ** -0.5
    lower_bound = (
        5
        - np.linalg.eigvalsh(affinity * np.outer(inv_sqrt_degree, inv_sqrt_degree))[
            -5:
        ].sum()
    )
    kmeans_labels = to_pandas_by_customer_id(
        segments.kmeans_segments(spark, small_dir)
    ).segment
    assert normalized_cut(result.cluster) <= min(
        normalized_cut(kmeans_labels), lower_bound + 0.01
    )
    report = OutputFolder(spark, str(tmp_path)).read_report("cuts").toPandas()
    assert report.cut_share.sum() == pytest.approx(
        normalized_cut(result.cluster), abs=0.01
    )


def test_approximate_neighbours_have_exact_distances_and_high_recall(
    spark, small_dir, cloud
):
    (ids, vectors), result = (
        cloud,
        segments.approximate_nearest_customers(spark, small_dir).toPandas(),
    )
    assert list(result) == ["customer_id", "neighbour_rank", "neighbour_id", "distance"]
    assert sorted(zip(result.customer_id, result.neighbour_rank)) == [
        (i, rank) for i in ids for rank in range(1, 6)
    ]
    distances = distance_matrix(vectors)
    query_idx = ids.searchsorted(result.customer_id)
    assert np.allclose(
        result.distance, distances[query_idx, ids.searchsorted(result.neighbour_id)]
    )
    assert (result.distance <= np.sort(distances)[query_idx, 5] + 1e-9).mean() >= 0.9


def test_dbscan_assigns_core_border_and_noise_roles(spark, small_dir, cloud):
    result = to_pandas_by_customer_id(segments.dbscan_clusters(spark, small_dir))
    within_eps = distance_matrix(cloud[1]) <= 3
    is_core = within_eps.sum(axis=1) >= 33
    assert (
        list(result) == ["customer_id", "role", "cluster_id"]
        and result.customer_id.tolist() == cloud[0].tolist()
    )
    assert (
        result.role.tolist()
        == np.select(
            [is_core, within_eps @ is_core], ["core", "border"], "noise"
        ).tolist()
    )
    assert result.cluster_id.isna().equals(result.role == "noise")


def test_hdbscan_reports_core_distances_and_respects_min_cluster_size(
    spark, small_dir, cloud
):
    result = to_pandas_by_customer_id(segments.hdbscan_clusters(spark, small_dir))
    assert list(result) == ["customer_id", "core_distance", "cluster_id"]
    assert np.allclose(result.core_distance, np.sort(distance_matrix(cloud[1]))[:, 9])
    clusters = result.groupby("cluster_id").customer_id.agg(["min", "size"])
    assert (
        len(clusters) > 1
        and (clusters["min"] == clusters.index).all()
        and clusters["size"].min() >= 10
    )


def test_dendrogram_jobs_match_cophenetic_distances(spark, tiny_dir):
    jobs = [
        segments.single_linkage_tree,
        segments.tree_cuts,
        segments.tree_clusters,
        segments.tree_faithfulness,
    ]
    tree, cuts, flat_clusters, correlations = map_concurrently(
        spark, lambda job: job(spark, tiny_dir).toPandas(), jobs
    )
    points_pdf = (
        customers.load_customer_vectors(spark, tiny_dir).orderBy("id").toPandas()
    )
    ids = points_pdf["id"].to_numpy()
    distances = distance_matrix(np.stack(points_pdf.vector))
    cophenetic = distances.copy()
    for pivot in range(len(ids)):
        cophenetic = np.minimum(
            cophenetic, np.maximum.outer(cophenetic[:, pivot], cophenetic[pivot])
        )

    def cut_at_height(height):
        return ids[(cophenetic <= height + 1e-9).argmax(axis=1)].tolist()

    tree = tree.sort_values("step")
    cuts = cuts.sort_values("customer_id")
    assert list(tree) == ["step", "left_id", "right_id", "height", "n_customers"]
    assert (
        tree.step.tolist() == list(range(1, len(ids)))
        and tree.height.is_monotonic_increasing
    )
    assert np.allclose(
        tree.height,
        cophenetic[ids.searchsorted(tree.left_id), ids.searchsorted(tree.right_id)],
    )

    (elbow_k,) = set(cuts.elbow_k)
    assert list(cuts) == ["customer_id", "height_cluster", "elbow_k", "elbow_cluster"]
    assert cuts.height_cluster.tolist() == cut_at_height(4)
    assert cuts.elbow_cluster.tolist() == cut_at_height(tree.height.iloc[-elbow_k])

    single_linkage = flat_clusters[flat_clusters.linkage == "single"].sort_values(
        "customer_id"
    )
    assert list(flat_clusters) == [
        "linkage",
        "customer_id",
        "cluster_id",
        "n_customers",
        "cut_height",
    ]
    assert np.allclose(single_linkage.cut_height, tree.height.iloc[-5])
    assert single_linkage.cluster_id.tolist() == cut_at_height(tree.height.iloc[-5])
    assert flat_clusters.groupby("linkage").cluster_id.nunique().to_dict() == {
        "single": 5,
        "ward": 5,
    }
    assert flat_clusters.n_customers.equals(
        flat_clusters.groupby(["linkage", "cluster_id"]).customer_id.transform("size")
    )

    triu_idx = np.triu_indices(len(ids), 1)
    correlations = correlations.set_index("linkage")
    assert (
        list(correlations) == ["n_customers", "correlation"]
        and correlations.n_customers.tolist() == [len(ids)] * 2
    )
    assert correlations.correlation["single"] == pytest.approx(
        np.corrcoef(distances[triu_idx], cophenetic[triu_idx])[0, 1]
    )


def test_ward_heights_account_for_total_sum_of_squares(spark, small_dir, cloud):
    _, vectors = cloud
    tree = segments.ward_dendrogram(spark, small_dir).toPandas().sort_values("step")
    assert (
        tree.height.is_monotonic_increasing
        and tree.n_customers.iloc[-1] == len(vectors) == len(tree) + 1
    )
    assert (tree.height**2).sum() / 2 == pytest.approx(
        ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_nearest_customers_report_k_distance(spark, small_dir, cloud):
    result_df = segments.nearest_customers(spark, small_dir).where("neighbour_rank = 1")
    assert np.allclose(
        to_pandas_by_customer_id(result_df).k_distance,
        np.sort(distance_matrix(cloud[1]), axis=1)[:, 33],
    )


def test_ward_cuts_are_nested_and_match_elbow_k(spark, tiny_dir):
    cuts = to_pandas_by_customer_id(segments.ward_clusters(spark, tiny_dir))
    assert set(cuts.elbow_k) == {cuts.elbow_cluster.nunique()}
    assert cuts.groupby("height_cluster").elbow_cluster.nunique().max() == 1
    assert (
        cuts.groupby("elbow_cluster").customer_id.transform("min") == cuts.elbow_cluster
    ).all()


def test_segment_map_projects_onto_top_principal_components(spark, small_dir, cloud):
    projection = to_pandas_by_customer_id(segments.segment_map(spark, small_dir))
    assert np.allclose(
        projection[["x", "y"]].cov(),
        np.diag(np.linalg.eigvalsh(np.cov(cloud[1].T))[:-3:-1]),
    )
