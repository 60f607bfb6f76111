import numpy as np
import pytest

from sluicebox.operators.learning.kernels import fit_kernel_map, support_vector_margin
from sluicebox.operators.learning.linear import newton_minimize
from sluicebox.plans import biopsy, biopsy_sql
from sluicebox.runtime import ConvergenceError
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import BIOPSY_SCORES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    distance_matrix,
    make_points_df,
)


@pytest.fixture(scope="module")
def cases(spark, small_dir):
    return (
        biopsy.complete_cases(spark, small_dir).toPandas().set_index("id").sort_index()
    )


def make_case_rows(labels, vectors):
    diagnoses = ["malignant" if label else "benign" for label in labels]
    return [
        (i, 1, 1, diagnosis, *scores)
        for i, (diagnosis, scores) in enumerate(zip(diagnoses, vectors.tolist()))
    ]


def test_constant_and_null_scores_have_no_correlation(spark, make_tables):
    data_dir = make_tables(
        biopsy_cases=[
            (1, 1, 1, None, 1, 3, 5),
            (2, 1, 1, None, 2, 3, None),
            (3, 1, 1, None, 4, 3, 1),
        ]
    )
    assert_matches_sql(
        biopsy.score_correlations(spark, data_dir),
        biopsy_sql.SCORE_CORRELATIONS,
        data_dir,
    )


def test_export_reads_tsv_input(spark, tmp_path):
    lines = [
        "any\theader",
        "1\t70\tmalignant" + "\t5" * 9,
        "1\t71\tatypical" + "\t" * 9,
        "2\t72\tbenign" + "\t1" * 9,
    ]
    (tmp_path / "cases.tsv").write_text("\n".join(lines))
    clean_df = biopsy.export_complete_cases(
        spark, "", str(tmp_path / "out"), tsv_path=str(tmp_path / "cases.tsv")
    )
    output = OutputFolder(spark, str(tmp_path / "out"))
    assert sorted(
        (row.case_id, row.sample_id, row.label) for row in clean_df.collect()
    ) == [(1, 70, 2), (3, 72, 1)]
    assert sorted(biopsy.complete_cases(spark, output.root).collect()) == [
        (1, 1, [5] * 9),
        (3, 0, [1] * 9),
    ]
    assert [
        row.sample_id for row in output.read_report("mostly_null_rows").collect()
    ] == [71]
    assert dict(spark.read.json(output.latest("label_codes")).collect()) == {
        "atypical": 0,
        "benign": 1,
        "malignant": 2,
    }


def test_split_is_stratified_and_min_max_scaled_on_training_set(
    spark, small_dir, cases
):
    split = (
        biopsy.scaled_split(spark, small_dir)
        .toPandas()
        .set_index("case_id")
        .sort_index()
    )
    for _, group in split.groupby("label"):
        assert group.is_test.sum() == (33 * len(group) + 50) // 100
        assert (
            sorted(group.fold.dropna().unique()) == [1, 2, 3, 4, 5]
            and np.ptp(group.fold.value_counts()) <= 1
        )
    vectors = np.stack(cases.vector)
    train_vectors = vectors[~split.is_test]
    assert split.fold.isna().equals(split.is_test)
    assert np.allclose(
        np.stack(split.scaled),
        (vectors - train_vectors.min(axis=0)) / np.ptp(train_vectors, axis=0),
    )


def test_smote_interpolates_between_nearest_minority_neighbours(
    spark, small_dir, cases
):
    rebalanced = biopsy.rebalanced_cases(spark, small_dir).toPandas()
    minority = cases[cases.label == 1]
    n_minority = len(minority)
    assert rebalanced.groupby(["origin", "label"]).size().to_dict() == {
        ("majority", 0): 4 * n_minority,
        ("minority", 1): n_minority,
        ("synthetic", 1): 2 * n_minority,
    }
    distances = distance_matrix(np.stack(minority.vector)) + np.diag(
        np.full(n_minority, np.inf)
    )
    nearest_ids = dict(
        zip(
            minority.index,
            minority.index.to_numpy()[np.argsort(distances, kind="stable")[:, :4]],
        )
    )
    for row in rebalanced[rebalanced.origin == "synthetic"].itertuples():
        source = cases.vector[row.case_id]
        neighbour = cases.vector[int(row.neighbour_id)]
        assert row.neighbour_id in nearest_ids[row.case_id]
        assert np.allclose(row.features, source + row.fraction * (neighbour - source))
    assert rebalanced.fraction.mean() == pytest.approx(0.5, abs=0.03)


def test_rbf_kernel_separates_concentric_classes(spark):
    vectors = np.random.default_rng(1).uniform(-3, 3, (600, 2))
    points = make_points_df(spark, vectors).selectExpr(
        "*", "int(hypot(vector[0], vector[1]) > 2) AS label"
    )
    train_df = points.where("id < 400")
    coarse_map, fine_map = (
        fit_kernel_map(train_df, "rbf", n_landmarks) for n_landmarks in (5, 200)
    )
    scored = points.where("id >= 400").withColumn(
        "margin", support_vector_margin(train_df, fine_map)
    )
    assert scored.where("int(margin > 0) = label").count() >= 190
    assert (
        fine_map.error(points).first().relative_error < 0.001
        and coarse_map.error(points).first().relative_error > 0.3
    )


def test_newton_minimize_raises_when_max_passes_exceeded():
    def quartic(x):
        return (x**4).sum(), 4 * x**3, np.diag(12 * x**2)

    assert newton_minimize(quartic, np.ones(1)).point == pytest.approx([0], abs=1e-3)
    with pytest.raises(ConvergenceError):
        newton_minimize(quartic, np.ones(1), max_passes=3)


def test_standardized_pca_matches_hand_computed_values(spark, make_tables, tmp_path):
    # The two non-constant scores have a correlation of 0.5, regardless of the offset and scale of the first.
    vectors = np.array(
        [[2_000_000_000 + 7 * x, y, *[4] * 7] for x, y in ((1, 1), (2, 3), (3, 2))]
    )
    components = biopsy.principal_components(
        spark, make_tables(biopsy_cases=make_case_rows([0] * 3, vectors)), str(tmp_path)
    )
    feature_a = "clump_thickness"
    feature_b = "cell_size_uniformity"
    sqrt_half = 0.5**0.5
    pc1_stats = (1.5**0.5, 0.75, 0.75)
    pc2_stats = (sqrt_half, 0.25, 1.0)
    expected = [
        (1, feature_a, sqrt_half, *pc1_stats),
        (1, feature_b, sqrt_half, *pc1_stats),
        (2, feature_a, sqrt_half, *pc2_stats),
    ]
    assert_same_rows(
        components.collect(), [*expected, (2, feature_b, -sqrt_half, *pc2_stats)]
    )
    coordinates = spark.read.parquet(
        OutputFolder(spark, str(tmp_path)).latest("case_coordinates")
    )
    assert_same_rows(
        coordinates.collect(),
        [
            (0, [-2 * sqrt_half, 0.0]),
            (1, [sqrt_half, -sqrt_half]),
            (2, [sqrt_half, sqrt_half]),
        ],
    )
    assert biopsy.principal_components(
        spark, make_tables(biopsy_cases=make_case_rows([0], vectors[:1]))
    ).isEmpty()


def test_all_components_reconstruct_correlation_matrix(spark, small_dir, cases):
    components = biopsy.principal_components(spark, small_dir).toPandas()
    scaled_loadings = components.assign(
        entry=components.loading * components.component_sd
    ).pivot(index="component", columns="feature")
    factors = scaled_loadings.entry[list(BIOPSY_SCORES)].to_numpy()
    assert np.allclose(factors.T @ factors, np.corrcoef(np.stack(cases.vector).T))
