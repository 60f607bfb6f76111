import math
from fractions import Fraction

import numpy as np
import pytest

from sluicebox.operators.outliers.isolation import isolation_scores
from sluicebox.operators.outliers.local_factor import local_outlier_factors
from sluicebox.operators.outliers.robust_distance import (
    chi_squared_quantile,
    robust_distances,
)
from sluicebox.operators.outliers.voting import weighted_vote
from sluicebox.plans import biopsy, biopsy_outliers, biopsy_sql
from sluicebox.sources.outputs import OutputFolder
from tests.support import assert_matches_sql, make_points_df, rank_auc


@pytest.fixture(scope="module")
def cases(spark, small_dir):
    cases_pdf = biopsy.complete_cases(spark, small_dir).orderBy("id").toPandas()
    return np.stack(cases_pdf["vector"]), cases_pdf["label"].to_numpy()


def to_pandas_by_case_id(df):
    return df.toPandas().sort_values("case_id", ignore_index=True)


def squared_mahalanobis_distances(vectors, subset):
    centred = vectors - subset.mean(axis=0)
    return np.einsum(
        "ij,jk,ik->i", centred, np.linalg.pinv(np.cov(subset.T, bias=True)), centred
    )


def test_principal_components_match_svd(spark, small_dir, cases):
    vectors, labels = cases
    result = to_pandas_by_case_id(
        biopsy_outliers.principal_component_suspects(spark, small_dir)
    )
    centred = vectors - vectors.mean(axis=0)
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    for i, component in enumerate(components[:2]):
        assert np.allclose(
            result[f"pc{i + 1}"],
            centred @ component * np.sign(component[np.abs(component).argmax()]),
        )
        assert np.allclose(
            result[f"share{i + 1}"],
            singular_values[i] ** 2 / (singular_values**2).sum(),
        )
    assert (
        result.is_suspect[(result.pc1 > 0) != labels].all()
        and result.is_suspect.mean() < 0.2
    )


def test_chi_squared_quantiles():
    assert [chi_squared_quantile(probability, 9) for probability in (0.5, 0.975)] == [
        8.342833,
        19.022768,
    ]
    assert chi_squared_quantile(0.9, 2) == pytest.approx(-2 * math.log(0.1))


def test_robust_distances_use_minimum_covariance_determinant_support(
    spark, small_dir, cases
):
    vectors, _ = cases
    result = to_pandas_by_case_id(
        biopsy_outliers.robust_distance_outliers(spark, small_dir)
    )
    n_support = math.ceil((len(vectors) + 10) / 2)
    raw_distances = squared_mahalanobis_distances(vectors, vectors[result.in_support])
    raw_distances *= 8.342833 / np.median(raw_distances)
    assert result.in_support.sum() == n_support and np.allclose(
        result.raw_distance, raw_distances
    )
    assert np.allclose(
        result.distance,
        squared_mahalanobis_distances(vectors, vectors[raw_distances < 19.022768]),
    )

    ref_support = vectors
    for _ in range(50):
        ref_support = vectors[
            np.argsort(squared_mahalanobis_distances(vectors, ref_support))[:n_support]
        ]
    log_dets = [
        np.linalg.slogdet(np.cov(subset.T)).logabsdet
        for subset in (vectors[result.in_support], ref_support)
    ]
    assert log_dets[0] <= log_dets[1] + 0.05


def test_robust_distances_handle_masking_and_constant_feature(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack([rng.normal(size=(140, 2)), rng.normal(12, 1, (40, 2))])
    scored_df = robust_distances(
        make_points_df(spark, np.column_stack([vectors, np.ones(180)]))
    ).scored
    flags = np.array([row.is_outlier for row in scored_df.orderBy("id").collect()])
    assert flags[140:].all() and flags[:140].mean() < 0.1


def test_local_outlier_factors_match_sql(spark, dirty_dir):
    assert_matches_sql(
        biopsy_outliers.local_outliers(spark, dirty_dir),
        biopsy_sql.LOCAL_OUTLIER_FACTORS,
        dirty_dir,
    )


def test_detectors_flag_isolated_point_but_not_duplicates(spark):
    points_df = make_points_df(spark, np.vstack([np.ones((30, 2)), [[9, 9]]]))
    assert [
        row.id for row in local_outlier_factors(points_df).where("is_outlier").collect()
    ] == [30]
    scores = [row.score for row in isolation_scores(points_df).orderBy("id").collect()]
    assert len(set(scores[:30])) == 1 and 0 < scores[0] < 0.5 < scores[30] < 1


def test_one_class_svm_flags_expected_fraction(spark, small_dir, cases):
    result = to_pandas_by_case_id(biopsy_outliers.boundary_outliers(spark, small_dir))
    assert result.is_outlier.mean() == pytest.approx(0.3, abs=0.01)
    assert rank_auc(cases[1], -result.margin) >= 0.85
    assert (
        result.groupby([vector.tobytes() for vector in cases[0]]).margin.nunique().max()
        == 1
    )


def test_isolation_scores_detect_malignant_cases(spark, small_dir, cases):
    result = to_pandas_by_case_id(biopsy_outliers.isolation_outliers(spark, small_dir))
    assert rank_auc(cases[1], result.score) >= 0.85
    assert (result.is_outlier == (result.score > result.score.quantile(0.7))).all()
    assert (result.is_extreme == (result.score > result.score.quantile(0.95))).all()


def test_tied_vote_is_not_flagged(spark):
    flags_df = spark.createDataFrame(
        [(1, 1, 0), (0, 0, 1), (1, 0, 1)], "a int, b int, c int"
    )
    rows = weighted_vote(
        flags_df, {"a": Fraction(1, 10), "b": Fraction(2, 10), "c": Fraction(3, 10)}
    ).collect()
    assert [(row.vote, row.ensemble_flag) for row in rows] == [
        (0.5, 0),
        (0.5, 0),
        (pytest.approx(2 / 3), 1),
    ]


def test_outlier_tagging_weights_detectors_by_auc(spark, small_dir, tmp_path):
    tagged = to_pandas_by_case_id(
        biopsy_outliers.outlier_tagging(spark, small_dir, str(tmp_path))
    )
    flags = tagged[["robust_flag", "lof_flag", "svm_flag", "forest_flag"]]
    weights = np.array([rank_auc(tagged.label, flags[name]) for name in flags])
    assert np.allclose(tagged.vote, flags @ weights / weights.sum())
    reported_aucs = {
        row.detector: row.auc
        for row in OutputFolder(spark, str(tmp_path))
        .read_report("detector_aucs")
        .collect()
    }
    assert reported_aucs["ensemble_flag"] == pytest.approx(
        rank_auc(tagged.label, tagged.ensemble_flag)
    )
    assert reported_aucs["ensemble_flag"] >= 0.75
