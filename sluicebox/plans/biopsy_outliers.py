"""Outlier detection jobs for biopsy cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.features import fit_principal_components
from sluicebox.operators.learning.kernels import fit_kernel_map
from sluicebox.operators.ordering import exact_quantiles
from sluicebox.operators.outliers.isolation import isolation_scores
from sluicebox.operators.outliers.local_factor import local_outlier_factors
from sluicebox.operators.outliers.one_class import one_class_margins
from sluicebox.operators.outliers.robust_distance import robust_distances
from sluicebox.operators.outliers.voting import flag_aucs, weighted_vote
from sluicebox.plans import model_job
from sluicebox.plans.biopsy import complete_cases
from sluicebox.runtime import (
    DEFAULT_SEED,
    frees_scratch,
    map_concurrently,
    materialize,
    repartition_if_small,
)
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import BIOPSY_SCORES


@model_job(
    "case_id long, pc1 double, pc2 double, share1 double, share2 double, is_suspect boolean"
)
def principal_component_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project cases onto the first two principal components, flagging outliers and cases resembling the other class."""
    cases = complete_cases(spark, data_dir)
    pca = fit_principal_components(cases, 2)
    pc1, pc2 = F.col("pc1"), F.col("pc2")
    is_malignant = F.col("label") == 1
    has_min_cell_size = (
        F.col("vector")[BIOPSY_SCORES.index("epithelial_cell_size")] == 1
    )
    is_outlier = ((pc1 > 12) & (pc2 > 4)) | ((pc1 < 5) & (pc2 > 6))
    resembles_other_class = F.when(
        is_malignant, (pc1 < 0) | has_min_cell_size
    ).otherwise(pc1 > 0)
    return cases.withColumns(
        {f"pc{i + 1}": pca.score(F.col("vector"), i) for i in range(2)}
    ).select(
        F.col("id").alias("case_id"),
        "pc1",
        "pc2",
        *(
            F.lit(ratio).cast("double").alias(f"share{i + 1}")
            for i, ratio in enumerate(pca.shares)
        ),
        (is_outlier | resembles_other_class).alias("is_suspect"),
    )


@model_job(
    "case_id long, in_support boolean, raw_distance double, distance double, is_outlier boolean"
)
def robust_distance_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag outliers by robust Mahalanobis distance, and report the raw and reweighted covariance matrices."""
    result = robust_distances(complete_cases(spark, data_dir))
    covariance_rows = [
        (estimate, feature, row)
        for estimate, ellipsoid in (
            ("raw", result.raw),
            ("reweighted", result.reweighted),
        )
        for feature, row in zip(BIOPSY_SCORES, ellipsoid.covariance.tolist())
    ]
    OutputFolder(spark, output_dir).report(
        covariances=spark.createDataFrame(
            covariance_rows, "estimate string, score string, covariances array<double>"
        )
    )
    return _format_case_scores(result.scored)


def local_outliers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Compute each case's local outlier factor (LOF) from its ``k`` nearest neighbours."""
    return _format_case_scores(
        local_outlier_factors(complete_cases(spark, data_dir), k)
    )


@model_job("case_id long, margin double, is_outlier boolean")
def boundary_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_landmarks: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag outliers with a one-class SVM, using the fraction of malignant cases as the expected contamination.

    The RBF kernel is approximated from ``n_landmarks`` cases; the approximation error is reported as ``kernel_error``.
    """
    cases = repartition_if_small(complete_cases(spark, data_dir))
    kernel_map = fit_kernel_map(cases, "rbf", n_landmarks, seed)
    OutputFolder(spark, output_dir).report(kernel_error=kernel_map.error(cases))
    return _format_case_scores(
        one_class_margins(cases, _estimate_contamination(cases), kernel_map)
    )


def isolation_outliers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute isolation forest scores, flagging outliers at the contamination rate and the top 5% as extreme."""
    cases = complete_cases(spark, data_dir)
    scored = materialize(
        _format_case_scores(isolation_scores(repartition_if_small(cases), seed=seed))
    )
    threshold, p95 = exact_quantiles(
        scored, "score", [1 - _estimate_contamination(cases), 0.95]
    )
    return scored.withColumns(
        {"is_outlier": F.col("score") > threshold, "is_extreme": F.col("score") > p95}
    )


@frees_scratch
def outlier_tagging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each case's four detector flags and their AUC-weighted vote to the CSV dataset ``tagged_cases``."""
    output = OutputFolder(spark, output_dir)
    detectors = {
        "robust_flag": lambda: robust_distance_outliers(spark, data_dir, output.root),
        "lof_flag": lambda: local_outliers(spark, data_dir),
        "svm_flag": lambda: boundary_outliers(spark, data_dir, output.root),
        "forest_flag": lambda: isolation_outliers(spark, data_dir),
    }

    def run_detector(flag_col: str) -> DataFrame:
        return materialize(
            detectors[flag_col]().select(
                "case_id", F.col("is_outlier").cast("int").alias(flag_col)
            )
        )

    flagged = complete_cases(spark, data_dir).selectExpr("id AS case_id", "label")
    for detector_flags in map_concurrently(spark, run_detector, detectors):
        flagged = flagged.join(detector_flags, "case_id")
    flagged = materialize(flagged)
    tagged = weighted_vote(flagged, flag_aucs(flagged, list(detectors)))

    aucs = [
        (flag_col, float(auc))
        for flag_col, auc in flag_aucs(tagged, [*detectors, "ensemble_flag"]).items()
    ]
    output.report(
        detector_aucs=spark.createDataFrame(aucs, "detector string, auc double"),
        far_and_isolated=tagged.filter("robust_flag = 1 AND lof_flag = 1").select(
            "case_id", "label"
        ),
    )
    output.write_csv("tagged_cases", tagged)
    return tagged


def _estimate_contamination(cases: DataFrame) -> float:
    """Return the fraction of malignant cases, rounded to one decimal. Detectors use no other label information."""
    return cases.agg(F.round(F.avg("label"), 1)).first()[0] or 0.0


def _format_case_scores(scored: DataFrame) -> DataFrame:
    return scored.withColumnRenamed("id", "case_id").drop("label", "vector")
