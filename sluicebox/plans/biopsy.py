"""Jobs that clean, profile, split and rebalance biopsy cases."""

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.arrays import to_double_array
from sluicebox.operators import profiling
from sluicebox.operators.features import (
    Scaler,
    fit_principal_components,
    fit_range_scaler,
    label_codes,
)
from sluicebox.operators.joins import join_aggregate
from sluicebox.operators.learning.rebalance import smote
from sluicebox.operators.sampling import stratified_split
from sluicebox.plans import model_job
from sluicebox.runtime import DEFAULT_SEED, materialize
from sluicebox.sources.files import read_csv, read_json_records, read_numbered_lines
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import BIOPSY_SCORES, SCHEMAS, has_table, read_table

POSITIVE_DIAGNOSIS = "malignant"
EXPORT_SCHEMA = SCHEMAS["biopsy_cases"].replace("diagnosis string", "label int")
COMPONENT_SCHEMA = "component int, feature string, loading double, component_sd double, variance_share double, cumulative_share double"


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(id, label, vector)`` for cases with no nulls. Label 1 is malignant, and the vector holds the scores.

    ``data_dir`` either contains the raw table or is the output directory of :func:`export_complete_cases`.
    """
    if has_table(spark, data_dir, "biopsy_cases"):
        cases = read_table(spark, data_dir, "biopsy_cases").dropna()
    else:
        export = OutputFolder(spark, data_dir)
        codes = read_json_records(
            spark, export.latest("label_codes"), "diagnosis string, label int"
        )
        cases = read_csv(spark, export.latest("complete_cases"), EXPORT_SCHEMA).join(
            codes, "label"
        )
    label = (F.col("diagnosis") == POSITIVE_DIAGNOSIS).cast("int")
    return cases.select(
        F.col("case_id").alias("id"),
        label.alias("label"),
        to_double_array(BIOPSY_SCORES).alias("vector"),
    )


def split_and_scale(cases: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add stratified ``is_test`` and ``fold`` columns, and min-max scale the vector using the training set's range."""
    return split_with_scaler(cases, seed)[0]


def split_with_scaler(
    cases: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, Scaler]:
    """Return the result of :func:`split_and_scale` along with the fitted scaler, for transforming new cases."""
    split = materialize(stratified_split(cases, "id", "label", seed=seed))
    scores = split.withColumns(
        {name: F.col("vector")[i] for i, name in enumerate(BIOPSY_SCORES)}
    )
    scaler = fit_range_scaler(scores.filter(~F.col("is_test")), BIOPSY_SCORES)
    return (
        scores.select(
            "id", "label", "is_test", "fold", scaler.vector().alias("vector")
        ),
        scaler,
    )


def export_complete_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tsv_path: str | None = None,
) -> DataFrame:
    """Write the label-encoded complete cases to ``complete_cases`` (CSV) and the mapping to ``label_codes`` (JSON).

    If ``tsv_path`` is set, cases are read from a TSV file with a header (group, sample, diagnosis and the nine
    scores) and are identified by line number.
    """
    if tsv_path:
        raw = read_numbered_lines(
            spark, tsv_path, SCHEMAS["biopsy_cases"], sep="\t", header=True
        )
    else:
        raw = read_table(spark, data_dir, "biopsy_cases")
    output = OutputFolder(spark, output_dir)
    output.report(
        missing_values=profiling.missing_by_column(raw),
        mostly_null_rows=profiling.missing_by_row(raw)
        .filter("is_mostly_null")
        .drop("is_mostly_null"),
    )
    codes = materialize(label_codes(raw, "diagnosis", "label"))
    output.write_json("label_codes", codes)
    cleaned = join_aggregate(raw.dropna(), codes, "diagnosis").select(
        "case_id", "group_no", "sample_id", "label", *BIOPSY_SCORES
    )
    return output.export_csv("complete_cases", cleaned)


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every pair of scores, using all cases in which both are non-null."""
    return profiling.pairwise_correlations(
        read_table(spark, data_dir, "biopsy_cases"), BIOPSY_SCORES
    )


@model_job(COMPONENT_SCHEMA)
def principal_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run PCA on the standardised scores and return every component's loadings and explained variance.

    Constant scores are excluded. Each case's projection onto all components is written to ``case_coordinates``.
    """
    cases = complete_cases(spark, data_dir)
    pca = fit_principal_components(cases, scale=True)
    coordinates = F.array(
        *(pca.score(F.col("vector"), i) for i in range(len(pca.axes)))
    ).cast("array<double>")
    OutputFolder(spark, output_dir).write_parquet(
        "case_coordinates",
        cases.select(F.col("id").alias("case_id"), coordinates.alias("coordinates")),
    )
    components = zip(
        pca.axes.tolist(), pca.variances, pca.shares, itertools.accumulate(pca.shares)
    )
    loadings = [
        (
            component_no,
            BIOPSY_SCORES[feature_idx],
            loading,
            math.sqrt(variance),
            variance_ratio,
            cumulative_ratio,
        )
        for component_no, (
            axis,
            variance,
            variance_ratio,
            cumulative_ratio,
        ) in enumerate(components, start=1)
        for feature_idx, loading in zip(pca.features, axis)
    ]
    return spark.createDataFrame(loadings, COMPONENT_SCHEMA)


def scaled_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a stratified test set and five training folds, with scores min-max scaled by the training range."""
    split = split_and_scale(complete_cases(spark, data_dir), seed)
    return split.withColumnsRenamed({"id": "case_id", "vector": "scaled"})


def rebalanced_cases(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a training set rebalanced with SMOTE so that the minority class makes up 3/7 of the rows."""
    balanced = smote(complete_cases(spark, data_dir), seed=seed)
    return balanced.selectExpr(
        "origin",
        "id AS case_id",
        "label",
        "neighbour_id",
        "fraction",
        "vector AS features",
    )
