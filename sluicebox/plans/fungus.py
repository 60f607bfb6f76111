"""Jobs that classify fungus specimens as poisonous or edible using interpretable rule-based models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators import profiling
from sluicebox.operators.learning.metrics import binary_metrics
from sluicebox.operators.rules.one_rule import fit_one_rule
from sluicebox.operators.rules.rule_list import fit_rule_list
from sluicebox.operators.sampling import random_split
from sluicebox.runtime import DEFAULT_SEED, materialize
from sluicebox.sources.files import read_numbered_lines
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import FUNGUS_TRAITS, SCHEMAS, read_table

LABEL_COLUMN = "poisonous_or_edible"
POISONOUS_LABEL = "p"


def trait_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the label and each trait, to check class balance and find rare values."""
    return profiling.value_counts(
        read_table(spark, data_dir, "fungus_cases"), [LABEL_COLUMN, *FUNGUS_TRAITS]
    )


def trait_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the label against each non-constant trait, with marginal totals and proportions."""
    return profiling.crosstabs(
        read_table(spark, data_dir, "fungus_cases"), FUNGUS_TRAITS, LABEL_COLUMN
    )


def best_single_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a OneR classifier for each trait and flag the most accurate one."""
    rules_df = fit_one_rule(
        read_table(spark, data_dir, "fungus_cases"), FUNGUS_TRAITS, LABEL_COLUMN
    )
    return rules_df.withColumnRenamed("n_cases", "n_specimens")


def rule_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit an ordered rule list on a 75% training split and return each specimen's matching rule and prediction.

    If ``csv_path`` is set, specimens are read from a headerless CSV file (label first, then the
    traits), with the line number as the specimen ID.
    """
    if csv_path:
        specimens_df = read_numbered_lines(
            spark, csv_path, SCHEMAS["fungus_cases"], sep=",", header=False
        )
    else:
        specimens_df = read_table(spark, data_dir, "fungus_cases")
    labelled_df = specimens_df.withColumnRenamed(LABEL_COLUMN, "label").dropna(
        subset=["label"]
    )
    split_df = materialize(random_split(labelled_df, "specimen_id", seed=seed))
    constant_cols = profiling.constant_columns(split_df, FUNGUS_TRAITS)
    feature_cols = [trait for trait in FUNGUS_TRAITS if trait not in constant_cols]

    model = fit_rule_list(
        split_df.filter(~F.col("is_test")), "specimen_id", feature_cols, "label", seed
    )
    scored_df = model.apply(split_df).select(
        "specimen_id", "label", "is_test", "rule_no", "conditions", "predicted"
    )

    train_by_rule = scored_df.filter(~F.col("is_test")).groupBy(
        "rule_no", "conditions", "predicted"
    )
    OutputFolder(spark, output_dir).report(
        missing_values=profiling.missing_by_column(specimens_df).withColumn(
            "dropped_as_constant", F.col("column_name").isin(constant_cols)
        ),
        rules=train_by_rule.agg(
            F.count("*").alias("n_covered"),
            F.count_if(F.col("label") != F.col("predicted")).alias("n_errors"),
        ),
        test_metrics=binary_metrics(
            scored_df.filter("is_test"),
            F.col("label") == POISONOUS_LABEL,
            F.col("predicted") == POISONOUS_LABEL,
        ),
    )
    return scored_df
