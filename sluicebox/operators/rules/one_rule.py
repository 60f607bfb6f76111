"""OneR (Holte 1993): the most accurate classifier based on a single feature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.joins import with_totals
from sluicebox.runtime import materialize


def fit_one_rule(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, fill_value: str = "?"
) -> DataFrame:
    """Return the majority label for each value of each non-constant feature, flagging the feature with fewest errors.

    Null feature values are replaced with ``fill_value``. Ties go to the smaller label and the earlier feature.
    """
    labelled = df.dropna(subset=[label_col]).fillna(fill_value, list(feature_cols))
    counts = (
        labelled.unpivot(
            [F.col(label_col).alias("label")],
            list(feature_cols),
            "trait",
            "trait_value",
        )
        .groupBy("trait", "trait_value", "label")
        .agg(F.count("*").alias("n"))
    )
    value_stats = counts.groupBy("trait", "trait_value").agg(
        F.min_by("label", F.struct(-F.col("n"), "label")).alias("predicted"),
        F.sum("n").alias("n_cases"),
        (F.sum("n") - F.max("n")).alias("n_errors"),
    )
    scored = with_totals(
        materialize(value_stats),
        ["trait"],
        n_values=F.count("*"),
        trait_errors=F.sum("n_errors"),
        trait_accuracy=1 - F.sum("n_errors") / F.sum("n_cases"),
    )
    sort_key = F.struct(
        "trait_errors", F.array_position(F.lit(list(feature_cols)), F.col("trait"))
    )
    rules = with_totals(
        scored.filter("n_values > 1"), chosen=F.min_by("trait", sort_key)
    )
    return rules.withColumn("is_chosen", F.col("trait") == F.col("chosen")).drop(
        "n_values", "chosen"
    )
