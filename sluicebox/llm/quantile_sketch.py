"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson, Rim and Lee 2019), stored as rows.

A sketch is a set of ``(bucket, n)`` rows, where buckets grow geometrically. Merging sums the counts, so the result
does not depend on partitioning or merge order, and sketches from separate runs can be stored and merged later.
Sketch size is logarithmic in the range of the values and does not grow with their number.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Build one sketch per group over a non-negative column. Zeros go in the null bucket; nulls are skipped."""
    bucket = F.when(
        F.col(value_col) > 0, F.ceil(F.log(value_col) / math.log(BUCKET_GROWTH_FACTOR))
    )
    return (
        df.dropna(subset=value_col)
        .groupBy(*by, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge all sketches that have the same values in the ``by`` columns."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and one quantile column per entry in ``levels`` for each sketch.

    Each quantile estimates the value at zero-based rank ``floor(level * (n_values - 1))``.
    """
    group_window = Window.partitionBy(*by)
    cumulative = sketches.withColumns(
        {
            "upto": F.sum("n").over(group_window.orderBy("bucket")),
            "n_values": F.sum("n").over(group_window),
        }
    )
    bucket_value = F.coalesce(
        F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") * 2 / (BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    quantile_columns = [
        F.min(
            F.when(F.col("upto") > level * (F.col("n_values") - 1), bucket_value)
        ).alias(name)
        for name, level in levels.items()
    ]
    return cumulative.groupBy(*by, "n_values").agg(*quantile_columns)
