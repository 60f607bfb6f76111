"""Ensemble the binary flags of several detectors, weighting each by its performance against known labels."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.numeric import sum_columns


def flag_aucs(df: DataFrame, flag_cols: Sequence[str]) -> dict[str, Fraction]:
    """Return the exact AUC of each flag against a binary ``label``, or 1/2 if either class is missing."""
    correct_counts = [
        F.count_if(F.col(flag) == F.col("label")).alias(flag) for flag in flag_cols
    ]
    counts_by_label = (
        df.groupBy("label").agg(F.count("*").alias("n"), *correct_counts).collect()
    )
    if len(counts_by_label) < 2:
        return dict.fromkeys(flag_cols, Fraction(1, 2))
    return {
        flag: sum(Fraction(row[flag], row.n) for row in counts_by_label) / 2
        for flag in flag_cols
    }


def weighted_vote(df: DataFrame, weights: dict[str, Fraction]) -> DataFrame:
    """Add ``vote``, the weighted mean of the flags, and ``ensemble_flag``, which is 1 where the vote exceeds 0.5.

    Votes are precomputed as exact fractions for every flag combination, so rounding errors cannot break a tie.
    """
    total_weight = sum(weights.values()) or 1
    votes = [
        Fraction(
            sum(
                weight
                for bit, weight in enumerate(weights.values())
                if bitmask >> bit & 1
            ),
            total_weight,
        )
        for bitmask in range(2 ** len(weights))
    ]
    bitmask = sum_columns(F.col(flag) * 2**bit for bit, flag in enumerate(weights))
    return df.withColumns(
        {
            "vote": F.lit([float(vote) for vote in votes])[bitmask],
            "ensemble_flag": F.lit([int(2 * vote > 1) for vote in votes])[bitmask],
        }
    )
