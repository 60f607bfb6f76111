"""Exact-size splits and samples. A given seed selects the same rows regardless of partitioning."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.numeric import fraction_of_count
from sluicebox.functions.seeded import random_index, random_sort_key, uniform
from sluicebox.operators.blocks import to_numpy
from sluicebox.operators.joins import with_totals
from sluicebox.operators.ordering import Order, row_numbers
from sluicebox.runtime import DEFAULT_SEED


def _with_position_and_group_size(
    df: DataFrame, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    return with_totals(row_numbers(df, order, "_place", by), by, _size=F.count("*"))


def random_split(
    df: DataFrame,
    key: str,
    train_fraction: float = 0.75,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test`` and a 1-based ``fold`` for training rows. The training set size is rounded down."""
    is_test = F.col("_place") > fraction_of_count(F.col("_size"), train_fraction)
    fold = F.when(~is_test, (F.col("_place") - 1) % n_folds + 1).cast("int")
    ranked_df = _with_position_and_group_size(df, [random_sort_key(seed, key), key])
    return ranked_df.select(*df.columns, is_test.alias("is_test"), fold.alias("fold"))


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float = 0.33,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test`` and ``fold``, holding out a random fraction of each class (rounded half up)."""
    n_test = fraction_of_count(F.col("_size"), test_fraction, half_up=True)
    is_test = F.col("_place") <= n_test
    fold = F.when(~is_test, (F.col("_place") - n_test - 1) % n_folds + 1).cast("int")
    ranked_df = _with_position_and_group_size(
        df, [random_sort_key(seed, key), key], [label]
    )
    return ranked_df.select(*df.columns, is_test.alias("is_test"), fold.alias("fold"))


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 5
) -> DataFrame:
    """Add a 1-based ``fold``, assigned round-robin in key order within each class."""
    ranked_df = row_numbers(df, [key], "_place", [label], start=0)
    return ranked_df.select(
        *df.columns, (F.col("_place") % n_folds + 1).cast("int").alias("fold")
    )


def flag_top_fraction(
    df: DataFrame, order: Order, fraction: float, flag_col: str, half_up: bool = False
) -> DataFrame:
    """Flag the first ``fraction`` of rows in sort order; use a descending order to flag the last rows."""
    is_top = F.col("_place") <= fraction_of_count(F.col("_size"), fraction, half_up)
    return _with_position_and_group_size(df, order).select(
        *df.columns, is_top.alias(flag_col)
    )


def sample_rows(
    df: DataFrame, key: str, n: int, seed: int = DEFAULT_SEED, n_rows: int | None = None
) -> DataFrame:
    """Sample up to n rows uniformly without replacement. Intended for samples that fit in memory.

    Selects the rows with the lowest random draws. Rows far above the expected cutoff are filtered out before
    the sort; pass a known row count as ``n_rows`` to skip the scan needed to estimate that cutoff.
    """
    draw = uniform(seed, F.lit("sample"), key)
    n_rows = df.count() if n_rows is None else n_rows
    return df.filter(draw * n_rows < 2 * n + 100).orderBy(draw, key).limit(n)


def sample_vectors(
    points: DataFrame, n: int, seed: int = DEFAULT_SEED, n_rows: int | None = None
) -> np.ndarray:
    """Sample up to n ``(id, vector)`` rows and collect their vectors into a matrix."""
    return to_numpy(
        sample_rows(points.select("id", "vector"), "id", n, seed, n_rows).toArrow()[
            "vector"
        ]
    )


def resample_rows(
    df: DataFrame, key: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly n rows uniformly with replacement, for any n. Empty input returns no rows."""
    indexed_df = row_numbers(df, [key], "_place", start=0)
    n_rows = indexed_df.count()
    draws = df.sparkSession.range(n if n_rows else 0).select(
        random_index(seed, n_rows, "id").alias("_place")
    )
    return draws.join(indexed_df, "_place").drop("_place")
