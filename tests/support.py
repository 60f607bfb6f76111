"""Shared test helpers for comparing results."""

import math
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, allow_empty: bool = False
) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert expected or allow_empty
    assert_same_rows(df.collect(), expected)


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-7
) -> None:
    """Assert that two collections of rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"
    assert len(actual) == len(expected)


def _sort_key(row: Iterable) -> tuple:
    values = list(_flatten(row))
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.9g}") for value in values if isinstance(value, float)
    ]


def _flatten(value: Any) -> Iterator:
    if isinstance(value, (list, tuple)):
        for element in value:
            yield from _flatten(element)
    else:
        yield value.item() if isinstance(value, np.generic) else value


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def rank_auc(labels: Iterable, scores: Iterable) -> float:
    """Compute ROC AUC using the rank-sum formula."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos = is_positive.sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~is_positive).sum()
    )


def make_points_df(
    spark: SparkSession, vectors: np.ndarray, ids: Iterable[int] | None = None
) -> DataFrame:
    """Build an ``(id, vector)`` DataFrame from the rows of a matrix."""
    rows = zip(
        map(int, range(len(vectors)) if ids is None else ids),
        np.asarray(vectors, float).tolist(),
    )
    return spark.createDataFrame(list(rows), "id long, vector array<double>")


def distance_matrix(vectors: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.sqrt(((vectors - vector) ** 2).sum(axis=1)) for vector in vectors]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
