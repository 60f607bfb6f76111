"""Feature transforms. A fitted transform stores a few statistics per column and is applied as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.numeric import sum_columns
from sluicebox.operators.blocks import NoTrainingRows, TrainingRows
from sluicebox.operators.dense import mean_and_covariance, with_intercept
from sluicebox.operators.ordering import row_numbers


@dataclass(frozen=True)
class Scaler:
    """Scales each column as (x - offset) / unit. Constant columns have a unit of 0 and are mapped to 0."""

    offsets: dict[str, float]
    units: dict[str, float]

    def scaled(self, column: str) -> Column:
        """Return the scaled column."""
        unit = self.units[column]
        return (F.col(column) - self.offsets[column]) / unit if unit else F.lit(0.0)

    def restored(self, column: str) -> Column:
        """Inverse-transform a scaled column to its original units."""
        return F.col(column) * self.units[column] + self.offsets[column]

    def vector(self, columns: Sequence[str] | None = None) -> Column:
        """Scale the given columns (all by default) and assemble them into an array."""
        return F.array(*(self.scaled(column) for column in columns or self.offsets))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as ``(feature, offset, unit)`` rows, so the scaling can be inverted later."""
        rows = [
            (column, offset, self.units[column])
            for column, offset in self.offsets.items()
        ]
        return spark.createDataFrame(rows, "feature string, offset double, unit double")


def fit_standard_scaler(
    df: DataFrame, columns: Sequence[str], sample: bool = False
) -> Scaler:
    """Fit a scaler to zero mean and unit variance, using the population or sample standard deviation."""
    return _fit_scaler(
        df, columns, F.avg("x"), F.stddev_samp("x") if sample else F.stddev_pop("x")
    )


def fit_range_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a min-max scaler to [0, 1]. Unseen data may be scaled outside this range."""
    return _fit_scaler(df, columns, F.min("x"), F.max("x") - F.min("x"))


def _fit_scaler(
    df: DataFrame, columns: Sequence[str], offset_agg: Column, unit_agg: Column
) -> Scaler:
    values = df.select(
        F.posexplode(F.array(*columns).cast("array<double>")).alias("i", "x")
    )
    stats = (
        values.groupBy("i")
        .agg(offset_agg, F.when(F.min("x") < F.max("x"), unit_agg))
        .collect()
    )
    offsets = dict.fromkeys(columns, 0.0)
    units = dict.fromkeys(columns, 0.0)
    for i, fitted_offset, fitted_unit in stats:
        offsets[columns[i]], units[columns[i]] = (
            fitted_offset or 0.0,
            fitted_unit or 0.0,
        )
    return Scaler(offsets, units)


def label_codes(
    df: DataFrame,
    column: str,
    output_column: str = "code",
    first_seen: str | None = None,
) -> DataFrame:
    """Label-encode a column's non-null values from 0, in sorted order or by first occurrence along ``first_seen``."""
    values = (
        df.dropna(subset=[column])
        .groupBy(column)
        .agg(F.min(first_seen or column).alias("_first"))
    )
    return row_numbers(values, ["_first", column], output_column, start=0).select(
        column, F.col(output_column).cast("int")
    )


def one_hot(code: Column, n_classes: int) -> Column:
    """One-hot encode a zero-based class code as an array of length ``n_classes``. Out-of-range codes give null."""
    indicators = F.transform(
        F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda i: (code == i).cast("int")
    )
    return F.when(code.between(0, n_classes - 1), indicators)


def symmetric_bin(value: Column, bound: float, n_bins: int) -> Column:
    """Return a value's bin index among equal-width bins over [-bound, bound]. The outer bins are open-ended."""
    half_bins = n_bins / 2
    return sum_columns(
        (value >= (edge - half_bins) * bound / half_bins).cast("int")
        for edge in range(1, n_bins)
    )


def grid_cell(values: Column, bounds: Sequence[float], n_bins: int) -> Column:
    """Bin each array element and combine the bin indices into one cell id, in row-major order."""
    bin_indices = [
        symmetric_bin(values[i], bound, n_bins) for i, bound in enumerate(bounds)
    ]
    return sum_columns(
        bin_index * n_bins**power
        for power, bin_index in enumerate(reversed(bin_indices))
    )


def second_moments(rows: TrainingRows, column: str = "vector") -> np.ndarray:
    """Compute the Gram matrix with a leading intercept column. It contains the count, sums and cross products."""

    def compute_gram_matrix(block):
        design_matrix = with_intercept(block[column])
        return design_matrix.T @ design_matrix

    return rows.sum(compute_gram_matrix)


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model: principal ``axes``, their sample ``variances`` and explained variance ratios (``shares``).

    The axes apply to the vector elements indexed by ``features``, each divided by its scale factor in ``units``.
    """

    features: np.ndarray
    mean: np.ndarray
    units: np.ndarray
    axes: np.ndarray
    variances: list[float]
    shares: list[float | None]

    def score(self, vector: Column, component: int) -> Column:
        """Centre a vector and project it onto the component with the given zero-based index."""
        terms = zip(
            self.features.tolist(),
            self.mean.tolist(),
            (self.axes[component] / self.units).tolist(),
        )
        return sum_columns(
            (vector[i] - centre) * loading for i, centre, loading in terms
        )


def fit_principal_components(
    points: DataFrame, k: int | None = None, scale: bool = False
) -> PrincipalComponents:
    """Fit PCA on the ``vector`` column, keeping the top ``k`` components (all by default).

    Each axis is oriented so that its largest-magnitude entry (the first, on ties) is positive. With ``scale``,
    features are divided by their sample standard deviation, and constant features are dropped.
    """
    # Shift by one of the points so that constant features are exactly 0 and large offsets do not lose precision.
    (origin,) = points.agg(F.min("vector")).first()
    if origin is None:
        raise NoTrainingRows
    with TrainingRows(
        points.select(
            F.zip_with("vector", F.lit(origin), lambda x, y: x - y).alias("vector")
        )
    ) as rows:
        mean, covariance = mean_and_covariance(second_moments(rows))
    covariance *= rows.count / max(rows.count - 1, 1)
    units = np.sqrt(np.diag(covariance).clip(0)) if scale else np.ones(len(mean))
    features = np.flatnonzero(units)
    variances, eigenvectors = np.linalg.eigh(
        covariance[np.ix_(features, features)]
        / np.outer(units[features], units[features])
    )
    variances, axes = variances.clip(0)[::-1].tolist(), eigenvectors.T[::-1][:k]
    signs = [
        np.sign(axis[np.abs(axis) >= np.abs(axis).max() - 1e-9][0]) for axis in axes
    ]
    variance_ratios = [
        variance / sum(variances) if sum(variances) else None
        for variance in variances[:k]
    ]
    centre = (mean + origin)[features]
    return PrincipalComponents(
        features,
        centre,
        units[features],
        axes * np.c_[signs],
        variances[:k],
        variance_ratios,
    )
