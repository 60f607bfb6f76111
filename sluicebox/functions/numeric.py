"""Numeric column expressions."""

from collections.abc import Iterable
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return F.coalesce(F.abs(value.cast("double")) < float("inf"), F.lit(False))


def fill_non_finite(value: Column, replacement: float = 0.0) -> Column:
    """Replace null, NaN and infinite values with ``replacement``."""
    return F.when(is_finite(value), value).otherwise(replacement)


def log_offset(value: Column, offset: float = 0.001) -> Column:
    """Return ln(value + offset), or null where undefined. The offset keeps the result finite at zero."""
    return F.log(value + offset)


def round_to_cents(amount: Column) -> Column:
    """Round a monetary amount to cents, first removing floating-point error that depends on summation order."""
    return F.round(F.round(amount, 6), 2)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def exact(count: Column) -> Column:
    """Cast an integer to a decimal wide enough to hold the product of two row counts."""
    return count.cast("decimal(38,0)")


def ratio_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check whether ``numerator / denominator >= threshold``, using exact integer arithmetic."""
    min_ratio = Fraction(str(threshold))
    return (
        exact(numerator) * min_ratio.denominator
        >= exact(denominator) * min_ratio.numerator
    )


def fraction_of_count(count: Column, fraction: float, half_up: bool = False) -> Column:
    """Return ``count * fraction``, rounded down or half up, without floating-point error."""
    ratio = Fraction(str(fraction))
    scaled_count = exact(count) * (2 * ratio.numerator) + (
        ratio.denominator if half_up else 0
    )
    return F.call_function("div", scaled_count, F.lit(2 * ratio.denominator))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate function: Pearson correlation, or null if either column is constant. Nulls must be in the same rows."""
    pearson_r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(
        (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), clip(pearson_r, -1.0, 1.0)
    )


def correlation_from_sums(
    n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column
) -> Column:
    """Compute Pearson correlation from sufficient statistics. Returns null if either variable is constant."""
    scaled_var_x = (n * sxx - sx * sx).cast("double")
    scaled_var_y = (n * syy - sy * sy).cast("double")
    scaled_cov = (n * sxy - sx * sy).cast("double")
    return F.when(
        (scaled_var_x > 0) & (scaled_var_y > 0),
        scaled_cov / F.sqrt(scaled_var_x * scaled_var_y),
    )
