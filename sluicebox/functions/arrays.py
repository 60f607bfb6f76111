"""Expressions on array columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine numeric columns into one ``array<double>``."""
    return F.array(*columns).cast("array<double>")


def valid_vector_or_null(values: Column, length: int) -> Column:
    """Return the array if it has the given length and contains only finite numbers, otherwise null."""
    all_finite = (F.array_max(values) < float("inf")) & (
        F.array_min(values) > float("-inf")
    )
    has_no_nulls = F.get(F.sort_array(values), 0).isNotNull()
    return F.when((F.size(values) == length) & has_no_nulls & all_finite, values)


def argmax(values: Column) -> Column:
    """Return the zero-based index of the largest element, using the first occurrence on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def coalesce_to_empty(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def count_equal(values: Column, target: str) -> Column:
    """Count the elements equal to ``target``."""
    return F.size(F.filter(values, lambda value: value == F.lit(target)))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
