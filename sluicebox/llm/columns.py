"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with the replacement character."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    An expression referenced directly inside a higher-order array function is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Return the sum of an array's elements."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)
