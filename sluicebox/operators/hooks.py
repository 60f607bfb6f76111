"""Apply user-defined Python functions to a DataFrame in Arrow batches.

If a function raises or returns the wrong type, its input is skipped and counted as a failure. Value and row hooks
skip a single row; group hooks skip every row in the group.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from operator import itemgetter
from typing import Any, NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.udtf import UserDefinedTableFunction

from sluicebox.operators.joins import join_aggregate
from sluicebox.runtime import materialize

MAX_GROUP_ROWS = 1_000_000

_FAILURE_SCHEMA = "_error string, _n_rows long"


class HookResult(NamedTuple):
    """A hook's output rows and its ``(error, n_rows)`` counts of skipped input rows per exception type."""

    rows: DataFrame
    failures: DataFrame


def map_values(
    df: DataFrame,
    input_col: str,
    func: Callable[[Any], Any],
    output_col: str,
    ddl_type: str,
) -> HookResult:
    """Add ``output_col`` of type ``ddl_type`` by applying ``func`` to ``input_col``. Nulls are passed through."""
    schema = StructType.fromDDL(f"value {ddl_type}, {_FAILURE_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def map_value(value: Any) -> list[dict]:
        return [{"value": None if value is None else func(value)}]

    def map_batch(values: pa.Array) -> pa.Array:
        return _apply_with_error_capture(
            map_value, values.to_pylist(), arrow_schema
        ).to_struct_array()

    results = df.withColumn("_result", F.arrow_udf(map_batch, schema)(input_col))
    result_cols = (
        F.col("_result.value").alias(output_col),
        "_result._error",
        "_result._n_rows",
    )
    return split_failures(results.select(df["*"], *result_cols))


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> HookResult:
    """Map each input row to zero or more output rows."""
    result_schema = StructType.fromDDL(f"{schema}, {_FAILURE_SCHEMA}")
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _apply_with_error_capture(func, batch.to_pylist(), arrow_schema)
            for batch in batches
        )

    return split_failures(df.mapInArrow(map_batches, result_schema))


def make_table_function(
    func: Callable[..., Iterable[dict]], schema: str, keep_empty: bool = False
) -> UserDefinedTableFunction:
    """Wrap ``func`` as a UDTF for use in lateral joins or with ``spark.udtf.register``.

    A failed call discards its partial output and emits one row of nulls, with the exception type in ``_error`` and
    1 in ``_n_rows``. Use :func:`split_failures` to separate these rows from a query's result. With ``keep_empty``, a
    call that returns no rows emits one row of nulls, as in an outer join.
    """
    output_schema = to_arrow_schema(StructType.fromDDL(schema))

    class HookUDTF:
        def eval(self, *values: Any) -> Iterator[tuple]:
            try:
                rows = pa.RecordBatch.from_pylist(
                    list(func(*values)) or [{}] * keep_empty, output_schema
                ).to_pylist()
            except Exception as error:
                yield *[None] * len(output_schema), type(error).__name__, 1
            else:
                yield from ((*row.values(), None, None) for row in rows)

    return F.udtf(HookUDTF, returnType=f"{schema}, {_FAILURE_SCHEMA}")


def expand_rows(
    df: DataFrame, udtf: UserDefinedTableFunction, *columns: str
) -> HookResult:
    """Lateral-join each row to the output of a :func:`make_table_function` UDTF called on ``columns``."""
    return split_failures(
        df.lateralJoin(udtf(*(F.col(column).outer() for column in columns)))
    )


def group_reduce(
    df: DataFrame,
    by: Sequence[str],
    input_col: str,
    combine: Callable[[Any, Any], Any],
    output_col: str,
) -> HookResult:
    """Reduce the non-null values of ``input_col`` per group and add the result to every row of the group.

    ``combine`` must be associative and commutative. It pre-aggregates each batch and then merges the
    partial results as a stream sorted by key, so group size is not limited by memory.
    """
    keyed = df.withColumn("_group", F.to_json(F.struct(*by)))
    values = (
        keyed.select("_group", F.col(input_col).alias(output_col))
        .dropna()
        .selectExpr("*", "string(NULL) AS _error")
    )
    schema = to_arrow_schema(values.schema)

    def combine_rows(acc: dict, row: dict) -> dict:
        if acc["_error"] or row["_error"]:
            return acc if acc["_error"] else row
        try:
            return {
                **acc,
                output_col: pa.scalar(
                    combine(acc[output_col], row[output_col]),
                    schema.field(output_col).type,
                ).as_py(),
            }
        except Exception as error:
            return {**acc, "_error": type(error).__name__}

    def reduce_sorted_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reduced_rows = (
            reduce(combine_rows, group)
            for _, group in itertools.groupby(rows, itemgetter("_group"))
        )
        while chunk := list(itertools.islice(reduced_rows, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    partial_results = values.mapInArrow(
        lambda batches: reduce_sorted_batches(
            batch.sort_by("_group") for batch in batches
        ),
        values.schema,
    )
    final_results = (
        partial_results.repartition("_group")
        .sortWithinPartitions("_group")
        .mapInArrow(reduce_sorted_batches, values.schema)
    )
    joined = join_aggregate(keyed, final_results, "_group", "left").drop("_group")
    return split_failures(joined.withColumn("_n_rows", F.lit(1)))


def group_apply(
    df: DataFrame,
    by: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> HookResult:
    """Apply a pandas function to each group. Group sizes are checked first because a group must fit in one task."""
    oversized_group = (
        df.groupBy(*by).count().where(F.col("count") > max_group_rows).first()
    )
    if oversized_group:
        raise ValueError(
            f"{oversized_group} exceeds {max_group_rows} rows; aggregate first, or use group_reduce"
        )
    result_schema = StructType.fromDDL(f"{schema}, {_FAILURE_SCHEMA}")
    output_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_schema = to_arrow_schema(result_schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        try:
            result = pa.Table.from_pandas(
                func(group.to_pandas()), output_schema, preserve_index=False
            )
        except Exception as error:
            return pa.Table.from_pylist(
                [{"_error": type(error).__name__, "_n_rows": len(group)}], arrow_schema
            )
        return pa.concat_tables(
            [arrow_schema.empty_table(), result], promote_options="default"
        )

    return split_failures(df.groupBy(*by).applyInArrow(apply_to_group, result_schema))


def _apply_with_error_capture(
    func: Callable[[Any], Iterable[dict]], inputs: list, schema: pa.Schema
) -> pa.RecordBatch:
    """Apply ``func`` to each input, capturing errors. Results are validated individually only on a schema mismatch."""

    def try_apply(
        produce_rows: Callable[[Any], Iterable[dict]], value: Any
    ) -> list[dict]:
        try:
            return list(produce_rows(value))
        except Exception as error:
            return [{"_error": type(error).__name__, "_n_rows": 1}]

    to_record_batch = partial(pa.RecordBatch.from_pylist, schema=schema)
    results = [try_apply(func, value) for value in inputs]
    try:
        return to_record_batch([row for rows in results for row in rows])
    except (pa.ArrowException, OverflowError, TypeError):
        return to_record_batch(
            [
                row
                for rows in results
                for row in try_apply(
                    lambda records: to_record_batch(records).to_pylist(), rows
                )
            ]
        )


def split_failures(results: DataFrame) -> HookResult:
    """Materialize results with ``_error`` and ``_n_rows`` columns and split them into valid rows and failure counts."""
    materialized = materialize(results)
    failures = (
        materialized.groupBy(F.col("_error").alias("error"))
        .agg(F.sum("_n_rows").alias("n_rows"))
        .dropna()
    )
    return HookResult(
        materialized.where("_error IS NULL").drop("_error", "_n_rows"), failures
    )
