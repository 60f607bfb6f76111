"""User-defined aggregations with custom state, over groups of any size."""

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter
from typing import Any, Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.operators.blocks import to_numpy
from sluicebox.operators.hooks import HookResult, split_failures
from sluicebox.operators.joins import join_aggregate

State = TypeVar("State")

MERGE_BUCKETS = 64
STATES_PER_TASK = 20_000
ROWS_PER_BATCH = 1000

_STATE_SCHEMA = "_group string, lane int, state binary"


@dataclass(frozen=True)
class Aggregator(Generic[State]):
    """An incremental aggregation that produces one value of the DDL type ``kind`` per group.

    ``start`` creates a state, and ``update`` adds a batch of rows to it, passed as one array per column. ``merge``
    combines two states and must be order-independent. A state can be any picklable object and should stay small.
    """

    start: Callable[[], State]
    update: Callable[..., State]
    merge: Callable[[State, State], State]
    finish: Callable[[State], Any]
    kind: str


class _Failure(NamedTuple):
    error: str


def group_transform(
    df: DataFrame,
    group_cols: Sequence[str],
    input_cols: Sequence[str],
    aggregator: Aggregator,
    output_col: str,
) -> HookResult:
    """Aggregate ``input_cols`` per group and add the result to every row of the group.

    Rows with a null input are excluded from the aggregate, and a group with only such rows gets null. If an aggregator
    function raises, the group's rows are skipped and counted. States are updated map-side and merged in two stages, so
    the aggregation never shuffles the rows of a hot key into one task.
    """
    result_schema = StructType.fromDDL(
        f"_group string, `{output_col}` {aggregator.kind}, _error string"
    )
    arrow_state_schema = to_arrow_schema(StructType.fromDDL(_STATE_SCHEMA))
    arrow_result_schema = to_arrow_schema(result_schema)

    def update_states(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        states = {}
        bucket = TaskContext.get().partitionId() % MERGE_BUCKETS
        for batch in batches:
            groups, columns = batch["_group"].dictionary_encode(), list(
                map(to_numpy, batch.columns[1:])
            )
            codes = groups.indices.to_numpy()
            indices_by_group = np.split(
                codes.argsort(stable=True), np.bincount(codes).cumsum()
            )
            for group, indices in zip(groups.dictionary.to_pylist(), indices_by_group):
                state = (
                    states[group] if group in states else _try_call(aggregator.start)
                )
                states[group] = _try_call(
                    aggregator.update, state, *(column[indices] for column in columns)
                )
            while len(states) > STATES_PER_TASK:
                group, state = states.popitem()
                yield group, bucket, cloudpickle.dumps(state)
        yield from (
            (group, bucket, cloudpickle.dumps(state)) for group, state in states.items()
        )

    def merge_states(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Any]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for group, group_rows in itertools.groupby(rows, itemgetter("_group")):
            yield group, reduce(
                partial(_try_call, aggregator.merge),
                (pickle.loads(row["state"]) for row in group_rows),
            )

    def merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (group, 0, cloudpickle.dumps(state))
            for group, state in merge_states(batches)
        )

    def finalize_states(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for group, state in merge_states(batches):
            value = _try_call(
                lambda final_state: pa.scalar(
                    aggregator.finish(final_state),
                    arrow_result_schema.field(output_col).type,
                ).as_py(),
                state,
            )
            yield (
                (group, None, value.error)
                if isinstance(value, _Failure)
                else (group, value, None)
            )

    def shuffle_states(partials: DataFrame) -> DataFrame:
        return partials.repartition("_group", "lane").sortWithinPartitions("_group")

    keyed = df.withColumn(
        "_group",
        F.to_json(F.array(*(F.col(column).cast("string") for column in group_cols))),
    )
    inputs = keyed.select("_group", *input_cols).dropna()
    partials = inputs.mapInArrow(
        lambda batches: _to_record_batches(update_states(batches), arrow_state_schema),
        _STATE_SCHEMA,
    )
    partials = shuffle_states(partials).mapInArrow(
        lambda batches: _to_record_batches(merge_buckets(batches), arrow_state_schema),
        _STATE_SCHEMA,
    )
    aggregates = shuffle_states(partials).mapInArrow(
        lambda batches: _to_record_batches(
            finalize_states(batches), arrow_result_schema
        ),
        result_schema,
    )
    joined = join_aggregate(keyed, aggregates, "_group", "left").drop("_group")
    return split_failures(joined.withColumn("_n_rows", F.lit(1)))


def _try_call(function: Callable, *arguments: Any) -> Any:
    """Call a user function, returning a ``_Failure`` if it raises or propagating the first one in its arguments."""
    for argument in arguments:
        if isinstance(argument, _Failure):
            return argument
    try:
        return function(*arguments)
    except Exception as error:
        return _Failure(type(error).__name__)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch_rows := list(itertools.islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)
