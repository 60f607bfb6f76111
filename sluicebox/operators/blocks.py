"""Dense arithmetic on Arrow batches: the bridge between DataFrames and NumPy inside tasks.

A *block* is one batch of rows as a dict of arrays. An array column, whose rows must have equal length,
appears as a matrix.
"""

import itertools
import math
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import itemgetter
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from sluicebox.runtime import drop_materialized, materialize, get_task_slots

Block = dict[str, np.ndarray]

MERGE_FAN_IN = 16

_PART_SCHEMA = StructType([StructField("part", BinaryType())])


class SparseRows:
    """A column of maps from position to value, read as the rows of a sparse matrix."""

    def __init__(self, maps: pa.MapArray):
        self._maps = maps

    def dense(self, width: int) -> np.ndarray:
        """The rows with their zeros filled in."""
        offsets = self._maps.offsets.to_numpy()
        matrix = np.zeros((len(self._maps), width))
        rows = np.repeat(np.arange(len(matrix)), np.diff(offsets))
        own = slice(offsets[0], offsets[-1])
        matrix[rows, self._maps.keys.to_numpy()[own]] = self._maps.items.to_numpy()[own]
        return matrix


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray | SparseRows:
    """A flat column as a vector, an array column as a matrix, and a map column as sparse rows."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if pa.types.is_map(values.type):
        return SparseRows(values)
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        flat = values.flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(len(values), len(flat) // max(len(values), 1))
    return values.to_numpy(zero_copy_only=False)


def to_arrow(
    values: np.ndarray | list | pa.Array | pa.ChunkedArray, kind: pa.DataType
) -> pa.Array:
    """The inverse of :func:`to_numpy`. Rows of unequal length are given as a list."""
    if isinstance(values, pa.ChunkedArray):
        return values.combine_chunks().cast(kind)
    if isinstance(values, np.ndarray) and values.ndim == 2:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(values.ravel(), kind.value_type), type=kind
        )
    return pa.array(values, kind)


def to_block(batch: pa.RecordBatch | pa.Table) -> Block:
    """The columns of an Arrow batch as arrays."""
    return {name: to_numpy(batch[name]) for name in batch.schema.names}


def to_batch(block: Block, schema: pa.Schema) -> pa.RecordBatch:
    """The arrays that a schema names as an Arrow batch."""
    return pa.record_batch(
        [to_arrow(block[field.name], field.type) for field in schema], schema=schema
    )


def take(block: Block, rows: np.ndarray | slice) -> Block:
    """Some rows of a block."""
    return {name: values[rows] for name, values in block.items()}


def flat_map_blocks(
    frame: DataFrame, expand: Callable[[Block], Iterable[Block]], schema: str
) -> DataFrame:
    """Turn each block of a frame into any number of blocks with the given DDL schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from (
                    to_batch(block, arrow_schema) for block in expand(to_block(batch))
                )

    return frame.mapInArrow(run, schema)


def map_blocks(
    frame: DataFrame, transform: Callable[[Block], Block], schema: str
) -> DataFrame:
    """Turn each block of a frame into one block with the given DDL schema."""
    return flat_map_blocks(frame, lambda block: [transform(block)], schema)


def map_groups(
    frame: DataFrame,
    by: Iterable[str | Column],
    transform: Callable[[Block], Block],
    schema: str,
) -> DataFrame:
    """Turn each group into one block. A group must fit in memory, so the caller has to bound its size."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_batch(transform(to_block(group)), arrow_schema)]
        )

    return frame.groupBy(*by).applyInArrow(run, schema)


def numpy_column(
    compute: Callable[..., np.ndarray], kind: str, *columns: Column | str
) -> Column:
    """A column computed by a function of whole arrays. Its inputs must not be null."""
    data_type = DataType.fromDDL(kind)
    arrow_type = to_arrow_type(data_type)

    def run(*arrays: pa.Array) -> pa.Array:
        if not len(arrays[0]):
            return pa.array([], arrow_type)
        return to_arrow(compute(*map(to_numpy, arrays)), arrow_type)

    return F.arrow_udf(run, data_type)(*columns)


def add_nested(left: Any, right: Any) -> Any:
    """Add two equally shaped lists, tuples or dicts of arrays and numbers."""
    if isinstance(left, dict):
        return {key: add_nested(value, right[key]) for key, value in left.items()}
    if isinstance(left, (list, tuple)):
        return [add_nested(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


class NoTrainingRows(ValueError):
    """There are no rows to fit a model to."""


class TrainingRows:
    """Rows that a model is fitted to in many passes. Use it in a ``with`` block.

    A pass computes model-sized statistics per block and adds them up, first within each task and then in a
    tree, so only a handful of model-sized results ever leave the executors. The rows are cached, and a lost
    executor's share is computed anew, so the frame should be little more than a scan of a stored table.
    """

    def __init__(self, frame: DataFrame, min_rows_per_task: int = 1000):
        self.count = frame.count()
        if not self.count:
            raise NoTrainingRows
        self._worthwhile_tasks = max(2, math.ceil(self.count / min_rows_per_task))
        # Equal plans share one cache, which the first of two concurrent fits to finish would drop.
        self._cache(frame.where(F.lit(uuid.uuid4().hex).isNotNull()))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.frame.unpersist()
        drop_materialized(self._source)

    def sum(
        self,
        statistics: Callable[[Block], Any],
        where: Column | None = None,
        add: Callable[[Any, Any], Any] = add_nested,
    ) -> Any:
        """One pass: the sum of a nested structure of arrays over the blocks of all rows, or of some.

        ``add`` may be any other associative and commutative way to combine two results.
        """

        def summed(parts: Iterator[Any]) -> Iterator[pa.RecordBatch]:
            if (first := next(parts, None)) is not None:
                yield pa.record_batch(
                    {"part": [_serialize_compressed(reduce(add, parts, first))]}
                )

        def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return summed(
                statistics(to_block(batch)) for batch in batches if batch.num_rows
            )

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return summed(
                _deserialize_compressed(part.as_py())
                for batch in batches
                for part in batch["part"]
            )

        chosen = self.frame if where is None else self.frame.where(where)
        parts, n_parts = chosen.mapInArrow(per_task, _PART_SCHEMA), self.n_tasks
        while n_parts > MERGE_FAN_IN:
            n_parts = math.ceil(n_parts / MERGE_FAN_IN)
            parts = parts.repartition(n_parts).mapInArrow(merge, _PART_SCHEMA)
        if not (totals := parts.collect()):
            raise NoTrainingRows
        return reduce(add, (_deserialize_compressed(row.part) for row in totals))

    def sum_each(
        self,
        statistics: Callable[[Block], list],
        conclude: Callable[[int, Any], Any] | None = None,
    ) -> list:
        """One pass for a list of statistics too large to gather in one place.

        Each entry is summed in a tree of its own, at whose top ``conclude(position, total)`` may make it small.
        """

        def entry(position: int, lane: int, total: Any) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "position": [position],
                    "lane": [lane],
                    "part": [_serialize_compressed(total)],
                }
            )

        def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (statistics(to_block(batch)) for batch in batches if batch.num_rows)
            for position, total in enumerate(
                reduce(add_nested, parts, next(parts, []))
            ):
                yield entry(position, TaskContext.get().partitionId(), total)

        def merged(
            parts: DataFrame,
            n_lanes: int,
            finish: Callable[[int, Any], Any] | None = None,
        ) -> DataFrame:
            def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                rows = (row for batch in batches for row in batch.to_pylist())
                for (position, lane), own in itertools.groupby(
                    rows, key=itemgetter("position", "lane")
                ):
                    total = reduce(
                        add_nested,
                        (_deserialize_compressed(row["part"]) for row in own),
                    )
                    yield entry(
                        position, lane, finish(position, total) if finish else total
                    )

            narrowed = parts.withColumn("lane", F.col("lane") % n_lanes)
            dealt = narrowed.repartition(
                get_task_slots(parts.sparkSession), "position", "lane"
            )
            return dealt.sortWithinPartitions("position", "lane").mapInArrow(
                merge, parts.schema
            )

        entries, n_parts = (
            self.frame.mapInArrow(per_task, "position long, lane long, part binary"),
            self.n_tasks,
        )
        while n_parts > MERGE_FAN_IN:
            n_parts = math.ceil(n_parts / MERGE_FAN_IN)
            entries = merged(entries, n_parts)
        return [
            _deserialize_compressed(row.part)
            for row in sorted(merged(entries, 1, conclude).collect())
        ]

    def rewrite(self, transform: Callable[[Block], Block]) -> None:
        """Replace the rows by transformed ones with the same columns, to carry per-row state forward."""
        table = materialize(
            map_blocks(self.frame, transform, self.frame.schema.toDDL())
        )
        self.__exit__()
        self._cache(table)

    def _cache(self, source: DataFrame) -> None:
        """A large table keeps its partitions. A small one gets as many as are worth a task, up to one per core."""
        slots = get_task_slots(source.sparkSession)
        self._source, self.n_tasks = source, min(self._worthwhile_tasks, slots)
        if (
            self._worthwhile_tasks > slots
            and (natural := source.rdd.getNumPartitions()) > slots
        ):
            self.n_tasks, self.frame = natural, source.persist()
        else:
            self.frame = source.repartition(self.n_tasks).persist()


def _serialize_compressed(total: Any) -> bytes:
    """Compressed, so that statistics which are mostly zeros cost no more than the rows behind them."""
    content = pickle.dumps(total)
    return len(content).to_bytes(8) + pa.compress(content, "lz4", asbytes=True)


def _deserialize_compressed(part: bytes) -> Any:
    return pickle.loads(
        pa.decompress(memoryview(part)[8:], int.from_bytes(part[:8]), "lz4")
    )
