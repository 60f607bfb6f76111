"""Helpers for sending texts and models to Python tasks and aggregating fixed-size statistics from them."""

import gc
import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from typing import Any, Generic, Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.llm.columns import sanitize_text
from sluicebox.operators.blocks import MERGE_FAN_IN, to_arrow
from sluicebox.runtime import get_task_slots
from sluicebox.session import session_settings

Built = TypeVar("Built")
Arrays = Mapping[str, Any]

BATCH_BYTES = 7_500_000
CHUNK_BYTES = 2**21
ROW_BYTES = 128
STRIPE_CELLS = 2**18


class WorkerCachedBroadcast(Generic[Built]):
    """A broadcast factory function. Calling it in a task returns its result, built once per Python worker and job.

    When used as a context manager, it destroys the broadcast on all nodes on exit.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., Built]):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def __call__(self, *args: Any) -> Built:
        cache = self._slot.value
        if "result" not in cache:
            # Reference cycles may still hold objects that this worker built for earlier jobs.
            gc.collect()
            cache["result"] = pickle.loads(cache.pop("recipe"))(*args)
        return cache["result"]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._slot.destroy(blocking=True)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches to a few chunks of text, reducing executor buffer sizes."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def select_sanitized_text(docs: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols`` and a sanitized ``text`` column that is safe to pass to Python."""
    return docs.select(*cols, sanitize_text().alias("text"))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of text to bound task memory."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
            )
            boundaries = [
                0,
                *(np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1),
                batch.num_rows,
            ]
            yield from (
                batch.slice(start, stop - start)
                for start, stop in itertools.pairwise(boundaries)
            )
            # Workers are reused across tasks, and both allocators would otherwise retain each operator's peak memory.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()


def flat_map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], tuple[np.ndarray, Arrays]],
    ddl: str,
    keep_cols: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
    reads: Sequence[str] = (),
) -> DataFrame:
    """Map each text to zero or more rows containing ``keep_cols`` and the new columns defined by ``ddl``.

    ``func`` takes a chunk of texts and returns the source row index of each output row, along with the new columns.
    Columns in ``reads`` are available in the chunk but are not passed through to the output.
    """
    input_df = select_sanitized_text(docs, *keep_cols, *reads)
    schema = StructType(
        [*(input_df.schema[name] for name in keep_cols), *StructType.fromDDL(ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            indices, values = func(chunk)
            if len(indices):
                new_cols = [
                    to_arrow(values[field.name], field.type)
                    for field in list(arrow_schema)[len(keep_cols) :]
                ]
                yield pa.record_batch(
                    [*(chunk[name].take(indices) for name in keep_cols), *new_cols],
                    schema=arrow_schema,
                )

    return input_df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Arrays],
    ddl: str,
    keep_cols: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
    reads: Sequence[str] = (),
) -> DataFrame:
    """Map each text to one row containing ``keep_cols`` and the columns that ``func`` returns for a chunk of texts."""
    return flat_map_texts(
        docs,
        lambda chunk: (np.arange(len(chunk)), func(chunk)),
        ddl,
        keep_cols,
        chunk_bytes,
        reads,
    )


def sum_arrays(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    dtype: type = np.float64,
    fan_in: int = MERGE_FAN_IN,
) -> np.ndarray:
    """Sum the same-shaped arrays that ``partition_func`` returns for each partition's batches.

    Arrays are split into compressed stripes, which are shuffled and summed independently, using a two-level tree
    aggregation on large clusters. Only the final sum is collected to the driver, regardless of the number of tasks.
    """
    n_cells = math.prod(shape)

    def compress_stripe(stripe: int, cells: np.ndarray) -> pa.RecordBatch:
        payload = pa.compress(cells.astype(dtype).tobytes(), "zstd", asbytes=True)
        return pa.record_batch({"stripe": [stripe], "cells": [payload]})

    def decompress_stripe(stripe: int, payload: bytes | pa.Buffer) -> np.ndarray:
        n_bytes = min(STRIPE_CELLS, n_cells - stripe) * np.dtype(dtype).itemsize
        return np.frombuffer(pa.decompress(payload, n_bytes, "zstd"), dtype)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            cells = partition_func(itertools.chain([first_batch], batches)).ravel()
            yield from (
                compress_stripe(i, cells[i : i + STRIPE_CELLS])
                for i in range(0, n_cells, STRIPE_CELLS)
            )

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            pair
            for batch in batches
            for pair in zip(batch["stripe"].to_pylist(), batch["cells"])
        )
        for stripe, group in itertools.groupby(partials, key=lambda pair: pair[0]):
            yield compress_stripe(
                stripe,
                sum(
                    decompress_stripe(stripe, part.as_buffer()).astype(np.float64)
                    for _, part in group
                ),
            )

    def shuffle_and_sum(partials: DataFrame, *salt: Column) -> DataFrame:
        return (
            partials.repartition("stripe", *salt)
            .sortWithinPartitions("stripe")
            .mapInArrow(sum_stripes, partials.schema)
        )

    stripes = df.mapInArrow(aggregate_partition, "stripe long, cells binary")
    if (n_salts := math.ceil(get_task_slots(df.sparkSession) / fan_in)) > 1:
        stripes = shuffle_and_sum(stripes, F.pmod(F.xxhash64("cells"), F.lit(n_salts)))
    total = np.zeros(n_cells, dtype)
    for stripe, payload in shuffle_and_sum(stripes).collect():
        total[stripe : stripe + STRIPE_CELLS] = decompress_stripe(stripe, payload)
    return total.reshape(shape)
