"""Runtime utilities for iterative jobs: durable intermediate tables, partitioning and concurrency."""

import contextvars
import functools
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SEED = 14

_lock = threading.Lock()
_scratch_roots: weakref.WeakKeyDictionary[SparkContext, str] = (
    weakref.WeakKeyDictionary()
)
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_current_call_tables: contextvars.ContextVar[list[DataFrame]] = contextvars.ContextVar(
    "tables_of_call"
)


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's credentials."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="sluicebox-"))
    return context.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    with _lock:
        if spark.sparkContext not in _scratch_roots:
            file_system, root = resolve_hadoop_path(
                spark, f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
            )
            file_system.mkdirs(root)
            file_system.deleteOnExit(root)
            _scratch_roots[spark.sparkContext] = file_system.makeQualified(
                root
            ).toString()
    return f"{_scratch_roots[spark.sparkContext]}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the scratch directory and return a scan of the written table.

    The result has no lineage and survives executor loss. Unlike ``checkpoint()``, whose size
    estimates multiply with every join in a loop, it also gives the planner accurate size statistics.
    """
    spark = frame.sparkSession
    path = make_scratch_path(spark, "table")
    frame.write.parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _materialized_paths[table] = path
    _current_call_tables.get([]).append(table)
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables created by :func:`materialize`. Other DataFrames are ignored."""
    for table in tables:
        if location := _materialized_paths.pop(table, None):
            file_system, path = resolve_hadoop_path(table.sparkSession, location)
            file_system.delete(path, True)


def materialize_next_state(
    previous_state: DataFrame, next_state: DataFrame
) -> DataFrame:
    """Materialize the next iteration's state, then drop the previous state."""
    table = materialize(next_state)
    drop_materialized(previous_state)
    return table


def frees_scratch(function: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a function to drop every table it materializes, except its result.

    The result must be either a model that references no table or a DataFrame, which is materialized if needed.
    """

    @functools.wraps(function)
    def wrapper(*args, **kwargs) -> Result:
        created_tables, result = [], None
        token = _current_call_tables.set(created_tables)
        try:
            result = function(*args, **kwargs)
            if isinstance(result, DataFrame) and result not in _materialized_paths:
                result = materialize(result)
            return result
        finally:
            _current_call_tables.reset(token)
            _current_call_tables.get([]).extend(
                table for table in created_tables if table is result
            )
            drop_materialized(
                *(table for table in created_tables if table is not result)
            )

    return wrapper


def collect_at_most(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"at most {max_rows} {description} are supported")
    return rows


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_width(frame: DataFrame) -> int:
    """Return a partition count: one per input file up to ``spark.sql.shuffle.partitions``, but at least one per core."""
    shuffle_partitions = int(
        frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        get_task_slots(frame.sparkSession),
        min(shuffle_partitions, len(frame.inputFiles())),
    )


def repartition_by_keys(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before CPU-heavy work. The explicit count stops AQE from coalescing small partitions."""
    return frame.repartition(shuffle_width(frame), *keys)


def compute_rows_per_task(
    spark: SparkSession, n_rows: int, min_rows: int = 5_000, max_rows: int = 1_000_000
) -> int:
    """Return the per-task row limit: an even split across task slots, clamped to ``[min_rows, max_rows]``."""
    return min(max(n_rows // get_task_slots(spark), min_rows), max_rows)


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled."""
    slots = get_task_slots(frame.sparkSession)
    return frame.repartition(slots) if frame.rdd.getNumPartitions() <= slots else frame


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]
