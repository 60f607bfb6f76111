"""Test helper for checking shuffle write size."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def shuffles_less_than(spark: SparkSession, limit: float) -> Iterator[None]:
    """Assert that the shuffle files left by the ``with`` block total less than ``limit`` bytes (local mode only)."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files, n_bytes = list_shuffle_files(), 0
    yield
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            n_bytes += file.stat().st_size
    assert n_bytes < limit
