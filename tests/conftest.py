"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.session import get_local_session
from sluicebox.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with daylight saving time, to catch timezone-dependent results."""
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "8g")
    cores = int(os.environ.get("TEST_CORES", 8))
    session = get_local_session(
        cores, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(data_folder("sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_folder("sf0.01"))


@pytest.fixture(scope="session")
def dirty_dir(small_dir: str) -> str:
    """Return the dataset with extra nulls and duplicates if it exists, falling back to the small dataset."""
    data_dir = data_folder("odd")
    return str(data_dir) if data_dir.is_dir() else small_dir


@pytest.fixture
def make_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes input tables from tuples or dicts to a new directory and returns its path."""

    def write_tables(**tables: Sequence[tuple | dict]) -> str:
        data_dir = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
            )
        return str(data_dir)

    return write_tables
