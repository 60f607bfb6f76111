"""Versioned output directories for job datasets and reports."""

import datetime as dt
import logging
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from sluicebox.runtime import (
    resolve_hadoop_path,
    map_concurrently,
    materialize,
    get_checkpoint_dir,
)
from sluicebox.sources.files import CSV_OPTIONS

log = logging.getLogger(__name__)


def resolve_task_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to a URI that Python tasks can open through PyArrow's file systems."""
    file_system, path = resolve_hadoop_path(spark, location)
    return (
        file_system.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


class OutputFolder:
    """A directory of named, versioned datasets on any file system configured for Spark.

    Each write goes to a new ``NAME/run-TIME`` directory, and :meth:`latest` returns the newest completed one.
    A rerun therefore replaces a dataset atomically, a failed run leaves the last good version in place, and
    nothing under ``root`` is ever deleted. ``root`` defaults to a new directory under the checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
        ).rstrip("/")

    def new_run(self, name: str) -> str:
        """Return a new timestamped path for the next version of a dataset."""
        path = f"{self.root}/{name}/run-{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"
        log.info("writing %s", path)
        return path

    def finish_run(self, path: str) -> None:
        """Mark a version as complete with a ``_SUCCESS`` file. Spark's built-in writers do this automatically."""
        file_system, marker = resolve_hadoop_path(self.spark, f"{path}/_SUCCESS")
        file_system.create(marker).close()

    def latest(self, name: str) -> str:
        """Return the path of the latest completed version of a dataset."""
        file_system, pattern = resolve_hadoop_path(
            self.spark, f"{self.root}/{name}/run-*/_SUCCESS"
        )
        completed_runs = [
            status.getPath().getParent().toString()
            for status in file_system.globStatus(pattern) or []
        ]
        if not completed_runs:
            raise FileNotFoundError(f"no finished run of {name} under {self.root}")
        return max(completed_runs)

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write CSV with a header. Reading the part files in name order preserves the DataFrame's sort order."""
        path = self.new_run(name)
        df.write.options(**CSV_OPTIONS).csv(path)
        return path

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV and return the same rows as a materialized table, since multiline CSV is not splittable."""
        table = materialize(df)
        self.write_csv(name, table)
        return table

    def write_json(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write JSON Lines, optionally partitioned by the given columns."""
        path = self.new_run(name)
        df.write.partitionBy(*partition_by).json(path, ignoreNullFields=False)
        return path

    def write_parquet(self, name: str, df: DataFrame) -> str:
        """Write Parquet."""
        path = self.new_run(name)
        df.write.parquet(path)
        return path

    def write_text(self, name: str, lines: DataFrame) -> str:
        """Write a single string column as lines of text."""
        path = self.new_run(name)
        lines.write.text(path)
        return path

    def write_files(self, name: str, files: DataFrame) -> str:
        """Write each ``(file_name, file_bytes)`` row as a separate file. Task retries are idempotent.

        Spark has no binary file writer, so tasks write through PyArrow using the executor environment's credentials.
        """
        _, run_dir = resolve_hadoop_path(self.spark, self.new_run(name))
        uri = resolve_task_uri(self.spark, run_dir.toString())

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, base_path = pyarrow.fs.FileSystem.from_uri(uri)
            for batch in batches:
                for file_name, content in zip(
                    batch["file_name"].to_pylist(), batch["file_bytes"]
                ):
                    if ".." in file_name.split("/"):
                        raise ValueError(
                            f"file name leaves the output folder: {file_name}"
                        )
                    file_system.create_dir(
                        f"{base_path}/{file_name}".rpartition("/")[0]
                    )
                    with file_system.open_output_stream(
                        f"{base_path}/{file_name}", compression=None
                    ) as stream:
                        stream.write(content.as_buffer())
                yield batch.select(["file_name"])

        written_files = files.select("file_name", "file_bytes").mapInArrow(
            write_batches, "file_name string"
        )
        log.info("wrote %d files", written_files.count())
        self.finish_run(run_dir.toString())
        return run_dir.toString()

    def report(self, **reports: DataFrame) -> None:
        """Write side outputs as JSON Lines under ``reports/NAME``."""
        map_concurrently(
            self.spark,
            lambda name: self.write_json(f"reports/{name}", reports[name]),
            reports,
        )

    def read_report(self, name: str) -> DataFrame:
        """Read the latest version of a report."""
        return self.spark.read.json(self.latest(f"reports/{name}"))
