"""File source, checkpoint and table configuration shared by the streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluicebox.session import session_settings
from sluicebox.sources.stored import DEFAULT_BUCKETS, MergeOnReadTable
from sluicebox.sources.tables import SCHEMAS


@dataclass(frozen=True)
class StreamSource:
    """A job's input and state directories. A job restarted with the same source resumes from its checkpoint.

    Without a trigger ``interval``, such as ``"1 minute"``, a job processes the available files and returns.
    ``state_partitions`` overrides the session's shuffle partitions and cannot be changed after the first run.
    Neither can ``n_buckets``, the bucket count of the tables used for key lookups. Allow one bucket per gigabyte.
    """

    spark: SparkSession
    input_dir: str
    state_dir: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None
    n_buckets: int = DEFAULT_BUCKETS

    def rows(self, table_name: str) -> DataFrame:
        """Read the input directory as a stream, using the schema of the given input table."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.input_dir)

    def table(
        self,
        name: str,
        schema: str,
        key_cols: Sequence[str],
        is_looked_up: bool = False,
    ) -> MergeOnReadTable:
        """Return a merge-on-read table in the state directory, bucketed if it is used for key lookups."""
        n_buckets = self.n_buckets if is_looked_up else 1
        return MergeOnReadTable(
            self.spark, f"{self.state_dir}/tables/{name}", schema, key_cols, n_buckets
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start an update-mode ``foreachBatch`` query. Batches can replay, so ``process_batch`` must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        settings = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # Skip no-data micro-batches: in update mode they emit nothing, and the next batch with data evicts state anyway.
        with session_settings(
            self.spark,
            {**settings, "spark.sql.streaming.noDataMicroBatches.enabled": "false"},
        ):
            return writer.start(checkpointLocation=f"{self.state_dir}/progress/{name}")
