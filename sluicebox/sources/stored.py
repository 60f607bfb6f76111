"""A keyed merge-on-read Parquet table that supports batch upserts."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicebox.operators.ordering import top_k_per_group
from sluicebox.runtime import resolve_hadoop_path
from sluicebox.sources.outputs import OutputFolder

DEFAULT_BUCKETS = 8
WRITES_BEFORE_COMPACTION = 16
MAX_LISTED_KEYS = 1000

_COMPACTION_MARKER = "_compacted"

# Keep point lookups cheap: small pages, no dictionary encoding, and small row groups with a short page index.
_PARQUET_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 2000,
    "parquet.block.size": 2**20,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}


@dataclass(frozen=True)
class MergeOnReadTable:
    """An append-only table where updates add new row versions and reads return the latest row per key.

    Rows are hash-partitioned on the first key column into ``n_buckets`` partitions; this number must never change.
    Each file is sorted by key, so a small batch reads only the pages containing its keys, and :meth:`compact` bounds
    the number of files scanned. Writes are idempotent: replaying all or part of a batch does not change what readers
    see, so a job can safely be rerun after failing at any point.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    n_buckets: int = 1

    def nothing(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.createDataFrame([], self.schema).limit(0)

    def history(self, among: DataFrame | None = None) -> DataFrame:
        """Return stored rows with their ``version``, optionally filtered by the leading key columns in ``among``."""
        rows = self._scan()
        if among is not None:
            rows = rows.filter(self._may_hold(among)).join(
                among, among.columns, "left_semi"
            )
        return rows.select(*StructType.fromDDL(self.schema).names, "version")

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key in :meth:`history`."""
        return self.latest(self.history(among))

    def latest(self, history: DataFrame) -> DataFrame:
        """Deduplicate the given history by key, keeping the highest version."""
        return top_k_per_group(history, self.key, [F.desc("version")], 1, "_age").drop(
            "version", "_age"
        )

    def upsert(self, changes: DataFrame, version: int | Column) -> None:
        """Append rows that supersede lower versions of the same key. Expects at most one row per key."""
        versioned = changes.withColumns(
            {"version": F.lit(version).cast("long"), "bucket": self._bucket()}
        )
        self._append(versioned, self._current_folder())

    def merge(self, updates: DataFrame) -> None:
        """Upsert only the rows that are new or changed. Expects at most one row per key."""
        self.compact()
        history = self.history(updates.select(*self.key))
        current = self.latest(history)
        version = history.agg(F.zeroifnull(F.max("version") + 1)).scalar()
        self.upsert(updates.select(*current.columns).subtract(current), version)

    def compact(self, pending_version: int | None = None) -> None:
        """Rewrite the latest row per key to a new directory once writes exceed ``WRITES_BEFORE_COMPACTION``.

        The new directory becomes current as soon as it is complete, and the old one may then be expired. Rows at or
        above ``pending_version`` are excluded: they come from an earlier attempt at the batch about to be written.
        """
        rows = self._scan()
        write_ids = {
            re.sub(r".*/part-\d+-|\..*", "", file) for file in rows.inputFiles()
        }
        if len(write_ids) > WRITES_BEFORE_COMPACTION:
            committed = (
                rows
                if pending_version is None
                else rows.filter(F.col("version") < pending_version)
            )
            latest = top_k_per_group(
                committed, self.key, [F.desc("version")], 1, "_age"
            ).drop("_age")
            self._append(
                latest, OutputFolder(self.spark, self.path).new_run(_COMPACTION_MARKER)
            )

    def _append(self, df: DataFrame, target_dir: str) -> None:
        sorted_df = df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.key
        )
        sorted_df.write.mode("append").options(**_PARQUET_WRITE_OPTIONS).partitionBy(
            "bucket"
        ).parquet(target_dir)

    def _may_hold(self, among: DataFrame) -> Column:
        """Build a pushdown predicate that prunes partitions and pages containing none of the keys in ``among``.

        Uses an IN filter for up to ``MAX_LISTED_KEYS`` values of the first key column, and a min/max range beyond that.
        Timestamps and other types that may not round-trip through Python get partition pruning only.
        """
        first_key = F.col(self.key[0])
        keys = (
            among.select(first_key, self._bucket().alias("bucket")).dropna().distinct()
        )
        can_push_down = keys.dtypes[0][1] in ("int", "bigint", "string")
        if (
            can_push_down
            and len(key_rows := keys.limit(MAX_LISTED_KEYS + 1).collect())
            <= MAX_LISTED_KEYS
        ):
            max_list_size = max(
                int(
                    self.spark.conf.get("spark.sql.parquet.pushdown.inFilterThreshold")
                ),
                1,
            )
            key_filter = _build_in_filter(
                first_key, [key for key, _ in key_rows], max_list_size
            )
            return F.col("bucket").isin({bucket for _, bucket in key_rows}) & key_filter
        buckets, min_key, max_key = keys.agg(
            F.collect_set("bucket"), F.min(first_key), F.max(first_key)
        ).first()
        return F.col("bucket").isin(buckets) & (
            first_key.between(min_key, max_key) if can_push_down else True
        )

    def _current_folder(self) -> str:
        try:
            return OutputFolder(self.spark, self.path).latest(_COMPACTION_MARKER)
        except FileNotFoundError:
            return self.path

    def _scan(self) -> DataFrame:
        schema = f"{self.schema}, version long, bucket int"
        location = self._current_folder()
        file_system, hadoop_path = resolve_hadoop_path(self.spark, location)
        if not file_system.exists(hadoop_path):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(location)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(F.col(self.key[0]).cast("string")), F.lit(self.n_buckets))


def _build_in_filter(column: Column, values: list, max_list_size: int) -> Column:
    """Build a balanced OR tree of short IN lists. Parquet prunes pages by only the min and max of a longer list."""
    if len(values) <= max_list_size:
        return column.isin(values)
    middle = len(values) // 2
    return _build_in_filter(column, values[:middle], max_list_size) | _build_in_filter(
        column, values[middle:], max_list_size
    )
