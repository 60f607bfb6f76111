"""Event-time windowed sums with bounded state and no loss of late data.

The watermark trails the latest event time by a delay. Spark keeps running totals for open windows, evicts windows
behind the watermark, and silently drops rows that arrive for them. Each micro-batch therefore also includes the raw
events. If Spark emits no new total for a group, its events were late and are stored as a correction to its last total.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.dates import epoch_seconds, from_epoch_seconds
from sluicebox.runtime import frees_scratch, materialize
from sluicebox.sources.stored import MergeOnReadTable
from sluicebox.streaming.feed import StreamSource

# Sentinel ``part`` value for a window's running total. Corrections use their batch ID instead.
ON_TIME = -1


@dataclass(frozen=True)
class TumblingWindows:
    """Tumbling windows of a fixed ``length``, aligned to the Unix epoch plus ``offset``, with a watermark ``delay``."""

    length: str
    delay: str
    offset: str = "0 days"

    def assign(self, events: DataFrame) -> DataFrame:
        """Replace the ``time`` column with each event's ``window``."""
        return events.withColumn(
            "window", F.window("time", self.length, startTime=self.offset)
        ).drop("time")


def maintain_windowed_sums(
    source: StreamSource,
    name: str,
    events: DataFrame,
    windows: TumblingWindows,
    key_cols: Sequence[str],
    dedup_cols: Sequence[str] = (),
) -> DataFrame:
    """Incrementally sum a stream per ``window_start`` and key into the stored table ``name``, and return the sums.

    Events must have a timezone-naive ``time`` and non-null ``key_cols``. If ``dedup_cols`` is given, events are
    deduplicated on those columns within each window. All other columns are summed as integers. Deduplication keys
    of closed windows are kept in a table, which a batch reads only if it has late rows.

    The watermark delay trades state size against the number of corrections, but never affects the sums. Neither does
    a bad timestamp far in the future, although it closes all windows and turns every later row into a correction.
    """
    group_cols = ["window_start", *key_cols]
    measures = [
        column
        for column in events.columns
        if column not in ("time", *key_cols, *dedup_cols)
    ]
    typed_events = events.withColumns(
        {column: F.col(column).cast("long") for column in measures}
    )
    typed_events = typed_events.withColumn(
        "time", F.timestamp_seconds(epoch_seconds(F.col("time")))
    )

    on_time_events = windows.assign(typed_events.withWatermark("time", windows.delay))
    if dedup_cols:
        on_time_events = on_time_events.dropDuplicates(["window", *dedup_cols])
    totals = on_time_events.groupBy("window", *key_cols).agg(
        *(F.sum(column).alias(column) for column in measures)
    )
    totals_and_events = _flatten_window(totals, is_total=True).unionByName(
        _flatten_window(windows.assign(typed_events), is_total=False), True
    )

    partial_sums_table = source.table(
        name,
        f"{_get_schema_ddl(totals_and_events.select(*group_cols, *measures))}, part long",
        [*group_cols, "part"],
    )
    dedup_key = ["window_start", *dedup_cols]
    dedup_table = source.table(
        f"{name}_seen",
        _get_schema_ddl(totals_and_events.select(dedup_key)),
        dedup_key,
        is_looked_up=True,
    )

    @frees_scratch
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if dedup_cols:
            batch_df = _deduplicate_late_events(
                materialize(batch_df), group_cols, dedup_table, batch_id
            )
        sums = [
            F.coalesce(
                F.max(F.when(F.col("is_total"), F.col(column))), F.sum(column)
            ).alias(column)
            for column in measures
        ]
        part = F.when(F.bool_or("is_total"), ON_TIME).otherwise(batch_id).cast("long")
        partial_sums_table.upsert(
            batch_df.groupBy(group_cols).agg(*sums, part.alias("part")), batch_id
        )

    source.start(name, totals_and_events, upsert_batch).awaitTermination()
    n_corrections = F.count_if(F.col("part") != ON_TIME).alias("n_corrections")
    return (
        partial_sums_table.read()
        .groupBy(group_cols)
        .agg(*(F.sum(column).alias(column) for column in measures), n_corrections)
    )


def _deduplicate_late_events(
    batch_df: DataFrame,
    group_cols: list[str],
    dedup_table: MergeOnReadTable,
    batch_id: int,
) -> DataFrame:
    """Return the batch's totals and previously unseen late events, recording all event keys in ``dedup_table``."""
    totals = batch_df.filter("is_total")
    events = batch_df.filter("NOT is_total").dropDuplicates(list(dedup_table.key))
    late_events = materialize(events.join(totals, group_cols, "left_anti"))
    if not late_events.isEmpty():
        seen_keys = dedup_table.history(late_events.select(*dedup_table.key)).filter(
            F.col("version") < batch_id
        )
        late_events = late_events.join(seen_keys, list(dedup_table.key), "left_anti")
    dedup_table.upsert(events.select(*dedup_table.key), batch_id)
    return totals.unionByName(late_events)


def _flatten_window(df: DataFrame, is_total: bool) -> DataFrame:
    window_start = from_epoch_seconds(F.unix_seconds("window.start"))
    return df.withColumns(
        {"window_start": window_start, "is_total": F.lit(is_total)}
    ).drop("window")


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
