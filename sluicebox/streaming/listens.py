"""Upsert a stream of listens into a stored table with one row per user and artist."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.recommend.listening import listen_edges
from sluicebox.sources.stored import MergeOnReadTable
from sluicebox.streaming.feed import StreamSource

log = logging.getLogger(__name__)

_MERGE_KEYS = ["user_id", "artist_id"]


def rejected_listens(source: StreamSource) -> MergeOnReadTable:
    """Return the table that counts listens rejected for a null weight, per batch, user and artist."""
    return source.table(
        "rejected_listens",
        "batch long, user_id long, artist_id long, n_rows long",
        ["batch", *_MERGE_KEYS],
    )


def upsert_listens(source: StreamSource, artists: DataFrame) -> DataFrame:
    """Upsert each user-artist pair's distinct weights, their sum and the artist name, and return the stored table.

    The table itself is the only state. A batch rewrites only the pairs that have a new weight, so the upsert is
    idempotent for redelivered rows and replayed batches.
    """
    schema = "user_id long, artist_id long, weights array<int>, plays long, artist_name string"
    table = source.table("listens", schema, _MERGE_KEYS, is_looked_up=True)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.compact(batch_id)
        rejected_groups = batch_df.filter("weight IS NULL").groupBy(
            F.lit(batch_id).cast("long").alias("batch"), *_MERGE_KEYS
        )
        rejected_listens(source).upsert(
            rejected_groups.agg(F.count("*").alias("n_rows")), batch_id
        )

        incoming_df = (
            listen_edges(batch_df)
            .groupBy(_MERGE_KEYS)
            .agg(F.collect_list("weight").alias("arrived"))
        )
        existing_df = table.read(among=incoming_df.select(_MERGE_KEYS)).select(
            *_MERGE_KEYS, F.col("weights").alias("known")
        )
        weights = F.sort_array(F.array_union("arrived", F.coalesce("known", "arrived")))
        changed_df = (
            incoming_df.join(existing_df, _MERGE_KEYS, "left")
            .withColumn("weights", weights)
            .filter("NOT weights <=> known")
        )
        plays = F.aggregate(
            "weights", F.lit(0).cast("long"), lambda total, weight: total + weight
        )
        table.upsert(
            changed_df.select(*_MERGE_KEYS, "weights", plays.alias("plays")).join(
                artists, "artist_id", "left"
            ),
            batch_id,
        )

    source.start("listens", source.rows("listens"), upsert_batch).awaitTermination()
    log.info(
        "%d listens rejected so far",
        rejected_listens(source).read().agg(F.sum("n_rows")).first()[0] or 0,
    )
    return table.read()
