"""Windowed message and word counts. State is evicted ``delay`` after a window ends, but late rows still count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.dates import week_end
from sluicebox.operators.graph.messages import valid_messages
from sluicebox.operators.text.comments import count_word_occurrences
from sluicebox.streaming.feed import StreamSource
from sluicebox.streaming.windows import TumblingWindows, maintain_windowed_sums

# Aligns weekly windows to Monday, since the Unix epoch (1970-01-01) is a Thursday.
MONDAY_OFFSET = "4 days"


def weekly_edge_counts(feed: StreamSource, delay: str = "7 days") -> DataFrame:
    """Incrementally count valid messages per week, sender and recipient, and return the stored counts."""
    edge_keys = ["from_id", "to_id"]
    events = valid_messages(feed.rows("message_log")).selectExpr(
        "sent_at AS time", *edge_keys, "1 AS n_messages"
    )
    counts = maintain_windowed_sums(
        feed,
        "weekly_edges",
        events,
        TumblingWindows("7 days", delay, MONDAY_OFFSET),
        edge_keys,
    )
    return counts.select(
        week_end(F.col("window_start")).alias("week_end"), *edge_keys, "n_messages"
    )


def word_by_day(
    feed: StreamSource, word: str = "best", delay: str = "2 days"
) -> DataFrame:
    """Incrementally count a word per day and channel, deduplicating comments, and return the stored counts."""
    measures = {
        "n_comments": F.lit(1),
        "n_with_word": F.col("uses") > 0,
        "occurrences": F.col("uses"),
    }
    events = (
        count_word_occurrences(feed.rows("forum_comments"), word)
        .withColumns(measures)
        .drop("uses")
    )
    counts = maintain_windowed_sums(
        feed,
        "word_by_day",
        events,
        TumblingWindows("1 day", delay),
        ["channel"],
        ["comment_id"],
    )
    return counts.select(
        "channel", F.col("window_start").cast("date").alias("created_date"), *measures
    )
