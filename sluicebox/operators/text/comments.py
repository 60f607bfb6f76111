"""Tokenization and word counts for forum comments. Supports both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import count_equal
from sluicebox.functions.dates import from_epoch_seconds
from sluicebox.functions.text import split_alphanumeric_words


def tokenize_comments(comments: DataFrame) -> DataFrame:
    """Deduplicate redelivered comments and tokenize them into ``(comment_id, channel, words)``."""
    deduped_df = comments.select("comment_id", "channel", "body").distinct()
    return deduped_df.select(
        "comment_id", "channel", split_alphanumeric_words(F.col("body")).alias("words")
    )


def count_word_occurrences(comments: DataFrame, word: str) -> DataFrame:
    """Count ``word`` per row as ``(comment_id, channel, time, uses)``, keeping text out of shuffles and state."""
    return comments.select(
        "comment_id",
        "channel",
        from_epoch_seconds(F.col("created_utc")).alias("time"),
        count_equal(split_alphanumeric_words(F.col("body")), word.lower()).alias(
            "uses"
        ),
    )


def daily_usage(comments: DataFrame, word: str) -> DataFrame:
    """Count distinct comments, comments containing ``word`` and its occurrences per channel and UTC day."""
    return (
        count_word_occurrences(comments, word)
        .distinct()
        .groupBy("channel", F.col("time").cast("date").alias("created_date"))
        .agg(
            F.count("*").alias("n_comments"),
            F.count_if(F.col("uses") > 0).alias("n_with_word"),
            F.sum("uses").alias("occurrences"),
        )
    )
