"""Build a temporal graph from a message log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.dates import timestamp_literal, week_end

# Time range covered by the log. Timestamps outside it come from misconfigured clocks.
VALID_FROM = "1998-01-01 00:00:00"
VALID_UNTIL = "2002-06-21 19:40:19"


def valid_messages(
    message_log: DataFrame, start: str = VALID_FROM, end: str = VALID_UNTIL
) -> DataFrame:
    """Return ``(sent_at, from_id, to_id)`` for messages sent in ``[start, end)``, excluding self-addressed ones."""
    in_period = (F.col("sent_at") >= timestamp_literal(start)) & (
        F.col("sent_at") < timestamp_literal(end)
    )
    return message_log.filter(in_period & (F.col("from_id") != F.col("to_id"))).select(
        "sent_at", "from_id", "to_id"
    )


def person_names(message_log: DataFrame) -> DataFrame:
    """Return ``(person_id, name)`` with each person's lexicographically smallest sender or recipient name."""
    participants = [
        F.struct(
            F.col(f"{side}_id").alias("person_id"), F.col(f"{side}_name").alias("name")
        )
        for side in ("from", "to")
    ]
    return (
        message_log.select(F.inline(F.array(*participants)))
        .distinct()
        .groupBy("person_id")
        .agg(F.min("name").alias("name"))
    )


def message_participants(messages: DataFrame) -> DataFrame:
    """Unpivot each message into a sender row and a recipient row: ``(sent_at, person_id, other_id, is_sender)``."""
    return messages.selectExpr(
        "sent_at",
        "stack(2, from_id, to_id, true, to_id, from_id, false) (person_id, other_id, is_sender)",
    )


def weekly_counts(messages: DataFrame) -> DataFrame:
    """Compute ``n_messages`` per week (Monday to Sunday), sender and recipient. Supports streaming DataFrames."""
    grouped = messages.groupBy(
        week_end(F.col("sent_at")).alias("week_end"), "from_id", "to_id"
    )
    return grouped.agg(F.count("*").alias("n_messages"))
