"""From the event log of a chat service to training text with a loss mask. Built-in expressions only.

An event is ``(conv_id, turn, seq, kind, role, text)``. ``turn`` names the message that it acts on, ``seq`` orders the
events, and ``kind`` is one of:

- ``message`` or ``edit``: the message now has this text;
- ``regenerate``: the answer so far is thrown away and starts again from this text, which is usually empty;
- ``delta``: this text is streamed onto the end of the message;
- ``delete``: the message is gone, until one of the first three kinds brings it back.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.llm.columns import array_sum, let, sanitize_text
from sluicebox.llm.corpus import prepare_lookup
from sluicebox.operators.ordering import running_sums
from sluicebox.runtime import materialize

EVENT_KINDS = ("message", "edit", "regenerate", "delete", "delta")
SEGMENT_KEY = ("conv_id", "segment")
SEGMENT_BYTES = 2**20

# What a row is taken to weigh beside its text.
ROW_BYTES = 64


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, the role, ``middle``, the text and ``end``.

    These three and the ``reserved`` strings, which tokenizers commonly read as control tokens, cannot be forged
    from inside a text: there, each gets a backslash after its first character, and one more if it had some already.
    All other text stays as it is.
    """

    start: str = "<|start|>"
    middle: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        bracketed = all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", control)
            for control in self.controls
        )
        if not bracketed or len({self.start, self.middle, self.end}) < 3:
            raise ValueError(
                "control strings must be distinct names in angle or square brackets"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that are escaped."""
        return (self.start, self.middle, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """A text that holds no control string."""
        return F.regexp_replace(text, self._opening(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """The exact inverse of :meth:`escape`."""
        return F.regexp_replace(text, self._opening() + r"\\", "$1")

    def _opening(self) -> str:
        return (
            "("
            + "|".join(
                rf"\{control[0]}(?=\\*+\Q{control[1:]}\E)" for control in self.controls
            )
            + ")"
        )


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Finished ``(conv_id, turn, role, text)`` rows as one event each.

    Rows that share a turn stay separate messages, told apart by ``part``.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    return rows.withColumns(
        {
            "part": F.monotonically_increasing_id(),
            "seq": F.lit(0),
            "kind": F.lit("message"),
        }
    )


def format_event_log(
    events: DataFrame,
    message_key: Sequence[str] = ("turn",),
    segment_bytes: int = SEGMENT_BYTES,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """:func:`fold_events` and then :func:`render`, with a single shuffle of the log's texts."""
    return _render_segments(
        _compact_events(_partition_by_segment(events, segment_bytes), message_key),
        template,
        loss_roles,
    )


def compact_events(
    events: DataFrame, message_key: Sequence[str] = ("turn",)
) -> DataFrame:
    """The final ``(conv_id, *message_key, role, text)`` of every message that is not deleted.

    The log is partitioned by conversation, a very long one by stretches of turns. Only the events since a message's
    last restart are gathered, so a group is as large as its final text.

    An event that was delivered twice counts once, and one of a null or unknown kind not at all. Null ids and turns
    are values like others. A null ``seq`` comes first; ties go by the order of ``EVENT_KINDS``, then by text and role.
    The role is the last one given, or empty. Extra columns are ignored, and no rows give no rows.
    """
    return _compact_events(
        _partition_by_segment(events, SEGMENT_BYTES), message_key
    ).drop("segment")


def render_conversations(
    messages: DataFrame,
    segment_bytes: int = SEGMENT_BYTES,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """``(conv_id, segment, formatted, loss_spans)``: the training text, and where those of ``loss_roles`` lie in it.

    A conversation is one row, however its turns are numbered, unless it is larger than ``segment_bytes``. Then it is
    cut between turns into segments of about that size, so that no task or row has to hold it whole; its text is that of
    its segments in order. A span has ``start`` (from 0) and ``length`` in code points, and the same in UTF-8 bytes.

    A null role or text is empty, a null turn comes first, and messages of one turn go by role and text. Extra
    columns are ignored, and no rows give no rows.
    """
    return _render_segments(
        _partition_by_segment(messages, segment_bytes), template, loss_roles
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``(role, text)`` turns that a formatted text was made from."""

    def turn(halves: Column) -> Column:
        role = F.substr(halves[0], F.lit(len(template.start) + 1))
        return F.struct(
            template.unescape(role).alias("role"),
            template.unescape(halves[1]).alias("text"),
        )

    written = F.filter(
        F.split(formatted, rf"\Q{template.end}\E"), lambda part: part != ""
    )
    return F.transform(
        written, lambda part: let(F.split(part, rf"\Q{template.middle}\E"), turn)
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All text that the loss is taken on, unescaped, with nothing between the spans."""

    def cut(data: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.substring(data, span["byte_start"] + 1, span["byte_length"]),
        )
        return F.concat_ws(
            "", F.transform(parts, lambda part: template.unescape(part.cast("string")))
        )

    return let(formatted.cast("binary"), cut)


def audit_conversations(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Counts and SHA-256 digests read back from rendered conversations, to compare them with their source.

    ``turns_sha256`` covers role, newline, text and newline of each turn; ``loss_sha256`` the text under the mask.
    Segments are read back where they lie. But a digest cannot be computed in parts, so for a conversation of several
    segments this check, unlike the formatting, gathers the text into one value.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part = F.struct(
        "segment",
        F.size("turns").alias("n_turns"),
        F.concat_ws("", lines).alias("lines"),
        extract_loss_text(formatted, F.col("loss_spans"), template).alias("loss_text"),
        F.length(formatted).alias("n_chars"),
    )
    long = prepare_lookup(rendered.filter("segment > 0").select("conv_id").distinct())
    alone, divided = (
        rendered.join(long.toDF("long_id"), F.expr("conv_id <=> long_id"), how)
        .withColumn("turns", parse_turns(formatted, template))
        .select("conv_id", part.alias("part"))
        for how in ("left_anti", "left_semi")
    )
    gathered = divided.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts")
    )
    all_lines, all_loss_text = (
        F.concat_ws("", f"parts.{name}") for name in ("lines", "loss_text")
    )
    return gathered.union(alone.select("conv_id", F.array("part"))).select(
        "conv_id",
        array_sum(F.col("parts.n_turns"), "long").alias("n_turns"),
        F.sha2(all_lines, 256).alias("turns_sha256"),
        F.length(all_loss_text).cast("long").alias("loss_chars"),
        F.sha2(all_loss_text, 256).alias("loss_sha256"),
        array_sum(F.col("parts.n_chars"), "long").alias("formatted_chars"),
    )


def _partition_by_segment(rows: DataFrame, segment_bytes: int) -> DataFrame:
    """Partition by conversation and ``segment``. Only the turns of oversized conversations are ranked."""
    sized = rows.select(
        "conv_id",
        "turn",
        (F.zeroifnull(F.octet_length("text")) + ROW_BYTES).alias("size"),
    )
    totals = sized.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum("size").alias("total")
    )
    if (
        long := prepare_lookup(totals.filter(F.col("total") > segment_bytes))
    ).isEmpty():
        return rows.withColumn("segment", F.lit(0).cast("long")).repartition("conv_id")
    turns = (
        sized.join(long, F.expr("conv_id <=> long_id"))
        .groupBy("conv_id", "turn")
        .agg(F.sum("size").alias("size"))
    )
    placed = running_sums(materialize(turns), ["turn"], ["conv_id"], upto=F.col("size"))
    later = placed.selectExpr(
        "struct(conv_id, turn) AS place",
        f"(upto - size) div {segment_bytes} AS segment",
    )
    keyed = rows.drop("segment").withColumn("place", F.struct("conv_id", "turn"))
    found = keyed.join(
        prepare_lookup(later.filter("segment > 0")), "place", "left"
    ).fillna(0, "segment")
    return found.repartition(*SEGMENT_KEY)


def _compact_events(events: DataFrame, message_key: Sequence[str]) -> DataFrame:
    message = [*SEGMENT_KEY, *message_key]
    precedence = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    step = F.struct("seq", precedence, sanitize_text().alias("text"), "role")
    log = events.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        *message, "kind", step.alias("step")
    )

    in_order = Window.partitionBy(*message).orderBy("step")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_restart = F.col("kind") != "delta"
    replayed = log.withColumns(
        {
            "is_new": ~F.lag("step").over(in_order).eqNullSafe(F.col("step")),
            "is_current": F.count_if(is_restart).over(in_order)
            == F.count_if(is_restart).over(whole),
            "is_deleted": F.last(F.when(is_restart, F.col("kind")), True)
            .over(whole)
            .eqNullSafe("delete"),
            "role": sanitize_text(F.last("step.role", True).over(whole)),
        }
    )
    current = replayed.filter("is_new AND is_current AND NOT is_deleted")
    text = F.concat_ws("", F.sort_array(F.collect_list("step"))["text"])
    return current.groupBy(*message, "role").agg(text.alias("text"))


def _render_segments(
    messages: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    role = F.col("role")
    head = F.col("head")
    body = F.col("body")
    turns = messages.select(
        *SEGMENT_KEY,
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    opening = F.concat(
        F.lit(template.start), template.escape(role), F.lit(template.middle)
    )
    escaped = turns.withColumns(
        {"head": opening, "body": template.escape(F.col("text"))}
    )
    written = F.concat(head, body, F.lit(template.end))

    in_order = Window.partitionBy(*SEGMENT_KEY).orderBy("turn", "role", "text")
    span = []
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    for prefix, size in (("", F.length), ("byte_", F.octet_length)):
        start = F.coalesce(F.sum(size(written)).over(before), F.lit(0)) + size(head)
        span += [
            start.cast("int").alias(f"{prefix}start"),
            size(body).alias(f"{prefix}length"),
        ]
    piece = F.struct(
        F.struct(*span).alias("span"),
        role.isin(*loss_roles).alias("in_loss"),
        written.alias("written"),
    )
    placed = escaped.select(*SEGMENT_KEY, piece.alias("piece"))
    gathered = placed.groupBy(*SEGMENT_KEY).agg(
        F.sort_array(F.collect_list("piece")).alias("pieces")
    )
    return gathered.select(
        *SEGMENT_KEY,
        F.concat_ws("", "pieces.written").alias("formatted"),
        F.filter("pieces", lambda own: own["in_loss"])["span"].alias("loss_spans"),
    )
