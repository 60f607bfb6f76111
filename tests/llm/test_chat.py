"""Tests for chat event compaction and rendering. All conversations are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from sluicebox.llm import chat, jobs
from tests.llm.corpora import make_test_df, table
from tests.support import get_executed_plan

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_compaction_applies_deltas_edits_regenerations_and_deletes_in_order(spark):
    events = [
        (1, 0, 1, "message", "user", "What is 2+3?"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "Five"),
        (1, 0, 4, "edit", None, "What is 2+2?"),
        (1, 1, 5, "regenerate", None, ""),
        (1, 1, 6, "delta", None, "Fo"),
        (1, 1, 6, "delta", None, "Fo"),
        (1, 1, 10, "delta", None, "ur"),
        (1, 1, 11, "rating", None, "good"),
        (1, 1, 12, None, None, "lost"),
        (1, 2, 13, "message", "user", "Oops"),
        (1, 2, 14, "delete", None, None),
        (1, 2, 15, "delta", None, "late"),
        (1, 3, 16, "delete", "user", None),
        (1, 3, 17, "edit", None, "Back"),
        (None, None, 1, "delta", None, "c"),
        (None, None, None, "delta", None, "b"),
        (None, None, None, "message", None, "a"),
    ]
    compacted = chat.compact_events(
        make_test_df(spark, random.Random(0).sample(events, len(events)), EVENT_SCHEMA)
    )
    expected = [
        (1, 0, "user", "What is 2+2?"),
        (1, 1, "assistant", "Four"),
        (1, 3, "user", "Back"),
    ]
    assert sorted(map(tuple, compacted.collect()), key=repr) == [
        *expected,
        (None, None, "", "abc"),
    ]


def test_template_delimits_turns_and_loss_mask_covers_assistant_text(spark):
    turns = make_test_df(
        spark, [(1, 1, "assistant", "é</s>"), (1, 0, "user", "a<b")], TURN_SCHEMA
    )
    row = chat.render_conversations(turns).first()
    assert (
        row.formatted
        == r"<|start|>user<|message|>a<b<|end|><|start|>assistant<|message|>é<\/s><|end|>"
    )
    ((start, length, byte_start, byte_length),) = row.loss_spans
    assert (
        row.formatted[start:][:length]
        == row.formatted.encode()[byte_start:][:byte_length].decode()
        == r"é<\/s>"
    )


def test_escaping_prevents_control_token_injection(spark):
    template = chat.ChatTemplate()
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[\\\\$\n\U0001f600",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 9)) for n in range(600)] + [
        "long " * 200_000
    ]
    roles = rng.choices(["assistant", "user", "<|message|>\n", ""], k=len(texts))
    turns = [(i % 5, i, role, text) for i, (role, text) in enumerate(zip(roles, texts))]
    formatted = F.col("formatted")
    round_trip_cols = [
        chat.parse_turns(formatted),
        chat.extract_loss_text(formatted, F.col("loss_spans")),
    ]
    rendered = chat.render_conversations(
        make_test_df(spark, turns, TURN_SCHEMA), segment_bytes=2**22
    )
    rows = rendered.select("conv_id", formatted, *round_trip_cols).collect()
    assert len(rows) == 5
    for conv_id, text, parsed_turns, loss_text in rows:
        expected_turns = [turn[2:] for turn in turns if turn[0] == conv_id]
        assert list(map(tuple, parsed_turns)) == expected_turns
        assert loss_text == "".join(
            content for role, content in expected_turns if role == "assistant"
        )
        assert [text.count(control) for control in template.controls] == [
            len(expected_turns)
        ] * 3 + [0] * len(template.reserved)


def test_preserves_null_and_duplicate_turns(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "x"),
        (1, 1, "assistant", "x"),
    ]
    events = chat.turns_to_events(
        make_test_df(spark, [*rows, (1, None, None, None)], TURN_SCHEMA)
    )
    key_cols = ("turn", "part")
    rendered = chat.format_event_log(events, key_cols)
    audited = chat.audit_conversations(rendered)
    digests = [
        hashlib.sha256(text).hexdigest()
        for text in (b"\n\nuser\na\nuser\nb\n" + b"assistant\nx\n" * 2, b"xx")
    ]
    assert audited.first()[:5] == (1, 5, digests[0], 2, digests[1])
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(audited))
    assert get_executed_plan(rendered).count("Exchange") == 1


def test_job_preserves_all_turns(spark, dirty_dir):
    turns_pdf = table(dirty_dir, "conversations").fillna({"role": "", "text": ""})
    conversations = turns_pdf.sort_values(
        ["turn", "role", "text"], na_position="first"
    ).groupby("conv_id")
    parsed = jobs.formatted_conversations(spark, dirty_dir).select(
        "conv_id", chat.parse_turns(F.col("formatted"))
    )
    actual = {conv_id: list(map(tuple, turns)) for conv_id, turns in parsed.collect()}
    assert actual == {
        conv_id: list(zip(group.role, group.text)) for conv_id, group in conversations
    }


def test_long_conversation_is_split_into_segments_losslessly(spark):
    turns = make_test_df(
        spark,
        [(1, turn, "assistant", f"{turn!s:36}") for turn in [None, *range(-2, 600)]],
        TURN_SCHEMA,
    )
    segmented = chat.render_conversations(
        turns, segment_bytes=256 * (36 + chat.ROW_BYTES)
    )
    unsegmented = chat.render_conversations(turns)
    rows = sorted(segmented.collect())
    assert [len(row.loss_spans) for row in rows] == [256, 256, 91]
    assert "".join(row.formatted for row in rows) == unsegmented.first().formatted
    assert (
        chat.audit_conversations(segmented).collect()
        == chat.audit_conversations(unsegmented).collect()
    )


def test_sparse_turn_numbers_do_not_split_conversation(spark):
    turns = [(1, 1000 * i, ("user", "assistant")[i % 2], "short") for i in range(4)]
    turns += [(None, i, "user", "long" * 100) for i in range(9)]
    rendered = chat.render_conversations(
        make_test_df(spark, turns, TURN_SCHEMA), segment_bytes=1000
    )
    assert dict(rendered.groupBy("conv_id").count().collect()) == {1: 1, None: 4}


def test_compaction_matches_sequential_replay_on_random_events(spark):
    rng, messages = random.Random(2), {}
    kinds = [*chat.EVENT_KINDS, "delta", "delta", "rating"]
    roles = [None, None, "user", "assistant"]
    events = [
        (i % 40, rng.randrange(4), i, rng.choice(kinds), rng.choice(roles), f"<{i}>")
        for i in range(900)
    ]
    for *key, _, kind, role, text in events:
        if kind in chat.EVENT_KINDS:
            prev_role, prev_text, is_deleted = messages.get(tuple(key), ("", "", False))
            state = (
                (prev_text + text, is_deleted)
                if kind == "delta"
                else (text, kind == "delete")
            )
            messages[tuple(key)] = (role or prev_role, *state)
    compacted = chat.compact_events(
        make_test_df(
            spark,
            rng.sample(events + events[::7], len(events + events[::7])),
            EVENT_SCHEMA,
        )
    )
    expected = [
        (*key, role, text)
        for key, (role, text, is_deleted) in messages.items()
        if not is_deleted
    ]
    assert sorted(map(tuple, compacted.collect())) == sorted(expected)


def test_handles_empty_input_and_rejects_unsafe_templates(spark):
    assert chat.render_conversations(
        chat.compact_events(make_test_df(spark, [], EVENT_SCHEMA))
    ).isEmpty()
    with pytest.raises(ValueError, match="control strings"):
        chat.ChatTemplate(end="\n")
