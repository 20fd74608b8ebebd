"""Tests for chat event replay and the reversible chat template. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import create_df, with_conflicting_columns
from tests.support import collect_rows
from wearline.llm.chat import format_chats, compute_transcript_digests
from wearline.llm.chat_template import (
    END,
    TEXT,
    TURN,
    parse_transcript,
    render_transcript,
    unescape,
)

EVENTS_SCHEMA = "conv_id long, turn long, message_id string, seq long, kind string, role string, text string"
FRAGMENTS = [TURN, TEXT, END, "\\", "<", "turn>", "/", "\n", "a", "😀"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT), max_size=5
    )
)
def test_render_and_parse_round_trip(messages):
    transcript, loss_spans = render_transcript(messages, ["assistant"])
    assert list(parse_transcript(transcript)) == messages
    assert [transcript.count(marker) for marker in (TURN, TEXT, END)] == [
        len(messages)
    ] * 3
    loss_texts = [unescape(transcript[start:end]) for start, end in loss_spans]
    assert loss_texts == [text for role, text in messages if role == "assistant"]


def test_parse_rejects_text_outside_turns():
    with pytest.raises(ValueError, match="character 0"):
        list(parse_transcript(f"stray{TURN}user{TEXT}hi{END}\n"))


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    event_log = [
        (0, "a", "message", "user", "Waht is 2+2?"),
        (1, "b", "message", "assistant", None),
        (1, "b", "delta", None, "Five"),
        (0, "a", "edit", None, "What is 2+2?"),
        (1, "b", "regenerate", None, ""),
        (1, "b", "delta", None, "Fo"),
        (2, "c", "message", "user", "oops"),
        (1, "b", "delta", None, "ur"),
        (1, "b", "delta", None, "!"),
        (1, "b", "delta", None, "!"),
        (2, "c", "delete", None, None),
        (2, "c", "delta", None, "too late"),
        (1, "b", "thumbs_up", "user", "ignored"),
    ]
    events = [
        (7, turn, message_id, seq, *rest)
        for seq, (turn, message_id, *rest) in enumerate(event_log)
    ] * 2
    random.Random(0).shuffle(events)
    ((_, part, is_complete, text, loss_spans),) = format_chats(
        with_conflicting_columns(create_df(spark, events, EVENTS_SCHEMA), "part")
    ).collect()
    assert (part, is_complete) == (0, True)
    assert (
        text
        == "<turn>user<text>What is 2+2?</turn>\n<turn>assistant<text>Four!!</turn>\n"
    )
    assert [text[start:end] for start, end in loss_spans] == ["Four!!"]
    part_rows = collect_rows(
        format_chats(create_df(spark, events, EVENTS_SCHEMA), part_bytes=1),
        "part",
        "text",
    )
    assert "".join(part_text for _, part_text in part_rows) == text


@pytest.mark.parametrize(
    "part_bytes, fewest_parts, most_parts", [(1, 20, 20), (200, 7, 14), (4 << 20, 1, 1)]
)
def test_digests_are_independent_of_part_size(
    spark, part_bytes, fewest_parts, most_parts
):
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (turn, ("user", "assistant")[turn % 2], f"\\ {END} é{turn}")
            for turn in range(20)
        ],
        2: [
            (None, None, None),
            (-1, "user", ""),
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "user", "a"),
        ],
        3: [(7, "assistant", "long " * 400_000)],
    }
    events, expected = [], []
    for conv_id, turns in conversations.items():
        events += [
            (conv_id, turn, str(9 - i), 0, "message", role, text)
            for i, (turn, role, text) in enumerate(turns)
        ]
        messages = [(role or "", text or "") for _, role, text in turns]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        serialised_turns = "".join(f"{role}\n{text}\n" for role, text in messages)
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialised_turns, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                turns_digest,
                len(loss_text),
                loss_digest,
                len(render_transcript(messages, ())[0]),
            )
        )
    parts_df = format_chats(
        create_df(spark, events, EVENTS_SCHEMA), part_bytes=part_bytes
    )
    assert fewest_parts <= parts_df.where("conv_id = 1").count() <= most_parts
    assert collect_rows(compute_transcript_digests(parts_df)) == expected


def test_skewed_conversation_and_turn_key_is_spread_across_partitions(spark):
    events_df = spark.range(30_000).selectExpr(
        *(f"if(id % 3 = 0, NULL, id) AS {name}" for name in ("conv_id", "turn")),
        *(
            "id AS message_id",
            "0 AS seq",
            "'message' AS kind",
            "'user' AS role",
            "'same' AS text",
        ),
    )
    parts_df = format_chats(events_df, part_bytes=20_000).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    hot_key_rows = parts_df.where("conv_id IS NULL").collect()
    assert (
        "".join(row.text for row in hot_key_rows)
        == render_transcript([("user", "same")] * 10_000, ())[0]
    )
    assert (
        max(len(row.text) for row in hot_key_rows) < 20_000
        and len({row.task for row in hot_key_rows}) > 4
    )


@pytest.mark.parametrize("part_bytes", [1, 4 << 20])
def test_transcript_is_empty_when_all_messages_are_deleted(spark, part_bytes):
    events_df = create_df(
        spark,
        [
            (1, 0, "a", 0, "message", "user", "oops"),
            (1, 0, "a", 1, "delete", None, None),
        ],
        EVENTS_SCHEMA,
    )
    assert collect_rows(
        format_chats(events_df, part_bytes=part_bytes), "conv_id", "text"
    ) == [(1, "")]


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_transcript_digests(
            format_chats(create_df(spark, [], EVENTS_SCHEMA))
        ).collect()
        == []
    )
