"""Tests for chat event replay and formatting. All conversations are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallymill.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    format_conversations,
    render_messages,
    replay_events,
)
from tests.builders import collect_column, make_df
from tests.comparison import assert_same_rows
from tests.conditions import (
    get_max_partition_fraction,
    simulate_executor_loss,
    get_physical_plan,
)
from tests.llm import plain
from tests.llm.builders import EVENTS_SCHEMA, make_chat_events_df, with_clashing_columns

SPECIAL_FRAGMENTS = [
    "\\",
    "<",
    "turn>",
    "/turn>",
    "<turn>",
    "</turn>",
    "<|im_end|>",
    "\n",
    "\r",
    "😀",
    "$0",
    "a",
]
special_text_strategy = st.lists(st.sampled_from(SPECIAL_FRAGMENTS), max_size=6).map(
    "".join
)


def test_replay_applies_deltas_edits_and_regenerations():
    history = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", "W"),
        (1, "delta", None, "hat?"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, None),
        (1, "delta", None, "ha"),
        (1, "delta", None, "ha"),
        (1, "delta", None, "!"),
        (1, "thumbs_up", None, "not text"),
        (2, "message", "user", "oops"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
        (3, "delete", "user", None),
        (3, "edit", None, "back"),
    ]
    events = [
        (7, turn, 100 + turn, seq, *event) for seq, (turn, *event) in enumerate(history)
    ] * 2
    random.Random(0).shuffle(events)
    messages = replay_events(
        with_clashing_columns(make_df(events, EVENTS_SCHEMA))
    ).select("turn", "role", "text")
    assert_same_rows(
        messages, [(0, "user", "Hello"), (1, "assistant", "haha!"), (3, "user", "back")]
    )


def test_formatting_matches_reference_on_random_event_logs():
    rng = random.Random(1)
    kinds = [*EVENT_KINDS, *["delta"] * 5]
    roles = ["user", "assistant", None]
    histories = [
        [
            tuple(
                map(rng.choice, (range(12), kinds, roles, [*SPECIAL_FRAGMENTS, None]))
            )
            for _ in range(60)
        ]
        for _ in range(20)
    ]
    events = [
        (conv_id, turn, turn, seq, *event)
        for conv_id, history in enumerate(histories)
        for seq, (turn, *event) in enumerate(history)
    ]
    result_df = format_conversations(
        make_df(rng.sample(2 * events, 2 * len(events)), EVENTS_SCHEMA)
    ).orderBy("conv_id")
    assert result_df.select("formatted", "loss_mask").collect() == list(
        map(plain.formatted_chat, histories)
    )


def test_formats_conversation_with_expected_escaping_and_loss_mask():
    [row] = format_conversations(
        make_chat_events_df([("user", "😀</turn>"), ("assistant", "a\\b")])
    ).collect()
    assert (
        row.formatted
        == "<turn>user\n😀<\\/turn></turn>\n<turn>assistant\na\\\\b</turn>\n"
    )
    assert row.loss_mask == [(44, 4)]


def test_handles_nulls_and_ties_deterministically():
    events = [
        (None, None, None, None, "delta", None, "b"),
        (None, None, None, None, "message", None, "a"),
        (None, 0, 1, 1, "message", "user", "second"),
        (None, 0, 2, 1, "message", "user", "first"),
        (None, 0, 3, 1, None, "user", "skipped"),
    ]
    assert_same_rows(
        format_conversations(make_df(events, EVENTS_SCHEMA)).select(
            "part", "formatted"
        ),
        [
            (0, "<turn>user\nfirst</turn>\n<turn>user\nsecond</turn>\n"),
            (None, "<turn>\nab</turn>\n"),
        ],
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>")]
)
@given(
    turns=st.lists(
        st.tuples(st.just("assistant") | special_text_strategy, special_text_strategy),
        min_size=25,
        max_size=40,
    )
)
def test_format_and_parse_round_trip(template, turns):
    formatted = col("formatted")
    mask = col("loss_mask")
    formatted_df = format_conversations(make_chat_events_df(turns), template)
    parsed, masked = formatted_df.select(
        template.parse(formatted), template.masked_text(formatted, mask)
    ).first()
    assert parsed == turns
    assert masked == "".join(text for role, text in turns if role == "assistant")


def test_long_conversation_is_split_into_parts_losslessly():
    events_df = make_chat_events_df(
        [("user", "x" * 1_000_000), *[("assistant", str(turn)) for turn in range(99)]]
    )
    parts = collect_column(
        format_conversations(events_df, turns_per_part=8).orderBy("part"), "formatted"
    )
    assert len(parts) == 13 and ["".join(parts)] == collect_column(
        format_conversations(events_df), "formatted"
    )


@pytest.mark.parametrize(("conv_id", "turn"), [(None, None), (1, 3)])
def test_conversation_skewed_by_null_or_equal_turns_is_split_across_partitions(
    spark, as_if_large, conv_id, turn
):
    messages = [
        (["user", "assistant"][n % 2], "Same." if n % 3 else f"Line {n}.")
        for n in range(605)
    ]
    events = [
        (conv_id, turn, n, 0, "message", *message) for n, message in enumerate(messages)
    ]
    events_df = with_clashing_columns(
        make_df(
            [*events, *events, (2, 0, 0, 0, "message", "user", "Hi.")], EVENTS_SCHEMA
        )
    )
    pieces = format_conversations(events_df, messages_per_piece=10)
    simulate_executor_loss(spark)

    masked = ChatTemplate().masked_text(col("formatted"), col("loss_mask"))
    rows = pieces.withColumn("masked", masked).orderBy("piece").collect()
    skewed_rows = [row for row in rows if row.conv_id == conv_id]
    expected_turns = [
        f"<turn>{role}\n{text}</turn>\n" for role, text in sorted(messages)
    ]
    assert [row.formatted for row in skewed_rows] == [
        "".join(expected_turns[i : i + 10]) for i in range(0, 605, 10)
    ]
    assert "".join(row.masked for row in skewed_rows) == "".join(
        sorted(text for _, text in messages[1::2])
    )
    assert [row.formatted for row in rows if row.conv_id == 2] == [
        "<turn>user\nHi.</turn>\n"
    ]
    assert (
        get_max_partition_fraction(pieces) < 0.3
        and get_max_partition_fraction(replay_events(events_df)) < 0.3
    )
    assert "Python" not in get_physical_plan(
        pieces
    ) and "Arrow" not in get_physical_plan(pieces)


def test_formatting_matches_replay_then_render_at_piece_size_boundary():
    events_df = make_df(
        [
            (size, 0, n, 0, "message", "assistant", str(n))
            for size in (3, 4, 5)
            for n in range(size)
        ],
        EVENTS_SCHEMA,
    )
    pieces = sorted(format_conversations(events_df, messages_per_piece=4).collect())
    assert [(row.conv_id, row.piece) for row in pieces] == [
        (3, 0),
        (4, 0),
        (5, 0),
        (5, 1),
    ]
    assert pieces == sorted(
        render_messages(replay_events(events_df), messages_per_piece=4).collect()
    )
    with pytest.raises(ValueError):
        render_messages(replay_events(events_df), messages_per_piece=0)


def test_plan_has_one_shuffle_and_no_python_udfs():
    assert format_conversations(make_df([], EVENTS_SCHEMA)).collect() == []
    plan = (
        format_conversations(make_chat_events_df([("user", "a")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "markers", [("###", "<e>"), ("<", "[e]"), ("<a>", "<a>>"), ("<\\a>", "<b>")]
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
