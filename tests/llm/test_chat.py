"""Round-trip tests for chat formatting on synthetic conversations."""

import hashlib
import random
from unittest.mock import patch

import pytest

from starsift.llm import chat
from starsift.llm.chat import ChatTemplate, format_conversations, audit_conversations
from starsift.llm.tables import TABLE_SCHEMAS
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_conversations_df(spark, rows):
    return table(spark, TABLE_SCHEMAS["conversations"], rows)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_segments_follow_template_with_loss_on_assistant_turns_only(spark):
    rows = [(1, 7, "assistant", "4<|im_end|>\\"), (1, 3, "user", "2+2?")]
    assert collect_sorted_rows(
        format_conversations(make_conversations_df(spark, rows)),
        "segment_no",
        "text",
        "loss",
    ) == [
        (0, "<|im_start|>user\n", False),
        (1, "2+2?", False),
        (2, "<|im_end|>\n", False),
        (3, "<|im_start|>assistant\n", False),
        (4, "4<\\|im_end|>\\\\", True),
        (5, "<|im_end|>\n", False),
    ]
    with_turn_end_loss = format_conversations(
        make_conversations_df(spark, rows), ChatTemplate(train_on_turn_end=True)
    )
    assert collect_sorted_rows(with_turn_end_loss.filter("loss"), "segment_no") == [
        (4,),
        (5,),
    ]


@pytest.mark.parametrize("chunk_turns", [1, 2, 1024])
def test_flags_each_role_order_violation(spark, chunk_turns):
    conversations = [
        ["system", "user", "assistant", "tool", "tool", "assistant"],
        ["assistant", "user", "assistant"],
        ["user", "user", "assistant", "user"],
        ["user", None, "assistant"],
    ]
    rows = [
        (conv_id, turn, role, "x")
        for conv_id, roles in enumerate(conversations)
        for turn, role in enumerate(roles)
    ]
    segments = format_conversations(
        make_conversations_df(spark, rows), chunk_turns=chunk_turns
    )
    violations = segments.filter("kind = 'content' AND violation IS NOT NULL")
    assert collect_sorted_rows(violations, "conv_id", "turn_no", "violation") == [
        (1, 0, "bad_first_role"),
        (2, 1, "bad_transition"),
        (2, 3, "bad_last_role"),
        (3, 1, "bad_transition"),
        (3, 2, "bad_transition"),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[$", "##")])
def test_arbitrary_text_round_trips(spark, template):
    rng = random.Random(1)
    markers = [template.turn_start, template.turn_end]
    fragments = [
        *markers,
        *(marker[:-1] for marker in markers),
        "\\",
        "\n",
        "\r",
        "$1",
        "😡",
        ">",
        "ok",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (rng.choice(["assistant", "user", generate_text()]), generate_text())
            for _ in range(length)
        ]
        for conv_id, length in enumerate([5000, *range(1, 30)])
    }
    rows = [
        (conv_id, i - 9, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), digest(full_text), len(loss_text), digest(loss_text))
        )
    result = audit_conversations(
        format_conversations(make_conversations_df(spark, rows), template), template
    )
    assert collect_sorted_rows(result.drop("formatted_chars", "valid")) == expected


def test_null_and_duplicate_turns_are_chunked_in_order(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "tool"]
    rows = [
        (conv_id, turn, rng.choice(roles), rng.choice(["same", str(rng.random())]))
        for conv_id in (None, 1)
        for turn in [*range(9), *[4, None] * 400]
    ]
    rows += [(2, 0, "user", "again")] * 400
    single_window_rows = collect_sorted_rows(
        format_conversations(make_conversations_df(spark, rows))
    )

    with patch.object(chat, "_chunk_borders", wraps=chat._chunk_borders) as borders_spy:
        segments = format_conversations(
            make_conversations_df(spark, rows), chunk_turns=3
        )
    assert (
        borders_spy.call_args.args[0]
        .groupBy(chat._CHUNK_KEY)
        .count()
        .filter("count > 3")
        .isEmpty()
    )
    assert collect_sorted_rows(segments) == single_window_rows

    sorted_turns = sorted(
        (turn is None, turn, role, text)
        for conv_id, turn, role, text in rows
        if conv_id == 1
    )
    content = segments.filter("conv_id = 1 AND kind = 'content'")
    assert collect_sorted_rows(content, "turn_no", "role", "text") == [
        (turn_no, *turn[2:]) for turn_no, turn in enumerate(sorted_turns)
    ]


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", None),
    ]
    rows += [(None, 0, None, "twice")] * 2
    result = audit_conversations(
        format_conversations(
            with_conflicting_columns(
                make_conversations_df(spark, rows), "loss", "chunk"
            )
        )
    )
    assert collect_sorted_rows(
        result, "conv_id", "turns_sha256", "loss_chars", "valid"
    ) == [
        (None, digest("\ntwice\n" * 2), 0, False),
        (
            1,
            digest(f"user\n\nuser\nb\nassistant\n{long_text}\n"),
            len(long_text),
            False,
        ),
    ]
    assert audit_conversations(
        format_conversations(make_conversations_df(spark, []))
    ).isEmpty()
