"""Folding event logs and rendering them. All conversations are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from txrisk.llm import chat

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_replay(events: list[tuple]) -> list[tuple]:
    messages = {}
    for *key, _, kind, role, text in sorted(set(events), key=lambda event: event[3]):
        is_visible, current_role, current_text = messages.get(
            tuple(key), (True, "", "")
        )
        if kind != "delta":
            is_visible, current_text = kind != "delete", ""
        messages[tuple(key)] = (
            is_visible,
            role or current_role,
            current_text + (text or ""),
        )
    return [
        (*key, role, text)
        for key, (is_visible, role, text) in messages.items()
        if is_visible
    ]


def reference_digests(turns: list[tuple[str, str]]) -> tuple:
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        digest("".join(f"{role}\n{text}\n" for role, text in turns)),
        len(assistant_text),
        digest(assistant_text),
    )


def test_final_messages_match_sequential_replay(spark):
    rng, events = random.Random(1), []
    for key in [
        (conv_id, turn, message_id)
        for conv_id in (1, None)
        for turn in (None, -1, 0, 700)
        for message_id in (0, 1, None)
    ]:
        for seq in rng.sample(range(6000), rng.randrange(1, 40)):
            kind = rng.choices(chat.EVENT_KINDS, (1, 1, 1, 20, 1))[0]
            events.append(
                (
                    *key,
                    seq,
                    kind,
                    rng.choice([None] * 9 + ["user", "tool"]),
                    rng.choice([None, f"{seq} "]),
                )
            )
    long_message_events = [
        (2, 0, 0, seq, "delta", "assistant", f"{seq},") for seq in range(5000)
    ]
    ignored_events = [
        (1, 0, 0, 9999, kind, "user", "noise") for kind in (None, "typing")
    ]
    event_log = [*events, *events[::3], *long_message_events, *ignored_events]
    rng.shuffle(event_log)
    messages_df = chat.resolve_final_messages(
        spark.createDataFrame(event_log, EVENT_SCHEMA).withColumns(
            {"part": lit(5), "log": lit(5)}
        )
    )
    assert_rows_equal(
        messages_df.drop("part"), reference_replay(events + long_message_events)
    )


def test_breaks_sequence_ties_by_kind_and_text(spark):
    events = [
        (1, "delta", "c"),
        (1, "delta", "b"),
        (1, "edit", "a"),
        (1, "message", "x"),
        (None, "delete", None),
    ]
    event_log = [(1, 0, 0, seq, kind, "user", text) for seq, kind, text in events]
    assert collect_tuples(
        chat.resolve_final_messages(
            spark.createDataFrame(event_log, EVENT_SCHEMA)
        ).select("text")
    ) == [("abc",)]


@pytest.mark.parametrize(
    ("learn_turn_end", "learned"),
    [(False, "😀 <\\|im_end|>"), (True, "😀 <\\|im_end|><|im_end|>")],
)
def test_renders_chat_template_with_loss_spans(spark, learn_turn_end, learned):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "😀 <|im_end|>"), (1, 0, "user", "a\\b")], TURN_SCHEMA
    )
    (row,) = collect_dicts(
        chat.format_conversations(
            chat.events_from_turns(turns_df), learn_turn_end=learn_turn_end
        )
    )
    assert (
        row["text"]
        == "<|im_start|>user\na\\b<|im_end|>\n<|im_start|>assistant\n😀 <\\|im_end|><|im_end|>\n"
    )
    assert [
        row["text"][span["start"] :][: span["length"]] for span in row["loss_spans"]
    ] == [learned]


def test_arbitrary_texts_and_roles_round_trip_across_parts(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
        "é😀",
        " ",
        "%",
        "+",
        "$1",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (rng.choice(["assistant", generate_text()]), generate_text())
            for _ in range(1 + conv_id)
        ]
        for conv_id in range(40)
    }
    conversations[40] = [("assistant", "<" + "\\" * 300_000 + "|")]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    formatted_df = chat.format_conversations(
        chat.events_from_turns(spark.createDataFrame(rows, TURN_SCHEMA)),
        turns_per_part=4,
    )
    expected = [
        (conv_id, *reference_digests(turns)) for conv_id, turns in conversations.items()
    ]
    assert_rows_equal(
        chat.compute_conversation_digests(formatted_df).drop("formatted_chars"),
        expected,
    )


def test_keeps_turns_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, "user", "last"),
        (0, "user", "b"),
        (0, "user", "b"),
        (0, "assistant", None),
        (-3, None, "first"),
    ]
    turns_df = spark.createDataFrame(
        [(None, *row) for row in rows], TURN_SCHEMA
    ).withColumn("kind", lit("delete"))
    expected = [
        ("", "first"),
        ("assistant", ""),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    digests_df = chat.compute_conversation_digests(
        chat.format_conversations(chat.events_from_turns(turns_df))
    )
    assert collect_tuples(digests_df.drop("formatted_chars")) == [
        (None, *reference_digests(expected))
    ]


def test_formatting_uses_a_single_shuffle(spark, capsys):
    chat.format_conversations(spark.createDataFrame([], EVENT_SCHEMA)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
