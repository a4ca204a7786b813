"""Tests for reducing chat event logs to turns and rendering them. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covermill.llm.chat import (
    ChatTemplate,
    audit_transcripts,
    events_from_turns,
    format_chats,
)
from covermill.llm.tables import read_corpus
from covermill.operators.reshape import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same, data_folder, get_final_plan, collect_sorted_rows

TEMPLATE = ChatTemplate()
EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<",
    "|",
    ">",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<|",
    "|>",
    "\\",
    "\n",
    "a",
    "😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def get_final_messages(spark, events, **options):
    """Return one conversation's final turns from unordered (turn, seq, kind, role, text) events."""
    shuffled = random.Random(1).sample([(1, *event) for event in events], len(events))
    parts = (
        format_chats(create_literal_df(spark, shuffled, EVENTS_SCHEMA), **options)
        .orderBy("part")
        .collect()
    )
    return list(TEMPLATE.parse("".join(part.text for part in parts)))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT), max_size=4
    )
)
def test_template_round_trips_arbitrary_content(messages):
    transcript, spans = TEMPLATE.render(messages, ["assistant"])
    assert list(TEMPLATE.parse(transcript)) == messages
    loss_texts = [TEMPLATE.unescape(transcript[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in messages if role == "assistant"]
    for _, text in messages:
        assert not any(
            control_token in TEMPLATE.escape(text)
            for control_token in TEMPLATE.controls
        )


@pytest.mark.parametrize("marker", ["#", "\n\n", "##", "a\\b"])
def test_rejects_ambiguous_template(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)


def test_applies_deltas_edits_and_regenerations_idempotently(spark):
    events = [
        (0, 1, "message", "user", "Helo"),
        (0, 2, "edit", None, "Hello"),
        (1, 3, "message", "assistant", "Go"),
        (1, 4, "delta", None, " away"),
        (1, 5, "regenerate", None, None),
        (1, 6, "delta", None, "Good"),
        (1, 7, "delta", None, " day"),
        (1, 8, "rating", None, "5 stars"),
        (2, 9, "message", "user", "Oops"),
        (2, 10, "delete", None, None),
        (3, 11, "delta", "user", "Bye"),
    ]
    expected = [("user", "Hello"), ("assistant", "Good day"), ("user", "Bye")]
    assert get_final_messages(spark, events + events) == expected


@pytest.mark.parametrize("turns_per_part", [1, 2, 1024])
def test_edit_discards_subsequent_turns(spark, turns_per_part):
    events = [
        (0, 1, "message", "user", "first question"),
        (1, 2, "message", "assistant", "first answer"),
        (2, 3, "message", "user", "follow-up"),
        (3, 4, "message", "assistant", "more"),
        (0, 5, "edit", None, "second question"),
        (3, 6, "delta", None, " and late"),
        (1, 7, "message", "assistant", "second answer"),
    ]
    actual = get_final_messages(spark, events, turns_per_part=turns_per_part)
    assert actual == [("user", "second question"), ("assistant", "second answer")]


def test_edge_case_turns_round_trip(spark):
    long_text = "é</s>\\" * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", long_text),
        (1, 1, "assistant", long_text),
        (1, -5, None, None),
        (None, 0, "user", ""),
    ]
    turns = with_conflicting_columns(
        create_literal_df(spark, rows, TURNS_SCHEMA), "seq", "kind", "part"
    )
    audit = audit_transcripts(
        format_chats(with_conflicting_columns(events_from_turns(turns), "part"))
    )
    full_text = (
        "\n\nuser\na\nuser\nb\n" + 2 * f"assistant\n{long_text}\n" + "assistant\nlast\n"
    )
    assert {row[0]: row[1:5] for row in audit.collect()} == {
        1: (
            6,
            sha256(full_text),
            2 * len(long_text) + 4,
            sha256(2 * long_text + "last"),
        ),
        None: (1, sha256("user\n\n"), 0, sha256("")),
    }


def test_splits_large_conversation_into_parts(spark):
    turns = spark.range(5000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    parts = format_chats(events_from_turns(turns))
    assert collect_sorted_rows(parts, "n_turns") == [(904,), *[(1024,)] * 4]
    expected = sha256("".join(map(str, range(5000))))
    assert collect_sorted_rows(audit_transcripts(parts), "n_turns", "loss_sha256") == [
        (5000, expected)
    ]


@pytest.mark.parametrize("turn", ["NULL", "7"])
def test_splits_large_conversation_with_null_or_tied_turns(spark, turn):
    turns = spark.range(5000).selectExpr(
        "1 AS conv_id",
        f"{turn} AS turn",
        "'assistant' AS role",
        "string(id % 3) AS text",
    )
    parts = format_chats(events_from_turns(turns))
    assert collect_sorted_rows(parts, "n_turns") == [(904,), *[(1024,)] * 4]
    expected = sha256("".join(sorted(str(number % 3) for number in range(5000))))
    assert collect_sorted_rows(audit_transcripts(parts), "n_turns", "loss_sha256") == [
        (5000, expected)
    ]


def test_part_size_does_not_affect_result_with_many_events_per_turn(spark):
    rng = random.Random(2)
    kinds = ["message"] * 20 + ["delta"] * 9 + ["delete"]
    events = [
        (
            rng.choice([0, 1, 2, 9, None]),
            rng.choice([None, seq, seq]),
            rng.choice(kinds),
            "user",
        )
        for seq in rng.choices(range(200), k=200)
    ]
    events = [
        (*event, str(n)) for n, event in enumerate([*events, (1, 60, "edit", None)])
    ] * 2
    assert get_final_messages(spark, events, turns_per_part=3) == get_final_messages(
        spark, events
    )


def test_sample_round_trips_with_single_pass_over_events(spark):
    turns = read_corpus(spark, data_folder("sf0.01"), "conversations")
    expected = []
    for conv_id, rows in groupby(sorted(turns.collect()), itemgetter(0)):
        messages = [(row.role, row.text) for row in rows]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(full_text),
                len(loss_text),
                sha256(loss_text),
            )
        )
    audit = audit_transcripts(format_chats(events_from_turns(turns)))
    assert_same(audit.drop("formatted_chars"), expected)
    assert len(re.findall(r"MapInArrow run\([^)]*kind", get_final_plan(audit))) == 1


def test_empty_log_returns_no_rows(spark):
    assert (
        audit_transcripts(
            format_chats(create_literal_df(spark, [], EVENTS_SCHEMA))
        ).collect()
        == []
    )
