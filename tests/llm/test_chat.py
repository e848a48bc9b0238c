"""Tests for chat formatting. All conversations are synthetic."""

from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from tabseries.llm import chat
from tests.llm.brute_force import sha256
from tests.llm.samples import read_rows
from tests.support import assert_rows, get_physical_plan, count_shuffles

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

_PARTS = [
    *chat.CONTROL_STRINGS,
    "\\",
    "[",
    "<",
    "/s>",
    "INST]",
    "\n",
    "😀",
    "$0",
    "\ufeff",
    "a",
]
_STRING_STRATEGY = st.lists(st.sampled_from(_PARTS), max_size=6).map("".join)
_TEXT_STRATEGY = st.none() | _STRING_STRATEGY
_NUMBER_STRATEGY = st.none() | st.integers(0, 4)
_ROWS_STRATEGY = st.lists(
    st.tuples(
        _NUMBER_STRATEGY,
        _NUMBER_STRATEGY,
        st.sampled_from(list(chat.ROLE_START_TAGS)) | _TEXT_STRATEGY,
        _TEXT_STRATEGY,
    )
)


def conversations(rows):
    sortable_rows = [
        (c is None, c or 0, t is None, t or 0, r or "", x or "") for c, t, r, x in rows
    ]
    for (is_null, conv_id), turns in groupby(
        sorted(sortable_rows), key=lambda row: row[:2]
    ):
        yield None if is_null else conv_id, [turn[4:] for turn in turns]


def escape_control_strings(text):
    text = text.replace("\\", "\\\\")
    for control in chat.CONTROL_STRINGS:
        text = text.replace(control, f"{control[0]}\\{control[1:]}")
    return text


def reference_format_chat(turns):
    text, spans = "<s>", []
    for role, role_turns in groupby(turns, key=lambda turn: turn[0]):
        text += chat.ROLE_START_TAGS.get(
            role, f"[ROLE]{escape_control_strings(role)}[TEXT]"
        )
        for i, (_, content) in enumerate(role_turns):
            text += "[MORE]" * (i > 0) + escape_control_strings(content)
            spans += [(len(text) - len(escape_control_strings(content)), len(text))] * (
                role == "assistant"
            )
        text += chat.ROLE_END_TAGS.get(role, "[/ROLE]")
    return text, spans


def digests(rows):
    for conv_id, turns in conversations(rows):
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        n_chars = len(reference_format_chat(turns)[0])
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        ), n_chars


def test_template_merges_same_role_turns_and_marks_assistant_loss_spans(table):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "</s>"),
        ("tool", "42"),
        ("assistant", "😀"),
        ("assistant", "Bye"),
    ]
    rows = [(1, 10 * i, *turn, "extra") for i, turn in enumerate(turns)][::-1]
    formatted_df = chat.format_conversations(
        table(f"{TURNS_SCHEMA}, part string", rows)
    )
    assert count_shuffles(formatted_df) == 1 and "Python" not in get_physical_plan(
        formatted_df
    )
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<s>[SYS]Be brief.[/SYS][INST]Hi[MORE]<\\/s>[/INST][ROLE]tool[TEXT]42[/ROLE]"
        "[ANSWER]😀[MORE]Bye</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["😀", "Bye"]


@given(rows=_ROWS_STRATEGY)
def test_arbitrary_turns_round_trip(table, rows):
    formatted_df = chat.format_conversations(table(TURNS_SCHEMA, rows))
    parsed_rows = formatted_df.select(
        "conv_id", chat.parse_turns(col("formatted"))
    ).collect()
    assert {c: list(map(tuple, turns)) for c, turns in parsed_rows} == dict(
        conversations(rows)
    )
    assert_rows(chat.audit_conversations(formatted_df), digests(rows))


@given(texts=st.lists(_STRING_STRATEGY, min_size=20, max_size=60))
def test_escaped_text_contains_no_control_strings(table, texts):
    rows = table("text string", zip(texts)).select(chat.escape(col("text"))).collect()
    assert not any(
        control in row[0] for row in rows for control in chat.CONTROL_STRINGS
    )


@pytest.mark.parametrize("hot", [7, None])
def test_splits_conversation_exceeding_max_turns(at_both_sizes, table, hot):
    rows = [
        (hot, i // 40, ["user", "assistant"][i % 3 > 0], f"t{i % 50}")
        for i in range(95)
    ]
    rows += [(1, 0, "user", "x" * 200_000), (1, 1, "assistant", None)]
    parts_df = chat.format_conversations(table(TURNS_SCHEMA, rows), max_turns=20)
    sizes_df = parts_df.select(
        "conv_id", "part", "n_parts", size(chat._parse_part_turns())
    )
    assert_rows(
        sizes_df, [(1, 0, 1, 2), *((hot, i, 5, 20) for i in range(4)), (hot, 4, 5, 15)]
    )
    assert_rows(chat.audit_conversations(parts_df), digests(rows))


@pytest.mark.parametrize("max_turns", [1, 7, chat.MAX_TURNS])
def test_joined_text_and_loss_spans_are_independent_of_max_turns(table, max_turns):
    roles = ["user", "assistant", "assistant", "[TEXT]", None, None, "system"]
    rows = [(1, i, roles[i * i % 11 % 7], _PARTS[i % len(_PARTS)]) for i in range(99)]
    rows += [(2, i, "assistant", "a") for i in range(chat.MAX_TURNS + 2)]
    parts_df = chat.format_conversations(table(TURNS_SCHEMA, rows), max_turns)
    joined_rows = chat.join_parts(parts_df).collect()
    actual = {
        conv_id: (text, list(map(tuple, spans))) for conv_id, text, spans in joined_rows
    }
    assert actual == {
        conv_id: reference_format_chat(turns) for conv_id, turns in conversations(rows)
    }
    assert_rows(chat.audit_conversations(parts_df), digests(rows))


def test_sample_conversations_round_trip(spark, medium_dir):
    turns_df = spark.read.parquet(f"{medium_dir}/conversations.parquet")
    audit_df = chat.audit_conversations(chat.format_conversations(turns_df))
    rows = read_rows(medium_dir, "conversations", "conv_id", "turn", "role", "text")
    assert_rows(audit_df, digests(rows))
