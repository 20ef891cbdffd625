"""Tests for chat formatting. All chat turns and templates here are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.llm.chat_digests import digest_chats
from featureworks.llm.chat_format import format_chats, render_incrementally
from featureworks.llm.chat_templates import parse_tagged, tagged_template, unescape
from featureworks.llm.queries import SCHEMAS
from featureworks.sources.storage import create_small_df
from tests.support import assert_same_rows

TEXT = st.lists(
    st.sampled_from([*"ab\\lg<>\n🌙", "</turn>\n", "<turn user>\n"]), max_size=8
).map("".join)
TURNS = [
    ("user", "Hi"),
    ("assistant", "[hmm]Hello"),
    ("user", " Why? "),
    ("assistant", "[well]Because"),
]


def get_loss_span_texts(example):
    return [
        example["formatted"][span["text_start"] : span["text_end"]]
        for span in example["spans"]
        if span["loss"]
    ]


@given(
    st.lists(
        st.tuples(st.sampled_from(["user", "assistant"]) | TEXT, TEXT),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, max_examples=300)
def test_conversation_round_trips_and_spans_cover_text(turns):
    (example,) = render_incrementally(turns, tagged_template, ["assistant"])
    assert parse_tagged(example["formatted"]) == turns
    span_texts = [
        example["formatted"][span["start"] : span["end"]] for span in example["spans"]
    ]
    assert span_texts == [tagged_template([turn]) for turn in turns]
    assert list(map(unescape, get_loss_span_texts(example))) == [
        text for role, text in turns if role == "assistant"
    ]


def test_end_marker_and_trimming_do_not_count_as_history_rewrites():
    def template(turns):
        return (
            "BEGIN "
            + " | ".join(f"{role}: {text.strip()}" for role, text in turns)
            + " END"
        )

    (example,) = render_incrementally(TURNS, template, ["user"])
    assert get_loss_span_texts(example) == ["Hi", "Why?"]


def test_detects_template_that_strips_earlier_reasoning(spark):
    def template(turns):
        history = [(role, re.sub(r"\[.*\]", "", text)) for role, text in turns[:-1]]
        return "".join(f"{role}: {text}\n" for role, text in [*history, turns[-1]])

    rows = [(1, n, *turn) for n, turn in enumerate(TURNS)] + [(2, 0, *TURNS[1])]
    examples = sorted(
        format_chats(
            create_small_df(spark, rows, SCHEMAS["conversations"]), template
        ).collect()
    )
    summary = [
        (
            example.conv_id,
            example.version,
            example.rewrites_history,
            get_loss_span_texts(example),
        )
        for example in examples
    ]
    assert summary == [
        (1, 0, True, ["[hmm]Hello"]),
        (1, 1, True, ["[well]Because"]),
        (2, 0, False, ["[hmm]Hello"]),
    ]


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_edge_case_digests_are_independent_of_part_size(spark, turns_per_part):
    long_text = "é<" * 100_000
    rows = [
        (None, "user", "last"),
        *[(5, "assistant", long_text)] * 2,
        (-1, None, None),
        (0, "user", "b"),
        (0, "user", "a"),
    ]
    turns = create_small_df(
        spark, ((None, *row) for row in rows), SCHEMAS["conversations"]
    ).selectExpr("*", "1 AS part")
    transcript = f"\n\nuser\na\nuser\nb\nassistant\n{long_text}\nassistant\n{long_text}\nuser\nlast\n"
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, 2 * long_text)
    )
    digests = digest_chats(format_chats(turns, turns_per_part=turns_per_part))
    assert_same_rows(
        digests.drop("formatted_chars"),
        [(None, 6, transcript_digest, 2 * len(long_text), loss_digest)],
    )


def test_turn_number_gaps_do_not_split_conversation(spark):
    rows = [
        (1, turn_number, *turn)
        for turn_number, turn in zip([-5, 1_000, 1_700_000_000, None], TURNS)
    ]
    (example,) = format_chats(
        create_small_df(spark, reversed(rows), SCHEMAS["conversations"])
    ).collect()
    assert (example.part, example.in_parts, example.formatted) == (
        0,
        False,
        tagged_template(TURNS),
    )


def test_part_size_is_bounded_when_all_turn_numbers_tie(spark, many_partitions):
    tied_turns = [("user", f"{n // 3:02}") for n in range(45)]
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, turn_number in ((1, 7), (None, None))
        for turn in reversed(tied_turns)
    ]
    rows += [(2, 0, *turn) for turn in tied_turns[:10]]
    examples = format_chats(
        create_small_df(spark, rows, SCHEMAS["conversations"]), turns_per_part=10
    )
    split_rows = [
        (conv_id, n, True, tagged_template(tied_turns[10 * n : 10 * n + 10]))
        for conv_id in (1, None)
        for n in range(5)
    ]
    unsplit_row = (2, 0, False, tagged_template(tied_turns[:10]))
    assert_same_rows(
        examples.select("conv_id", "part", "in_parts", "formatted"),
        [*split_rows, unsplit_row],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_chats(
            format_chats(create_small_df(spark, [], SCHEMAS["conversations"]))
        ).collect()
        == []
    )


def test_parse_tagged_rejects_malformed_text():
    with pytest.raises(ValueError, match="no output of the tagged template"):
        parse_tagged("<turn user>\na<b</turn>\n")
