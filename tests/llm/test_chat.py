"""Tests for chat formatting. All turns are synthetic, and many mimic the template's delimiters."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.support import make_df, with_conflicting_columns
from tweetloom.llm.chat import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
    unescape,
)
from tweetloom.llm.tables import SCHEMAS

TURNS_SCHEMA = SCHEMAS["conversations"]
CHAT_ML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")


def test_formats_example_conversation(spark):
    turns = [(1, 1, "assistant", r"é</turn>\### "), (1, 0, "user", "😀?")]
    (row,) = format_conversations(make_df(spark, turns, TURNS_SCHEMA)).collect()
    assert (
        row.text
        == "### user: 😀?</turn>\n" + r"### assistant: é<\/turn>\\#\## </turn>" + "\n"
    )
    assert (row.part, row.n_turns, row.loss_spans) == (1, 2, [(35, 51)])


@pytest.mark.parametrize("template", [ChatTemplate(), CHAT_ML])
def test_adversarial_turns_round_trip(spark, strained, template):
    rng = random.Random(1)
    fragments = [
        *vars(template).values(),
        *"\\#<|: \né😀\0",
        "</turn",
        "im_end|>",
        "assistant",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (
            min(rng.randrange(60), 30),
            i,
            rng.choice(["assistant", random_text()]),
            random_text(),
        )
        for i in range(1500)
    ]
    formatted = format_conversations(
        make_df(spark, turns, TURNS_SCHEMA), template, max_turns=50
    )
    parsed_turns = defaultdict(list)
    loss_texts = defaultdict(list)
    for part in sorted(formatted.collect()):
        assert part.n_turns == part.text.count(template.closing) <= 50
        assert part.n_turns == part.text.count(template.opening)
        parsed_turns[part.conv_id] += template.parse(part.text)
        loss_texts[part.conv_id] += (
            unescape(part.text[start:end]) for start, end in part.loss_spans
        )
    digests = digest_conversations(formatted, template).collect()
    assert len(digests) == 31
    for digest in digests:
        expected = [turn[2:] for turn in turns if turn[0] == digest.conv_id]
        responses = [text for role, text in expected if role == "assistant"]
        assert (parsed_turns[digest.conv_id], loss_texts[digest.conv_id]) == (
            expected,
            responses,
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in expected)
        assert digest.turns_sha256 == sha256(transcript.encode()).hexdigest()
        assert digest.loss_sha256 == sha256("".join(responses).encode()).hexdigest()
        assert (digest.n_turns, digest.loss_chars) == (
            len(expected),
            len("".join(responses)),
        )


def test_digests_are_independent_of_part_boundaries_and_partitioning(spark):
    rows = [
        (size, i, "assistant", f"turn {i}") for size in range(1, 8) for i in range(size)
    ]
    turns = make_df(spark, rows, TURNS_SCHEMA)
    parts = format_conversations(turns, max_turns=3)
    digests = digest_conversations(
        with_conflicting_columns(parts.repartition(5))
    ).collect()
    assert sorted(row.n_turns for row in digests) == list(range(1, 8))
    assert sorted(digests) == sorted(
        digest_conversations(format_conversations(turns)).collect()
    )


def test_handles_edge_cases(spark):
    long_text = "\\é" * 1_000_000
    turns = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
    ]
    turns += [(None, 1, None, None)] * 2 + [
        (2, 0, "assistant", None),
        (2, 1, "assistant", long_text),
    ]
    formatted = format_conversations(
        with_conflicting_columns(make_df(spark, turns, TURNS_SCHEMA))
    ).collect()
    assert {row.conv_id: list(ChatTemplate().parse(row.text)) for row in formatted} == {
        None: [("user", "a"), ("user", "b"), ("", ""), ("", ""), ("user", "last")],
        2: [("assistant", ""), ("assistant", long_text)],
    }


def test_handles_empty_input(spark):
    assert (
        digest_conversations(
            format_conversations(make_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("closing", ["", "##", "\\end", "é"])
def test_rejects_ambiguous_delimiters(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)


def test_parse_rejects_truncated_text():
    with pytest.raises(ValueError, match="character 19"):
        list(ChatTemplate().parse("### user: a</turn>\n### user: b"))
