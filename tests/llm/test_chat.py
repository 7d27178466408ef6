"""Tests for chat formatting and parsing. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from foldwise.llm.chat import ChatTemplate, format_chats, audit_formatted_chats
from foldwise.workspace import create_small_df
from tests.llm.support import collect_by_id, documents, with_conflicting_columns
from tests.support import get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_minimal_escaping_per_turn(spark):
    rows = [
        (1, 2, "assistant", "&#60;s> & é"),
        (1, 0, "user", "a < b & [c]"),
        (1, 1, "assistant", "</s> & [INST]"),
    ]
    (chat,) = format_chats(create_small_df(spark, rows, TURNS_SCHEMA)).collect()
    answers = ["&#60;/s> & &#91;INST]", "&#38;#60;s> &#38; é"]
    assert chat.formatted == "<s>user<|sep|>a < b & [c]</s>" + "".join(
        f"<s>assistant<|sep|>{a}</s>" for a in answers
    )
    assert [
        chat.formatted.encode()[start : start + size].decode()
        for start, size in chat.loss_spans
    ] == answers
    assert chat.n_escaped == 2


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    parts = [
        "<s>",
        "</s>",
        "<|sep|>",
        "[INST]",
        "[/INST]",
        "<",
        "/s>",
        "&",
        "#60;",
        "&#38;",
        "&#91;",
        "\n",
        "🙂",
        "\\",
    ]
    fields = [
        None,
        *("".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(300)),
    ]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, 0, 1, 2, 3]),
            rng.choice(["assistant", role]),
            text,
        )
        for role, text in zip(fields, reversed(fields))
    ]
    rows += [*rows[:9], (7, 9, "assistant", "long </s>" * 100_000)]
    audit_df = audit_formatted_chats(
        format_chats(
            with_conflicting_columns(
                create_small_df(spark, rows, TURNS_SCHEMA), "part", "safe", "end"
            )
        )
    )
    assert not any(
        operator in get_physical_plan(audit_df)
        for operator in ("Python", "Arrow", "Pandas")
    )
    actual = collect_by_id(audit_df, "conv_id")
    assert set(actual) == {row[0] for row in rows}
    for conv_id, chat in actual.items():
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assert chat[1:5] == (
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )


def test_parser_returns_null_for_malformed_input(spark):
    malformed = [
        "x<s>a<|sep|>b</s>",
        "<s>a<|sep|>b</s>x",
        "<s>a<|sep|>b",
        "<s>a</s>b<|sep|>",
        None,
    ]
    malformed.append("<s>a<|sep|>[INST]</s>")
    parsed = (
        documents(spark, malformed).select(ChatTemplate().parse(col("text"))).collect()
    )
    assert parsed == [(None,)] * len(malformed)


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns_df = create_small_df(
        spark, [(1, turn, "user", f"<|end|>{turn}") for turn in range(25)], TURNS_SCHEMA
    )
    template = ChatTemplate("<|start|>", "<|body|>", "<|end|>", reserved=())
    parts = (
        format_chats(turns_df, template, turns_per_part=10).orderBy("part").collect()
    )
    assert len(parts) == 3
    assert (
        "".join(part.formatted for part in parts)
        == format_chats(turns_df, template).first().formatted
    )


def test_handles_empty_input_and_rejects_ambiguous_markers(spark):
    assert (
        audit_formatted_chats(
            format_chats(create_small_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
    for marker in ("<<s>", "<s>x", "&start", "#start", ""):
        with pytest.raises(ValueError):
            ChatTemplate(role_end=marker)
