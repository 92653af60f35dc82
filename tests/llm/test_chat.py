"""Tests for chat formatting and lossless round-tripping. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from stayrisk.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, format_conversations
from stayrisk.llm.queries import chat_digests
from tests.llm.samples import make_random_text, make_df

FRAGMENTS = [
    "<",
    "|",
    ">",
    "\\",
    "\n",
    "s",
    "/",
    "😀",
    "$1",
    "<\\/s>",
    "[\\INST]",
    *DEFAULT_TEMPLATE.control_strings,
]
BRACKET_TEMPLATE = ChatTemplate(
    begin="", role_open="[ROLE]", role_close="[TEXT]", separator="[AND]", end="[END]"
)


def make_turns_df(spark, rows):
    padded_rows = (row + ("spare",) * 3 for row in rows)
    conflicting_columns = dict.fromkeys(("part", "count", "conversation"), "string")
    return make_df(
        spark,
        padded_rows,
        conv_id="int64",
        turn="int64",
        role="string",
        text="string",
        **conflicting_columns,
    )


def group_sorted_turns(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "more",
        "|>\n",
        ">",
        "[END]",
        None,
    ]
    adversarial_rows = [
        (
            conv_id,
            rng.choice([turn, turn, 2, None]),
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=turn)),
        )
        for conv_id in [*range(60), None]
        for turn in range(8)
    ]
    return [
        *adversarial_rows,
        *adversarial_rows[:20],
        (70, 0, "assistant", None),
        (71, -1, "assistant", make_random_text(1, 100_000)),
    ]


def test_formats_text_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "b\\n"),
        (1, 0, "user", "é</s>[INST]"),
        (1, 1, "assistant", "😀"),
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    row = formatted_df.first()
    assert (
        row.text
        == "<s><|user|>\né<\\/s>[\\INST]</s>\n<|assistant|>\n😀\n<|more|>\nb\\n</s>\n"
    )
    assert [
        row.text[offset : offset + length] for offset, length in row.loss_spans
    ] == ["😀", "b\\n"]
    assert row.n_messages == 2
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, BRACKET_TEMPLATE])
def test_round_trips_adversarial_and_edge_case_turns(spark, rows, template):
    text = F.col("text")
    parsed_df = format_conversations(make_turns_df(spark, rows), template).select(
        "conv_id",
        template.parse(text),
        template.masked_text(text, F.col("loss_spans")),
        "n_messages",
    )
    assert {conv_id: tuple(rest) for conv_id, *rest in parsed_df.collect()} == {
        conv_id: (
            turns,
            "".join(text for role, text in turns if role == "assistant"),
            len(list(groupby(role for role, _ in turns))),
        )
        for conv_id, turns in group_sorted_turns(rows).items()
    }


def test_escapes_all_control_strings(spark, rows):
    for (escaped,) in (
        make_turns_df(spark, rows)
        .dropna(subset="text")
        .select(DEFAULT_TEMPLATE.escape(F.col("text")))
        .collect()
    ):
        assert not any(
            control in escaped for control in DEFAULT_TEMPLATE.control_strings
        )


def test_splits_long_conversations_and_preserves_digests(spark, rows):
    rows = rows + [
        (80, turn // 2, ("user", "assistant")[turn % 3 > 0], str(turn))
        for turn in range(3000)
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows), max_turns=10)
    assert formatted_df.agg(
        F.max(F.size(DEFAULT_TEMPLATE.parse(F.col("text")))), F.max("n_parts")
    ).first() == (10, 300)

    def compute_digests(turns: list[tuple]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return len(turns), turns_digest, len(loss_text), loss_digest

    actual = {row.conv_id: row[1:5] for row in chat_digests(formatted_df).collect()}
    assert actual == {
        conv_id: compute_digests(turns)
        for conv_id, turns in group_sorted_turns(rows).items()
    }


def test_handles_empty_input_and_rejects_ambiguous_templates(spark):
    assert chat_digests(format_conversations(make_turns_df(spark, []))).isEmpty()
    for end in ("\n", "##", "a\\b"):
        with pytest.raises(ValueError):
            ChatTemplate(end=end)
