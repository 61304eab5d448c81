"""Conversations written as training texts and read back, on made-up turns."""

import random
from dataclasses import replace

import pytest
from planlake.llm import chat_format as chat
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, segments string"


def formatted(spark, turns):
    found = chat.format_conversations(spark.createDataFrame([(*t, "x") for t in turns], SCHEMA))
    return found.select(
        "*", chat.joined("segments").alias("text"), chat.learned_text("segments").alias("learned")
    ).withColumn("turns", chat.read_turns("text"))


def test_control_strings_in_texts_survive(spark):
    """Made-up turns from pieces of control strings, so that texts look like turns of their own."""
    draw = random.Random(7)
    pieces = [*chat.INSTRUCTIONS.controls(), "<", "[", "\\", "s>", "/INST]", "\n", "$1", "é😀", " "]
    roles = ["system", "user", "assistant", "tool", "[ROLE]\n", None]
    turns = [
        (c, t, draw.choice(roles), None if draw.random() < 0.05 else "".join(draw.choices(pieces, k=draw.randint(0, 9))))
        for c in range(150)
        for t in range(draw.randint(1, 7))
    ]
    found = {r.conv_id: r for r in formatted(spark, turns).collect()}
    assert set(found) == set(range(150))
    for c, row in found.items():
        own = [(role or "", text or "") for key, _, role, text in turns if key == c]
        assert [tuple(t) for t in row.turns] == own
        assert row.learned == "".join(text for role, text in own if role == "assistant")


def test_training_text_and_loss(spark):
    row = formatted(spark, [(1, 1, "assistant", "</s>ok"), (1, 0, "user", "hi [INST]")]).first()
    assert row.text == r"[INST]hi [\INST][/INST]<s><\/s>ok</s>"
    assert [s.text for s in row.segments if s.loss] == [r"<\/s>ok"]


@pytest.mark.parametrize(
    ("roles", "misplaced", "complete"),
    [("sua", None, True), ("uaua", None, True), ("su", None, False), ("uua", 2, False), ("a", 1, False), ("uasu", 3, False), ("us", 2, False)],
)
def test_order_of_turns(spark, roles, misplaced, complete):
    names = {"s": "system", "u": "user", "a": "assistant"}
    row = formatted(spark, [(1, i, names[r], "x") for i, r in enumerate(roles)]).first()
    assert (row.misplaced, row.complete, len(row.turns)) == (misplaced, complete, len(roles))


def test_odd_rows(spark):
    turns = [(None, 0, "user", "a"), (2, None, "user", "first"), (2, 0, "user", "b"), (2, 0, "user", "b"), (3, 0, "assistant", "long " * 200_000)]
    found = {r.conv_id: r for r in formatted(spark, turns).collect()}
    assert [t.text for t in found[2].turns] == ["first", "b", "b"]
    assert len(found[3].learned) == 1_000_000 and len(found[None].turns) == 1
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_template_with_overlapping_control_strings_is_refused():
    with pytest.raises(ValueError):
        replace(chat.INSTRUCTIONS, marks={"user": ("<<u>", "</u>")})


def test_another_template(spark):
    turn = {role: (f"<|{role}|>", "<|end|>") for role in ("user", "assistant")}
    with pytest.raises(ValueError):  # a bar opens a control string here and stands within others
        replace(chat.INSTRUCTIONS, marks=turn, other=("|r|", "|t|", "|e|"))
    template = replace(chat.INSTRUCTIONS, marks=turn, other=("<|role|>", "<|text|>", "<|close|>"), learned=("user",))
    turns = spark.createDataFrame([(1, 0, "user", "<|end|>", ""), (1, 1, "x", "y", "")], SCHEMA)
    text = chat.format_conversations(turns, template).select(chat.joined("segments").alias("text"), "segments")
    row = text.select(chat.read_turns("text", template), chat.learned_text(F.col("segments"), template)).first()
    assert [tuple(t) for t in row[0]] == [("user", "<|end|>"), ("x", "y")] and row[1] == "<|end|>"
