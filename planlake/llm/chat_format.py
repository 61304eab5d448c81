"""Write conversations as training texts by a declarative template, and read them back.

A template names the control strings around each role's turns, the roles whose
texts are to be learned, and a finite-state machine over roles that says which
order of turns is right.  The machine runs over every conversation; each turn
gives segments, and a segment's flag says whether the loss counts it.  Control
strings inside texts are escaped, so the turns can always be read back.
Everything runs as Spark's own expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENTS = "array<struct<text:string,loss:boolean>>"


@dataclass(frozen=True)
class Template:
    """How turns are written, which are learned, and in which order they may come.

    ``marks`` has the control strings before and after the text of a role.  A
    turn of any other role is written as other[0] role other[1] text other[2].
    ``moves`` maps (state, role) to the next state, from "start" on, and a
    conversation is complete if it ends in one of ``ends``.

    No control string may hold the first character of any again further on:
    then none can start within another, nor across the end of a text.
    """

    marks: dict[str, tuple[str, str]]
    other: tuple[str, str, str]
    learned: tuple[str, ...]
    moves: dict[tuple[str, str], str]
    ends: tuple[str, ...]

    def __post_init__(self):
        first = {c[0] for c in self.controls()}
        if any(first & set(c[1:]) for c in self.controls()):
            raise ValueError("a control string may not hold the first character of one further on")

    def controls(self) -> list[str]:
        return sorted({*self.other, *(mark for pair in self.marks.values() for mark in pair)})

    def escape(self, text: Column) -> Column:
        """text with a backslash more after the first character of each control string in it."""
        return F.regexp_replace(text, self._inside(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(r"\\"), "")

    def _inside(self, taken: str) -> str:
        return "|".join(rf"(?<={re.escape(c[0])}){taken}(?=\\*{re.escape(c[1:])})" for c in self.controls())


INSTRUCTIONS = Template(
    marks={"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
    learned=("assistant",),
    moves={
        ("start", "system"): "briefed",
        ("start", "user"): "asked",
        ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    },
    ends=("answered",),
)


def _checked(turns: Column, template: Template) -> Column:
    """The state after the last turn (null once a turn was out of order), and the number of the first such turn."""

    def step(seen: Column, turn: Column) -> Column:
        state = F.lit(None).cast("string")
        for (before, role), after in template.moves.items():
            state = F.when((seen["state"] == before) & (turn["role"] == role), after).otherwise(state)
        wrong = F.coalesce(seen["wrong"], F.when(state.isNull(), seen["n"] + 1))
        return F.struct(state.alias("state"), (seen["n"] + 1).alias("n"), wrong.alias("wrong"))

    start = F.struct(F.lit("start"), F.lit(0), F.lit(None)).cast("struct<state:string,n:int,wrong:int>")
    return F.aggregate(turns, start, step)


def _segments(turn: Column, template: Template) -> Column:
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    role, text, plain = turn["role"], template.escape(turn["text"]), F.lit(False)
    before, middle, after = (F.lit(mark) for mark in template.other)
    start, end = F.concat(before, template.escape(role), middle), after
    for name, marks in template.marks.items():
        start = F.when(role == name, marks[0]).otherwise(start)
        end = F.when(role == name, marks[1]).otherwise(end)
    return F.array(segment(start, plain), segment(text, role.isin(*template.learned)), segment(end, plain))


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS, key: str = "conv_id") -> DataFrame:
    """Per conversation: its segments (text, loss), the first turn out of order, and whether it is complete.

    turns has one row per turn: key, turn, role and text; further columns are
    left out.  Turns come in the order of their numbers, a null number first,
    and turns of one number by role and text; repeated rows are turns of their
    own.  A null role or text is written as an empty one.  ``misplaced`` is the
    number, from 1, of the first turn that the template's order does not allow,
    else null; such conversations are written all the same.  Rows without a key
    form one conversation.  An empty table gives an empty result.

    A conversation is one training text, so its turns meet in one row.
    """
    none = F.lit("")
    turn = F.struct("turn", F.coalesce("role", none).alias("role"), F.coalesce("text", none).alias("text"))
    gathered = turns.groupBy(key).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    checked = gathered.withColumn("checked", _checked(F.col("turns"), template))
    return checked.select(
        key,
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).cast(SEGMENTS).alias("segments"),
        F.col("checked.wrong").alias("misplaced"),
        F.coalesce(F.col("checked.state").isin(*template.ends), F.lit(False)).alias("complete"),
    )


def joined(segments: str | Column) -> Column:
    """The training text: all segments one after another."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str | Column, template: Template = INSTRUCTIONS) -> Column:
    """The original text of all segments that the loss counts, nothing between them."""
    counted = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(counted, lambda s: template.unescape(s["text"])), "")


def read_turns(text: str | Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns (role, text) of a training text, as they were before formatting."""

    def any_of(patterns: Iterable[str]) -> str:
        return "(?s)" + "|".join(patterns)

    first, middle, last = map(re.escape, template.other)
    pairs = [(re.escape(a), re.escape(b)) for a, b in template.marks.values()]
    written = F.regexp_extract_all(text, F.lit(any_of(f"{a}.*?{b}" for a, b in [*pairs, (first, last)])), F.lit(0))

    def turn(whole: Column) -> Column:
        role = template.unescape(F.regexp_extract(whole, f"(?s)^{first}(.*?){middle}", 1))
        starts = [f"^{a}" for a, _ in pairs] + [f"^{first}.*?{middle}"]
        ends = [f"{b}\\z" for _, b in pairs] + [f"{last}\\z"]
        for name, (start, _) in template.marks.items():
            role = F.when(whole.startswith(start), name).otherwise(role)
        content = F.regexp_replace(F.regexp_replace(whole, any_of(starts), ""), any_of(ends), "")
        return F.struct(role.alias("role"), template.unescape(content).alias("text"))

    return F.transform(written, turn)
