"""Repair conversations in which turns are missing, repeated, empty or broken off.

A repair edits the messages in order: keep one, give it another role, delete it,
or insert an empty one. The result must alternate between user and assistant,
perhaps after a system message. The cheapest repair is a shortest path through
the states of that pattern. A path's weight is one whole number: its high digits
are the cost, and below them every edit has a digit at a fixed place, first edit
first, with zeros after the last. So the least number is the cheapest repair
and, among equals, the one whose edits come first in the alphabet.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.shipping import map_batches

#: Digits of the edits, in alphabetical order of their initials.
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: Added where a message that was broken off stays.
TRUNCATED_COST = 3

_INITIALS = str.maketrans("1234", "DIKR")
_ROLES = {"u": "user", "a": "assistant"}
#: The state that each role's initial leads to. A conversation may end before its first message or after an assistant's.
_NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}
_FINAL = ("start", "assistant")
_VISIBLE = re.compile("[^\x20\x09-\x0D]")
#: The last visible character ends a sentence.
_ENDED = re.compile("[.!?][\x20\x09-\x0D]*\\Z")

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_MESSAGE = pa.struct([("role", pa.string()), ("text", pa.string())])
_REPAIRED = [*((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()), ("messages", pa.list_(_MESSAGE))]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with its cheapest repair.

    Messages are taken by turn, null turns first, and by role and text within a turn. A null role or text
    counts as one space. ``gaps`` counts turn numbers missing between the first and the last. Each
    message's first fault counts: ``blank`` without a visible character, ``duplicate`` where an earlier one
    has the same role and text, ``truncated`` where it doesn't end with ``.``, ``!`` or ``?``. ``illegal``
    counts neighbours whose roles can't follow each other. Blank and duplicate messages must go. ``cost``
    and ``audit`` (the edits' initials) are those of the repair, and ``messages`` is the conversation after it.
    A null ``conv_id`` is a conversation of its own. One task handles a conversation whole.
    """
    message = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    kind = turns.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), *_REPAIRED])
            yield pa.RecordBatch.from_pylist([{"conv_id": key.as_py(), **_repair(messages.as_py())} for key, messages in zip(*batch.columns)], schema)

    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return map_batches(whole, repair, f"conv_id {kind}, {counts}, audit string, messages array<struct<role: string, text: string>>")


@lru_cache(maxsize=100_000)
def cheapest_repair(marks: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair.

    ``marks`` has a character for each message: the role's initial, or ``x`` for a role that can't stay, in
    upper case if the message is truncated, and ``-`` for a message that must go.
    """
    width = 3 * (2 * len(marks) + 3)  # three bits an edit; no repair inserts more than one message next to another
    letters = (1 << width) - 1

    def before(edit: int, rest: int, extra: int = 0) -> int:
        cost, places = rest & ~letters, rest & letters
        return cost + ((COST[edit] + extra) << width) + (edit << (width - 3)) + (places >> 3)

    never = (8 * len(marks) + 100) << width
    least = {state: 0 if state in _FINAL else never for state in _NEXT}
    for mark in ["", *reversed(marks)]:
        if mark:
            extra = TRUNCATED_COST if mark.isupper() else 0
            after, least = least, {}
            for state, following in _NEXT.items():
                ways = [before(DELETE, after[state])]
                if mark != "-":
                    ways += [before(REROLE, after[following[role]], extra) for role in _ROLES if role in following]
                    if mark.lower() in following:
                        ways.append(before(KEEP, after[following[mark.lower()]], extra))
                least[state] = min(ways)
        for _ in _NEXT:  # messages inserted before this one
            least = {state: min(least[state], *(before(INSERT, least[following[role]]) for role in _ROLES if role in following))
                     for state, following in _NEXT.items()}
    best = least["start"]
    return best >> width, f"{best & letters:0{width // 3}o}".rstrip("0").translate(_INITIALS)


def _repair(messages: list[dict]) -> dict:
    """Faults of one conversation's messages, and the conversation after its cheapest repair."""
    counts, marks, seen = dict.fromkeys(_COUNTS, 0), "", set()
    for message in messages:
        said = message["role"], message["text"]
        visible = _VISIBLE.search(said[1])
        fault = "blank" if not visible else "duplicate" if said in seen else "truncated" if not _ENDED.search(said[1]) else None
        seen.add(said)
        if fault:
            counts[fault] += 1
        mark = said[0][:1] if said[0][:1] in ("s", "u", "a") else "x"
        marks += "-" if fault in ("blank", "duplicate") else mark.upper() if fault else mark
    initials = [message["role"][:1] for message in messages]
    counts["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = {message["turn"] for message in messages} - {None}
    if turns:
        counts["gaps"] = max(turns) - min(turns) + 1 - len(turns)
    counts["cost"], audit = cheapest_repair(marks)
    return {**counts, "audit": audit, "messages": _edited(messages, audit)}


def _edited(messages: list[dict], audit: str) -> list[dict]:
    """The messages after these edits, which leave no choice of roles."""
    rest, state, out = iter(messages), "start", []
    for edit in audit:
        message = {"text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        initial = message["role"][:1] if edit == "K" else next(r for r in _ROLES if r in _NEXT[state])
        out.append({"role": message["role"] if edit == "K" else _ROLES[initial], "text": message["text"]})
        state = _NEXT[state][initial]
    return out
