"""Repair of conversations by the cheapest edits that give a legal order of roles.

A legal conversation is empty, or has an optional system turn and then pairs
of a user and an assistant turn. Each conversation is brought together and
sorted by turn, and its turns stream through a task twice: backwards as
narrow rows, to find the cost of the best edits from every state, and then
forwards with their texts, to make these edits. Between the two passes one
byte for each turn is kept, which moves to a scratch file of the task when a
conversation is very long.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Edits by their letter, and what they cost. Keeping or changing a truncated turn costs MEND more.
EDITS = "DIKR"  # delete, insert, keep, change role
DELETE, INSERT, CHANGE, MEND = 4, 3, 3, 3
#: Bytes of backpointers that a task keeps in memory.
IN_MEMORY = 1 << 20

# States between turns: nothing yet, after the system's turn, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = [_USER, _USER, _ASSISTANT, _USER]
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_AT_END = (0, 2 * INSERT, INSERT, 0)
# A turn's code: its role (system, user, assistant, other) times 4, plus its fault.
_FAULTS = ["", "blank", "duplicate", "truncated"]
_BLOCK = 1 << 16


@functools.cache
def _step(after: tuple[int, ...], code: int) -> tuple[int, tuple[int, ...], int]:
    """Best costs before a turn from those after it, by state: their least, the rest above it, and a byte with the edits."""
    role, fault = divmod(code, 4)
    options: list[dict[str, int]] = []
    for state in range(4):
        found = {"D": DELETE + after[state]}
        if _FAULTS[fault] not in ("blank", "duplicate"):
            mend = MEND if _FAULTS[fault] == "truncated" else 0
            found["R"] = CHANGE + mend + after[_NEXT[state]]
            if role == 0 and state == _START:
                found["K"] = mend + after[_SYSTEM]
            elif role == _NEXT[state] - 1:
                found["K"] = mend + after[_NEXT[state]]
        options.append(found)
    best = [min(found.values()) for found in options]
    for _ in range(3):  # inserted turns lead from state to state, three at most before one repeats
        best = [min(best[s], INSERT + best[_NEXT[s]]) for s in range(4)]
    edits = 0
    for state, found in enumerate(options):
        found["I"] = INSERT + best[_NEXT[state]]
        edits |= EDITS.index(min(e for e, cost in found.items() if cost == best[state])) << 2 * state
    least = min(best)
    return least, tuple(b - least for b in best), edits


class _Conversation:
    """One conversation on its way through a task."""

    def __init__(self, name: str | None):
        self.name = name
        self.sums = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.cost, self.after = 0, _AT_END
        self.pointers, self.unwritten, self.left = tempfile.SpooledTemporaryFile(IN_MEMORY), bytearray(), 0
        self.ready = bytearray()
        self.state = _START

    def read_back(self, code: int, gap: int, illegal: int) -> None:
        """Take in the turn before those read so far."""
        least, self.after, edits = _step(self.after, code)
        self.cost += least
        self.unwritten.append(edits)
        if len(self.unwritten) == _BLOCK:
            self._write()
        self.sums["gaps"] += gap
        self.sums["illegal"] += illegal
        if code % 4:
            self.sums[_FAULTS[code % 4]] += 1

    def _write(self) -> None:
        self.pointers.write(self.unwritten)
        self.left += len(self.unwritten)
        self.unwritten = bytearray()

    def _edits(self) -> int:
        """The edits of the next turn; the last byte written belongs to the first turn."""
        if not self.ready:
            if self.unwritten:
                self._write()
            start = max(0, self.left - _BLOCK)
            self.pointers.seek(start)
            self.ready, self.left = bytearray(self.pointers.read(self.left - start)), start
        return self.ready.pop()

    def edit(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """The edits up to and including that of the next turn: letter, role and text."""
        edits = self._edits()
        while (letter := EDITS[edits >> 2 * self.state & 3]) == "I":
            yield self._insert()
        if letter == "K":
            self.state = _SYSTEM if role[:1] == "s" else _NEXT[self.state]
        elif letter == "R":
            self.state = _NEXT[self.state]
            role = _ROLES[self.state]
        yield letter, role, text

    def _insert(self) -> tuple[str, str, str]:
        self.state = _NEXT[self.state]
        return "I", _ROLES[self.state], ""

    def finish(self) -> Iterator[tuple[str, str, str]]:
        """The edits after the last turn."""
        while _AT_END[self.state]:
            yield self._insert()
        self.pointers.close()


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[_Conversation, tuple[str, str, str] | None]]]:
    """For each batch the edits that it settles, by conversation; None ends a conversation."""
    now: _Conversation | None = None
    for batch in batches:
        found: list[tuple[_Conversation, tuple[str, str, str] | None]] = []
        for name, forward, code, gap, illegal, role, text in zip(*[batch[c].tolist() for c in batch.columns], strict=True):
            if now is None or name != now.name:
                if now:
                    found += [*((now, e) for e in now.finish()), (now, None)]
                now = _Conversation(name)
            if forward:
                found += [(now, e) for e in now.edit(role, text)]
            else:
                now.read_back(code, gap, illegal)
        yield found
    if now:
        yield [*((now, e) for e in now.finish()), (now, None)]


def _both_ways(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Each turn twice, in the order in which tasks read them: backwards without texts, then forwards."""
    text_or = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(conv_id).cast("string").alias("name"), F.col(turn).alias("turn"), text_or(role).alias("role"), text_or(text).alias("text")).repartition("name")
    # All windows and the last sort work on conversations that are together already.
    in_order = Window.partitionBy("name").orderBy(F.asc_nulls_first("turn"), "role", "text")
    pair = F.concat(F.substring(F.lag("role").over(in_order), 1, 1), F.substring("role", 1, 1))
    missing = F.try_subtract(F.col("turn"), F.lag("turn").over(in_order)) - 1
    rows = rows.withColumns(
        {"place": F.row_number().over(in_order), "gap": F.greatest(F.coalesce(missing, F.lit(0)), F.lit(0)).cast("long"),
         "illegal": F.coalesce((~pair.isin("su", "ua", "au")).cast("int"), F.lit(0))}
    )
    copies = F.row_number().over(Window.partitionBy("name", "role", "text").orderBy("place"))
    ended = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    fault = F.when(ended == "", 1).when(copies > 1, 2).when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    first = F.substring("role", 1, 1)
    code = (F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3) * 4 + fault).alias("code")
    rows = rows.select("name", "place", code, "gap", "illegal", "role", "text")
    back = F.struct(F.lit(False).alias("forward"), (-F.col("place")).alias("at"), F.lit("").alias("role"), F.lit("").alias("text"))
    forward = F.struct(F.lit(True).alias("forward"), F.col("place").alias("at"), "role", "text")
    twice = rows.select("name", "code", "gap", "illegal", F.inline(F.array(back, forward)))
    return twice.sortWithinPartitions("name", "forward", "at").select("name", "forward", "code", "gap", "illegal", "role", "text")


def repaired_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of all conversations after the cheapest repair: conv_id, place (from 1), edit, role and text.

    See repair_reports() for the rules. Deleted turns are left out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places: dict[_Conversation, int] = {}
        for found in _edited(batches):
            rows = []
            for conversation, edit in found:
                if edit is None:
                    places.pop(conversation, None)
                elif edit[0] != "D":
                    places[conversation] = places.get(conversation, 0) + 1
                    rows.append((conversation.name, places[conversation], *edit))
            yield pd.DataFrame(rows, columns=["conv_id", "place", "edit", "role", "text"])

    kept = _both_ways(turns, conv_id, turn, role, text).mapInPandas(run, "conv_id string, place long, edit string, role string, text string")
    return kept.withColumn("conv_id", F.col("conv_id").cast(turns.schema[conv_id].dataType))


def repair_reports(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Turns are taken by their number, missing numbers first, and those with
    equal numbers by role and text. A missing role or text counts as one
    space. A turn has at most one fault, the first of: blank (only white
    space), duplicate (role and text were there before), truncated (the last
    character that is no white space is none of . ! ?). Blank and duplicate
    turns must go. Of equally cheap repairs, the one whose letters sort first
    is made.

    Returns conv_id, gaps (missing turn numbers), the number of blank,
    duplicate and truncated turns, illegal (neighbours whose roles may not
    follow each other), cost, audit (a letter for each edit) and
    repaired_sha256, the digest of the lines `role:text` that remain. With
    `conversations`, a table with the column conv_id, those that have no turns
    get a row of zeros too. A missing conv_id is a conversation of its own.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest, letters, started = hashlib.sha256(), bytearray(), False
        for found in _edited(batches):
            rows = []
            for conversation, edit in found:
                if edit is None:
                    rows.append({"conv_id": conversation.name, **conversation.sums, "cost": conversation.cost + conversation.after[_START], "audit": letters.decode(), "repaired_sha256": digest.hexdigest()})
                    digest, letters, started = hashlib.sha256(), bytearray(), False
                    continue
                letters += edit[0].encode()
                if edit[0] != "D":
                    digest.update(f"{chr(10) if started else ''}{edit[1]}:{edit[2]}".encode())
                    started = True
            if rows:
                yield pd.DataFrame(rows)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id string, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    reports = _both_ways(turns, conv_id, turn, role, text).mapInPandas(run, schema)
    reports = reports.withColumn("conv_id", F.col("conv_id").cast(turns.schema[conv_id].dataType))
    if conversations is None:
        return reports
    names = conversations.select(F.col(conv_id).alias("name")).distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    with_default = lambda c: F.coalesce(F.col(c), empty.get(c, F.lit(0))).alias(c)
    return names.join(reports, F.col("name").eqNullSafe(F.col("conv_id")), "left").select(F.col("name").alias("conv_id"), *[with_default(c) for c in reports.columns[1:]])
