"""Repairs the structure of conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn; a role's first letter (s, u, a) tells which it is.
Turns can be kept, given another role, deleted, or inserted without text. Blank
turns and repetitions must go; keeping a cut-off turn costs extra.

Turns are dealt out by conversation and sorted, so a conversation of any length
streams through one task in Arrow batches. The first pass runs backwards: all it
carries from turn to turn is the cost of the rest from each of four states, and it
adds one letter per state to each turn, the edit that is best from there. Spark's
sort then turns the rows around, spilling them where they exceed memory, and the
second pass follows those letters from the start.

Null roles and texts count as one space, so such texts are blank. Null turns come
first; rows with the same turn are taken by role and text. Rows without a
`conv_id` are one conversation. Only the four named columns are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLANKS = " \t\n\x0b\x0c\r"


class Costs(NamedTuple):
    """What each edit costs; inserting must cost something."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    keep_truncated: int = 5


# What has been said so far: nothing, a system turn, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
# The turn that must or may follow when its role can be chosen.
CHOSEN = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60
# At the end of a conversation: stop.
STOP = "."


def _with_inserts(choices: list[tuple[int, str]], insert: int) -> tuple[tuple[int, ...], str]:
    """The least cost from each state and the first letter of the cheapest edits,
    when turns may also be inserted. Of equally cheap edits the first in ASCII order counts."""
    best = list(choices)
    for _ in best:
        best = [min(own, (insert + best[after][0], "I")) for own, after in zip(choices, CHOSEN, strict=True)]
    return tuple(c for c, _ in best), "".join(letter for _, letter in best)


@cache
def _end(costs: Costs) -> tuple[tuple[int, ...], str]:
    return _with_inserts([(0, STOP), (NEVER, STOP), (NEVER, STOP), (0, STOP)], costs.insert)


@cache
def _before(rest: tuple[int, ...], initial: str, fault: str, costs: Costs) -> tuple[tuple[int, ...], str]:
    """Costs and letters before a turn, given the costs after it. Costs count from
    the least one, so few different ones occur and each is worked out once."""
    extra = costs.keep_truncated if fault == "truncated" else 0
    choices = []
    for state in range(4):
        options = [(costs.delete + rest[state], "D")]
        if fault not in ("blank", "duplicate"):
            options.append((costs.rerole + extra + rest[CHOSEN[state]], "R"))
            if initial in NEXT[state]:
                options.append((extra + rest[NEXT[state][initial]], "K"))
        choices.append(min(options))
    least, letters = _with_inserts(choices, costs.insert)
    return tuple(c - min(least) for c in least), letters


def _marked(turns: DataFrame) -> DataFrame:
    """The turns with their first fault, whether their role may follow the one before,
    and how many turn numbers are missing before them; each conversation sorted backwards."""
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    said = said.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    backwards = Window.partitionBy("conv_id").orderBy(F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("repeated"))
    pair = F.concat(F.left(F.lead("role").over(backwards), F.lit(1)), F.left("role", F.lit(1)))
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    return said.select(
        F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("string").alias("turn"), "role", "text", "repeated",
        F.row_number().over(backwards).alias("left"),
        F.when(last == "", "blank").when(F.col("repeated"), "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise("").alias("fault"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        F.greatest(F.coalesce(F.col("turn") - F.lead("turn").over(backwards) - 1, F.lit(0)), F.lit(0)).cast("long").alias("missing"))


MARKED = "conv_id string, turn string, role string, text string, repeated boolean, left int, fault string, illegal boolean, missing long"
EDITED = "conv_id string, turn string, role string, text string, fault string, illegal boolean, missing long, edit string, cost long"


def _plan(costs: Costs):
    """Backwards through each conversation: adds the best edit from each state."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = _end(costs)[0]
        for rows in batches:
            steps = []
            for left, role, fault in zip(rows["left"], rows["role"], rows["fault"], strict=True):
                if left == 1:  # the last turn of a conversation
                    rest = _end(costs)[0]
                rest, letters = _before(rest, role[:1], fault, costs)
                steps.append(letters)
            yield rows.assign(steps=steps)

    return run


def _follow(costs: Costs):
    """Forwards through each conversation: the edits, in order, with the turns as they are after them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = NOTHING
        for rows in batches:
            out = []
            for conv, turn, role, text, left, fault, illegal, missing, steps in zip(
                    *[rows[c] for c in ("conv_id", "turn", "role", "text", "left", "fault", "illegal", "missing", "steps")], strict=True):
                while steps[state] == "I":
                    state = CHOSEN[state]
                    out.append((conv, None, ROLES[state], "", "", False, 0, "I", costs.insert))
                edit, cost = steps[state], 0
                if edit == "D":
                    cost = costs.delete
                else:
                    cost = (costs.rerole if edit == "R" else 0) + (costs.keep_truncated if fault == "truncated" else 0)
                    state = CHOSEN[state] if edit == "R" else NEXT[state][role[:1]]
                    role = ROLES[state] if edit == "R" else role
                out.append((conv, turn, role, text, fault, illegal, missing, edit, cost))
                if left == 1:
                    while _end(costs)[1][state] == "I":
                        state = CHOSEN[state]
                        out.append((conv, None, ROLES[state], "", "", False, 0, "I", costs.insert))
                    state = NOTHING
            yield pd.DataFrame(out, columns=[c.split()[0] for c in EDITED.split(", ")])

    return run


def _planned(turns: DataFrame, costs: Costs) -> DataFrame:
    marked = _marked(turns).sortWithinPartitions("conv_id", "left")
    return marked.mapInPandas(_plan(costs), f"{MARKED}, steps string").sortWithinPartitions("conv_id", F.desc("left"))


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The repaired conversations: conv_id, `place` (from 0), turn (null if inserted), role, text, edit and its cost."""
    edited = _planned(turns, costs).mapInPandas(_follow(costs), EDITED)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, at = object(), 0
        for rows in batches:
            places = []
            for conv in rows["conv_id"]:
                current, at = (conv, at + 1) if conv == current else (conv, 0)
                places.append(at)
            yield rows.assign(place=places)

    kept = edited.where("edit <> 'D'").mapInPandas(place, f"{EDITED}, place long")
    return kept.select(*_typed(turns), "place", "role", "text", "edit", "cost")


def _typed(turns: DataFrame, columns: tuple[str, ...] = ("conv_id", "turn")) -> list:
    return [F.col(c).cast(turns.schema[c].dataType).alias(c) for c in columns]


def audit_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Per conversation: missing turn numbers (`gaps`), faults by kind, neighbours whose
    roles may not follow each other (`illegal`), the cost of the cheapest repair, its
    edits in order (`audit`: Keep, Rerole, Delete, Insert) and a digest of the repaired turns."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id string, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"

    def summarise(edits: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sums, letters, digest, begun = None, None, [], None, False
        for rows in edits:
            done = []
            for conv, role, text, fault, illegal, missing, edit, cost in zip(
                    *[rows[c] for c in ("conv_id", "role", "text", "fault", "illegal", "missing", "edit", "cost")], strict=True):
                if sums is None or conv != current:
                    if sums is not None:
                        done.append((current, *sums.values(), "".join(letters), digest.hexdigest()))
                    current, sums, letters, digest, begun = conv, dict.fromkeys(counts, 0), [], hashlib.sha256(), False
                sums["gaps"] += missing
                sums["illegal"] += illegal
                sums["cost"] += cost
                if fault:
                    sums[fault] += 1
                letters.append(edit)
                if edit != "D":
                    digest.update(f"{'\n' * begun}{role}:{text}".encode())
                    begun = True
            yield pd.DataFrame(done, columns=["conv_id", *counts, "audit", "repaired_sha256"])
        if sums is not None:
            yield pd.DataFrame([(current, *sums.values(), "".join(letters), digest.hexdigest())], columns=["conv_id", *counts, "audit", "repaired_sha256"])

    follow = _follow(costs)
    out = _planned(turns, costs).mapInPandas(lambda rows: summarise(follow(rows)), schema)
    return out.select(*_typed(turns, ("conv_id",)), *counts, "audit", "repaired_sha256")
