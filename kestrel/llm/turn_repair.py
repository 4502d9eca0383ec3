"""Damaged conversations repaired with as few edits as possible.

A sound conversation is an optional system message, then turns of user and assistant in alternation, ending with the
assistant. Rows are dealt by conversation and sorted by turn, so each task streams whole conversations in order. From the
last turn back to the first, a small table holds what the rest of the conversation costs from every state; it is carried from
one Arrow batch to the next. Each row leaves one byte, the best edit from each of the four states. Following those bytes from
the first turn on gives the cheapest edits. The rows of a very long conversation wait in a temporary file of their task,
so memory does not grow with it.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
# What may follow in each state: at the start, after the system message, after a user and after an assistant message.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = {"u": "user", "a": "assistant"}
# The turn that a state waits for, if it is not the system message.
DUE = ("u", "u", "a", "u")
EDITS = "DIKR"  # delete, insert, keep, change the role; in this order where costs are equal
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
# An assistant message must be last: what is still to be inserted from each state.
AT_END = (0, 2 * INSERT, INSERT, 0)
# Characters of one conversation that a task holds in memory.
PILE_CHARS = 32_000_000
OUT_ROWS, OUT_CHARS = 10_000, 32_000_000


def step(ahead: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """The cheapest way on from every state before a row, given those behind it, and the edits that begin it.

    Costs are relative to the smallest, so few different tables occur. The edits take two bits a state.
    """
    options = []
    for state, follow in enumerate(NEXT):
        found = {"D": DELETE + ahead[state]}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault else 0
            found["R"] = REROLE + extra + ahead[follow[DUE[state]]]
            if initial in follow:
                found["K"] = extra + ahead[follow[initial]]
        options.append(found)
    costs = [min(found.values()) for found in options]
    for _ in NEXT:
        costs = [min(cost, INSERT + costs[NEXT[state][DUE[state]]]) for state, cost in enumerate(costs)]
    edits = 0
    for state, found in enumerate(options):
        found["I"] = INSERT + costs[NEXT[state][DUE[state]]]
        edits |= EDITS.index(min(found, key=lambda edit: (found[edit], edit))) << 2 * state
    return tuple(cost - min(costs) for cost in costs), edits


class Pile:
    """Rows put down in order and taken up from the last to the first; full layers lie in a temporary file."""

    def __init__(self) -> None:
        self.layer, self.chars, self.places, self.file = [], 0, [], None

    def put(self, row: tuple, chars: int) -> None:
        self.layer.append(row)
        self.chars += chars + 100
        if self.chars > PILE_CHARS:
            self.file = self.file or tempfile.TemporaryFile()
            self.places.append(self.file.tell())
            pickle.dump(self.layer, self.file)
            self.layer, self.chars = [], 0

    def take(self) -> Iterator[tuple]:
        yield from reversed(self.layer)
        self.layer = []
        for place in reversed(self.places):
            self.file.seek(place)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


def rows_of(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(batch[name] for name in batch)) for batch in batches)


def cheapest_edits(rows: Iterable[tuple], best: Callable = step) -> Iterator[tuple]:
    """``edit, fault, turn, found_role, role, text`` in reply order, from rows ``turn, role, text, fault`` last turn first."""
    pile, ahead = Pile(), AT_END
    for turn, role, text, fault in rows:
        ahead, edits = best(ahead, role[:1], fault)
        pile.put((edits, turn, role, text, fault), len(text))
    state = 0
    for edits, turn, role, text, fault in pile.take():
        while (edit := EDITS[edits >> 2 * state & 3]) == "I":
            yield "I", None, None, None, ROLES[DUE[state]], ""
            state = NEXT[state][DUE[state]]
        if edit != "D":
            initial = role[0] if edit == "K" else DUE[state]
            state = NEXT[state][initial]
        yield edit, fault, turn, role, ROLES[initial] if edit == "R" else role, text
    while AT_END[state]:
        yield "I", None, None, None, ROLES[DUE[state]], ""
        state = NEXT[state][DUE[state]]


def marked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault, copy``; the first fault of a row counts: blank, duplicate or truncated."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    said = F.rtrim("text", F.lit(SPACE))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))))
    fault = F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    return rows.withColumn("fault", fault)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row per edit, in reply order within each conversation: ``conv_id, edit, fault, turn, found_role, role, text``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out. ``edit`` is K (kept), R (kept with another
    ``role``), D (deleted) or I (an empty message inserted). Null turns come first; rows of one turn are ordered by role and
    text. Null roles and texts count as one space, and a null conversation id is a conversation of its own. Repeated rows
    are duplicates. A conversation may have any length. Without rows there is no result.
    """
    kinds = {name: turns.schema[name].dataType for name in ("conv_id", "turn")}

    def run(batches):
        out, chars, best = [], 0, cache(step)  # few different steps occur
        names = ["conv_id", "edit", "fault", "turn", "found_role", "role", "text"]
        for conv_id, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            for edit in cheapest_edits((row[1:] for row in rows), best):
                out.append((conv_id, *edit))
                chars += len(edit[-1])
                if len(out) >= OUT_ROWS or chars > OUT_CHARS:
                    yield pd.DataFrame(out, columns=names)
                    out, chars = [], 0
        yield pd.DataFrame(out, columns=names, dtype=object)

    # Ids travel as text, so that null and very large ones arrive as they are.
    rows = marked_turns(turns).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy"))
    edits = rows.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault").mapInPandas(
        run, "conv_id string, edit string, fault string, turn string, found_role string, role string, text string")
    return edits.withColumns({name: F.col(name).cast(kind) for name, kind in kinds.items()})


def summary(rows: Iterable[tuple]) -> tuple:
    """Counts, edits and digest of one conversation from its rows ``edit, fault, turn, found_role, role, text``."""
    faults, turns, illegal, cost = {"blank": 0, "duplicate": 0, "truncated": 0}, [None, None, 0], 0, 0
    before, audit, digest, mark = None, [], hashlib.sha256(), ""
    for edit, fault, turn, found, role, text in rows:
        audit.append(edit)
        cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
        if edit != "D":
            cost += TRUNCATED * (fault == "truncated")
            digest.update(f"{mark}{role}:{text}".encode())
            mark = "\n"
        if edit == "I":
            continue
        if fault:
            faults[fault] += 1
        if before is not None:
            illegal += before + found[:1] not in ("su", "ua", "au")
        before = found[:1]
        if turn is not None and int(turn) != turns[1]:
            turns = [int(turn) if turns[0] is None else turns[0], int(turn), turns[2] + 1]
    gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
    return gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``, also those that have no rows left in ``turns``.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``, ``duplicate`` and ``truncated`` the
    faulty rows, ``illegal`` the neighbours whose roles cannot follow each other. ``cost`` and ``audit`` tell the edits,
    ``repaired_sha256`` the repaired conversation, written as ``role:text`` lines.
    """
    kind = turns.schema["conv_id"].dataType

    def run(batches):
        # One summary at a time would make many small frames; a conversation's rows are never held.
        found = ((conv_id, *summary(row[1:] for row in rows)) for conv_id, rows in groupby(rows_of(batches), key=lambda row: row[0]))
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        out, chars = [], 0
        for row in found:
            out.append(row)
            chars += len(row[-2])
            if len(out) >= OUT_ROWS or chars > OUT_CHARS:
                yield pd.DataFrame(out, columns=names)
                out, chars = [], 0
        if out:
            yield pd.DataFrame(out, columns=names)

    edits = repaired_turns(turns)
    reports = edits.select(F.col("conv_id").cast("string"), "edit", "fault", F.col("turn").cast("string"), "found_role", "role", "text").mapInPandas(
        run, "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    reports = reports.withColumn("conv_id", F.col("conv_id").cast(kind)).withColumnRenamed("conv_id", "known")
    ids = conversations.select("conv_id").distinct()
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return ids.join(reports, F.col("conv_id").eqNullSafe(F.col("known")), "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
