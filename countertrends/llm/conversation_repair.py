"""Repairing the structure of conversations with as few edits as possible.

Blank and repeated rows go.  The rest must become pairs of a user and an
assistant turn, after one system turn at most.  ``edit_search`` finds the
cheapest edits from one character per row.

The rows of a conversation stream through one task in order, as the edits
depend on all of them.  What waits for its conversation's end moves to a
temporary file beyond ``HELD_BYTES``, so only the characters stay in memory.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countertrends.llm.edit_search import COSTS, CUT_OFF, NEXT, OPENED, START, cheapest_edits

HELD_BYTES = 64_000_000
ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\f\r"


class _Held:
    """Rows of one conversation, in a temporary file of the task beyond ``HELD_BYTES``."""

    def __init__(self) -> None:
        self.codes, self.rows, self.size, self.file, self.writer = "", [], 0, None, None

    def add(self, rows: pa.RecordBatch) -> None:
        self.codes += "".join(rows.column("code").to_pylist())
        self.rows.append(rows)
        self.size += rows.nbytes
        if self.size > HELD_BYTES:
            if not self.writer:
                self.file = tempfile.TemporaryFile()
                self.writer = pa.ipc.new_stream(self.file, rows.schema)
            for held in self.rows:
                self.writer.write_batch(held)
            self.rows, self.size = [], 0

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        if self.writer:
            self.writer.close()
            self.file.seek(0)
            yield from pa.ipc.open_stream(self.file)
            self.file.close()
        yield from self.rows


def _edited(rows: pa.RecordBatch, edits: list[tuple[int, str, int]], codes: str, state: int) -> tuple[pa.RecordBatch, int]:
    """One row per edit: ``edits`` has its step, its letter and the row it applies to (for an insert, the one before or after).

    Step 0 starts a conversation.  Returns the state after the last edit too.
    """
    new_roles: list[str | None] = []
    for step, edit, at in edits:
        state = state if step else START
        if edit == "D":
            new_roles.append(None)
        elif edit == "K":
            new_roles.append("")
            state = OPENED if codes[at].lower() == "s" else NEXT[state][1]
        else:
            new_roles.append(ROLES[NEXT[state][0]])
            state = NEXT[state][1]
    taken = rows.take(pa.array([at for _, _, at in edits], pa.int64()))
    inserted = pa.array([edit == "I" for _, edit, _ in edits], pa.bool_())
    old_role, kept = taken.column("role"), pa.array([role == "" for role in new_roles], pa.bool_())

    def unless_inserted(column: pa.Array, value=None) -> pa.Array:
        return pc.if_else(inserted, pa.scalar(value, column.type), column)

    columns = {
        "conv_id": taken.column("conv_id"), "step": pa.array([step for step, _, _ in edits], pa.int64()),
        "edit": pa.array([edit for _, edit, _ in edits], pa.string()), "turn": unless_inserted(taken.column("turn")),
        "fault": unless_inserted(taken.column("fault")), "old_role": unless_inserted(old_role),
        "role": pc.if_else(kept, old_role, pa.array(new_roles, pa.string())), "text": unless_inserted(taken.column("text"), "")}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns)), state


def _steps(codes: str, first_row: int = 0) -> Iterator[tuple[int, str, int]]:
    at = 0
    for step, edit in enumerate(cheapest_edits(codes)):
        yield step, edit, first_row + min(at, len(codes) - 1)
        at += edit != "I"


def _finish(held: _Held) -> Iterator[pa.RecordBatch]:
    """The edits of one conversation, piece by piece."""
    steps, state, before = list(_steps(held.codes)), START, 0
    done = 0
    for rows in held:
        end = done
        while end < len(steps) and steps[end][2] < before + len(rows):
            end += 1
        here = [(step, edit, at - before) for step, edit, at in steps[done:end]]
        batch, state = _edited(rows, here, held.codes[before:before + len(rows)], state)
        yield batch
        done, before = end, before + len(rows)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = _Held()
    for batch in batches:
        starts = np.flatnonzero(batch.column("place").to_numpy() == 1).tolist()
        if not starts:
            held.add(batch)
            continue
        held.add(batch.slice(0, starts[0]))
        yield from _finish(held)
        codes = "".join(batch.column("code").to_pylist())
        steps = [step for a, b in zip(starts[:-1], starts[1:]) for step in _steps(codes[a:b], a)]
        yield _edited(batch, steps, codes, START)[0]
        held = _Held()
        held.add(batch.slice(starts[-1]))
    yield from _finish(held)


def row_faults(turns: DataFrame) -> DataFrame:
    """``turns`` in order within partitions that hold whole conversations, with ``place``, ``fault`` and ``code``."""
    order = ["turn", "role", "text"]
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(text == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    return (turns.select("conv_id", *order).repartition("conv_id").withColumn("again", again)
            .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
            .withColumn("fault", fault)
            .select("conv_id", *order, "place", "fault",
                    F.when(F.col("fault").isin("blank", "duplicate"), "x")
                    .when(F.col("fault") == "truncated", F.translate(code, "sua?", "SUA!")).otherwise(code).alias("code"))
            .sortWithinPartitions("conv_id", *order))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row each: keep, change the role, delete or insert.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read.  Rows are taken by turn, null first, and by role and text
    where turns repeat.  A row is ``blank`` without visible text (null too),
    a ``duplicate`` if its conversation had its role and text before, and
    ``truncated`` if its text doesn't end with ``.``, ``!`` or ``?``.  A null
    ``conv_id`` is a conversation of its own.  A role counts by its first
    letter; null and unknown ones must change or go.

    Returns ``conv_id``, ``step``, ``edit`` (its first letter: K, R, D, I),
    ``turn``, ``fault``, ``old_role``, ``role`` and ``text``.  The repaired
    conversation is the rows without edit D, by step.  An inserted turn has
    an empty text.  Rows come by conversation and step within partitions, so
    ``mapInArrow`` can go on with them without a further shuffle.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    turn_type = turns.schema["turn"].dataType.simpleString()
    return row_faults(turns).mapInArrow(
        _repair, f"conv_id {id_type}, step bigint, edit string, turn {turn_type}, fault string, old_role string, role string, text string")


def _may_not_follow(before: str | None, role: str) -> bool:
    return before is not None and before[:1] + role[:1] not in ("su", "ua", "au")


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    now: dict | None = None
    id_type = pa.null()

    def result(c: dict) -> list:
        gaps = c["last"] - c["first"] + 1 - c["turns"] if c["turns"] else 0
        return [c["conv_id"], gaps, c["blank"], c["duplicate"], c["truncated"], c["illegal"], c["cost"],
                "".join(c["audit"]), c["hash"].hexdigest()]

    for batch in batches:
        done = []
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "step", "edit", "turn", "fault", "old_role", "role", "text")]
        for conv_id, step, edit, turn, fault, old_role, role, text in zip(*columns):
            if step == 0:
                if now:
                    done.append(result(now))
                now = dict.fromkeys(("turns", "blank", "duplicate", "truncated", "illegal", "cost"), 0) | {
                    "conv_id": conv_id, "first": None, "last": None, "before": None, "audit": [], "hash": hashlib.sha256(), "any": False}
            now["audit"].append(edit)
            now["cost"] += COSTS[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
            if edit != "I":
                if turn is not None and turn != now["last"]:
                    now["first"] = turn if now["first"] is None else now["first"]
                    now["last"], now["turns"] = turn, now["turns"] + 1
                if fault:
                    now[fault] += 1
                now["illegal"] += _may_not_follow(now["before"], old_role or "")
                now["before"] = old_role or ""
            if edit != "D":
                now["hash"].update(f"{chr(10) if now['any'] else ''}{role}:{text}".encode())
                now["any"] = True
        id_type = batch.column("conv_id").type
        yield _table(done, names, id_type)
    if now:
        yield _table([result(now)], names, id_type)


def _table(rows: list, names: list[str], id_type) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(names)
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def repair_summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, taken directly from it.

    ``gaps`` counts turn numbers missing between the first and the last one,
    ``illegal`` neighbouring rows whose roles may not follow each other, both
    before the repair.  ``audit`` has the edits' letters, and
    ``repaired_sha256`` the repaired turns as ``role:text`` lines.
    """
    id_type = edits.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return edits.mapInArrow(_summarise, f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string")
