"""Repair of conversations whose turns are missing, repeated, cut off or misattributed."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# What stands before the next turn: nothing yet, the system's instruction, or a turn of that side.
START, SYSTEM, USER, ASSISTANT = range(4)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SETTLE_EVERY = 64
ROWS_AT_ONCE = 1_000

EDITS = "place bigint, edit string, cost int, turn bigint, fault string, old_role string, role string, text string"
REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
# Conversations are numbered or named.
ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
LEGAL_ORDER = ("su", "ua", "au")


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit:
    """A node of the tree of all edits that may still prove cheapest. ``uses`` counts
    the nodes after it and the survivors that end in it."""
    __slots__ = ("before", "name", "cost", "turn", "role", "length", "uses")

    def __init__(self, before: Edit | None, name: str, cost: int, turn: Turn | None, role: str):
        self.before, self.name, self.cost, self.turn, self.role = before, name, cost, turn, role
        self.length, self.uses = before.length + 1 if before else 0, 0

    def hold(self) -> None:
        node = self
        node.uses += 1
        while node.uses == 1 and node.before:
            node = node.before
            node.uses += 1

    def release(self) -> None:
        node = self
        node.uses -= 1
        while not node.uses and node.before:
            node = node.before
            node.uses -= 1


def _earlier(a: Edit, b: Edit) -> bool:
    """Whether a's edits come before b's by their initials, compared from the
    edit on where the two part."""
    of_a, of_b = [], []
    while a is not b:
        if a.length >= b.length:
            of_a.append(a.name)
            a = a.before
        else:
            of_b.append(b.name)
            b = b.before
    return of_a[::-1] < of_b[::-1]


class Survivors(dict):
    """For each state the cheapest way to reach it: (total cost, last edit).
    Equally cheap ways never differ by edits at the end alone, so the first
    difference between them decides for good which is to be kept."""

    def offer(self, state: int, cost: int, edit: Edit) -> None:
        best = self.get(state)
        if best is None or cost < best[0] or cost == best[0] and _earlier(edit, best[1]):
            self[state] = cost, edit

    def insert(self) -> None:
        """Missing turns may be put in before the next one or at the end."""
        for before, after, role in ((START, USER, "user"), (SYSTEM, USER, "user"), (ASSISTANT, USER, "user"), (USER, ASSISTANT, "assistant")):
            if before in self:
                cost, edit = self[before]
                self.offer(after, cost + INSERT_COST, Edit(edit, "Insert", INSERT_COST, None, role))

    def after(self, turn: Turn) -> Survivors:
        """The survivors once ``turn`` is kept, given to the other side or deleted."""
        self.insert()
        found = Survivors()
        side = turn.role[:1]
        cut_off = TRUNCATED_COST * (turn.fault == "truncated")
        for state, (cost, edit) in self.items():
            found.offer(state, cost + DELETE_COST, Edit(edit, "Delete", DELETE_COST, turn, turn.role))
            if turn.fault in ("blank", "duplicate"):
                continue
            due, role = (ASSISTANT, "assistant") if state == USER else (USER, "user")
            if side == role[0] or side == "s" and state == START:
                found.offer(SYSTEM if side == "s" else due, cost + cut_off, Edit(edit, "Keep", cut_off, turn, turn.role))
            if side != role[0]:
                found.offer(due, cost + cut_off + REROLE_COST, Edit(edit, "Rerole", cut_off + REROLE_COST, turn, role))
        # What follows the start can follow an answer too, at the price of deleting an instruction.
        if START in found and ASSISTANT in found and found[START][0] > found[ASSISTANT][0] + DELETE_COST:
            del found[START]
        if SYSTEM in found and ASSISTANT in found and found[SYSTEM][0] > found[ASSISTANT][0]:
            del found[SYSTEM]
        return found


def repaired(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits that make a conversation of ``turns``: nothing, or an
    optional system turn and then pairs of a user's and an assistant's turn. Of equally
    cheap ones, those whose initials (D, I, K, R) come first.

    Viterbi's algorithm over the states above. The ways that survive a turn form
    a tree. Whatever all of them share is settled and returned at once, so memory
    holds the part that is still open and not the conversation.
    """
    root = Edit(None, "", 0, None, "")
    root.hold()
    survivors, held = Survivors({START: (0, root)}), [root]
    unseen, look_at = 0, SETTLE_EVERY
    for turn in turns:
        survivors = survivors.after(turn)
        before, held = held, [edit for _, edit in survivors.values()]
        for edit in held:
            edit.hold()
        for edit in before:
            edit.release()
        unseen += 1
        if unseen >= look_at:
            path = _path(root, held[0])
            while path and root.uses == 1:
                root = path.pop()
                root.before = None
                yield root
            # Looking again only once the open part has doubled keeps the search for it cheap.
            unseen, look_at = len(path), max(SETTLE_EVERY, 2 * len(path))
    survivors.insert()
    ends = Survivors()
    for state in (START, ASSISTANT):
        if state in survivors:
            ends.offer(START, *survivors[state])
    yield from reversed(_path(root, ends[START][1]))


def _path(root: Edit, last: Edit) -> list[Edit]:
    """The edits after ``root`` up to ``last``, from the last one back."""
    path = []
    while last is not root:
        path.append(last)
        last = last.before
    return path


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and the first ``fault`` that applies:
    ``blank`` (white space only), ``duplicate`` (an earlier turn has the same role
    and text) or ``truncated`` (the last character isn't one of ``.!?``). NULL roles and
    texts are empty."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Sorting for the window and for the repair both stay within these partitions.
    rows = rows.repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    return rows.withColumn("seen", seen).select("conv_id", "turn", "role", "text", F.when(
        ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("seen"), "duplicate").when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").alias("fault"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``; other columns are not read), see ``repaired``.

    One row per edit: ``place`` in the repaired order from 0, ``edit`` (Keep, Rerole, Delete
    or Insert) and its ``cost``; of the turn as it was ``turn``, ``fault`` and ``old_role``; ``role`` and
    ``text`` as repaired. The repaired conversation is all rows but the deleted ones.
    Turns go by number, NULL first, then by role and text. An inserted turn has an empty
    text and NULL for what it was.

    A conversation's rows pass through one task in order and are never held
    together, so a very long one needs time but no memory. The result comes conversation by
    conversation, each in order.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    ordered = with_faults(turns).sortWithinPartitions("conv_id", "turn", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))))
        edits = (_edit_row(conv_id, place, edit) for conv_id, group in itertools.groupby(rows, lambda r: r[0])
                 for place, edit in enumerate(repaired(Turn(*r[1:]) for r in group)))
        yield from _batches(edits, schema)

    schema = f"conv_id {id_type}, {EDITS}"
    return ordered.mapInArrow(repair, schema)


def _edit_row(conv_id, place: int, edit: Edit) -> tuple:
    turn = edit.turn
    was = (turn.turn, turn.fault, turn.role) if turn else (None, None, None)
    return conv_id, place, edit.name, edit.cost, *was, edit.role, turn.text if turn else ""


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, as ``repair_conversations`` returns
    them: turn numbers missing (``gaps``), faulty turns by kind, neighbours whose roles don't follow
    each other (``illegal``), the ``cost`` of the repair, its edits' initials (``audit``) and a SHA-256
    of the repaired ``role:text`` lines."""
    id_type = edits.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, {REPORT}"

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("conv_id", "edit", "cost", "turn", "fault", "old_role", "role", "text")
        rows = (r for batch in batches for r in zip(*(batch[c].to_pylist() for c in columns)))
        yield from _batches((_report_row(conv_id, group) for conv_id, group in itertools.groupby(rows, lambda r: r[0])), schema)

    return edits.mapInArrow(report, schema)


def _report_row(conv_id, edits: Iterable[tuple]) -> tuple:
    audit, faults, repaired_text = [], dict.fromkeys(("blank", "duplicate", "truncated"), 0), hashlib.sha256()
    first = last = before = None
    distinct = illegal = total = 0
    line_end = b""
    for _, edit, cost, turn, fault, old_role, role, text in edits:
        audit.append(edit[0])
        total += cost
        if edit != "Insert":
            illegal += before is not None and before + old_role[:1] not in LEGAL_ORDER
            before = old_role[:1]
            if fault:
                faults[fault] += 1
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if edit != "Delete":
            repaired_text.update(line_end + f"{role}:{text}".encode())
            line_end = b"\n"
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, gaps, *faults.values(), illegal, total, "".join(audit), repaired_text.hexdigest()


def _batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    fields = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, schema.split(", "))])
    for part in itertools.batched(rows, ROWS_AT_ONCE):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), fields)], schema=fields)
