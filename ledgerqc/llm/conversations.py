"""Repairs the structure of conversations with the cheapest edits, turn by turn.

A repaired conversation has no blank or repeated turns, and its roles are an
optional system turn followed by pairs of user and assistant, or nothing at all.
Each turn can be kept (K), given the role user or assistant (R, cost 1) or
deleted (D, cost 2), and an empty turn can be inserted anywhere (I, cost 5). A
turn that breaks off without a full stop, exclamation or question mark costs 5
more unless it is deleted. Of equally cheap repairs, the one whose letters come
first in ASCII order is taken.

Conversations are dealt to partitions whole and sorted by turn. A first pass
reads each from its end and carries the cost of finishing from each of four
states. It leaves the best edit for each state, one small number, with the row,
where Spark can spill it. A second pass reads from the beginning and follows
them. Neither holds more than a batch of rows, however long the conversation.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDITS = "DIKR"
INSERT, REROLE, DELETE, BROKEN_OFF = 5, 1, 2, 5
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: States: nothing yet, after system, after user, after assistant. A conversation may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
_FINISH = (0, 2 * INSERT, INSERT, 0)
#: The state after the next user or assistant turn.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Initials of roles that can be kept, with the states they lead from and to.
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}

_TURNS = "conv_id {id}, turn {turn}, role string, text string, fault string"


def best_edits(initial: str, fault: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs of finishing from each state before a turn, less the smallest, and the edit to make in each.

    ``after`` has the costs behind the turn. Edits are places in EDITS, two bits for each state.
    """
    options = [[DELETE + after[state], None, None, None] for state in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = BROKEN_OFF if fault == "truncated" else 0
        for state, to in _KEPT.get(initial, {}).items():
            options[state][2] = extra + after[to]
        for state, to in enumerate(_NEXT):
            options[state][3] = extra + REROLE + after[to]
    costs = [min(x for x in row if x is not None) for row in options]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[to]) for cost, to in zip(costs, _NEXT, strict=True)]
    edits = 0
    for state, row in enumerate(options):
        row[1] = INSERT + costs[_NEXT[state]]
        edits |= row.index(costs[state]) << (2 * state)
    least = min(costs)
    return tuple(cost - least for cost in costs), edits


def _from_the_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``edits`` to turns that come in reverse order."""
    known: dict[tuple, tuple] = {}
    last, after = None, _FINISH
    for batch in batches:
        edits = []
        for conv_id, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault")), strict=True):
            if (conv_id,) != last:
                last, after = (conv_id,), _FINISH
            key = (role[:1], fault, after)
            if key not in known:
                known[key] = best_edits(*key)
            after, best = known[key]
            edits.append(best)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, pa.int32())], names=[*batch.schema.names, "edits"])


def _inserted(conv_id: object, state: int) -> tuple:
    """The empty turn that leads on from a state."""
    return conv_id, None, _ROLES[_NEXT[state]], "", None, "I", None


def _closing(conv_id: object, state: int) -> list[tuple]:
    """Turns to insert at the end of a conversation."""
    rows = []
    while state not in (START, ASSISTANT):
        rows.append(_inserted(conv_id, state))
        state = _NEXT[state]
    return rows


def _from_the_beginning(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follows ``edits`` through turns in order; one row for each edit."""
    last, state, schema = None, START, None
    names = ("conv_id", "turn", "role", "text", "fault")
    for batch in batches:
        schema = pa.schema([*map(batch.schema.field, names), ("edit", pa.string()), ("given_role", pa.string())])
        rows: list[tuple] = []
        columns = (batch.column(c).to_pylist() for c in (*names, "edits"))
        for conv_id, turn, role, text, fault, edits in zip(*columns, strict=True):
            if (conv_id,) != last:
                rows += _closing(last[0], state) if last else []
                last, state = (conv_id,), START
            while (edit := EDITS[edits >> (2 * state) & 3]) == "I":
                rows.append(_inserted(conv_id, state))
                state = _NEXT[state]
            new_role = role
            if edit == "K":
                state = _KEPT[role[:1]][state]
            elif edit == "R":
                state = _NEXT[state]
                new_role = _ROLES[state]
            rows.append((conv_id, turn, new_role, text, fault, edit, role))
        yield _batch(rows, schema)
    if last:
        yield _batch(_closing(last[0], state), schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def repair_conversations(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each edit: ``conv_id, turn, role, text, fault, edit, given_role``.

    The repaired conversations are the rows whose ``edit`` is not D. Within a
    partition, rows stand conversation by conversation and in order. ``role`` is
    the new role and ``given_role`` the old one. Inserted turns have no number,
    fault or old role, and an empty text.

    ``fault`` is a turn's first of: ``blank`` (no text but white space),
    ``duplicate`` (role and text stand earlier in the conversation),
    ``truncated`` (the text breaks off), else empty.

    Turns without a number come first; turns with the same number are in order
    of role and text. A NULL role or text counts as one space. Rows without a
    conversation id form one conversation. Other columns are left out, whatever
    their names; a table without rows gives none.
    """
    given = conversations.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ending = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(ending == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    )
    turns = given.withColumn("copy", F.row_number().over(same)).select("conv_id", "turn", "role", "text", fault.alias("fault"), "copy")
    names = ("role", "text", "copy")
    backwards = turns.sortWithinPartitions("conv_id", F.col("turn").desc_nulls_last(), *(F.col(c).desc() for c in names))
    types = {f.name: f.dataType.simpleString() for f in given.schema}
    columns = _TURNS.format(id=types["conv_id"], turn=types["turn"])
    chosen = backwards.mapInArrow(_from_the_end, f"{columns}, copy int, edits int")
    forwards = chosen.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), *names)
    return forwards.mapInArrow(_from_the_beginning, f"{columns}, edit string, given_role string")


class _Totals:
    """Figures of one conversation, kept while its edits come in order."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.turn = self.before = None
        self.numbers = self.illegal = self.cost = 0
        self.audit = bytearray()
        self.text = hashlib.sha256()
        self.begun = False

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edit: str, given_role: str | None) -> None:
        self.audit += edit.encode()
        self.cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
        if edit != "I":
            if fault:
                self.faults[fault] += 1
                self.cost += BROKEN_OFF * (fault == "truncated" and edit != "D")
            self.illegal += self.before is not None and self.before + given_role[:1] not in ("su", "ua", "au")
            self.before = given_role[:1]
            if turn is not None:
                self.first = turn if self.first is None else self.first
                self.numbers += turn != self.turn
                self.turn = turn
        if edit != "D":
            self.text.update(f"{chr(10) * self.begun}{role}:{text}".encode())
            self.begun = True

    def row(self, conv_id: object) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.numbers
        return conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.text.hexdigest()


def _summed(id_type: str) -> tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], str]:
    figures = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, totals, schema = None, _Totals(), None
        for batch in batches:
            schema = schema or pa.schema([
                batch.schema.field("conv_id"), *((c, pa.int64()) for c in figures), ("audit", pa.string()),
                ("repaired_sha256", pa.string()),
            ])
            rows = []
            for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (conv_id,) != last:
                    if last:
                        rows.append(totals.row(last[0]))
                    last, totals = (conv_id,), _Totals()
                totals.add(*edit)
            yield _batch(rows, schema)
        if last:
            yield _batch([totals.row(last[0])], schema)

    counts = ", ".join(f"{c} bigint" for c in figures)
    return total, f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string"


def repair_summary(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation: what was wrong with it, and what its repair is and costs.

    ``gaps`` are missing turn numbers between the first and the last; ``blank,
    duplicate, truncated`` count turns by fault; ``illegal`` counts neighbours
    whose roles don't follow each other. ``audit`` has the letters of all edits
    in order, and ``repaired_sha256`` is the digest of the repaired turns as
    ``role:text``, one to a line. Odd rows count as in ``repair_conversations``.
    """
    edits = repair_conversations(conversations, conv_id, turn, role, text)
    total, columns = _summed(edits.schema["conv_id"].dataType.simpleString())
    return edits.mapInArrow(total, columns)
