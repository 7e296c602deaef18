"""Repairing the structure of conversations by the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn.  The
cheapest way there is a shortest path: each turn moves between four states (nothing yet, after the
system, a user or an assistant turn), and its costs form a min-plus transition matrix.  Equal turns in
a row share a matrix, so a run of any length is passed with its cached binary powers.  The edits are
then unrolled turn by turn, without a table over all turns.

Rows are sorted so that a conversation's turns come twice: first only as symbols, from which the edits
are planned, then with their texts, to which they are applied.  A task therefore holds the runs of one
conversation and one batch of texts, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

#: What each edit costs, and what a truncated turn that is not deleted costs.
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

#: States of a repaired conversation, and the state after its next user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

IMPOSSIBLE = 1 << 60

#: White space, and the characters that end a complete text.
SPACE = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")

#: Rows per Arrow batch written.
BATCH_ROWS = 1000

EDITS = ("conv_id long, step long, edit string, turn long, fault string, old_role string, role string, "
         "text string")
AUDITS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")

#: A turn as the planner sees it: the initial of its role, and its fault.
Symbol = tuple[str, str | None]


def _moves(symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn in a state, with their costs and the states after them."""
    initial, fault = symbol
    yield DELETE, COSTS[DELETE], state
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault else 0
        role = INITIALS.get(initial)
        if role == NEXT[state] or (role == SYSTEM and state == NOTHING):
            yield KEEP, COSTS[KEEP] + extra, role
        yield REROLE, COSTS[REROLE] + extra, NEXT[state]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs from each state if turns may be inserted first; more than two never pay."""
    for _ in range(2):
        costs = [min(cost, COSTS[INSERT] + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=10_000)
def _power(symbol: Symbol, exponent: int) -> tuple[tuple[int, ...], ...]:
    """Costs between all states over ``2 ** exponent`` equal turns."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(zip(*(_before(half, column) for column in zip(*half))))
    columns = []
    for target in range(4):
        costs = [min((cost for _, cost, after in _moves(symbol, state) if after == target),
                     default=IMPOSSIBLE) for state in range(4)]
        columns.append(_with_inserts(costs))
    return tuple(zip(*columns))


def _before(transition: tuple, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from before a transition, given those from after it."""
    return tuple(min(map(int.__add__, row, after)) for row in transition)


#: Costs to the end once all turns are done.
_DONE = _with_inserts([0, IMPOSSIBLE, IMPOSSIBLE, 0])


def plan_edits(runs: list[tuple[Symbol, int]]) -> Iterator[str]:
    """The cheapest edits of a conversation given as runs of equal turns, in order.

    Of equally cheap ones, the first in ASCII order.
    """
    ahead = [_DONE]
    for symbol, length in reversed(runs):
        costs = ahead[-1]
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                costs = _before(_power(symbol, exponent), costs)
        ahead.append(costs)
    ahead.pop()
    state = NOTHING
    for symbol, length in runs:
        state = yield from _unroll(symbol, length, ahead.pop(), state)
    left = _DONE[state]
    while left:
        yield INSERT
        state, left = NEXT[state], left - COSTS[INSERT]


def _unroll(symbol: Symbol, length: int, after: tuple[int, ...], state: int) -> Iterator[str]:
    """The edits of a run from a state on; returns the state after it."""
    if length > 1:
        exponent = (length - 1).bit_length() - 1
        middle = _before(_power(symbol, exponent), after)
        state = yield from _unroll(symbol, length - (1 << exponent), middle, state)
        return (yield from _unroll(symbol, 1 << exponent, after, state))
    costs = _before(_power(symbol, 0), after)
    while True:
        choices = [(edit, target) for edit, cost, target in _moves(symbol, state)
                   if cost + after[target] == costs[state]]
        if COSTS[INSERT] + costs[NEXT[state]] == costs[state]:
            choices.append((INSERT, NEXT[state]))
        edit, state = min(choices)
        yield edit
        if edit != INSERT:
            return state


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _apply(turns: Iterator[dict], edits: Iterator[str]) -> Iterator[tuple]:
    """Edited turns: edit, turn, fault, role before and after, text."""
    state = NOTHING
    for edit in edits:
        row = {} if edit == INSERT else next(turns)
        role = row.get("role")
        if edit in (INSERT, REROLE):
            state = NEXT[state]
            role = ROLES[state]
        elif edit == KEEP:
            state = INITIALS[role[0]]
        yield edit, row.get("turn"), row.get("fault"), row.get("role"), role, row.get("text", "")


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()),
                        ("turn", pa.int64()), ("fault", pa.string()), ("old_role", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])
    held = []
    for (conversation, planned), turns in groupby(_rows(batches), lambda r: (r["conv_id"], r["planned"])):
        if not planned:
            symbols = groupby((turn["role"][:1], turn["fault"]) for turn in turns)
            runs = [(symbol, sum(1 for _ in run)) for symbol, run in symbols]
            continue
        for step, edited in enumerate(_apply(turns, plan_edits(runs))):
            held.append((conversation, step, *edited))
            if len(held) == BATCH_ROWS:
                yield pa.record_batch(list(map(list, zip(*held))), schema=schema)
                held = []
    if held:
        yield pa.record_batch(list(map(list, zip(*held))), schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A turn is faulty if its text is ``blank`` (only white space), ``duplicate`` (its role and text came
    before in the conversation) or ``truncated`` (it does not end with a full stop, an exclamation mark
    or a question mark); the first of these counts.  Blank and duplicate turns are deleted.

    Returns one row per turn and inserted turn: ``conv_id``, ``step`` (from 0), ``edit`` (K for keep, R
    for another role, D for delete, I for insert), ``turn``, ``fault``, ``old_role``, ``role`` and
    ``text``.  The rows other than D, by step, are the repaired conversation; it may be empty.  A
    conversation's rows follow each other in one partition.

    Null roles and texts are empty, and a null ``conv_id`` is a conversation of its own.  Turns are
    taken in order of ``turn`` (nulls first), then role and text; repeated rows stay turns.
    """
    ship_package(turns.sparkSession)
    same_texts = Window.partitionBy("conv_id").orderBy("role", "text", F.asc_nulls_first("turn"))
    ending = F.rtrim("text", F.lit(SPACE))
    repeated = (F.lag("role").over(same_texts) == F.col("role")) & (
        F.lag("text").over(same_texts) == F.col("text"))
    fault = (F.when(ending == "", "blank").when(repeated, "duplicate")
             .when(~F.substring(ending, -1, 1).isin(*ENDS), "truncated"))
    empty = {name: F.coalesce(name, F.lit("")) for name in ("role", "text")}
    marked = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
              .withColumns(empty)
              .select("*", fault.alias("fault"), F.row_number().over(same_texts).alias("place"))
              .withColumn("planned", F.explode(F.array(F.lit(False), F.lit(True)))))
    return (marked.withColumn("text", F.when(F.col("planned"), F.col("text")))
            .sortWithinPartitions("conv_id", "planned", F.asc_nulls_first("turn"), "place")
            .mapInArrow(_repair, EDITS))


def _audit(rows: Iterator[dict]) -> tuple:
    """Figures of one conversation, as in ``AUDITS``, from its edited turns."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    repaired, edits = hashlib.sha256(), []
    first = last = before = None
    distinct = illegal = cost = written = 0
    for row in rows:
        edit, turn = row["edit"], row["turn"]
        edits.append(edit)
        cost += COSTS[edit]
        if row["fault"]:
            faults[row["fault"]] += 1
            cost += TRUNCATED_COST * (row["fault"] == "truncated" and edit != DELETE)
        if edit != INSERT:
            initial = row["old_role"][:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        if edit != DELETE:
            repaired.update(f"{'\n' if written else ''}{row['role']}:{row['text']}".encode())
            written += 1
    gaps = last - first + 1 - distinct if distinct else 0
    return gaps, *faults.values(), illegal, cost, "".join(edits), repaired.hexdigest()


def conversation_audits(turns: DataFrame) -> DataFrame:
    """Repair conversations and report each one's faults, its edits and their cost.

    ``gaps`` counts numbers missing between the first and last ``turn``, ``illegal`` neighbours whose
    roles may not follow each other, and ``repaired_sha256`` is the digest of the repaired
    conversation, ``role:text`` on lines of their own.  One row per conversation, see ``AUDITS``.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for conversation, rows in groupby(_rows(batches), key=lambda row: row["conv_id"]):
            held.append((conversation, *_audit(rows)))
            if len(held) == BATCH_ROWS:
                yield pa.record_batch(list(map(list, zip(*held))), schema=schema)
                held = []
        if held:
            yield pa.record_batch(list(map(list, zip(*held))), schema=schema)

    return repair_conversations(turns).mapInArrow(audit, AUDITS)
