"""Repairing the structure of chat conversations with the fewest changes.

A well-formed conversation is an optional system turn followed by pairs of a
user and an assistant turn, or nothing.  Turns can be kept, given another role
or deleted, and empty turns inserted; blank and repeated turns must go.  Edits
are written as the letters K, R, D and I, and of the cheapest edit sequences the
first in ASCII order is taken.

The cheapest edits come from a dynamic programme over one small code per turn.
Walking backwards it keeps the costs of the rest only at every sqrt(n)-th turn;
walking forwards it computes each block's costs again and picks the edits.  Texts
are never gathered: they stream through in order, and a conversation needs no more
memory than a few bytes per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from math import inf, isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ludex.llm.storage import stored

RETYPE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; CUT_OFF is for a kept unfinished turn

# What the repaired conversation ends with so far, and the turn that is due next.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"  # of the roles SYSTEM, USER and ASSISTANT
FINE, UNFINISHED, BLANK, REPEATED = range(4)

WHITE_SPACE = " \t\n\x0b\f\r"
PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
        "cost long, audit string")
ROWS = 2_000


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Costs of the rest when up to two empty turns may come first."""
    return tuple(min(costs[s], INSERT + costs[DUE[s]], 2 * INSERT + costs[DUE[DUE[s]]])
                 for s in range(4))


def _keeps(state: int, role: int) -> bool:
    return role == DUE[state] or (state == START and role == SYSTEM)


def _before(turn: tuple[int, int], rest: tuple[float, ...]) -> tuple[float, ...]:
    """Costs from a turn on, by state, given those after it."""
    role, fault = turn
    costs = []
    for state in range(4):
        best = DELETE + rest[state]
        if fault < BLANK:
            extra = CUT_OFF if fault == UNFINISHED else 0
            best = min(best, RETYPE + extra + rest[DUE[state]])
            if _keeps(state, role):
                best = min(best, extra + rest[role])
        costs.append(best)
    return _with_inserts(costs)


def cheapest_edits(turns: list[tuple[int, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for turns of (role, fault)."""
    size = isqrt(len(turns)) + 1
    blocks = range(0, len(turns), size)
    end = rest = _with_inserts([0, inf, inf, 0])
    checkpoints = {len(turns): end}
    for low in reversed(blocks):
        for turn in reversed(turns[low:low + size]):
            rest = _before(turn, rest)
        checkpoints[low] = rest
    cost, state, letters = rest[START], START, []
    for low in blocks:
        block = turns[low:low + size]
        costs = [checkpoints[low + len(block)]]
        for turn in reversed(block):
            costs.append(_before(turn, costs[-1]))
        costs.reverse()
        for i, (role, fault) in enumerate(block):
            extra = CUT_OFF if fault == UNFINISHED else 0
            while True:
                now, after = costs[i][state], costs[i + 1]
                if now == DELETE + after[state]:
                    letters.append("D")
                    break
                if now == INSERT + costs[i][DUE[state]]:
                    letters.append("I")
                    state = DUE[state]
                    continue
                keep = _keeps(state, role) and now == extra + after[role]
                letters.append("K" if keep else "R")
                state = role if keep else DUE[state]
                break
    while end[state]:
        letters.append("I")
        state = DUE[state]
    return int(cost), "".join(letters)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns by conversation, in order, with the first fault of each."""
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    words = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(words == "", BLANK).when(seen, REPEATED)
             .when(F.right(words, F.lit(1)).isin(".", "!", "?"), FINE).otherwise(UNFINISHED))
    return (rows.repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some: list[tuple] = []
    for row in chain(rows, [None]):
        if row is not None:
            some.append(row)
        if some and (row is None or len(some) == ROWS):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
            some = []


def _plan(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    codes: list[tuple[int, int]] = []
    first = last = None
    distinct = 0
    for _, turn, initial, fault in rows:
        codes.append((INITIALS.find(initial) + 1 if initial else 0, fault))
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
    faults = [fault for _, fault in codes]
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    return (conv_id, last - first + 1 - distinct if distinct else 0, faults.count(BLANK),
            faults.count(REPEATED), faults.count(UNFINISHED),
            sum((a, b) not in legal for (a, _), (b, _) in zip(codes, codes[1:])),
            *cheapest_edits(codes))


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's
    turns count in the order of ``turn``, nulls first, then role and text.  Null
    roles and texts stand for one space.  ``gaps`` counts missing turn numbers,
    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (not
    ending in a full stop, ``!`` or ``?``) the first fault of each turn, and
    ``illegal`` neighbours whose roles don't follow each other.  ``audit`` has the
    edits' letters.  Rows without ``conv_id`` form one conversation; other
    columns are not read.
    """
    types = [pa.int64()] * 7 + [pa.string()]
    schema = pa.schema([(f.split()[0], t) for f, t in zip(PLAN.split(", "), types)])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((_plan(c, rows) for c, rows in groupby(_rows(batches), itemgetter(0))),
                           schema)
    return _ordered(turns).select("conv_id", "turn", F.left("role", F.lit(1)), "fault").mapInArrow(
        plan, PLAN)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply the letters in the first row to the turns after it."""
    conv_id, _, _, letters = next(rows)
    place, state = 0, START
    for letter in letters:
        role, text = "user", ""
        if letter != "I":
            _, _, role, text = next(rows)
        if letter == "D":
            continue
        state = INITIALS.find(role[:1]) + 1 if letter == "K" else DUE[state]
        yield conv_id, place, role if letter == "K" else ROLES[state], text
        place += 1


def repaired(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits that ``plans`` holds for them.

    One row for each turn: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.
    A conversation's rows stand together, in order.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("part"),
        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"))
    edits = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                         F.lit("").alias("role"), F.col("audit").alias("text"))
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()),
                        ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), itemgetter(0))
        return _in_batches(chain.from_iterable(_repaired(g) for _, g in groups), schema)
    return (edits.unionByName(rows).repartition("conv_id")
            .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
            .select("conv_id", "part", "role", "text")
            .mapInArrow(apply, "conv_id long, place long, role string, text string"))


def _digest(rows: Iterator[tuple]) -> str:
    digest = hashlib.sha256()
    for _, place, role, text in rows:
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    return digest.hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of each conversation with the SHA-256 of its repaired lines.

    A line is ``role:text``; lines are joined by line feeds.  A conversation that
    loses all turns has the digest of the empty text.
    """
    plans = stored(repair_plans(turns), "conversation-plans")
    schema = pa.schema([("of", pa.int64()), ("repaired_sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(((c, _digest(g)) for c, g in groupby(_rows(batches), itemgetter(0))),
                           schema)
    lines = repaired(turns, plans).mapInArrow(digests, "of long, repaired_sha256 string")
    empty = hashlib.sha256().hexdigest()
    return plans.join(lines, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of").fillna(
        empty, "repaired_sha256")
