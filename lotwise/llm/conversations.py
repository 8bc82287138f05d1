"""Repairing conversations at the least cost, so that user and assistant take turns.

A repair walks through the turns in order and is in one of four states: nothing
said yet, or the last turn kept was the system's, the user's or the
assistant's.  The cheapest walk is found by divide and conquer: costs are
carried forward from the start and backward from the end, they meet in the
middle, the best state there is fixed, and both halves are solved alone.  So
only states are remembered, not a table of all costs.  The same code first
joins the parts of a conversation that is too long for one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import bounded_batches, stored

#: Costs of an edit, and of a turn that stays although it breaks off.
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
#: A conversation with more turns or characters than this is cut into parts.
LONG_TURNS, LONG_CHARS = 100_000, 32 << 20

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
#: Turns that white space does not fill end with one of these characters unless they break off.
BLANK, ENDS = " \t\n\v\f\r", (".", "!", "?")

#: What one step can do: (state before, state after, cost, edits); edits compare as the audit does.
Steps = list[tuple[int, int, int, object]]
REPAIRED = "repaired array<struct<role: string, text: string>>"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _next(state: int) -> int:
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def steps(role: int, broken: bool) -> Steps:
    """All useful edits of one turn.  A turn may be inserted before it, never before a deleted one: after it is as good."""
    found = []
    extra = BROKEN_OFF if broken else 0
    for state in range(4):
        found.append((state, state, DELETE, "D"))
        for before, cost, edits in ((state, 0, ""), (_next(state), INSERT, "I")):
            if (before, role) in LEGAL:
                found.append((state, role, cost + KEEP + extra, edits + "K"))
            found.append((state, _next(before), cost + REROLE + extra, edits + "R"))
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for a, b, cost, edits in found:
        best[a, b] = min(best.get((a, b), (math.inf, "")), (cost, edits))
    return [(a, b, cost, edits) for (a, b), (cost, edits) in best.items()]


#: After the last turn, a conversation that ends with the system or the user is completed.
END: Steps = [(START, START, 0, ""), (ASSISTANT, START, 0, ""), (USER, START, INSERT, "I"), (SYSTEM, START, 2 * INSERT, "II")]


def forward(turns: Iterable[Steps], start: int) -> list[tuple[float, int]]:
    """For each state: the least cost to reach it from ``start``, and the place of its audit among the four."""
    reached = [(0 if s == start else math.inf, 0) for s in range(4)]
    for options in turns:
        best: list[tuple] = [(math.inf,)] * 4
        for a, b, cost, edits in options:
            before, place = reached[a]
            if before < math.inf:
                best[b] = min(best[b], (before + cost, place, edits))
        order = sorted(x[1:] for x in best if len(x) > 1)
        reached = [(x[0], order.index(x[1:]) if len(x) > 1 else 0) for x in best]
    return reached


def backward(turns: list[Steps], end: int) -> list[float]:
    """For each state: the least cost to get from it to ``end``."""
    left = [0 if s == end else math.inf for s in range(4)]
    for options in reversed(turns):
        best = [math.inf] * 4
        for a, b, cost, _ in options:
            best[a] = min(best[a], cost + left[b])
        left = best
    return left


def states_between(turns: list[Steps], start: int, end: int) -> list[int]:
    """The state before each turn and after the last, on the cheapest way from ``start`` to ``end``; of equal ones, that with the least audit."""
    states = [start, *[-1] * (len(turns) - 1), end]
    open_parts = [(0, len(turns))]
    while open_parts:
        low, high = open_parts.pop()
        if high - low > 1:
            middle = (low + high) // 2
            there, onward = forward(turns[low:middle], states[low]), backward(turns[middle:high], states[high])
            states[middle] = min(range(4), key=lambda s: (there[s][0] + onward[s], there[s][1]))
            open_parts += [(low, middle), (middle, high)]
    return states


def _edits(turns: list[Steps], start: int, end: int) -> tuple[list[str], int]:
    states = states_between(turns, start, end) if turns else [start]
    chosen = [min((cost, edits) for a, b, cost, edits in options if (a, b) == way) for options, way in zip(turns, zip(states, states[1:]))]
    return [edits for _, edits in chosen], sum(cost for cost, _ in chosen)


@lru_cache(maxsize=50_000)
def _short_edits(kinds: tuple[tuple[int, bool], ...]) -> tuple[list[str], int]:
    return _edits([*(steps(*k) for k in kinds), END], START, START)


class Part:
    """Consecutive turns of a conversation: their faults, and the turns that can stay.

    ``rows`` are (turn, role, text, copies, seen) in order; ``seen`` tells whether role and text came earlier, and is
    worked out here if it is None.  ``before`` is (last turn number, last role initial) of the part before.
    """

    def __init__(self, rows: Iterable[tuple], before: tuple[int | None, str | None] = (None, None)):
        self.rows, self.live = [], []
        self.counts = dict.fromkeys(COUNTS, 0)
        known: set[tuple[str, str]] = set()
        self.last_turn, self.last_initial = before
        for turn, role, text, copies, seen in rows:
            if turn is not None and turn != self.last_turn:
                self.counts["gaps"] += turn - self.last_turn - 1 if self.last_turn is not None else 0
                self.last_turn = turn
            initial = role[:1]
            self.counts["illegal"] += (self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au")) + (copies - 1)
            self.last_initial = initial
            said = text.rstrip(BLANK)
            seen = (role, text) in known if seen is None else seen
            known.add((role, text))
            dropped = copies if seen or not said else copies - 1
            self.counts["blank" if not said else "duplicate"] += dropped
            self.counts["cost"] += dropped * DELETE
            self.rows.append((role, text, dropped, dropped < copies))
            if dropped < copies:
                broken = not said.endswith(ENDS)
                self.counts["truncated"] += broken
                self.live.append((ROLES.get(initial, -1), broken))

    def repaired(self, start: int, end: int | None) -> tuple[str, list[dict[str, str]]]:
        """Audit and turns after the repair from state ``start`` to ``end`` (None: to the end of the conversation)."""
        if end is None and start == START and len(self.live) <= 40:
            edits, cost = _short_edits(tuple(self.live))
        else:
            edits, cost = _edits([*(steps(*k) for k in self.live), *([END] if end is None else [])], start, START if end is None else end)
        self.counts["cost"] += cost
        audit, turns, state, chosen = [], [], start, iter(edits)

        def said(role: str, text: str) -> None:
            turns.append({"role": role, "text": text})
        for role, text, dropped, lives in self.rows:
            edit = next(chosen) if lives else ""
            audit.append(edit + "D" * dropped)
            for letter in edit:
                if letter == "K":
                    state = ROLES[role[0]]
                    said(role, text)
                elif letter != "D":
                    state = _next(state)
                    said(NAMES[state], text if letter == "R" else "")
        for letter in next(chosen, ""):
            audit.append(letter)
            state = _next(state)
            said(NAMES[state], "")
        return "".join(audit), turns


def _groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Runs of rows that agree in their first ``keys`` columns."""
    return groupby((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), key=lambda row: row[:keys])


def _tables(rows: Iterable[tuple], schema: pa.Schema, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``most`` characters of repaired turns, or 500 rows."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(t["text"]) for t in row[-1]) if isinstance(row[-1], list) else 0
        if len(held) == 500 or size > most:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)


_LONG = pa.int64()
_OUT = pa.schema([("conv_id", _LONG), ("part", _LONG), *((c, _LONG) for c in COUNTS), ("audit", pa.string()),
                  ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
_OUT_SQL = f"conv_id long, part long, {', '.join(f'{c} long' for c in COUNTS)}, audit string, {REPAIRED}"
ORDER = ["turn", "role", "text"]


def _row(conv_id: int | None, number: int | None, part: Part, start: int = START, end: int | None = None) -> tuple:
    audit, turns = part.repaired(start, end)
    return conv_id, number, *(min(part.counts[c], 2**63 - 1) for c in COUNTS), audit, turns


def repair_conversations(turns: DataFrame, long_turns: int = LONG_TURNS, long_chars: int = LONG_CHARS) -> DataFrame:
    """Repair every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) at the least cost.

    Turns are taken by number (null first), then role and text.  A turn is at
    fault if it is blank, repeats an earlier role and text, or breaks off; only
    its first fault counts.  Blank and repeated turns are deleted; others are
    kept, given to the user or assistant, or deleted, and turns without text
    may be inserted, until an optional system turn is followed by user and
    assistant in turns.

    Returns for every conversation: ``gaps`` in the turn numbers, the faults,
    ``illegal`` neighbours of roles, the ``cost``, the ``audit`` (one letter for each
    edit: K, R, D, I; of equally cheap ones the first in the alphabet) and the
    ``repaired`` turns.  A long conversation comes in several rows, numbered by
    ``part`` (else null); ``conversation_digests`` joins them.  Null roles and texts
    count as a space, null conv_ids as one conversation.  Other columns are ignored.
    """
    spark = turns.sparkSession
    bounded_batches(spark)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    long = stored(rows.groupBy("conv_id").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("size"))
                  .where((F.col("n") > long_turns) | (F.col("size") > long_chars)).select(F.col("conv_id").alias("of"), "n"), "long-conversations")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tables((_row(key[0], None, Part((*row[1:], 1, None) for row in group)) for key, group in _groups(batches, 1)), _OUT)

    in_long = F.col("conv_id").eqNullSafe(F.col("of"))
    any_long = not long.isEmpty()
    # Spark sees from the constant null that no row of this table has a part, and need not run it to find those that have.
    short = (rows.join(long, in_long, "left_anti") if any_long else rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", *ORDER).mapInArrow(whole, _OUT_SQL).withColumn("part", F.lit(None).cast("long"))
    if not any_long:
        return short
    return short.unionByName(_repair_in_parts(rows.join(long, in_long).drop("of", "n"), math.ceil(long.agg(F.sum("n")).first()[0] / long_turns) + 1))


def _repair_in_parts(rows: DataFrame, parts: int) -> DataFrame:
    """``repair_conversations`` for long conversations: parts are solved for every state at their ends, joined, and solved again."""
    copies = rows.groupBy("conv_id", *ORDER).agg(F.count("*").alias("copies"))
    at = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    firsts = copies.groupBy(F.col("conv_id").alias("of"), F.col("role").alias("by"), F.col("text").alias("said")).agg(F.min(at).alias("first"))
    marked = (copies.join(firsts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.col("text") == F.col("said")))
              .withColumn("seen", ~F.col("turn").eqNullSafe(F.col("first.turn"))))
    placed = stored(marked.repartitionByRange(parts, "conv_id", *ORDER).select(
        "conv_id", F.spark_partition_id().cast("long").alias("part"), *ORDER, "copies", "seen"), "conversation-parts")

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (conv_id, number), group in _groups(batches, 2):
                part = Part(row[2:] for row in group)
                turns = [steps(*k) for k in part.live]
                ways = [(a, b, int(cost), place) for a in range(4) for b, (cost, place) in enumerate(forward(turns, a)) if cost < math.inf]
                yield conv_id, number, np.ravel(ways), part.last_turn, part.last_initial
        return _tables(rows(), pa.schema([("conv_id", _LONG), ("part", _LONG), ("ways", pa.list_(_LONG)), ("last_turn", _LONG), ("last_initial", pa.string())]))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (conv_id,), group in _groups(batches, 1):
                found = list(group)
                ways = [[tuple(w[i:i + 4]) for i in range(0, len(w), 4)] for _, _, w, _, _ in found]
                states = states_between([*ways, END], START, START)
                turn = initial = None
                for i, (_, number, _, last_turn, last_initial) in enumerate(found):
                    yield conv_id, number, states[i], states[i + 1] if i + 1 < len(found) else None, turn, initial
                    turn, initial = last_turn if last_turn is not None else turn, last_initial
        return _tables(rows(), pa.schema([("of", _LONG), ("number", _LONG), ("start", _LONG), ("end", _LONG), ("turn_before", _LONG), ("initial_before", pa.string())]))

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tables((_row(conv_id, number, Part((row[6:] for row in group), (turn, initial)), start, end)
                        for (conv_id, number, start, end, turn, initial), group in _groups(batches, 6)), _OUT)

    ordered = ["conv_id", "part", *ORDER]
    ends = (placed.repartition("conv_id", "part").sortWithinPartitions(*ordered)
            .mapInArrow(tables, "conv_id long, part long, ways array<long>, last_turn long, last_initial string")
            .repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(joined, "of long, number long, start long, end long, turn_before long, initial_before string"))
    return (placed.join(stored(ends, "conversation-parts"), F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("number")))
            .select("conv_id", "part", "start", "end", "turn_before", "initial_before", *ORDER, "copies", "seen")
            .repartition("conv_id", "part").sortWithinPartitions(*ordered).mapInArrow(solved, _OUT_SQL)
            .withColumn("part", F.coalesce("part", F.lit(0))))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``, with ``repaired_sha256`` (of role:text, joined by line ends) for its turns.

    A digest needs a conversation's turns in order, so the parts of a long one pass through one task, one at a time.
    """
    bounded_batches(repaired.sparkSession)
    names = ["conv_id", *COUNTS, "audit", "repaired_sha256"]
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (conv_id,), group in _groups(batches, 1):
                digest, counts, audit, between = hashlib.sha256(), [0] * len(COUNTS), [], ""
                for _, _, *own, letters, turns in group:
                    counts = [a + b for a, b in zip(counts, own)]
                    audit.append(letters)
                    for turn in turns:
                        digest.update(f"{between}{turn['role']}:{turn['text']}".encode("utf-8", "surrogatepass"))
                        between = "\n"
                yield conv_id, *counts, "".join(audit), digest.hexdigest()
        return _tables(rows(), pa.schema([("conv_id", _LONG), *((c, _LONG) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    whole = repaired.where("part is null").withColumn("repaired_sha256", F.sha2(F.encode(lines, "UTF-8"), 256)).select(*names)
    parts = repaired.where("part is not null").repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        merged, f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string")
    return whole.unionByName(parts)
