"""Cheapest repair of conversations whose turns are missing, doubled, cut off or misattributed.

A well-formed conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Each row of a conversation becomes one symbol, its
role and its first fault, and each symbol a small table of moves: for every pair of
states of that pattern the least cost, and the edits that reach it.  Tables of
neighbouring rows combine by (min, +), in any grouping.  So the symbol strings of
many conversations share one Re-Pair grammar: a pair of symbols that occurs often
becomes a rule, its table is worked out once from its two halves, and every
conversation that holds the pair uses it.  Edits are kept as ropes, which share the
text of their halves.

Conversations are cut into segments of neighbouring turns, so the rows of a very long
one are spread over many tasks; only its texts pass through one task, row by row, when
the repaired conversation is written out in order.

Edits and costs: Keep 0, Rerole to user or assistant 1, Delete 2, Insert an empty
turn 5; a truncated turn that stays costs 5 more, and blank or repeated turns must go.
Among equally cheap repairs the one with the least string of edit initials wins.

A null role or text counts as one space and a null turn comes first.  Rows of one turn
go by role, then by the start of the text and its digest, and equal rows count one by
one.  A null ``conv_id`` is a conversation like any other; an empty table gives empty
results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattline.llm.texts import materialize

BLANKS = " \t\n\x0b\f\r"
INSERT_COST, DELETE_COST, REROLE_COST, TRUNCATED_COST = 5, 2, 1, 5
TURN_BLOCK = 4_096  # turns whose rows are dealt out together
SEGMENT_ROWS = 4_096  # symbols of one segment at most
SHARED_SYMBOLS = 1_000_000  # symbols that share one grammar
LEAST_USES = 4  # a pair that occurs less often gets no rule
LEAD = 64

# Symbols: 4 x role + fault.
ROLES = "sua"  # initials of system, user and assistant; any other role is number 3
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

# States of the pattern: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
WANTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # the turn to insert or rerole to
LEGAL_PAIRS = {"su", "ua", "au"}

PLAN_COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
PLAN_SCHEMA = f"conv_id long, {PLAN_COUNTS}, audit string"
SPAN_SCHEMA = (
    "conv_id long, block long, part long, first_turn long, last_turn long, turns long, "
    "ends array<long>, counts array<long>, moves array<struct<start: long, stop: long, cost: long, audit: string>>"
)
REPAIRED_SCHEMA = "conv_id long, place long, edit string, role string, text string"

Rope = str | tuple  # a string, or a pair of ropes


def rope_text(rope: Rope) -> str:
    parts, todo = [], [rope]
    while todo:
        top = todo.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            todo += (top[1], top[0])
    return "".join(parts)


def joined(left: Rope, right: Rope) -> Rope:
    """Two ropes as one; short strings are put together at once."""
    if not left or not right:
        return left or right
    if isinstance(left, str) and isinstance(right, str) and len(left) + len(right) <= 64:
        return left + right
    return left, right


class Span(NamedTuple):
    """What neighbouring rows amount to: role numbers at both ends, counts, and moves.

    ``counts`` are blank, duplicate and truncated rows and illegal neighbours;
    ``moves`` maps (state before, state after) to (cost, edits).
    """

    first: int
    last: int
    counts: tuple[int, int, int, int]
    moves: dict[tuple[int, int], tuple[int, Rope]]


def chained(left: dict, right: dict) -> dict:
    """The (min, +) product of two tables of moves; ties go to the least edits.

    Equally cheap edits of the same rows are never a prefix of each other, since what
    one had more would be insertions, which cost.  So the least stays the least
    whatever follows.
    """
    out: dict[tuple[int, int], tuple[int, Rope]] = {}
    for (start, middle), (cost, edits) in left.items():
        for stop in range(4):
            if (step := right.get((middle, stop))) is None:
                continue
            total, old = cost + step[0], out.get((start, stop))
            if old is None or total < old[0]:
                out[start, stop] = total, joined(edits, step[1])
            elif total == old[0]:
                rope = joined(edits, step[1])
                if rope_text(rope) < rope_text(old[1]):
                    out[start, stop] = total, rope
    return out


def combined(left: Span, right: Span) -> Span:
    counts = [a + b for a, b in zip(left.counts, right.counts)]
    counts[3] += (ROLES + "o")[left.last] + (ROLES + "o")[right.first] not in LEGAL_PAIRS
    return Span(left.first, right.last, tuple(counts), chained(left.moves, right.moves))


def balanced(spans: list[Span]) -> Span:
    """All spans as one, in order, by halves, so that no rope is copied more than log times."""
    while len(spans) > 1:
        pairs = [combined(*spans[at : at + 2]) for at in range(0, len(spans) - 1, 2)]
        spans = pairs + spans[2 * len(pairs) :]
    return spans[0]


def insertions() -> dict:
    """Moves by inserted turns alone: none, one or two, since a third undoes the first."""
    moves = {(state, state): (0, "") for state in range(4)}
    for state, role in WANTED.items():
        once = NEXT[state, role]
        twice = NEXT[once, WANTED[once]]
        moves[state, once] = INSERT_COST, "I"
        moves.setdefault((state, twice), (2 * INSERT_COST, "II"))
    return moves


INSERTIONS = insertions()


def row_span(symbol: int) -> Span:
    """One row, with whatever is inserted after it."""
    role, fault = divmod(symbol, 4)
    moves = {(state, state): (DELETE_COST, "D") for state in range(4)}
    if fault in (SOUND, TRUNCATED):
        stays = TRUNCATED_COST * (fault == TRUNCATED)
        for state in range(4):
            kept = NEXT.get((state, (ROLES + "o")[role]))
            if kept is not None:
                moves[state, kept] = stays, "K"
            moves.setdefault((state, NEXT[state, WANTED[state]]), (stays + REROLE_COST, "R"))
    counts = (fault == BLANK, fault == DUPLICATE, fault == TRUNCATED, 0)
    return Span(role, role, tuple(map(int, counts)), chained(moves, INSERTIONS))


def grammar(strings: list[bytes]) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: rules for frequent pairs, and the strings written with them.

    Rule number ``i`` stands for symbol ``16 + i`` and holds the two symbols that it
    replaces.  The most frequent pair goes first, until none is frequent enough.
    """
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8).astype(np.int64)
    text[text == 0xFF] = -1  # ends of strings, never part of a pair
    rules: list[tuple[int, int]] = []
    while True:
        size = 16 + len(rules)
        inside = np.flatnonzero((text[:-1] >= 0) & (text[1:] >= 0))
        pairs, uses = np.unique(text[inside] * size + text[inside + 1], return_counts=True)
        if not len(uses) or uses.max() < LEAST_USES:
            break
        left, right = map(int, divmod(pairs[uses.argmax()], size))
        at = inside[(text[inside] == left) & (text[inside + 1] == right)]
        if left == right:  # in a run of one symbol, every other place
            new_run = np.concatenate(([True], np.diff(at) > 1))
            start = np.maximum.accumulate(np.where(new_run, at, -1))
            at = at[(at - start) % 2 == 0]
        text[at] = size
        text = np.delete(text, at + 1)
        rules.append((left, right))
    return rules, np.split(text, np.flatnonzero(text < 0) + 1)[: len(strings)]


def spans_of(strings: list[bytes]) -> dict[bytes, Span]:
    """The span of every distinct string, by one grammar that all of them share."""
    distinct = list(dict.fromkeys(strings))
    rules, written = grammar(distinct)
    known = [row_span(symbol) for symbol in range(16)]
    for left, right in rules:
        known.append(combined(known[left], known[right]))
    return {text: balanced([known[s] for s in row[:-1]]) for text, row in zip(distinct, written)}


def plan_of(span: Span) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation."""
    moves = chained(INSERTIONS, span.moves)
    ends = [moves[START, stop] for stop in (START, ASSISTANT) if (START, stop) in moves]
    cost, edits = min(((cost, rope_text(edits)) for cost, edits in ends))
    return cost, edits


# ------------------------------------------------------------- tables


def arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most a few megabytes, or one row."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += size(row)
        if weight > 4_000_000:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Rows with what orders them inside a conversation: turn, role, ``lead`` and ``digest``."""
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    return rows.withColumns({"lead": F.substring("text", 1, LEAD), "digest": F.md5("text")})


def turn_symbols(ordered: DataFrame) -> DataFrame:
    """``(conv_id, block, turn, role, lead, digest, symbol, copies)``: small rows, no texts.

    Equal rows of one turn come as one row with their number; ``symbol`` is that of the
    first.  A row repeats an earlier one if its conversation holds the same role and
    text in an earlier turn.
    """
    ending = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(ending == "", BLANK).when(~ending.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    initial = F.left("role", F.lit(1))
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    keys = ("conv_id", "turn", "role", "lead", "digest")
    kinds = ordered.select(*keys, (number * 4).alias("initial"), fault.alias("fault"))
    rows = materialize(
        kinds.groupBy(*keys, "initial", "fault").agg(F.count("*").alias("copies")), "conversation-turns"
    )
    seen = rows.groupBy("conv_id", "role", "digest").agg(
        F.min(F.coalesce("turn", F.lit(-(2**63)))).alias("first"), F.count("*").alias("places")
    )
    # Nearly all texts occur in one turn only; just the others need the join.
    seen = seen.where("places > 1").select(
        F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"), "first"
    )
    same = (
        F.col("conv_id").eqNullSafe(F.col("_conv"))
        & (F.col("role") == F.col("_role"))
        & (F.col("digest") == F.col("_digest"))
    )
    again = (F.col("first") < F.coalesce("turn", F.lit(-(2**63)))) & (F.col("fault") != BLANK)
    fault = F.when(again, DUPLICATE).otherwise(F.col("fault"))
    return rows.join(seen, same, "left").select(
        "conv_id",
        F.floor(F.col("turn") / TURN_BLOCK).alias("block"),
        *keys[1:],
        (F.col("initial") + fault).cast("long").alias("symbol"),
        "copies",
    )


def segments(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``(conv_id, block, part, first turn, last turn, turns, symbols)`` from rows in order."""
    for (conv, block), mine in groupby(rows, key=lambda row: row[:2]):
        part, symbols, turns = 0, bytearray(), []
        for _, _, turn, symbol, copies in mine:
            if turn is not None and (not turns or turns[-1] != turn):
                turns.append(turn)
            again = symbol if symbol % 4 == BLANK else symbol - symbol % 4 + DUPLICATE
            symbols += bytes([symbol]) + bytes([again]) * (copies - 1)
            while len(symbols) >= SEGMENT_ROWS:
                yield conv, block, part, *turn_range(turns), bytes(symbols[:SEGMENT_ROWS])
                symbols, turns, part = symbols[SEGMENT_ROWS:], turns[-1:], part + 1
        if symbols:
            yield conv, block, part, *turn_range(turns), bytes(symbols)


def turn_range(turns: list[int]) -> tuple:
    return (turns[0], turns[-1], len(turns)) if turns else (None, None, 0)


def shared_spans(found: Iterable[tuple]) -> Iterator[tuple]:
    """The rows of ``SPAN_SCHEMA`` for segments, many of which share a grammar."""
    held, weight = [], 0

    def solved() -> Iterator[tuple]:
        known = spans_of([row[-1] for row in held])
        for *place, text in held:
            span = known[text]
            moves = [
                {"start": a, "stop": b, "cost": cost, "audit": rope_text(edits)}
                for (a, b), (cost, edits) in span.moves.items()
            ]
            yield *place, [span.first, span.last], list(span.counts), moves

    for row in found:
        held.append(row)
        weight += len(row[-1])
        if weight > SHARED_SYMBOLS:
            yield from solved()
            held, weight = [], 0
    if held:
        yield from solved()


def whole_plans(rows: Iterable[tuple]) -> Iterator[tuple]:
    """One plan per conversation from its segments in order."""
    for conv, mine in groupby(rows, key=lambda row: row[0]):
        spans, low, high, turns = [], None, None, 0
        for _, _, _, first, last, number, ends, counts, moves in mine:
            if number:
                turns += number - (first == high)
                low, high = first if low is None else low, last
            table = {(m["start"], m["stop"]): (m["cost"], m["audit"]) for m in moves}
            spans.append(Span(*ends, tuple(counts), table))
        span = balanced(spans)
        gaps = high - low + 1 - turns if turns else 0
        yield conv, gaps, *span.counts, *plan_of(span)


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair with its cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  ``gaps`` counts the turn numbers that are missing between the first and the
    last, ``illegal`` the neighbours that break the pattern, and ``audit`` holds the
    initials of all edits in order.
    """
    span_schema, plan_schema = arrow_schema(SPAN_SCHEMA), arrow_schema(PLAN_SCHEMA)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared_spans(segments(arrow_rows(batches)))
        return in_batches(found, span_schema, lambda row: 400 + 16 * sum(row[7]))

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(whole_plans(arrow_rows(batches)), plan_schema, lambda row: 100 + len(row[-1]))

    order = ("conv_id", "block", "turn", "role", "lead", "digest")
    rows = turn_symbols(ordered_turns(turns)).repartition("conv_id", "block").sortWithinPartitions(*order)
    parts = rows.select("conv_id", "block", "turn", "symbol", "copies").mapInArrow(spans, SPAN_SCHEMA)
    whole = parts.repartition("conv_id").sortWithinPartitions("conv_id", "block", "part")
    return whole.mapInArrow(plans, PLAN_SCHEMA)


def edited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Repaired turns ``(conv_id, place, edit, role, text)``, from each plan and the rows after it."""
    names = {"u": "user", "a": "assistant"}
    for conv, mine in groupby(rows, key=lambda row: row[0]):
        audit, at, state, place = next(mine)[2], 0, START, 0
        for _, role, text in mine:
            while audit[at] == "I":
                yield conv, place, "I", names[WANTED[state]], ""
                state, place, at = NEXT[state, WANTED[state]], place + 1, at + 1
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            role = names[WANTED[state]] if edit == "R" else role
            yield conv, place, edit, role, text
            state, place = NEXT[state, role[0]], place + 1
        for _ in audit[at:]:
            yield conv, place, "I", names[WANTED[state]], ""
            state, place = NEXT[state, WANTED[state]], place + 1


def with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan followed by its rows in order, as ``(conv_id, role, text)``."""
    head = plans.select("conv_id", F.lit(0).alias("kind"), F.lit("").alias("role"), F.col("audit").alias("text"))
    body = ordered_turns(turns).withColumn("kind", F.lit(1))
    both = head.unionByName(body, allowMissingColumns=True)
    order = ("conv_id", "kind", "turn", "role", "lead", "digest")
    return both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``edit``, ``role`` and ``text``.

    ``edit`` tells which turns were kept (K), given another role (R) or inserted (I).
    """
    schema = arrow_schema(REPAIRED_SCHEMA)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(edited(arrow_rows(batches)), schema, lambda row: 100 + len(row[-1]))

    return with_plans(turns, plans).mapInArrow(apply, REPAIRED_SCHEMA)


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation's ``role:text`` lines, hashed turn by turn.

    A conversation of which nothing is left has no row.
    """
    ddl = "conv_id long, repaired_sha256 string"
    schema = arrow_schema(ddl)

    def digests(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv, mine in groupby(edited(rows), key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, place, _, role, text in mine:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv, digest.hexdigest()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(digests(arrow_rows(batches)), schema, lambda row: 100)

    return with_plans(turns, plans).mapInArrow(apply, ddl)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Plans and digests, one row per conversation.

    ``conversations`` may list further ids (column ``conv_id``), such as those that have
    lost all rows; they count as empty.
    """
    plans = materialize(repair_plans(turns), "conversation-plans")
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    ids = ids.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    found = plans.join(
        repaired_digests(turns, plans).withColumnRenamed("conv_id", "_done"),
        F.col("conv_id").eqNullSafe(F.col("_done")),
        "left",
    )
    counts = [name.split()[0] for name in PLAN_COUNTS.split(", ")]
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
