"""Conversation repair against an exhaustive search over edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from wattline.llm import conversation_repair as repair

BLANK = " \t\n\x0b\f\r"
NAMES = {"u": "user", "a": "assistant"}
FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        body = text.strip(BLANK)
        if not body:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def allowed_next(roles):
    """Role initials that may follow ``roles`` in ``(s?(ua)+)?``."""
    if not roles:
        return "su"
    return {"s": "u", "u": "a", "a": "u"}[roles[-1]]


def cheapest(rows, found):
    """Edits by growing cost, then by their initials, until one gives a legal conversation."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and (not roles or roles[-1] == "a"):
            return cost, audit, out
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        for new in set(allowed_next(roles)) & set("ua"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, roles + new, (*out, f"{NAMES[new]}:")))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles, out))
        if found[at] in ("blank", "duplicate"):
            continue
        stays = cost + 5 * (found[at] == "truncated")
        if role[:1] and role[0] in allowed_next(roles):
            heapq.heappush(queue, (stays, audit + "K", at + 1, roles + role[0], (*out, f"{role}:{text}")))
        for new in set(allowed_next(roles)) & set("ua"):
            heapq.heappush(
                queue, (stays + 1, audit + "R", at + 1, roles + new, (*out, f"{NAMES[new]}:{text}"))
            )
    raise AssertionError("every conversation can be repaired")


def expected(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    found = faults(rows)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    cost, audit, out = cheapest(rows, found)
    counts = [found.count(name) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up_conversations(number, length):
    """Random turns, made up to hold every kind of fault; some have no role, text or number."""
    pick = random.Random(5)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why?", "Well. ", "One more."]
    roles = ["system", "user", "user", "assistant", "assistant", None, "tool", ""]
    rows = {}
    for conv in range(number):
        turn, mine = 0, []
        for _ in range(pick.randrange(1, length)):
            turn += pick.choice([0, 1, 1, 1, 3])
            mine.append((pick.choice([turn] * 9 + [None]), pick.choice(roles), pick.choice(texts)))
        rows[conv] = mine
    return rows


def report(spark, rows, extra=()):
    flat = [(conv, *row, "x") for conv, mine in rows.items() for row in mine]
    schema = "conv_id long, turn long, role string, text string, symbol string"
    ids = spark.createDataFrame([(conv,) for conv in [*rows, *extra]], "conv_id long")
    found = repair.repair_report(spark.createDataFrame(flat, schema).repartition(3), ids).collect()
    assert len(found) == len({r["conv_id"] for r in found})
    return {r["conv_id"]: tuple(r[f] for f in (*FIELDS, "repaired_sha256")) for r in found}


def test_cheapest_repairs(spark):
    rows = made_up_conversations(300, 12)
    rows[None] = [(0, "user", "Hello."), (2, "assistant", "Good day.")]
    got = report(spark, rows, extra=[999])
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {conv: expected(mine) for conv, mine in rows.items()}


def test_long_conversation_in_many_segments(spark, monkeypatch):
    monkeypatch.setattr(repair, "TURN_BLOCK", 7)
    pick = random.Random(6)
    rows = {1: [], 2: [(3, "user", "Same.")] * 50}
    for turn in range(400):
        role = pick.choice(["user", "assistant"])
        rows[1].append((turn, role, f"Number {turn}" + pick.choice([".", ".", "", "!"])))
    assert report(spark, rows) == {conv: expected(mine) for conv, mine in rows.items()}


def test_repaired_turns(spark):
    # Made up: the answer to the first question is missing and the last turn has the wrong role.
    rows = [(1, 0, "user", "Where?"), (1, 1, "user", "Here."), (1, 2, "user", "When?"), (1, 3, "user", "Now.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plans = repair.repair_plans(turns)
    out = repair.repaired_turns(turns, plans).orderBy("place").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in out] == [
        ("K", "user", "Where?"),
        ("R", "assistant", "Here."),
        ("K", "user", "When?"),
        ("R", "assistant", "Now."),
    ]


def test_empty_table(spark):
    assert report(spark, {}) == {}


def test_grammar_gives_back_its_strings():
    pick = random.Random(7)
    strings = [bytes(pick.choices(range(16), weights=[9, 1] * 8, k=pick.randrange(1, 60))) for _ in range(80)]
    strings.append(bytes([3]) * 41)
    rules, written = repair.grammar(strings)

    def spelled(symbol):
        return bytes([symbol]) if symbol < 16 else b"".join(map(spelled, rules[symbol - 16]))

    assert rules
    assert [b"".join(map(spelled, row[:-1])) for row in written] == strings
