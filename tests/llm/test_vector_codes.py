"""Vector codes against plain k-means that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np

from wattline.llm import vector_codes as codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), number) for number, entry in enumerate(book))


def plain_codes(rows, entries, rounds=2):
    whole = {
        i: [math.floor(256 * float(np.float32(x))) for x in v]
        for i, v, _ in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    labels = {i: label for i, _, label in rows}
    width = len(next(iter(whole.values()))) // 16
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(16)]
    parts = {i: cut(whole[i]) for i in sorted(whole)}
    books = [[parts[i][p] for i in list(parts)[:entries]] for p in range(16)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for mine in parts.values():
                members[nearest(mine[p], book)[1]].append(mine[p])
            for entry, held in members.items():
                book[entry] = [sum(column) // len(held) for column in zip(*held)]
    found = {i: [nearest(mine[p], books[p]) for p in range(16)] for i, mine in parts.items()}
    error = {i: sum(d for d, _ in mine) for i, mine in found.items()}
    by_label = defaultdict(int)
    for i, e in error.items():
        by_label[labels[i]] += e
    digest = hashlib.sha256(",".join(str(n) for b in books for e in b for n in e).encode()).hexdigest()
    return {
        (i, "".join(f"{n:02x}" for _, n in mine), error[i], by_label[labels[i]], digest) for i, mine in found.items()
    }


def coded(spark, rows, **sizes):
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(3)
    return codes.vector_codes(codes.whole_vectors(table, "vec_id", "embedding", "label"), **sizes)


def test_same_as_plain_k_means(spark):
    pick = random.Random(3)
    # Few distinct values, so that many distances tie.
    for coarse, dims in ((False, 32), (True, 48)):
        draw = lambda: pick.randrange(-3, 4) / 256 if coarse else pick.gauss(0, 0.2)
        rows = [(i * 3, [draw() for _ in range(dims)], pick.choice([None, 1, 2])) for i in range(150)]
        rows += [(1, None, 1), (2, [None] * dims, 1), (4, [float("nan")] * dims, 1), (5, [math.inf] * dims, 2)]
        assert {tuple(r) for r in coded(spark, rows, entries=20).collect()} == plain_codes(rows, 20)


def test_fewer_rows_than_entries_and_odd_lengths(spark):
    rows = [(1, [0.5] * 17, None), (2, [0.25] * 3, None), (2, [0.25] * 3, 7), (3, [], 7)]
    got = coded(spark, rows).collect()
    assert [r["error"] for r in got] == [0] * 4
    assert len({r["code"] for r in got}) == 3


def test_empty_table(spark):
    assert coded(spark, [(1, None, 1)]).collect() == []
    assert coded(spark, []).columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]


def test_rings_leave_out_entries_that_cannot_win():
    pick = np.random.default_rng(4)
    centres = pick.integers(-5000, 5000, (64, 4))
    parts = centres[pick.integers(0, 64, 2000)] + pick.integers(-50, 50, (2000, 4))
    book = codes.Codebook(centres)
    first, own = book.nearest(parts, book.guess(parts))
    assert (first == ((parts[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert book.rings(first, own).mean() < 2
