"""The closest names equal a comparison of every pair."""

from __future__ import annotations

import random

import pytest

from wattline.operators import nearest_names as nearest
from wattline.plans.dimensions import suggest_plant_operators


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def closest(text, names, k):
    return sorted((distance(text, name), name) for name in names)[:k]


def made_up_names(number, seed):
    pick = random.Random(seed)
    parts = ["TERMO", "ALBA", "RIO ", "Ñ", "GRANDE", "CC", " ", "1", "日", "SAN ", "A", "B"]
    return ["".join(pick.choices(parts, k=pick.randrange(0, 6))) for _ in range(number)]


def test_trie_finds_the_closest_names():
    names = made_up_names(400, 1)
    trie = nearest.NameTrie(names)
    for text in made_up_names(60, 2) + ["", "X" * 90]:
        for k in (1, 5, 1000):
            assert trie.nearest(text, k) == closest(text, set(names), k)


@pytest.mark.parametrize("block", [20_000, 50])
def test_nearest_names_over_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "NAMES_PER_BLOCK", block)
    monkeypatch.setattr(nearest, "WANTED_PER_BLOCK", block)
    names, wanted = made_up_names(300, 3), made_up_names(120, 4)
    table = lambda texts: spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    got = {}
    for row in nearest.nearest_names(table(wanted), table(names), 5).orderBy("wanted", "position").collect():
        got.setdefault(row["wanted"], []).append((row["distance"], row["name"]))
    assert got == {text: closest(text, set(names), 5) for text in wanted}


def test_suggestions_for_plants_without_operator(spark):
    plants = spark.createDataFrame(
        [
            ("P1", "Termoalba", "TERMOALBA", None),
            ("P2", "Termoalba 2", "TERMOALBA", None),
            ("P3", "Known", "KNOWN", "Somebody"),
            ("P4", None, None, None),
        ],
        "plant_code string, unit_name string, lookup_key string, operator string",
    )
    registry = spark.createDataFrame(
        [("TERMOALBA CC", "Alba SA"), ("TERMOALTA", "Alta SA"), ("RIO", None), (None, "Nobody")],
        "name_key string, operator string",
    )
    got = {tuple(r) for r in suggest_plant_operators(plants, registry).collect()}
    assert got == {
        (code, place, unit, "TERMOALBA", key, operator, far)
        for code, unit in (("P1", "Termoalba"), ("P2", "Termoalba 2"))
        for place, key, operator, far in ((1, "TERMOALTA", "Alta SA", 1), (2, "TERMOALBA CC", "Alba SA", 3))
    }
    assert suggest_plant_operators(plants, registry.limit(0)).collect() == []
