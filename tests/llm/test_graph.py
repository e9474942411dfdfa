"""Connected components, and the number of rounds that long chains take."""

from __future__ import annotations

from wattline.llm import graph


def test_long_chain_in_few_rounds(spark, monkeypatch):
    rounds = []
    store = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, name: rounds.append(name) or store(df, name))
    chain = [(i, i + 1) for i in range(1_000)]
    star = [(5_000, 5_001 + i) for i in range(50)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (9_000, 8_999)], "a long, b long")
    got = {r["node"]: r["root"] for r in graph.connected_components(links).collect()}
    want = dict.fromkeys(range(1_001), 0) | dict.fromkeys(range(5_000, 5_051), 5_000) | {8_999: 8_999, 9_000: 8_999}
    assert got == want
    assert rounds.count("round") <= 15


def test_no_links(spark):
    assert graph.connected_components(spark.createDataFrame([(3, 3)], "a long, b long")).collect() == []
