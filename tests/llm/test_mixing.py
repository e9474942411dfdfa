import random

import numpy as np
import pytest

from wattline.llm.mixing import domain_of, domain_posteriors, draw_documents, fit_shifts, mixing_rates, projected_rates, target_shares

VOCABULARY = {"good": "river mountain valley forest", "poor": "click buy cheap now", "toxic": "rude nasty vile mean"}


@pytest.fixture(scope="module")
def corpus():
    """Invented texts of three domains, of very different lengths."""
    draw = random.Random(4)
    rows = []
    for i in range(600):
        name = draw.choices(("good", "poor", "toxic"), (6, 3, 1))[0]
        words = VOCABULARY[name].split() + ["the", "and", "of"]
        rows.append((i, " ".join(draw.choices(words, k=draw.randint(20, 400))), name))
    return rows


def labels_of(spark, corpus):
    rows = [(i, int(n != "poor"), int(n == "toxic")) for i, _, n in corpus[:200]]
    return domain_of(spark.createDataFrame([*rows, rows[0], (None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int"))


def test_expected_tokens_meet_the_targets(spark, documents, corpus):
    targets = {"good": 0.7, "poor": 0.2, "toxic": 0.1}
    table = documents([(i, t) for i, t, _ in corpus] + [(900, None), (901, "")])
    rows = mixing_rates(table, labels_of(spark, corpus), targets).collect()
    sums = dict.fromkeys(targets, 0.0)
    for r in rows:
        assert r["rate"] >= 0
        for name, p in zip(r["domains"], r["p"]):
            sums[name] += r["rate"] * r["tokens"] * p
    total = sum(sums.values())
    assert all(abs(sums[n] / total - share) < 0.01 for n, share in targets.items())
    assert [r["rate"] for r in rows if r["doc"]["doc_id"] in (900, 901)] == [1.0, 1.0]


def test_many_domains_with_unsure_posteriors(spark):
    names = list("abcdefgh")
    p = np.random.default_rng(1).dirichlet([3.0] * 8, 400)
    table = spark.createDataFrame([(100.0, row.tolist()) for row in p], "tokens double, p array<double>")
    targets = dict(zip(names, [0.16, 0.12, 0.12, 0.12, 0.12, 0.12, 0.12, 0.12]))
    wanted = target_shares(names, targets)
    shares = lambda shift: projected_rates(p, shift, wanted) @ p / (projected_rates(p, shift, wanted) @ p).sum()
    assert np.allclose(shares(fit_shifts(table, names, targets)), list(targets.values()), atol=0.005)
    with pytest.warns(UserWarning, match="misses its targets"):
        shift = fit_shifts(table, names, {"a": 1.0})
    assert projected_rates(p, shift).any()


def test_the_wanted_domain_is_kept(spark, documents, corpus):
    table = documents([(i, t) for i, t, _ in corpus])
    drawn = draw_documents(table, labels_of(spark, corpus))
    assert drawn.columns == table.columns
    ids = {r["doc_id"] for r in drawn.collect()}
    assert {i for i, _, n in corpus if n == "good"} <= ids and len(ids) < len(corpus) - 100


def test_the_draw_meets_the_targets(spark, documents, corpus):
    """Tokens of the drawn documents, by the classifier's own view of them."""
    table, labels = documents([(i, t) for i, t, _ in corpus]), labels_of(spark, corpus)
    targets = {"good": 0.8, "poor": 0.15, "toxic": 0.05}
    scored, names = domain_posteriors(table, labels)
    known = {r["doc"]["doc_id"]: r["tokens"] * np.array(r["p"]) for r in scored.collect()}
    drawn = sum(known[r["doc_id"]] for r in draw_documents(table, labels, targets).collect())
    assert dict(zip(names, drawn / drawn.sum())) == pytest.approx(targets, abs=0.02)


def test_without_labels_or_rows(spark, documents, corpus):
    none = labels_of(spark, corpus).limit(0)
    assert {r["rate"] for r in mixing_rates(documents([(1, "a b"), (2, None)]), none).collect()} == {1.0}
    assert mixing_rates(documents([]), none).count() == 0
