import random

import pytest
from pyspark.sql import functions as F

from wattline.llm.toxicity import FuzzyTrie, learn_toxicity, toxicity_score

INSULTS = ["grumblehead", "snotface", "dimwitted"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_exactly_one_edit():
    draw = random.Random(1)
    words = ["abcab", "bcaba", "aabbcc"]
    trie = FuzzyTrie(words)
    for _ in range(4_000):
        word = "".join(draw.choices("abc", k=draw.randint(3, 7)))
        near = sorted(w for w in words if distance(w, word) <= 1)
        assert trie.find(word) == (near[0] if near else None)


@pytest.fixture(scope="module")
def examples():
    """Invented texts; the toxic ones hold made-up insults."""
    draw = random.Random(2)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sal", "po", "der"]
    rows = []
    for i in range(500):
        words = ["".join(draw.choices(syllables, k=3)) for _ in range(draw.randint(10, 80))]
        toxic = int(i % 5 == 0)
        if toxic:
            for insult in draw.sample(INSULTS, 2):
                words.insert(draw.randrange(len(words)), insult)
        rows.append((i, " ".join(words), toxic))
    return rows


def test_misspelled_insults_count_and_quoted_ones_count_less(spark, documents, examples):
    docs = documents([(i, t) for i, t, _ in examples[:400]])
    labels = spark.createDataFrame([(i, y) for i, _, y in examples] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    tail = "kalomi rentusal poderka milosal " * 5
    cases = [
        (1, f"You grumblehead, you snotface {tail}"),
        (2, f"You grumb1ehead, you snottface {tail}"),
        (3, f'He said "grumblehead" {tail}'),
        (4, tail),
        (5, None),
        (6, ""),
        (7, tail * 2_000),
        *[(100 + i, t) for i, t, _ in examples[400:]],
    ]
    rows = documents(cases).select("doc_id", toxicity_score(model, F.col("text")).alias("s")).collect()
    score = {r["doc_id"]: r["s"]["score"] for r in rows}
    assert score[1] >= 0.5 and score[2] >= 0.5
    assert score[4] < score[3] < score[1] and score[3] < 0.5
    assert max(score[i] for i in (4, 5, 6, 7)) < 0.5
    right = sum((score[100 + i] >= 0.5) == bool(y) for i, _, y in examples[400:])
    assert right >= 95


def test_without_labels_or_rows(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = learn_toxicity(documents([(1, "a b")]), none)
    scored = documents([(1, "a b"), (2, None)]).select(toxicity_score(model, F.col("text")).alias("s"))
    assert all(0 <= r["s"]["score"] <= 1 for r in scored.collect())
    assert documents([]).select(toxicity_score(model, F.col("text"))).count() == 0
