import random
import re
from collections import Counter

import numpy as np
import pytest

from wattline.llm.quality_rules import (
    LEAST_ROWS,
    NEARLY_ALL,
    PLAIN_BANDS,
    SLACK,
    keep_good_documents,
    learn_bands,
    quality_report,
)


def by_hand(text):
    """The base measures, counted plainly."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = set()
    for i in range(len(words) - 2):
        if windows[tuple(words[i : i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, lines, len(covered), failed


def prose(words, seed):
    draw = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sal", "po", "der", "vin", "esh", "or", "um"]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))


ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "a b c a b c a b"),
    (5, "same line\nsame line\n\n\nother é\u00a0ü 🙂 #*$"),
    (6, prose(120, 1)),
    (6, prose(120, 1)),
    (7, "spam " * 400),
    (8, prose(60, 2) + "\n" + "ab cd\n" * 40),
    (None, prose(30_000, 3)),
    (9, prose(2_000, 4) + " again and again" * 2_000),
]


def test_base_measures_equal_a_plain_count(spark, documents):
    got = quality_report(documents(ROWS)).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    have = Counter((r["doc_id"], *[r[c] for c in columns]) for r in got)
    assert have == Counter((i, *by_hand(text)) for i, text in ROWS)


def test_prose_is_kept_and_repetition_and_noise_are_not(spark, documents):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    noise = " ".join("".join(random.Random(i).choices(letters, k=40)) for i in range(80))
    rows = [*ROWS, (10, noise)]
    kept = {r["doc_id"] for r in quality_report(documents(rows)).where("kept").collect()}
    assert kept == {6, None}
    table = documents(rows)
    good = keep_good_documents(table)
    assert good.columns == table.columns and good.count() == 3


def test_junk_at_the_end_of_a_long_text_is_found(spark, documents):
    good = prose(20_000, 5)
    good = good[: len(good) // 4_096 * 4_096]
    # Made-up junk just short of a full chunk.
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    noise = "".join(random.Random(6).choices(letters, k=4_000))
    rows = [(1, good), (2, good + prose(500, 7)), (3, good + "spam " * 800), (4, good + noise)]
    assert {r["doc_id"] for r in quality_report(documents(rows)).where("kept").collect()} == {1, 2}


def test_learned_bands_tell_thin_text_from_good(spark, documents):
    """Made-up good prose, and documents of the same lengths that draw on a tenth of its words."""
    draw = random.Random(8)
    few = prose(60, 9).split()
    rows = [(i, prose(draw.randint(80, 1_500), 100 + i)) for i in range(700)]
    rows += [(1_000 + i, " ".join(draw.choices(few, k=draw.randint(80, 1_500)))) for i in range(60)]
    table = documents(rows)
    labels = spark.createDataFrame([(i, 1) for i in range(500)] + [(None, 1), (3, None), (1_000, 0)], "doc_id long, quality int")
    bands = learn_bands(table, labels)
    assert bands != PLAIN_BANDS
    kept = {r["doc_id"] for r in keep_good_documents(table, bands).collect()}
    assert len(kept & set(range(500, 700))) >= 197
    assert not kept & set(range(1_000, 1_060))
    assert learn_bands(table, labels.limit(0)) == PLAIN_BANDS


def test_bands_are_learned_from_every_good_document(spark, documents):
    """Made-up short texts, and long ones spread among them: each length class reaches the bands whole."""
    short = [prose(60, seed) for seed in range(50)]
    rows = [(i, short[i % 50]) for i in range(9_000)]
    rows += [(9_000 + i, prose(1_000, 200 + i)) for i in range(LEAST_ROWS)]
    labels = spark.range(len(rows)).selectExpr("id AS doc_id", "1 AS quality")
    bands = learn_bands(documents(rows), labels)
    ratios = [r["lowest_chunk_ratio"] for r in quality_report(documents(rows[9_000:])).collect()]
    low, middle, _ = np.quantile(ratios, NEARLY_ALL)
    assert bands.chunk[0] == pytest.approx(low - SLACK * (middle - low))


def test_empty_table(spark, documents):
    assert quality_report(documents([])).count() == 0
