import random
from collections import Counter

import numpy as np

from wattline.llm import repeated_spans
from wattline.llm.repeat_index import match_lengths
from wattline.llm.repeated_spans import remove_repeats


def by_hand(rows, length):
    """Count every string of the corpus and drop the bytes under repeated ones."""
    raws = [(i, (t or "").encode()) for i, t in rows]
    counts = Counter(r[p : p + length] for _, r in raws for p in range(len(r) - length + 1))
    out = []
    for i, raw in raws:
        gone = bytearray(len(raw))
        for p in range(len(raw) - length + 1):
            if counts[raw[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((i, len(raw), sum(gone), (b"\0" + gone).count(b"\0\1"), kept))
    return sorted(out, key=str)


def texts(seed=1):
    draw = random.Random(seed)
    prose = lambda n: " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(n))
    passage, edge = prose(90), prose(40)
    rows = [prose(draw.randint(1, 200)) for _ in range(30)]
    rows += [f"{prose(30)} {passage} {prose(30)}" for _ in range(12)]
    rows += [passage[:260] + edge + passage[100:], passage[150:] + edge + prose(9)]
    base = prose(300)
    rows += [base[: draw.randrange(900)] + "#" + base[draw.randrange(900) :] for _ in range(8)]
    rows += ["ab " * 200, "ab " * 90 + "x" + "ab " * 100, "y" * 300, prose(40_000), "", None, base, base]
    return list(enumerate(rows)) + [(3, rows[3]), (None, edge + edge)]


def test_match_lengths_equal_a_plain_search():
    draw = random.Random(2)
    text = [draw.randint(0, 2) for _ in range(120)]
    text = np.array(text + text[20:70] + [9])
    n = len(text)
    same = lambda a, b: next((k for k in range(n) if max(a, b) + k >= n or text[a + k] != text[b + k]), n)
    assert match_lengths(text).tolist() == [max(same(a, b) for b in range(n) if a != b) for a in range(n)]


def test_removal_equals_a_count_of_all_strings(spark, documents, monkeypatch):
    rows = texts()
    want = by_hand(rows, 200)
    for segments_per_part in (512, 3):  # the second deals common anchors over several indexes
        monkeypatch.setattr(repeated_spans, "SEGMENTS_PER_PART", segments_per_part)
        got = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in remove_repeats(documents(rows), length=200).collect()]
        assert sorted(got, key=str) == want


def test_empty_table(spark, documents):
    assert remove_repeats(documents([])).count() == 0
