import random

import xxhash

from wattline.llm.simhash import keep_one_per_group, near_duplicates, simhash


def plain_simhash(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def groups(rows):
    """Groups by comparing every pair."""
    root = {i: i for i in range(len(rows))}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    prints = [simhash(t or "") & (1 << 64) - 1 for _, t in rows]
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                root[max(find(i), find(j))] = min(find(i), find(j))
    ids = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            ids[find(i)] = min(doc, ids.get(find(i), doc))
    return sorted((doc is None, doc or 0, ids.get(find(i)) or -1) for i, (doc, _) in enumerate(rows))


def near_copies(n, seed=1):
    """Long texts in a few families that differ in a word or two, and short ones."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    rows = []
    for _ in range(n // 20):
        base = [word() for _ in range(300)]
        for _ in range(15):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(300)] = word()
            rows.append(" ".join(copy))
        rows += [" ".join(word() for _ in range(draw.randint(0, 6))) for _ in range(5)]
    draw.shuffle(rows)
    return [(i + 100, text) for i, text in enumerate(rows)]


def test_fingerprint_is_the_bitwise_majority():
    for text in ("", "One", "one TWO", "Élan two  three four", "a b c d e f g h " * 50):
        assert simhash(text) == plain_simhash(text)


def test_groups_equal_a_comparison_of_all_pairs(spark, documents):
    rows = near_copies(400) + [(1, None), (2, ""), (None, "alone in here now"), (5, "Twice"), (5, "twice")]
    got = near_duplicates(documents(rows)).collect()
    have = sorted((r.doc_id is None, r.doc_id or 0, r.component_id or -1) for r in got)
    assert have == groups(rows)
    assert len({r.component_id for r in got}) < len(rows) - 100


def test_one_document_of_each_group_stays(spark, documents):
    rows = near_copies(100) + [(1, None), (2, ""), (None, "no id"), (7, "twice the same"), (7, "twice the same")]
    table = documents(rows)
    kept = keep_one_per_group(table)
    assert kept.columns == table.columns
    names = {r["component_id"] for r in near_duplicates(table).collect()}
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == sorted(i or -1 for i in names)


def test_empty_table(spark, documents):
    assert near_duplicates(documents([])).count() == 0
