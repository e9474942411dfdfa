import math
import random

from pyspark.sql import functions as F

from wattline.llm.top_products import top_products, whole_vectors


def by_hand(rows, k):
    usable = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = [math.floor(256 * x) for x in v]
    out = []
    for q in (i for i in usable if i % 10 == 0):
        scores = [(-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def run(spark, rows, k=5, **how):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("norm2", F.lit("x"))
    found = top_products(whole_vectors(table.repartition(4), "vec_id", "embedding"), F.col("vec_id") % 10 == 0, k, **how)
    return sorted(tuple(r) for r in found.collect())


def vectors(n, dims=24):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) * 2.0 ** -(j // 4) * (1 + i % 7) / 4 for j in range(dims)]) for i in range(n)]
    as_float = lambda v: [struct_float(x) for x in v]
    return [(i, as_float(v)) for i, v in rows]


def struct_float(x):
    import struct

    return struct.unpack("f", struct.pack("f", x))[0]


def test_results_equal_a_full_comparison(spark):
    rows = vectors(3_000)
    rows += [(5_000 + i, rows[0][1]) for i in range(40)]  # ties
    odd = [(None, rows[1][1]), (9_000, None), (9_010, [float("nan")] * 24), (9_020, [None] * 24), (9_030, [float("inf")] * 24)]
    want = by_hand(rows, 5)
    assert run(spark, rows + odd + rows[:20]) == want
    assert run(spark, rows, block=64) == want


def test_few_or_no_candidates(spark):
    rows = vectors(4)
    assert run(spark, rows) == by_hand(rows, 5)
    assert run(spark, rows[:1]) == []
    assert run(spark, []) == []
