"""All stages of the corpus build on a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from wattline.llm import byte_bpe

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(words, seed):
    draw = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sal", "po", "der", "vin", "esh", "or", "um"]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))


def stored(spark, folder, documents, labels):
    rows = [(i, text, "en", None, None if text is None else len(text)) for i, text in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    schema = "doc_id long, quality int, toxic int"
    spark.createDataFrame(labels, schema).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_odd_rows(spark, scratch):
    texts = {i: prose(200, i) for i in range(40)}
    secret = "AKIA" + "Q7" * 10  # made up for the test
    rows = [*texts.items(), (5, texts[5]), (100, texts[7]), (101, None), (102, ""), (103, "too short")]
    rows += [(104, f"{prose(200, 104)} {secret} {prose(20, 105)}"), (None, prose(200, 106)), (107, "spam " * 300)]
    data_dir = stored(spark, scratch, rows, [(i, 1, 0) for i in range(20)] + [(None, None, None), (107, 0, 0)])
    out = corpus_pipeline.run(spark, data_dir).collect()
    ids = [r["doc_id"] for r in out]
    assert sorted(ids, key=lambda i: (i is None, i)) == [*range(40), 104, None]
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    decoded = {r["doc_id"]: byte_bpe.encoding(ranks).decode(r["ids"]) for r in out}
    assert decoded[3] == texts[3]
    assert secret not in decoded[104] and prose(20, 105) in decoded[104]


@pytest.mark.parametrize("rows", [[], [(1, None), (None, None)]])
def test_nothing_to_keep(spark, scratch, rows):
    data_dir = stored(spark, scratch, rows, [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_stages_but_the_last_keep_the_columns(spark, scratch):
    data_dir = stored(spark, scratch, [(1, prose(80, 1)), (2, prose(90, 2))], [(1, 1, 0)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
