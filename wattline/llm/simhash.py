"""SimHash near-duplicates found through tables of distances to reference fingerprints.

Every distinct fingerprint gets a row of Hamming distances to one base reference
and to references that differ from the base inside one 16-bit block.  The
triangle inequality bounds how far two rows can lie apart: a pair at most two
bits apart differs by at most two in each coordinate, and leaves at least two of
the four blocks untouched, where the coordinates relative to the base are
exactly equal.  A pair whose coordinates differ in every pair of blocks is
discarded; fingerprints that are alone in all six comparisons drop out.

Survivors are verified without listing pairs: two fingerprints are at most two
bits apart exactly when some third value is at most one bit from each.  Each
survivor is filed under its 65 values within one bit, and those that meet there
are linked to the smallest of them.  At most 65 fingerprints can meet in one
place, however large a group of near copies is.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.graph import connected_components
from wattline.llm.texts import materialize, read_table, text_function

SHINGLE_WORDS = 3
HASH_SEED = 42
BLOCK_BITS = 16
REFERENCES_PER_BLOCK = 12
ROWS_AT_ONCE = 1 << 15


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: each bit by majority over the shingle hashes."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[k - 1 :].tolist())], "<u8"
    )
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), ROWS_AT_ONCE):
        octets = hashes[at : at + ROWS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``(doc_id, text_key, fp)`` of every row; texts without a word get fingerprint zero."""

    of_text = text_function(lambda text: (simhash(text, shingle_words),), "fp long")
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_key"),
        of_text(F.col(text_col))["fp"].alias("fp"),
    )


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def references(per_block: int = REFERENCES_PER_BLOCK) -> tuple[int, list[list[int]]]:
    """The base reference and, per block, references that differ from it only there."""
    draw = random.Random(11)
    base = draw.getrandbits(64)
    size = (1 << BLOCK_BITS) - 1
    return base, [
        [base ^ (flips << (BLOCK_BITS * block)) for flips in draw.sample(range(1, size), per_block)]
        for block in range(64 // BLOCK_BITS)
    ]


def comparison_keys(fp: Column) -> Column:
    """One key per pair of blocks: the distance-table coordinates of both blocks."""
    base, blocks = references()
    distance = lambda reference: F.bit_count(fp.bitwiseXOR(F.lit(signed(reference))))
    relative = [[distance(r) - distance(base) for r in block] for block in blocks]
    return F.array(
        *[
            F.xxhash64(F.lit(10 * i + j), *relative[i], *relative[j])
            for i, j in combinations(range(len(blocks)), 2)
        ]
    )


def surviving(distinct: DataFrame) -> DataFrame:
    """Fingerprints whose table row agrees with another one's in two blocks."""
    filed = distinct.select("fp", F.explode(comparison_keys(F.col("fp"))).alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    return filed.join(shared, "key").select("fp").distinct()


def links_within_two_bits(survivors: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most two bits apart."""
    near = [F.col("fp")] + [F.col("fp").bitwiseXOR(F.lit(signed(1 << bit))) for bit in range(64)]
    filed = survivors.select("fp", F.explode(F.array(*near)).alias("meeting"))
    met = filed.groupBy("meeting").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    return met.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``(doc_id, text_key, fp, root, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id in the document's group of fingerprints
    linked at two or fewer differing bits, and ``root`` the smallest of those
    fingerprints.  Null and empty texts share fingerprint zero.  Rows with a null id join groups but name none; a group
    without any id has a null one.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    survivors = materialize(surviving(distinct), "survivors")
    roots = connected_components(links_within_two_bits(survivors))
    grouped = materialize(
        distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
            "fp", "first_id", F.coalesce("root", "fp").alias("root")
        ),
        "grouped",
    )
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(named, "root").select("fp", "root", "component_id")
    return rows.join(classes, "fp", "left").select("doc_id", "text_key", "fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` per group, with all its columns.

    The row with the smallest id stays; of rows that repeat its id and text, any
    one.  A group without ids keeps a row too.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    leaders = near_duplicates(docs, id_col, text_col).groupBy("root").agg(first).select("first.*")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(id_col).alias("row_id"),
        F.xxhash64(text_col).alias("row_key"),
    )
    same = rows["row_id"].eqNullSafe(leaders["doc_id"]) & (rows["row_key"] == leaders["text_key"])
    copy = F.row_number().over(Window.partitionBy("row_id", "row_key").orderBy("row_key"))
    return rows.join(leaders, same, "left_semi").withColumn("copy", copy).where("copy = 1").select("doc.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
