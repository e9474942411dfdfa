"""Exact top-k inner products with norm-sorted scans and Cauchy-Schwarz pruning.

Vectors are dealt into bands of descending length and sorted inside each band.
A task walks its band from the longest vector down.  A query is done as soon as
its length times the next vector's length cannot reach its current k-th best
score.  For the rest, vectors are rotated so that the first few coordinates carry
most of the energy; the partial product over those, plus the product of the two
remaining lengths, bounds the score from above, and only pairs whose bound
reaches the k-th best are multiplied out in full.

Scores are integers, so bounds get a small slack against rounding and results
are exact.  Queries go to the tasks in blocks of a fixed size, one pass over the
vectors for each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.texts import materialize, read_table
from wattline.session import work_folder

QUERY_BLOCK = 8_192
HEAD_ROWS = 2_048
CHUNK_ROWS = 1_024
LEADING_DIMS = 16


def whole_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, v, norm2)`` with components ``floor(256 * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are
    left out.
    """
    x = F.col(vector_col).cast("array<double>")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    v = F.transform(x, lambda c: F.floor(c * 256).cast("double"))
    return (
        table.where(F.col(id_col).isNotNull() & x.isNotNull() & usable)
        .select(F.col(id_col).cast("long").alias("vec_id"), v.alias("v"))
        .withColumn("norm2", F.aggregate("v", F.lit(0.0), lambda s, c: s + c * c))
    )


def matrix(vectors: list, dims: int) -> np.ndarray:
    """Rows padded with zeros to ``dims``."""
    out = np.zeros((len(vectors), dims))
    for row, vector in enumerate(vectors):
        out[row, : len(vector)] = vector
    return out


def rotation(head: np.ndarray) -> np.ndarray:
    """Right singular vectors of the longest vectors, strongest first."""
    _, vectors = np.linalg.eigh(head.T @ head)
    return np.ascontiguousarray(vectors[:, ::-1])


class Best:
    """The k best (score, id) pairs of each query of a block, ids distinct."""

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.floor = k, floor
        self.query = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query = np.concatenate((self.query, query))
        ids = np.concatenate((self.ids, ids))
        scores = np.concatenate((self.scores, scores))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        fresh = np.ones(len(query), bool)
        fresh[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
        query, ids, scores = query[fresh], ids[fresh], scores[fresh]
        first = np.searchsorted(query, query, "left")
        place = np.arange(len(query)) - first
        keep = place < self.k
        self.query, self.ids, self.scores = query[keep], ids[keep], scores[keep]
        last = place == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], scores[last])


def scan_band(
    bands: Iterator[pa.RecordBatch], query_ids, queries, floor, turn, k: int
) -> Iterator[pa.RecordBatch]:
    """Top-k candidates of one band for one block of queries."""
    dims = queries.shape[1]
    best = Best(floor.copy(), k)
    lead = min(LEADING_DIMS, dims)
    lengths = np.sqrt((queries**2).sum(axis=1))
    rotated = queries @ turn[:, :lead]
    rest = np.sqrt(np.maximum(lengths**2 - (rotated**2).sum(axis=1), 0))
    slack = 1e-9 * lengths
    for batch in bands:
        ids_all, vectors_all = batch.column("vec_id").to_numpy(), batch.column("v").to_pylist()
        for at in range(0, len(ids_all), CHUNK_ROWS):
            ids = ids_all[at : at + CHUNK_ROWS]
            chunk = matrix(vectors_all[at : at + CHUNK_ROWS], dims)
            norms = np.sqrt((chunk**2).sum(axis=1))
            longest = norms.max()
            open_queries = np.flatnonzero(lengths * longest + slack * longest + 1e-6 >= best.floor)
            if not len(open_queries):
                continue
            leading = chunk @ turn[:, :lead]
            remainder = np.sqrt(np.maximum(norms**2 - (leading**2).sum(axis=1), 0))
            for part in np.array_split(open_queries, math.ceil(len(open_queries) / 1024)):
                bound = rotated[part] @ leading.T + np.outer(rest[part], remainder)
                bound += slack[part, None] * longest + 1e-6
                q, c = np.nonzero(bound >= best.floor[part][:, None])
                if not len(q):
                    continue
                if 8 * len(q) > bound.size:
                    scores = (queries[part] @ chunk.T)[q, c]
                else:
                    scores = np.einsum("ij,ij->i", queries[part[q]], chunk[c])
                q = part[q]
                keep = (scores >= best.floor[q]) & (ids[c] != query_ids[q])
                best.add(q[keep], ids[c][keep], scores[keep])
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(query_ids[best.query], pa.int64()),
            pa.array(best.ids, pa.int64()),
            pa.array(best.scores.astype(np.int64), pa.int64()),
        ],
        names=["query_id", "vec_id", "score"],
    )


def first_floor(query_ids, queries, head_ids, head, k: int) -> np.ndarray:
    """A k-th best score that the longest vectors already guarantee each query."""
    floor = np.full(len(queries), -np.inf)
    _, unique = np.unique(head_ids, return_index=True)
    head_ids, head = head_ids[unique], head[unique]
    if len(head) <= k:
        return floor
    for at in range(0, len(queries), 512):
        scores = queries[at : at + 512] @ head.T
        scores[query_ids[at : at + 512, None] == head_ids[None, :]] = -np.inf
        floor[at : at + 512] = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    return floor


def top_products(vectors: DataFrame, is_query, k: int = 5, block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products.

    ``vectors`` is the output of ``whole_vectors`` and ``is_query`` a condition on
    it.  Ties go to the smaller ``vec_id``; a query is never its own candidate; a
    repeated row counts once.  Vectors of unequal length are compared over the
    components that both have.  Without candidates there is no row.
    """
    spark = vectors.sparkSession
    queries = materialize(vectors.where(is_query).dropDuplicates(["vec_id", "norm2"]), "queries")
    n_blocks = max(1, math.ceil(queries.count() / block))
    banded = materialize(
        vectors.repartitionByRange(F.desc("norm2"), F.col("vec_id")).sortWithinPartitions(
            F.desc("norm2"), "vec_id"
        ),
        "bands",
    )
    dims = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    head_rows = vectors.orderBy(F.desc("norm2"), "vec_id").limit(HEAD_ROWS).collect()
    head_ids = np.array([r["vec_id"] for r in head_rows], np.int64)
    head = matrix([r["v"] for r in head_rows], dims)
    turn = rotation(head) if dims else np.zeros((0, 0))
    found = work_folder(spark, "top-products")
    schema = "query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(found)
    for number in range(n_blocks):
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == number
        rows = queries.where(mine).collect()
        if not rows or not dims:
            continue
        ids = np.array([r["vec_id"] for r in rows], np.int64)
        values = matrix([r["v"] for r in rows], dims)
        floor = first_floor(ids, values, head_ids, head, k)
        sent = spark.sparkContext.broadcast((ids, values, floor, turn))

        def search(bands: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            return scan_band(bands, *sent.value, k)

        banded.select("vec_id", "v").mapInArrow(search, schema).write.mode("append").parquet(found)
        sent.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        spark.read.schema(schema)
        .parquet(found)
        .distinct()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer products for every fiftieth embedding."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_products(vectors, F.col("vec_id") % 50 == 0)
