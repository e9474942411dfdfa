"""Product codes of vectors, from codebooks fitted by ball k-means in whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in its position's codebook.  Every entry and the parts assigned to it form
a ball.  After the entries have moved, a part can only change to an entry that lies
within twice its distance from its present one.  So the radius of a ball limits its
neighbours; parts near the centre, the stable core, have none and skip the search;
and the rings between one neighbour's reach and the next give each other part exactly
the entries it must be compared with.  The bound holds for any present entry, so the first
round starts from a guess.

All arithmetic is on integers, hence results are exact and alike on any number of tasks.
Each round is one pass over the vectors without a shuffle; tasks sum up their parts per
entry, and only those sums travel.  Codebooks have a fixed size, whatever the table's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import materialize, read_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
LARGEST = 2**22  # larger components count as this, so that sums of squares fit 64 bits
COMPARED_NUMBERS = 1_000_000  # components held at once while parts are compared
CODES = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``(vec_id, label, v)`` with components ``floor(256 * x)``, without unusable rows."""
    x = F.col(vector_col).cast("array<double>")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    v = F.transform(x, lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c * SCALE))).cast("int"))
    return table.where(x.isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), v.alias("v")
    )


class Codebook:
    """The entries of one part position, with the distances between them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.by_distance = np.argsort(between, axis=1, kind="stable")
        self.distances = np.take_along_axis(between, self.by_distance, axis=1)
        self.guide = np.argsort(entries[:, 0], kind="stable")

    def guess(self, parts: np.ndarray) -> np.ndarray:
        """An entry of about the same first component."""
        place = np.searchsorted(self.entries[self.guide, 0], parts[:, 0])
        return self.guide[np.minimum(place, len(self.guide) - 1)]

    def rings(self, present: np.ndarray, own: np.ndarray) -> np.ndarray:
        """How many entries, counted outwards from the present one, each part may belong to."""
        ring = np.empty(len(present), np.int64)
        by_entry = np.argsort(present, kind="stable")
        ends = np.searchsorted(present[by_entry], np.arange(len(self.entries) + 1))
        for entry, (start, stop) in enumerate(zip(ends[:-1], ends[1:])):
            if start < stop:
                ball = by_entry[start:stop]
                reach = 4 * own[ball]  # squares: twice the distance
                neighbours = np.searchsorted(self.distances[entry], reach.max(), "right")
                ring[ball] = np.searchsorted(self.distances[entry, :neighbours], reach, "right")
        return ring

    def nearest(self, parts: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part, ties to the lower number, and the squared distance."""
        size = len(self.entries)
        own = ((parts - self.entries[present]) ** 2).sum(axis=1)
        ring = self.rings(present, own)
        found, distance = present.copy(), own.copy()
        moving = np.flatnonzero(ring > 1)
        step = max(1, COMPARED_NUMBERS // (size * parts.shape[1]))
        for at in range(0, len(moving), step):
            some = moving[at : at + step]
            first = np.concatenate(([0], np.cumsum(ring[some])))
            which = np.repeat(some, ring[some])
            outwards = np.arange(first[-1]) - np.repeat(first[:-1], ring[some])
            entry = self.by_distance[present[which], outwards]
            squares = ((parts[which] - self.entries[entry]) ** 2).sum(axis=1)
            best = np.minimum.reduceat(squares * size + entry, first[:-1])
            found[some], distance[some] = best % size, best // size
        return found, distance


def part_table(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    """The vectors of a batch as (row, part, component), short ones filled up with zeros."""
    column = batch.column("v")
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(lengths), dims), np.int64)
    filled[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return filled.reshape(len(lengths), PARTS, dims // PARTS)


def assign(batch: pa.RecordBatch, parts: np.ndarray, books: list[Codebook]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances, as (row, part), starting from the codes of the round before."""
    code = np.empty(parts.shape[:2], np.uint8)
    distance = np.empty(parts.shape[:2], np.int64)
    before = None
    if "code" in batch.schema.names:
        before = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(code.shape)
    for number, book in enumerate(books):
        mine = parts[:, number]
        present = book.guess(mine) if before is None else before[:, number].astype(np.int64)
        code[:, number], distance[:, number] = book.nearest(mine, present)
    return code, distance


def refit(rows: DataFrame, books: list[Codebook], dims: int) -> tuple[DataFrame, list[Codebook]]:
    """One round: the vectors with their codes, and codebooks moved to the means of their parts."""
    size, width = len(books[0].entries), dims // PARTS
    spark = rows.sparkSession
    sent = spark.sparkContext.broadcast(books)
    label = rows.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, v array<int>, code binary, sums array<long>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per part and entry: the sum of each component, then the number of parts.
        sums, kinds = np.zeros((PARTS, size, width + 1), np.int64), None
        for batch in batches:
            parts = part_table(batch, dims)
            code, _ = assign(batch, parts, sent.value)
            for part in range(PARTS):
                order = np.argsort(code[:, part], kind="stable")
                entries, first = np.unique(code[order, part], return_index=True)
                if len(entries):
                    sums[part, entries, :width] += np.add.reduceat(parts[order, part], first)
                    sums[part, entries, width] += np.diff(np.append(first, len(order)))
            columns = [batch.column(name) for name in ("vec_id", "label", "v")]
            columns += [pa.array([row.tobytes() for row in code], pa.binary()), pa.nulls(len(code), pa.list_(pa.int64()))]
            kinds = [column.type for column in columns]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "v", "code", "sums"])
        if kinds:
            last = [pa.nulls(1, kind) for kind in kinds[:4]] + [pa.array([sums.ravel()], kinds[4])]
            yield pa.RecordBatch.from_arrays(last, ["vec_id", "label", "v", "code", "sums"])

    stored = materialize(rows.mapInArrow(search, schema), "vector-codes")
    places = stored.where("sums is not null").select(F.posexplode("sums").alias("place", "number"))
    total = np.zeros(PARTS * size * (width + 1), np.int64)
    for row in places.groupBy("place").agg(F.sum("number").alias("number")).collect():
        total[row["place"]] = row["number"]
    moved = []
    for book, mine in zip(books, total.reshape(PARTS, size, width + 1)):
        uses = mine[:, width:]
        moved.append(Codebook(np.where(uses > 0, mine[:, :width] // np.maximum(uses, 1), book.entries)))
    return stored.where("sums is null").drop("sums"), moved


def vector_codes(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)`` for every row of ``whole_vectors``.

    The codebooks start from the vectors of smallest id and are moved ``rounds`` times;
    an entry without parts stays where it is.  ``code`` has two hex digits for each of the
    16 parts.  ``error`` is the squared distance between vector and code,
    ``label_error`` its sum over all rows of the same label, null being one.

    Shorter vectors, and lengths that 16 does not divide, are filled up with zeros.  Rows
    that share an id count one by one.  Fewer rows than entries give fewer entries, and an
    empty table gives an empty result.  ``entries`` is at most 256.
    """
    spark = vectors.sparkSession
    longest = vectors.agg(F.max(F.size("v"))).first()[0]
    if longest is None:
        return spark.createDataFrame([], CODES)
    dims = PARTS * max(1, -(-longest // PARTS))
    first = np.zeros((0, dims), np.int64)
    for row in vectors.orderBy("vec_id", "v").limit(entries).collect():
        first = np.vstack((first, np.pad(np.array(row["v"], np.int64), (0, dims - len(row["v"])))))
    books = [Codebook(part) for part in np.split(first, PARTS, axis=1)]
    rows = vectors
    for _ in range(rounds):
        rows, books = refit(rows, books, dims)
    sent = spark.sparkContext.broadcast(books)
    label = rows.schema["label"].dataType.simpleString()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, distance = assign(batch, part_table(batch, dims), sent.value)
            digits = pa.array([row.tobytes().hex() for row in code], pa.string())
            columns = [batch.column("vec_id"), batch.column("label"), digits, pa.array(distance.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    coded = materialize(rows.mapInArrow(finish, f"vec_id long, label {label}, code string, error long"), "coded")
    numbers = ",".join(str(n) for book in books for n in book.entries.ravel())
    by_label = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return vector_codes(whole_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label"))
