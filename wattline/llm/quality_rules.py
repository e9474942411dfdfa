"""Quality rules: word and line repetition, and compression bands.

Repetitive text compresses far below ordinary prose and random characters hardly
compress at all, but how far a good text compresses depends on its length: short texts
carry the fixed cost of a frame, and long ones profit from their own history.  So the accepted
range of ``compressed / original`` bytes follows the length of the text.  It is learned from
documents known to be good.  Fixed-size chunks have a range of their own, so that a
long good document with one junk section is still found out.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import partial
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import materialize, read_table, text_function
from wattline.operators.core import exact_percentiles

CHUNK_BYTES = 4_096
LEAST_ROWS = 100  # good documents that limits are taken from, at least
SLACK = 0.5  # room beyond the range of good documents, as a share of it
NEARLY_ALL = (0.005, 0.5, 0.995)  # quantiles that tell the range of good documents
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, zstd_ratio double, lowest_chunk_ratio double, "
    "highest_chunk_ratio double, kept boolean"
)


class Bands(NamedTuple):
    """Accepted ratios: by text length, and of chunks.

    ``lowest`` and ``highest`` are the limits at ``bits``, the binary logarithms of some
    lengths in bytes; between those they run straight.
    """

    bits: tuple[float, ...]
    lowest: tuple[float, ...]
    highest: tuple[float, ...]
    chunk: tuple[float, float]

    def accept(self, size: int, whole: float, low_chunk: float | None, high_chunk: float | None) -> bool:
        low, high = (np.interp(math.log2(size), self.bits, limit) for limit in (self.lowest, self.highest))
        chunks = low_chunk is None or (self.chunk[0] <= low_chunk and high_chunk <= self.chunk[1])
        return bool(low <= whole <= high) and chunks


#: Wide bands for corpora without labelled documents.
PLAIN_BANDS = Bands((7, 8, 9, 11, 15), (0.40, 0.42, 0.40, 0.34, 0.22), (9.99, 0.90, 0.85, 0.70, 0.66), (0.15, 0.70))


def limits(quantiles: list[float]) -> tuple[float, float]:
    """The range of nearly all ratios, from their ``NEARLY_ALL`` quantiles, with some room on both sides."""
    low, middle, high = quantiles
    return low - SLACK * (middle - low), high + SLACK * (high - middle)


def bent_line(good: DataFrame) -> tuple[int, np.ndarray]:
    """The first bend and the heights at all bends of the line that good documents lie around.

    The line has a bend at every doubling of the length and is found by least squares.  Each
    length class adds five sums to the equations, so any number of documents fits.
    """
    sums = good.groupBy("bend").agg(
        F.count("*"), F.sum("part"), F.sum(F.col("part") ** 2), F.sum("ratio"), F.sum(F.col("part") * F.col("ratio"))
    )
    rows = sorted(tuple(row) for row in sums.collect())
    first = rows[0][0]
    bends = rows[-1][0] - first + (2 if rows[-1][2] > 0 else 1)
    straight = np.diff(np.eye(bends), n=min(2, bends), axis=0)  # for bends without documents
    left, right = np.zeros((bends + 1, bends + 1)), np.zeros(bends + 1)
    left[:bends, :bends] = straight.T @ straight
    for bend, count, part, square, ratio, product in rows:
        at = slice(bend - first, bend - first + 2)
        left[at, at] += [[count - 2 * part + square, part - square], [part - square, square]]
        right[at] += [ratio - product, product]
    return first, np.linalg.lstsq(left[:bends, :bends], right[:bends], rcond=None)[0]


def fit_bands(good: DataFrame) -> Bands:
    """Bands from ``size``, ``ratio``, ``low_chunk`` and ``high_chunk`` of good documents.

    How far good documents stray from their line also depends on the length, so each bend
    takes its limits from the documents around it, and from all where those are few.
    Distances are rounded to five decimals, so their exact quantiles need little memory
    however many documents there are.
    """
    chunks = good.agg(
        F.count("*"), F.count("low_chunk"), *[exact_percentiles(c, NEARLY_ALL) for c in ("low_chunk", "high_chunk")]
    )
    count, chunked, low, high = chunks.first()
    if count < LEAST_ROWS:
        return PLAIN_BANDS
    chunk = (limits(low)[0], limits(high)[1]) if chunked >= LEAST_ROWS else PLAIN_BANDS.chunk
    bits = F.log2("size")
    good = good.select("ratio", F.floor(bits).cast("int").alias("bend"), (bits - F.floor(bits)).alias("part"))
    first, middle = bent_line(good)
    heights, at = F.array(*[F.lit(float(height)) for height in middle]), F.col("bend") - first
    line = F.get(heights, at) * (1 - F.col("part")) + F.coalesce(F.get(heights, at + 1), F.lit(0.0)) * F.col("part")
    around = F.array(
        F.lit(-1), F.when(F.col("part") < 0.75, F.col("bend")), F.when(F.col("part") > 0.25, F.col("bend") + 1)
    )
    apart = good.select(F.round(F.col("ratio") - line, 5).alias("apart"), F.explode(around).alias("near"))
    found = apart.where("near is not null").groupBy("near").agg(F.count("*"), exact_percentiles("apart", NEARLY_ALL))
    ranges = {near: limits(quantiles) for near, rows, quantiles in found.collect() if near < 0 or rows >= LEAST_ROWS}
    bends = range(first, first + len(middle))
    bands = np.array([ranges.get(bend, ranges[-1]) for bend in bends]) + middle[:, None]
    return Bands(*(tuple(map(float, row)) for row in (bends, *bands.T)), chunk)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in ``words``."""
    if len(words) < 4:
        return 0
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    starts = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(starts)] |= starts
    return int(covered.sum())


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def chunk_ratios(raw: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Lowest and highest ratio over full chunks; a text below one chunk has none.

    The last chunk ends with the text, so it may share bytes with the one before.
    """
    last = len(raw) - CHUNK_BYTES
    starts = [*range(0, last, CHUNK_BYTES), last] if last >= 0 else []
    ratios = [len(packer.compress(raw[at : at + CHUNK_BYTES])) / CHUNK_BYTES for at in starts]
    return (min(ratios), max(ratios)) if ratios else (None, None)


def measure(text: str, bands: Bands = PLAIN_BANDS) -> tuple:
    """All measures of one text and its verdict, in the order of ``MEASURES``."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n_words = len(words)
    repeats = repeated_words(words)
    base_failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n_words
    packer = zstandard.ZstdCompressor(level=3)
    whole = len(packer.compress(raw)) / len(raw) if raw else None
    low, high = chunk_ratios(raw, packer)
    in_band = bool(raw) and bands.accept(len(raw), whole, low, high)
    return (
        n_words,
        len(b"".join(words).decode("utf-8", "surrogatepass")),
        sum(text.count(symbol) for symbol in SYMBOLS),
        repeated_lines(raw),
        repeats,
        base_failed,
        whole,
        low,
        high,
        in_band and not base_failed,
    )


def text_measures(text: Column, bands: Bands) -> Column:
    return text_function(partial(measure, bands=bands), MEASURES)(text)


def learn_bands(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Bands:
    """Bands of all documents that ``labels`` calls good and the word rules pass.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good.  With too few of them, wide
    bands hold.  Texts are measured where they are read, so only numbers meet the labels.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    measured = docs.select(
        F.col(id_col).alias("doc_id"),
        F.octet_length(text_col).alias("size"),
        text_measures(F.col(text_col), PLAIN_BANDS).alias("m"),
    ).where("not m.base_failed")
    numbers = measured.select(
        "doc_id",
        "size",
        F.col("m.zstd_ratio").alias("ratio"),
        F.col("m.lowest_chunk_ratio").alias("low_chunk"),
        F.col("m.highest_chunk_ratio").alias("high_chunk"),
    )
    return fit_bands(materialize(numbers.join(good, "doc_id").drop("doc_id"), "good-documents"))


def quality_report(
    docs: DataFrame, bands: Bands = PLAIN_BANDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of measures and a verdict per document.

    A null or empty text has no words, fails the base rules and is not kept.
    Repeated rows are judged one by one; other columns play no part.
    """
    return docs.select(F.col(id_col), text_measures(F.col(text_col), bands).alias("m")).select(id_col, "m.*")


def keep_good_documents(docs: DataFrame, bands: Bands = PLAIN_BANDS, text_col: str = "text") -> DataFrame:
    """The rows whose text passes, with all their columns."""
    judged = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        text_measures(F.col(text_col), bands).alias("m"),
    )
    return judged.where("m.kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality_report(docs, learn_bands(docs, read_table(spark, data_dir, "labels")))
