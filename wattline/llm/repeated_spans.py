"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes has an anchor: the place of the smallest hash
among its 32-byte substrings.  Equal strings have equal anchors in the same
place, so the corpus can be dealt out by anchor and each group searched on its
own.  The strings that share an anchor in a document lie side by side and form
one segment.  Segments whose anchor occurs once are done; the text of the others is
fetched and put into run-length indexes (see ``repeat_index``), which say at
which offsets a string starts that occurs again.

An anchor in very many different surroundings (one passage quoted all over the
corpus) is dealt over several indexes.  So that no match between them is lost, the
strings of such parts are also compared across the parts: first sixteen neighbouring ones at a
time, by a digest of the bytes that all of them hold, and then one by one where another part has the
same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.repeat_index import MAX_SYMBOLS, repeated_starts
from wattline.llm.texts import materialize, read_table

LENGTH = 400
GRAM_BYTES = 32
CHUNK_BYTES = 1 << 20
SEGMENTS_PER_PART = 512
NEIGHBOURS = 16  # strings of a split group that are first compared together
MIX = np.uint64(0x9E3779B97F4A7C15)
HIGH = np.uint64(0xFFFFFFFF00000000)


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each position on, by doubling."""
    hashes = (raw.astype(np.uint64) + np.uint64(1)) * MIX
    width = 1
    while width < GRAM_BYTES:
        hashes = hashes[:-width] * MIX + hashes[width:]
        hashes ^= hashes >> np.uint64(31)
        width *= 2
    return hashes * MIX


def sliding_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from prefix and suffix minima of blocks."""
    n = len(keys)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchored_segments(text: bytes, length: int = LENGTH) -> list[tuple[int, int, int, int]]:
    """``(anchor hash, anchor, first start, last start)`` for all strings of a text."""
    found: list[tuple[int, int, int]] = []
    total = len(text) - length + 1
    for at in range(0, total, CHUNK_BYTES):
        raw = np.frombuffer(text, np.uint8, min(CHUNK_BYTES, total - at) + length - 1, at)
        hashes = gram_hashes(raw)
        keys = (hashes & HIGH) | np.arange(len(hashes), dtype=np.uint64)
        low = (sliding_minimum(keys, length - GRAM_BYTES + 1) & ~HIGH).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(low[1:] != low[:-1]) + 1))
        anchors = low[first]
        hashed = hashes[anchors].view(np.int64)
        found += zip(hashed.tolist(), (anchors + at).tolist(), (first + at).tolist())
    merged = [s for i, s in enumerate(found) if not i or s[1] != found[i - 1][1]]
    ends = [s[2] - 1 for s in merged[1:]] + [total - 1]
    return [(*s, end) for s, end in zip(merged, ends)]


SEGMENTS = "doc_key long, text_key long, anchor long, digest long, lead int, size int, starts array<int>"


def list_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Segments of each text, those with equal bytes in one row."""
    for batch in batches:
        rows = []
        for doc_key, text_key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_key", "text_key", "raw"))):
            same: dict[tuple, list[int]] = {}
            for hashed, anchor, first, last in anchored_segments(text, length):
                digest = xxhash.xxh3_64_intdigest(text[first : last + length])
                same.setdefault((hashed, digest, anchor - first, last + length - first), []).append(first)
            rows += [(doc_key, text_key, *key, starts) for key, starts in same.items()]
        columns = list(zip(*rows)) or [()] * 7
        columns[3] = np.array(columns[3], np.uint64).view(np.int64)
        kinds = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            names=[part.split()[0] for part in SEGMENTS.split(", ")],
        )


CUT = "anchor long, part int, digest long, lead int, copies long, split boolean, segment binary"


def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments that ``wanted`` lists for each text."""
    names = [part.split()[0] for part in CUT.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
    for batch in batches:
        rows = [
            (w["anchor"], w["part"], w["digest"], w["lead"], w["copies"], w["split"], text[w["start"] : w["start"] + w["size"]])
            for text, wanted in zip(batch.column("raw").to_pylist(), batch.column("wanted").to_pylist())
            for w in wanted
        ]
        columns = list(zip(*rows)) or [()] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


FOUND = "anchor long, part int, digest long, first int, last int, core binary"


def shared_cores(size: int, lead: int, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Neighbouring strings of a segment as ``(number, first, last, start, end)``.

    Strings are numbered by their distance before the anchor, so equal ones have equal numbers;
    the bytes from ``start`` to ``end`` belong to every string of that number.
    """
    for number in range(lead // NEIGHBOURS + 1):
        start = lead - number * NEIGHBOURS
        first, last = max(0, start - NEIGHBOURS + 1), min(size - length, start)
        if first <= last:
            yield number, first, last, start, start - NEIGHBOURS + 1 + length


def search_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Index whole groups, several at a time, and yield ranges of repeated starts.

    For split groups the starts follow in small ranges with a digest of their common bytes,
    so that the parts can be compared; equal ranges that have all their matches here are told once.
    """
    pending: list[dict] = []
    size = 0

    def search() -> pa.RecordBatch:
        starts = repeated_starts(
            [r["segment"] for r in pending],
            [((r["anchor"], r["part"]), r["lead"]) for r in pending],
            [r["copies"] for r in pending],
            length,
        )
        rows: list[tuple] = []
        told: set[tuple] = set()
        for row, again in zip(pending, starts):
            key = (row["anchor"], row["part"], row["digest"])
            if len(again):
                cuts = np.flatnonzero(np.diff(again) > 1)
                firsts = again[np.concatenate(([0], cuts + 1))].tolist()
                lasts = again[np.concatenate((cuts, [len(again) - 1]))].tolist()
                rows += [(*key, a, b, None) for a, b in zip(firsts, lasts)]
            if row["split"]:
                text = row["segment"]
                for number, first, last, start, end in shared_cores(len(text), row["lead"], length):
                    if np.searchsorted(again, last, "right") - np.searchsorted(again, first) == last - first + 1:
                        whole = (key[:2], number, xxhash.xxh3_128_digest(text[first : last + length]))
                        if whole in told:
                            continue
                        told.add(whole)
                    rows.append((*key, first, last, xxhash.xxh3_128_digest(text[start:end], number)))
        columns = list(zip(*rows)) or [()] * 6
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=[p.split()[0] for p in FOUND.split(", ")]
        )

    group = None
    for batch in batches:
        for row in batch.to_pylist():
            if size > MAX_SYMBOLS // 2 and (row["anchor"], row["part"]) != group:
                yield search()
                pending, size = [], 0
            group = (row["anchor"], row["part"])
            pending.append(row)
            size += len(row["segment"]) + 1
    if pending:
        yield search()


WINDOWS = "anchor long, digest long, first int, last int, window binary"


def single_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A digest of every string that ``wanted`` lists for each text."""
    kinds = [pa.int64()] * 2 + [pa.int32()] * 2 + [pa.binary()]
    for batch in batches:
        rows = [
            (w["anchor"], w["digest"], s, s, xxhash.xxh3_128_digest(text[w["start"] + s : w["start"] + s + length]))
            for text, wanted in zip(batch.column("raw").to_pylist(), batch.column("wanted").to_pylist())
            for w in wanted
            for s in range(w["first"], w["last"] + 1)
        ]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=[p.split()[0] for p in WINDOWS.split(", ")]
        )


def matches_across_parts(texts: DataFrame, distinct: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """``(anchor, digest, first, last)``: starts in split groups whose string another part holds too."""
    cores = found.where("core is not null")
    shared = cores.groupBy("anchor", "core").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    places = distinct.select("anchor", "digest", "at")
    wanted = (
        cores.join(shared.where("low < high"), ["anchor", "core"])
        .join(places, ["anchor", "digest"])
        .groupBy("at.doc_key", "at.text_key")
        .agg(F.collect_list(F.struct("anchor", "digest", "at.start", "first", "last")).alias("wanted"))
    )
    # Stored, so that Spark knows how little of the corpus this concerns.
    wanted = materialize(wanted, "shared-cores")
    single = texts.join(wanted, ["doc_key", "text_key"]).select("raw", "wanted")
    single = materialize(single.mapInArrow(lambda b: single_strings(b, length), WINDOWS), "single-strings")
    again = single.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "window")
    return single.join(again, ["anchor", "window"]).select("anchor", "digest", "first", "last")


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_key, text_key, first, last)``: starts of strings that occur elsewhere too.

    ``texts`` has ``doc_key``, ``text_key`` and the bytes ``raw``.
    """
    keys = ["doc_key", "text_key"]
    segments = materialize(texts.mapInArrow(lambda b: list_segments(b, length), SEGMENTS), "segments")
    distinct = segments.groupBy("anchor", "digest", "lead", "size").agg(
        F.sum(F.size("starts")).alias("copies"),
        F.min(F.struct(*keys, F.element_at("starts", 1).alias("start"))).alias("at"),
    )
    distinct = materialize(distinct, "distinct-segments")
    groups = (
        distinct.groupBy("anchor")
        .agg(F.sum("copies").alias("total"), F.count("*").alias("kinds"))
        .where("total > 1")
        .select("anchor", F.ceil(F.col("kinds") / SEGMENTS_PER_PART).cast("int").alias("parts"))
    )
    wanted = (
        distinct.join(groups, "anchor")
        .select(
            "at.doc_key",
            "at.text_key",
            F.struct(
                "anchor",
                F.pmod("digest", "parts").cast("int").alias("part"),
                "digest",
                "lead",
                "size",
                "copies",
                (F.col("parts") > 1).alias("split"),
                "at.start",
            ).alias("wanted"),
        )
        .groupBy(*keys)
        .agg(F.collect_list("wanted").alias("wanted"))
    )
    cut = texts.join(wanted, keys).select("raw", "wanted").mapInArrow(cut_segments, CUT)
    cut = cut.groupBy("anchor", "part", "digest", "lead", "copies", "split").agg(
        F.first("segment").alias("segment")
    )
    found = materialize(
        cut.repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(lambda b: search_segments(b, length), FOUND),
        "found",
    )
    ranges = (
        found.where("core is null")
        .select("anchor", "digest", "first", "last")
        .unionByName(matches_across_parts(texts, distinct, found, length))
        .groupBy("anchor", "digest")
        .agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    )
    shifted = segments.join(ranges, ["anchor", "digest"]).select(
        *keys, F.explode("starts").alias("start"), "ranges"
    )
    return shifted.select(*keys, "start", F.explode("ranges").alias("r")).select(
        *keys, (F.col("start") + F.col("r.first")).alias("first"), (F.col("start") + F.col("r.last")).alias("last")
    )


def cover(raw: bytes, ranges: list[dict], length: int) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed from it and their maximal runs."""
    kept, at, removed, runs = [], 0, 0, 0
    for first, end in sorted((r["first"], r["last"] + length) for r in ranges):
        if first > at or not runs:
            kept.append(raw[at:first])
            runs += 1
            removed -= first
        else:
            removed -= at
        at = max(at, end)
        removed += at
    kept.append(raw[at:])
    return b"".join(kept), removed, runs


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    ``kept`` holds the bytes that no repeated string covers.  A null text counts as
    empty; texts shorter than ``length`` bytes stay whole.  Repeated rows are
    texts of their own, so each removes the other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc_key"),
        F.xxhash64(text).alias("text_key"),
        text.cast("binary").alias("raw"),
    )
    long_texts = texts.where(F.length("raw") >= length).drop("doc_id")
    ranges = (
        repeated_ranges(long_texts, length)
        .distinct()
        .groupBy("doc_key", "text_key")
        .agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raws = batch.column("raw").to_pylist()
            rows = [cover(raw, r or [], length) for raw, r in zip(raws, batch.column("ranges").to_pylist())]
            kept, removed, runs = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(raw) for raw in raws], pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(runs, pa.int64()),
                    pa.array(kept, pa.binary()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = dict(docs.dtypes)[id_col]
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    joined = texts.join(ranges, ["doc_key", "text_key"], "left").select("doc_id", "raw", "ranges")
    return joined.mapInArrow(finish, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 400 repeated bytes are removed."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
