"""A run-length index over short text segments, and the matches it finds.

The segments of one batch are joined into a single sequence and its suffixes are
sorted.  The Burrows-Wheeler transform of a repetitive batch falls into few runs
of equal symbols.  Only at the two ends of a run is the match between
neighbouring suffixes measured; everywhere inside a run the match of a position
is that of the position before it, less one.  Streaming the run-end samples over
the text therefore gives, for every position, the length of the longest string
that starts there and also somewhere else.
"""

from __future__ import annotations

import numpy as np

INDEX_BITS = 20
MAX_SYMBOLS = 1 << INDEX_BITS


def suffix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all positions by their next 1, 2, 4... symbols, until all differ.

    Two ranks and the position share one 64-bit key, so each doubling is one sort
    of plain integers; this is what bounds a batch to ``MAX_SYMBOLS`` symbols, each
    below that number.  Every list of ranks ends in a zero for the end of the text.
    """
    n = len(symbols)
    ranks = [np.append(symbols + 1, 0).astype(np.uint32)]
    place = np.arange(n, dtype=np.uint64)
    low = np.uint64(MAX_SYMBOLS - 1)
    fresh = np.ones(n, bool)
    width = 1
    while True:
        keys = ranks[-1][:n].astype(np.uint64)
        keys <<= np.uint64(INDEX_BITS + 1)
        keys[: n - width] |= ranks[-1][width:n]
        keys <<= np.uint64(INDEX_BITS)
        keys |= place
        keys.sort()
        order = (keys & low).astype(np.uint32)
        keys >>= np.uint64(INDEX_BITS)
        np.not_equal(keys[1:], keys[:-1], out=fresh[1:])
        rank = np.zeros(n + 1, np.uint32)
        rank[order] = np.cumsum(fresh, dtype=np.uint32)
        ranks.append(rank)
        width *= 2
        if width >= n or fresh.all():
            return ranks


def common_length(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of the suffixes at ``a`` and ``b``."""
    total = np.zeros(len(a), np.int64)
    for power in range(len(ranks) - 1, -1, -1):
        same = ranks[power][a + total] == ranks[power][b + total]
        total += same.astype(np.int64) << power
    return total


def match_lengths(symbols: np.ndarray) -> np.ndarray:
    """Per position: the longest string that starts there and at another position.

    The last symbol must occur once, so that no two suffixes are equal.
    """
    n = len(symbols)
    ranks = suffix_ranks(symbols)
    suffixes = np.empty(n, np.int64)
    suffixes[ranks[-1][:n].astype(np.int64) - 1] = np.arange(n)
    transform = symbols[suffixes - 1]
    run_starts = np.flatnonzero(transform[1:] != transform[:-1]) + 1
    here, above = suffixes[run_starts], suffixes[run_starts - 1]
    shared = common_length(ranks, here, above)
    reach = np.zeros(n, np.int64)
    reach[here] = here + shared
    reach[above] = np.maximum(reach[above], above + shared)
    return np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)


def repeated_starts(
    segments: list[bytes], marks: list[tuple[int, int]], copies: list[int], least: int
) -> list[np.ndarray]:
    """Per segment: offsets at which a string of ``least`` bytes starts that occurs again.

    ``marks`` gives each segment's group and the offset of its anchor.  The byte
    there is replaced by a symbol of the group, so a string over the anchor only
    matches strings that hold the same anchor in the same place.  A segment that
    stands for several copies repeats as a whole; one copy in the index is enough
    for the others to match.
    """
    parts, begins = [], []
    at = 0
    groups = {group: 256 + number for number, group in enumerate(dict.fromkeys(g for g, _ in marks))}
    separator = 255 + len(groups)
    for segment, (group, anchor) in zip(segments, marks):
        coded = np.frombuffer(segment, np.uint8).astype(np.int64)
        coded[anchor] = groups[group]
        begins.append(at)
        separator += 1
        parts += [coded, np.array([separator])]
        at += len(coded) + 1
    lengths = match_lengths(np.concatenate(parts))
    return [
        np.arange(len(segment) - least + 1)
        if count > 1
        else np.flatnonzero(lengths[begin : begin + len(segment)] >= least)
        for begin, segment, count in zip(begins, segments, copies)
    ]
