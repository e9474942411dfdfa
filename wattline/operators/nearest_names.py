"""The names closest to each given name by edit distance, exactly and without comparing all pairs.

Names are dealt into blocks of bounded size.  In a block they form a trie, walked one
letter at a time for all of its branches together: each branch holds the last row of the
usual distance table.  A branch ends when every number in that row exceeds the distance
that enough other names are known to reach, which the names next to the given one in
sorted order settle at the start.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.core import materialize

NAMES_PER_BLOCK = 20_000
WANTED_PER_BLOCK = 20_000
NEIGHBOURS = 16  # sorted names on either side that give the first bound


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class NameTrie:
    """A trie of distinct names, stored level by level."""

    def __init__(self, names: list[str]):
        self.names = sorted(set(names))
        spelled = [_letters(name) for name in self.names]
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        self.empty = np.flatnonzero([not len(word) for word in spelled])
        longer = np.flatnonzero([len(word) > 0 for word in spelled])
        node, depth = np.zeros(len(longer), np.int64), 0  # each name's branch at the present level
        while len(longer):
            letters = np.array([spelled[i][depth] for i in longer], np.int64)
            branches, node = np.unique(node * 0x110000 + letters, return_inverse=True)
            ends = np.array([len(spelled[i]) == depth + 1 for i in longer])
            self.levels.append((branches // 0x110000, branches % 0x110000, node[ends], longer[ends]))
            longer, node, depth = longer[~ends], node[~ends], depth + 1

    def within(self, name: str, bound: int, k: int) -> list[tuple[int, str]]:
        """The ``k`` names closest to ``name`` as (distance, name), if they lie within ``bound``."""
        word = _letters(name).astype(np.int64)
        places = np.arange(len(word) + 1)
        rows, alive = places[None], np.zeros(1, np.int64)
        found = [(len(word), self.names[i]) for i in self.empty if len(word) <= bound]
        branches_above = 1
        for depth, (parent, letter, end_branch, end_name) in enumerate(self.levels, 1):
            before = np.full(branches_above, -1)
            before[alive] = np.arange(len(alive))
            branches, branches_above = np.flatnonzero(before[parent] >= 0), len(parent)
            if not len(branches):
                break
            above = rows[before[parent[branches]]]
            row = np.empty_like(above)
            row[:, 0] = depth
            changed = above[:, :-1] + (letter[branches, None] != word)
            row[:, 1:] = np.minimum(changed, above[:, 1:] + 1)
            # An insertion costs one more than the place before: a running minimum less the place.
            row = np.minimum.accumulate(row - places, axis=1) + places
            keep = row.min(axis=1) <= bound
            alive, rows = branches[keep], row[keep]
            distance = np.full(len(parent), bound + 1)
            distance[alive] = rows[:, -1]
            close = np.flatnonzero(distance[end_branch] <= bound)
            found += [(int(distance[end_branch[i]]), self.names[end_name[i]]) for i in close]
            if len(found) > k:
                found = sorted(found)[:k]
                bound = min(bound, found[-1][0])
        return sorted(found)[:k]

    def nearest(self, name: str, k: int) -> list[tuple[int, str]]:
        """The ``k`` closest names as (distance, name), ties by name."""
        place = bisect_left(self.names, name)
        near = self.names[max(0, place - NEIGHBOURS) : place + NEIGHBOURS]
        known = NameTrie(near).within(name, 2**31, k) if len(near) < len(self.names) else []
        return self.within(name, known[-1][0] if len(known) == k else 2**31, k)


def _distinct_texts(df: DataFrame, name: str) -> DataFrame:
    texts = df.select(F.col(df.columns[0]).alias(name)).where(F.col(name).isNotNull()).distinct()
    return materialize(texts, name)


def _share(name: str, number: int) -> Column:
    """The one of ``number`` groups that a text belongs to."""
    return F.pmod(F.xxhash64(name), F.lit(number)).cast("int")


def _all_of(number: int) -> Column:
    """One row for each of ``number`` groups."""
    return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))


def nearest_names(wanted: DataFrame, names: DataFrame, k: int = 5) -> DataFrame:
    """``(wanted, name, distance, position)``: for each wanted text its ``k`` closest names.

    Both inputs have one text column.  The distance counts insertions, deletions and
    substitutions of single characters; ties go by name.  Nulls take no part and repeated
    texts count once.  Fewer than ``k`` names give fewer rows.
    """
    names, wanted = _distinct_texts(names, "name"), _distinct_texts(wanted, "wanted")
    blocks = max(1, math.ceil(names.count() / NAMES_PER_BLOCK))
    shares = max(1, math.ceil(wanted.count() / WANTED_PER_BLOCK))
    # Every wanted text visits every block of names, and both sides of a group are bounded.
    names = names.select(_share("name", blocks).alias("block"), _all_of(shares).alias("share"), "name")
    wanted = wanted.select(_all_of(blocks).alias("block"), _share("wanted", shares).alias("share"), "wanted")

    def search(texts: pa.Table, block: pa.Table) -> pa.Table:
        trie = NameTrie(block.column("name").to_pylist())
        rows = [
            {"wanted": text, "name": name, "distance": distance}
            for text in texts.column("wanted").to_pylist()
            for distance, name in trie.nearest(text, k)
        ]
        kinds = [("wanted", pa.string()), ("name", pa.string()), ("distance", pa.int32())]
        return pa.Table.from_pylist(rows, pa.schema(kinds))

    keys = ("block", "share")
    found = wanted.groupBy(*keys).cogroup(names.groupBy(*keys)).applyInArrow(
        search, "wanted string, name string, distance int"
    )
    order = Window.partitionBy("wanted").orderBy("distance", "name")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
