"""Cuts a web page into its leaf blocks: pieces of text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np

PATH_BUCKETS = 512

#: Elements whose content is never shown as text.
HIDDEN = frozenset("head title script style template noscript iframe object svg".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end the text before them and begin a new block.
BLOCK = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option
    p pre search section select summary table tbody td textarea tfoot th thead tr ul""".split()
)
#: A start tag closes an open element of these kinds, up to the nearest of the second kinds.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
WORD_BREAK = re.compile(r"[^a-z]+")


class Block(NamedTuple):
    """A text with single spaces, the hashed path of tags above it, the share of it that
    is linked, and whether it is marked as main text."""

    text: str
    path: np.ndarray
    linked: float
    marked: bool


def path_words(tag: str, attributes: dict[str, str | None]) -> set[int]:
    """Buckets of a tag's name and of the words in its class, id and role."""
    named = " ".join(attributes.get(name) or "" for name in ("class", "id", "role")).lower()
    words = {f".{word}" for word in WORD_BREAK.split(named) if word}
    return {crc32(word.encode()) % PATH_BUCKETS for word in words | {tag}}


class BlockReader(HTMLParser):
    """Collects the blocks of one page; unclosed and stray tags are tolerated.

    The attribute ``data-keep`` marks main text (``1``) or a part of it that is none (``0``).
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, set[int], bool]] = []
        self.names: Counter[str] = Counter()
        self.path = np.zeros(PATH_BUCKETS, np.int32)
        self.pieces: list[str] = []
        self.shown = self.linked = 0

    def finish_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                marked = bool(self.open) and self.open[-1][2]
                self.blocks.append(Block(text, self.path > 0, self.linked / self.shown, marked))
            self.pieces, self.shown, self.linked = [], 0, 0

    def leave(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element among ``tags``, unless one of ``within`` lies inside it."""
        if not any(self.names[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in within:
                return
            if self.open[depth][0] in tags:
                break
        for tag, buckets, _ in self.open[depth:]:
            self.names[tag] -= 1
            self.path[list(buckets)] -= 1
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self.finish_block()
            if tag in CLOSES:
                self.leave(*CLOSES[tag])
            else:
                self.leave({"p"})
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        attributes = dict(attrs)
        marked = attributes.get("data-keep", "1" if self.open and self.open[-1][2] else "0") == "1"
        buckets = path_words(tag, attributes)
        self.open.append((tag, buckets, marked))
        self.names[tag] += 1
        self.path[list(buckets)] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.finish_block()
        self.leave({tag})

    def handle_data(self, data: str) -> None:
        if any(self.names[tag] for tag in HIDDEN):
            return
        self.pieces.append(data)
        size = len(data.strip())
        self.shown += size
        self.linked += size * (self.names["a"] > 0)


def page_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in page order; character references are decoded."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.finish_block()
    return reader.blocks
