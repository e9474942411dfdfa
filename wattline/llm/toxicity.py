"""Toxicity from a learned lexicon, its misspellings and the words around a hit.

Training counts in how many toxic and clean documents each word and word stem
occurs and keeps those that speak for toxicity.  Scoring looks every word of a
text up in that lexicon.  Words that miss it run through a Levenshtein automaton
of distance one intersected with the lexicon's trie: each state is a set of trie
nodes with the edits spent so far, and states are built when a text first needs
them.  A hit inside quotation marks, or beside a word of reported speech, counts
for a fraction, because quoting an insult is not the same as making one.  A
logistic regression turns the evidence of a text into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import materialize, read_table, text_function

LABELLED_ROWS = 24_000
LEXICON_TERMS = 4_000
LEAST_DOCUMENTS = 3
LEAST_EVIDENCE = 1.6
STEM_LENGTHS = range(4, 10)
FUZZY_LENGTH = 5
FUZZY_EVIDENCE = 3.0
QUOTED_SHARE = 0.25
WINDOW_CHARS = 48
REMEMBERED_WORDS = 400_000

WORD = re.compile(r"[^\W_](?:[\w@$*!]*[^\W_])?")
QUOTES = re.compile("[\"“”„«»‹›]")
# Words of reported speech in English, German, French and Spanish.
REPORTING = re.compile(
    r"\b(?:said|says|called|quote[sd]?|wrote|word|sagte|nannte|schrieb|wort|dit|appelé|mot|dijo|llamó|palabra)\b"
)


class Lexicon(NamedTuple):
    """Toxic and clean document counts of each term; stems end in ``*``."""

    counts: dict[str, tuple[int, int]]
    toxic: int
    clean: int

    def evidence(self, term: str, label: int | None = None) -> float:
        """Log-odds of a term; for a training text, without its own vote."""
        t, c = self.counts[term]
        t_all, c_all = self.toxic, self.clean
        if label == 1:
            t, t_all = max(t - 1, 0), t_all - 1
        elif label == 0:
            c, c_all = max(c - 1, 0), c_all - 1
        return math.log((t + 0.5) / (t_all + 1)) - math.log((c + 0.5) / (c_all + 1))


class FuzzyTrie:
    """Words at most one edit from a lexicon word, by an automaton built on demand."""

    def __init__(self, words: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.word: list[str | None] = [None]
        for word in words:
            node = 0
            for char in word:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.word.append(None)
                node = self.children[node][char]
            self.word[node] = word
        self.states: list[frozenset] = []
        self.numbers: dict[frozenset, int] = {}
        self.moves: dict[tuple[int, str], int] = {}
        self.start = self.number({(0, 0)})

    def number(self, nodes: set[tuple[int, int]]) -> int:
        """The state of some (node, edits) pairs and those a dropped letter leads to."""
        nodes |= {(child, 1) for node, edits in nodes if not edits for child in self.children[node].values()}
        state = frozenset(nodes)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def step(self, state: int, char: str) -> int:
        after: set[tuple[int, int]] = set()
        for node, edits in self.states[state]:
            children = self.children[node]
            if char in children:
                after.add((children[char], edits))
            if not edits:
                after.add((node, 1))
                after |= {(child, 1) for child in children.values()}
        return self.number(after)

    def find(self, word: str) -> str | None:
        """A lexicon word within one edit of ``word``, the first in order."""
        state = self.start
        for char in word:
            move = self.moves.get((state, char))
            if move is None:
                move = self.moves[state, char] = self.step(state, char)
            state = move
            if not self.states[state]:
                return None
        found = [self.word[node] for node, _ in self.states[state] if self.word[node]]
        return min(found) if found else None


class Reader:
    """Evidence of texts under one lexicon."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        weights = {term: lexicon.evidence(term) for term in lexicon.counts}
        self.weights = weights
        self.fuzzy = FuzzyTrie(
            sorted(t for t, w in weights.items() if w >= FUZZY_EVIDENCE and len(t) >= FUZZY_LENGTH and t[-1] != "*")
        )
        self.known: dict[str, tuple[str, bool] | None] = {}

    def look_up(self, word: str) -> tuple[str, bool] | None:
        """The strongest lexicon term for a word, and whether it is a misspelling."""
        terms = [word] + [word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n]
        terms = [t for t in terms if t in self.weights]
        best = max(terms, key=self.weights.get, default=None)
        if best is not None and self.weights[best] >= FUZZY_EVIDENCE:
            return best, False
        near = self.fuzzy.find(word) if len(word) >= FUZZY_LENGTH - 1 else None
        if near is not None:
            return near, True
        return (best, False) if best is not None else None

    def quoted(self, text: str, start: int, end: int) -> bool:
        """Whether quotation marks enclose a hit or its window reports speech."""
        before, after = text[max(0, start - WINDOW_CHARS) : start], text[end : end + WINDOW_CHARS]
        if REPORTING.search(before):
            return True
        return len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after) is not None

    def features(self, text: str, label: int | None = None) -> tuple[float, ...]:
        """Evidence sums of a text; with its label, as if it had not been counted."""
        text = text.lower()
        known, hits, n_words = self.known, {}, 0
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for match in WORD.finditer(text):
            word = match[0]
            n_words += 1
            if word in known:
                found = known[word]
            else:
                found = known[word] = self.look_up(word)
            if found is not None:
                share = QUOTED_SHARE if self.quoted(text, *match.span()) else 1.0
                hits[found[0]] = max(share, hits.get(found[0], (0.0, False))[0]), found[1]
        total = strong = misspelt = most = 0.0
        for term, (share, fuzzy) in hits.items():
            weight = share * max(0.0, self.lexicon.evidence(term, None if fuzzy else label))
            total += weight
            most = max(most, weight)
            strong += share * (weight >= FUZZY_EVIDENCE * share)
            misspelt += weight * fuzzy
        size = math.log1p(n_words)
        return total, math.sqrt(total), strong, most, misspelt, total / (1 + size), size


FEATURES = "total double, root double, strong double, most double, misspelt double, density double, size double"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents per word and stem, summed up for each task."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(WORD.findall((text or "").lower()))
            counts[toxic].update(words | {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) >= n})
    terms = [t for t, n in counts[1].items()]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(terms + [t for t in counts[0] if t not in counts[1]], pa.string()),
            pa.array([counts[1][t] for t in terms] + [0] * sum(t not in counts[1] for t in counts[0]), pa.int64()),
            pa.array([counts[0][t] for t in terms] + [n for t, n in counts[0].items() if t not in counts[1]], pa.int64()),
        ],
        names=["term", "toxic", "clean"],
    )


def learn_lexicon(training: DataFrame) -> Lexicon:
    """The terms of ``(text, toxic)`` rows that speak most for toxicity."""
    totals = {r["toxic"]: r["count"] for r in training.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    evidence = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    terms = (
        training.mapInArrow(count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= LEAST_DOCUMENTS)
        .withColumn("evidence", evidence)
        .where(F.col("evidence") >= LEAST_EVIDENCE)
        .orderBy(F.desc(F.col("evidence") * F.sqrt("toxic")), "term")
        .limit(LEXICON_TERMS)
    )
    return Lexicon({r["term"]: (r["toxic"], r["clean"]) for r in terms.collect()}, toxic, clean)


class Model(NamedTuple):
    lexicon: Lexicon
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.column_stack(((features - self.mean) / self.scale, np.ones(len(features))))
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, ...]:
    """Mean, scale and weights of a ridge logistic regression, by Newton's method."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack(((features - mean) / scale, np.ones(len(features))))
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - labels) + penalty @ weights)
    return mean, scale, weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Model:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1).  Null labels
    are passed over; an id that is labelled twice counts as toxic if either is.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    chosen = materialize(chosen, "labelled")
    texts = docs.select("doc_id", "text")
    training = materialize(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "training")
    lexicon = learn_lexicon(training)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(lexicon)
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            rows = [reader.features(t or "", y) for t, y in zip(batch.column("text").to_pylist(), toxic)]
            frame = pd.DataFrame(rows, columns=[f.split()[0] for f in FEATURES.split(", ")], dtype="float64")
            yield pa.RecordBatch.from_pandas(frame.assign(toxic=pd.array(toxic, "int32")), preserve_index=False)

    table = np.array(training.mapInArrow(features, f"{FEATURES}, toxic int").collect(), float)
    if not len(table):
        table = np.zeros((1, len(FEATURES.split(",")) + 1))
    return Model(lexicon, *fit_logistic(table[:, :-1], table[:, -1]))


def toxicity_score(model: Model, text: Column) -> Column:
    """A struct with ``score``, the probability that a text is toxic.

    Null and empty texts are scored as well, by their lack of evidence.
    """
    readers: list[Reader] = []

    def score(text: str) -> tuple[float]:
        if not readers:
            readers.append(Reader(model.lexicon))
        return (float(model.score(np.array([readers[0].features(text)]))[0]),)

    return text_function(score, "score double")(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by CRC-32 of their decimal text; a null id is in."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = learn_toxicity(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text")).alias("s")
    )
    return scored.select("doc_id", "held_out", "s.score", (F.col("s.score") >= 0.5).cast("int").alias("predicted"))
