"""Byte-level BPE encoding and decoding of whole texts.

Ranks come from a local file, one ``base64-token rank`` pair a line.  Long
texts are cut before a space that follows a letter or digit: no match of the
split pattern reaches across such a place, and none looks back over it, so the
pieces give the same ids as the whole.  A very long run of white space is one match
of the pattern, less its last character when text follows; the pattern's look-ahead
would exhaust the matcher there, so such runs are merged without it.  Decoding joins the raw bytes of the ids,
because one character may be spread over several tokens.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import read_table, text_function

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 65_536
SAFE_CUT = re.compile(r"(?<=[A-Za-z0-9])(?= [A-Za-z])")
# Unicode white space, as the split pattern's \s has it.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")
ONE_MATCH = r"(?s).+"


@functools.lru_cache(maxsize=4)
def encoding(rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoder of a rank file's content, built once per Python worker."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS):
    """Cut a text at safe places, each piece at least ``size`` characters if it can be cut."""
    at = 0
    while len(text) - at > size:
        cut = SAFE_CUT.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode(rank_lines: bytes, text: str) -> np.ndarray:
    """Token ids of a whole text, without special tokens."""
    parts: list[list[int]] = []
    at = 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        parts += map(encoding(rank_lines).encode_ordinary, pieces(text[at : blank.start()]))
        parts.append(encoding(rank_lines, ONE_MATCH).encode_ordinary(text[blank.start() : end]))
        at = end
    parts += map(encoding(rank_lines).encode_ordinary, pieces(text[at:]))
    return np.concatenate([np.asarray(part, "<u4") for part in parts])


def read_ranks(path: str) -> bytes:
    """The bytes of a rank file on this machine."""
    with open(path, "rb") as file:
        return file.read()


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(
    docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every text as ``(id, ids array<int>)``.

    A null text counts as empty and has no ids; repeated rows are encoded one
    by one.  The rank file, under a megabyte, goes from the caller to every task.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(ranks.value, t if isinstance(t, str) else "").astype("i4") for t in texts])

    return docs.select(F.col(id_col), ids.asNondeterministic()(F.col(text_col)).alias("ids"))


def decode_documents(encoded: DataFrame, rank_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the raw bytes that the ids stand for, to every row."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        coder = encoding(ranks.value)
        return pd.Series([coder.decode_bytes([] if i is None else list(i)) for i in ids])

    return encoded.withColumn("decoded", decoded.asNondeterministic()(F.col(ids_col)))


def token_digests(
    docs: DataFrame,
    rank_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Token count, digests of the ids and of the decoded bytes, and on demand the ids."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    # Encoding and decoding share one function, so ids need not travel in between.
    def digests(text: str) -> tuple:
        ids = encode(ranks.value, text)
        decoded = encoding(ranks.value).decode_bytes(ids.tolist())
        found = (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest())
        return (*found, ids.astype("i4")) if keep_ids else found

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if keep_ids else "")
    coded = docs.select(F.col(id_col), text_function(digests, schema)(F.col(text_col)).alias("coded"))
    return coded.select(id_col, "coded.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return token_digests(read_table(spark, data_dir, "documents"), default_ranks())
