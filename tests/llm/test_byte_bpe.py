import hashlib

import numpy as np

from wattline.llm import byte_bpe

LONG = "It's 12 o'clock,  isn't it?\n\n  Ünïcode 🙂 words " * 9_000
ROWS = [(1, None), (2, ""), (3, "hello world"), (3, "hello world"), (4, LONG), (5, "x" * 200_000), (None, " \t\n <|endoftext|> é")]


def test_ids_equal_the_unsplit_encoding_and_decode_to_the_text(spark, documents):
    path = byte_bpe.default_ranks()
    coder = byte_bpe.encoding(byte_bpe.read_ranks(path))
    want = []
    for i, text in ROWS:
        ids = np.asarray(coder.encode_ordinary(text or ""), "<u4")
        digest = hashlib.sha256(ids.tobytes()).hexdigest()
        want.append((i, len(ids), digest, hashlib.sha256((text or "").encode()).hexdigest()))
    got = [tuple(r) for r in byte_bpe.token_digests(documents(ROWS), path).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_stored_ids_decode_to_the_text(spark, documents):
    path = byte_bpe.default_ranks()
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(ROWS), path), path)
    texts = sorted((str(r["doc_id"]), bytes(r["decoded"]).decode(), len(r["ids"])) for r in coded.collect())
    digests = byte_bpe.token_digests(documents(ROWS), path, keep_ids=True).collect()
    assert [t[:2] for t in texts] == sorted((str(i), t or "") for i, t in ROWS)
    assert [t[2] for t in texts] == [n for _, n in sorted((str(r["doc_id"]), len(r["ids"])) for r in digests)]


def test_long_texts_are_cut(spark):
    parts = list(byte_bpe.pieces(LONG, 1_000))
    assert len(parts) > 100 and "".join(parts) == LONG


def test_very_long_white_space(spark, documents):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    whole = byte_bpe.encoding(ranks)
    for blank in (" ", "\n", "\u3000"):
        for text in (blank * 70_000, f"a {blank * 70_000}b", f"{blank * 70_000} 1{blank * 70_000}"):
            assert byte_bpe.encode(ranks, text).tolist() == whole.encode_ordinary(text)
    digests = byte_bpe.token_digests(documents([(1, "x" + "\n" * 2_000_000 + "y")]), byte_bpe.default_ranks())
    assert digests.first()["decoded_sha256"] == hashlib.sha256(b"x" + b"\n" * 2_000_000 + b"y").hexdigest()


def test_empty_table(spark, documents):
    assert byte_bpe.token_digests(documents([]), byte_bpe.default_ranks()).count() == 0
