from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken

from barsmith.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(bpe.default_rank_path())


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_merge_as_in_the_public_library(ranks, reference):
    rng = random.Random(3)
    encoder = bpe.Encoder(ranks)
    pieces = ["".join(rng.choices("abcdefghij éß", k=rng.randint(1, 60))) for _ in range(500)]
    pieces += ["a" * 5000, "".join(rng.choices("theranding", k=20000)), "漢字" * 300, "%%%***" * 50]
    for piece in pieces:
        assert list(encoder.merge(piece.encode())) == reference._encode_single_piece(piece.encode())
        assert not any(encoder.words)


def test_documents_round_trip(make_docs, reference):
    texts = [None, "", " ", "Hello  world's \n\n end ", "<|endoftext|>", "x" * 3000, "x" * 3000, "日本 12345 ½"]
    docs = make_docs(texts).selectExpr("*", "1 as ids")
    path = bpe.default_rank_path()
    coded = {r.doc_id: r for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()}
    for i, text in enumerate(texts):
        assert coded[i].ids == reference.encode_ordinary(text or "")
        assert bytes(coded[i].data) == (text or "").encode()
    assert bpe.encode_documents(docs.limit(0), path).count() == 0


def test_digests(spark, data_root, reference):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = bpe.token_digests(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = reference.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
