"""The tokenizer against the sentencepiece library, and as Spark operators."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece

from gemrec.llm import tokens

MODEL = tokens.read_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=MODEL)


def test_random_texts_encode_and_decode_as_the_library_does(library):
    rng = random.Random(5)
    signs = "aeintrhsTHE  \n\t.▁éßñ<>0123xzQ😀한執​\r\x00'"
    own = tokens.tokenizer(MODEL)
    for _ in range(4000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, 60)))
        ids = list(own.encode(text))
        assert ids == library.encode(text), repr(text)
        assert own.decode(np.array(ids, int)) == library.decode(ids), repr(text)


def test_random_ids_decode_as_the_library_does(library):
    rng = random.Random(6)
    own = tokens.tokenizer(MODEL)
    for _ in range(2000):
        ids = [rng.randint(3, rng.choice([258, 31_999])) for _ in range(rng.randint(0, 8))]
        assert own.decode(np.array(ids, int)) == library.decode(ids), ids


@pytest.mark.parametrize("text", ["a" * 5000, "ab" * 3000 + "한" * 3000, " " * 10_001, "\n" * 5000, "x" + " " * 31 + "y"])
def test_long_units(library, text):
    own = tokens.tokenizer(MODEL)
    assert list(own.encode(text)) == library.encode(text)


def test_documents_round_trip(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    back = tokens.decode(tokens.encode(docs, MODEL), MODEL).select("doc_id", "text")
    assert back.exceptAll(docs.select("doc_id", "text")).isEmpty() and back.count() == docs.count()


def test_null_empty_repeated_and_clashing_columns(spark):
    rows = [(1, None, "x"), (1, "", "y"), (None, "a b", "z"), (2, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = tokens.encode(docs, MODEL)
    got = sorted((r.doc_id or 0, len(r.ids)) for r in encoded.collect())
    assert got == [(0, 2), (1, 0), (1, 0), (2, 2)]
    assert {r.text for r in tokens.decode(encoded, MODEL).collect()} == {"", "a b"}
    assert tokens.encode(docs.limit(0), MODEL).count() == 0


def test_digests_cover_every_document(spark, sf001):
    out = tokens.token_digests(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert out.filter("n_tokens < 1 or length(ids_sha256) <> 64 or length(decoded_sha256) <> 64").isEmpty()
