"""Language identification by held-out accuracy and on odd texts."""

from __future__ import annotations

import tracemalloc

import numpy as np

from gemrec.llm import language


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf01).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held_out = [r.lang == r.lang_pred for r in rows if r.held_out and r.lang]
    assert len(held_out) > 100 and np.mean(held_out) > 0.97


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "the", None), (4, None, "fr"), (5, "12 !", "es")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language.learn(docs)
    assert list(prototypes) == ["de", "en"]
    asked = [(1, "THE DOG", "x"), (2, None, "x"), (3, "", "x"), (4, "123 ...", "x"), (None, "die Katze", "x"), (6, "und der " * 40_000, "x"), (7, "漢字", "x")]
    questions = spark.createDataFrame(asked, "doc_id long, text string, score string")
    got = {r.doc_id: r.lang_pred for r in language.predict(questions, prototypes).collect()}
    assert got.pop(7) in ("de", "en")
    assert got == {1: "en", 2: "und", 3: "und", 4: "und", None: "de", 6: "de"}
    assert language.predict(docs.limit(0), prototypes).count() == 0
    assert {r.lang_pred for r in language.predict(docs, language.learn(docs.limit(0))).collect()} == {"und"}


def test_prototype_is_the_sum_of_bound_letters():
    vector = language.text_vectors(language.pa.array(["ab"]))[0]
    first, second, third = language.letter_vectors()
    a, b = (int(language.letter_codes()[ord(c)]) for c in "ab")
    expected = first[0] * second[a] * third[b] + first[a] * second[b] * third[0]
    assert np.array_equal(vector, expected.astype(np.float32))


def test_long_text_without_spaces_needs_little_memory():
    """A made-up megabyte of random Chinese characters, nearly all of whose trigrams differ."""
    text = "".join(map(chr, np.random.default_rng(1).integers(0x4E00, 0x9FA5, 330_000)))
    short = language.text_vectors(language.pa.array([text[:3_000], "a b"]))
    tracemalloc.start()
    vector = language.text_vectors(language.pa.array([text]))[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 << 20 and vector.any() and short.any(1).all()
