"""Repeated passages against a brute-force comparison of all windows."""

from __future__ import annotations

import hashlib
import random

from gemrec.llm import repeats


def brute_force(rows, length):
    """Per id: words, removed words and kept text, from sets of whole windows."""
    texts = {i: (text or "").encode().split() for i, text in rows}
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - length + 1):
            first.setdefault(tuple(texts[i][at : at + length]), i)
    out = {}
    for i, found in texts.items():
        gone = set()
        for at in range(len(found) - length + 1):
            if first[tuple(found[at : at + length])] < i:
                gone.update(range(at, at + length))
        out[i] = (len(found), len(gone), b" ".join(w for k, w in enumerate(found) if k not in gone).decode())
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in df.collect()}


def test_documents_match_brute_force(spark, sf01):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    expected = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in brute_force(rows, 50).items()}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeats.repeated_passages(spark, sf01).collect()}
    assert got == expected and sum(gone for _, gone, _ in expected.values()) > 1000


def test_random_passages_of_few_words_match_brute_force(spark):
    rng = random.Random(3)
    for length in (2, 5, 8):
        passages = [[rng.choice("abc") for _ in range(rng.randint(1, 14))] for _ in range(12)]
        rows = [(i, " ".join(w for _ in range(rng.randint(0, 6)) for w in rng.choice(passages))) for i in range(60)]
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        assert result(repeats.remove_repeats(docs, length)) == brute_force(rows, length)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(6))
    rows = [
        (7, f"{passage} end", 1), (2, f"\t{passage}\n\n", 2), (3, None, 3), (4, "", 4), (5, f"{passage} {passage}", None),
        (None, passage, 5), (9, passage.replace(" ", "\u00a0"), 6), (2, f"\t{passage}\n\n", 7),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = {(r.doc_id, r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs, 5).collect()}
    assert got == {
        (7, 7, 6, "end"), (2, 6, 0, passage), (3, 0, 0, ""), (4, 0, 0, ""), (5, 12, 12, ""), (None, 6, 0, passage),
        (9, 1, 0, passage.replace(" ", "\u00a0")),
    }
    assert repeats.remove_repeats(docs.limit(0), 5).count() == 0


def test_intervals_are_maximal(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(words[:30])), (2, " ".join(words[20:40])), (3, " ".join(["x", *words[10:40], "y"]))]
    out = {r.doc_id: [tuple(x) for x in r.removed] for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()}
    assert out == {1: [], 2: [(0, 10)], 3: [(1, 31)]}


def test_very_long_text(spark):
    text = " ".join(str(i) for i in range(200_000))
    rows = spark.createDataFrame([(1, text), (2, f"a {text} b")], "doc_id long, text string")
    assert result(repeats.remove_repeats(rows))[2] == (200_002, 200_000, "a b")
