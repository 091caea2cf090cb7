"""Text counts against plain Python, and the weakly supervised verdict against known labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from gemrec.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    """The published counts of one text, written the obvious way."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(covered)


def counted(df):
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in df.collect()}


def test_counts_of_all_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    expected = {r.doc_id: plain_counts(r.text) for r in docs.collect()}
    assert counted(quality_rules.document_quality(spark, sf01)) == expected


def test_counts_of_odd_texts(spark):
    texts = [None, "", "\n", " \n \n", "a", "a\na\n\na", "a b c a b c\n", "é|é\x0b#\r\nx\r\nx\r\n", "x " * 50_000, "a a a a", "end\n", "\nstart", " a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", quality_rules.F.lit("x"))
    assert counted(quality_rules.text_counts(docs)) == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert quality_rules.judge(quality_rules.text_counts(docs.limit(0))).count() == 0


def test_rule_accuracies_are_recovered():
    rng = np.random.default_rng(4)
    good = rng.random(20_000) < 0.7
    votes = np.column_stack([np.where(rng.random(len(good)) < right, np.where(good, 1, -1), rng.choice([0, -1, 1], len(good))) for right in (0.9, 0.8, 0.6, 0.5)])
    patterns, at, weights = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior = quality_rules.fit_votes(patterns, weights.astype(float))
    assert ((posterior[at.ravel()] > 0.5) == good).mean() > 0.95


def test_verdict_agrees_with_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = quality_rules.document_quality(spark, sf01).filter("not base_failed").join(labels, "doc_id").select("kept", "quality").collect()
    clean = [r.kept for r in rows if r.quality == 1]
    assert np.mean(clean) > 0.99
    assert np.mean([not r.kept for r in rows if r.quality == 0]) > 0.7
