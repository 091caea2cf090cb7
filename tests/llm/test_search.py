"""Lexical search against plain scoring of every pair."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from gemrec.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, k=10):
    """Score every document for every item, as the definition says."""
    found = [(doc, terms(text)) for doc, text in docs]
    some, total = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        df = {t: sum(t in held for _, held in found) for t in wanted}
        scored = []
        for doc, held in found:
            m = 10 + (90 * len(held) * some) // max(1, total)
            score = 0
            for t in wanted & set(held):
                tf = held.count(t)
                score += math.floor(1000 * math.log((2 * some + 2) / (2 * df[t] + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def run(spark, docs, items, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(tuple(r) for r in search.rank(docs, items, **options).collect())


def test_shared_sums_make_up_every_item():
    rng = np.random.default_rng(5)
    items = [np.unique(rng.integers(0, 40, rng.integers(1, 20))) for _ in range(60)] + [np.arange(3)] * 3
    plan = search.share_sums(items)
    members = [{int(t)} for t in plan.terms]
    for left, right in plan.pairs:
        assert not members[left] & members[right]
        members.append(members[left] | members[right])
    for item, nodes in zip(items, plan.items):
        assert sum(len(members[n]) for n in nodes) == len(item)
        assert set().union(*(members[n] for n in nodes)) == set(item.tolist())
    assert len(plan.pairs) + sum(len(nodes) - 1 for nodes in plan.items) < 0.7 * sum(len(x) - 1 for x in items)


@pytest.mark.parametrize("at_once", [2_000, 3])
def test_ranks_equal_plain_scores(spark, monkeypatch, at_once):
    """Made-up texts with copies, ties, long repeats, digits, accents and no terms at all."""
    monkeypatch.setattr(search, "SUMS_AT_ONCE", 500)
    rng = np.random.default_rng(1)
    vocabulary = ["The", "the", "Éa", "éa", "x1", "año", "b", "ß", "zz", "q-r", "İ", "42"]
    docs = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 30)))) for i in range(80)]
    docs += [(100 + i, docs[i % 3][1]) for i in range(40)] + [(200, None), (201, ""), (202, "?! -"), (203, "zz " * 5_000)]
    items = [(i, ", ".join(rng.choice(vocabulary, 5))) for i in range(12)] + [(20, None), (21, "nowhere"), (1, "b 42"), (22, "the THE the")]
    assert run(spark, docs, items, items_at_once=at_once) == plain(docs, items)


def test_empty_tables_and_missing_ids(spark):
    assert run(spark, [], [(1, "a")]) == []
    assert run(spark, [(1, "a")], []) == []
    found = run(spark, [(None, "a b"), (2, "c d")], [(None, "a")])
    assert [row[:3] for row in found] == [(None, 1, None)]


def test_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 7, "x"), (2, "c", 8, "y")], "doc_id long, text string, item long, score string")
    items = spark.createDataFrame([("p", "a", 3)], "item_id string, text string, doc_id int")
    assert [(r.item_id, r["rank"], r.doc_id) for r in search.rank(docs, items).collect()] == [("p", 1, 1)]
