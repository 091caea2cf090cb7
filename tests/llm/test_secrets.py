"""Secret spans against plain regular expressions. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from gemrec.llm import secrets


def plain_spans(text, rules=secrets.RULES):
    out = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                out.append((m.start(), order, m.end(), rule.kind))
    return sorted(out)


def test_documents_match_plain_search(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    expected = {}
    for r in docs:
        spans = plain_spans(r.text)
        named = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        base = [x for x in named if x.split(":")[0] in secrets.BASE]
        counts = tuple(sum(x.startswith(k) for x in base) for k in secrets.BASE)
        expected[r.doc_id] = (*counts, hashlib.sha256(",".join(base).encode()).hexdigest(), ",".join(named))
    got = {r.doc_id: tuple(r)[1:] for r in secrets.document_secrets(spark, sf01).collect()}
    assert got == expected and sum(x[0] for x in expected.values()) > 5


def test_odd_texts(spark):
    key = "AKIA" + "Z9" * 8
    texts = [
        None, "", "token=abc", "é😀 Token = 'abcdef' x", f"{key}{key} {key}", "a" * 24 + "g" + "0" * 23, "secret:token:abcdefg password=hunter22",
        "API_KEY: abcdef; apikey=\"abcdef\"", "tokens are kept", "-----BEGIN RSA PRIVATE KEY-----", "x " * 100_000 + "passwd=abcdefgh", "paſſword=abcdef",
    ]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "y"), (None, "token=abcdef", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((str(r.doc_id), [tuple(s) for s in r.spans]) for r in secrets.find_secrets(docs).collect())
    assert got == sorted((str(i), plain_spans(t)) for i, t, _ in rows)
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_required_trigrams():
    assert secrets.required_trigrams("abcd") == [frozenset({"abc", "bcd"})]
    assert secrets.required_trigrams("(ABC|xyz)[0-9]+") == [frozenset({"abc"}), frozenset({"xyz"})]
    assert secrets.required_trigrams("ab?c") == [] == secrets.required_trigrams("[0-9a-f]{24,}")
    assert secrets.required_trigrams("ab_?cd") == [frozenset({"ab_", "b_c", "_cd"}), frozenset({"abc", "bcd"})]
    assert secrets.required_trigrams("foo.*bar") == [frozenset({"foo", "bar"})]
    for rule in secrets.RULES:
        assert bool(secrets.required_trigrams(rule.pattern)) == (rule.kind != "hex")


def test_without_any_trigram(spark):
    docs = spark.createDataFrame([(1, "f" * 30)], "doc_id long, text string")
    assert [tuple(s) for s in secrets.find_secrets(docs, [secrets.Rule("hex", "[0-9a-f]{24,}")]).first().spans] == [(0, 0, 30, "hex")]
