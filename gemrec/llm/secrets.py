"""Find credentials in whole texts with a trigram index.

Each rule is a regular expression. From its syntax tree follows a Boolean query of trigrams that
every match must hold: alternatives, each a set of trigrams that all have to occur. The index holds
for each trigram of these queries the documents with it (its postings). Intersecting the postings of
an alternative gives its candidates, and only they are searched with the expression. A rule without
mandatory trigrams, such as one for a long run of hexadecimal digits, searches every text.

A span is (kind, start, end) in code points, end exclusive. Matches of a kind are taken from the left
and don't overlap; a match that fails its rule's length test is dropped, not retried. A null or
empty text has no spans. Rows that repeat an id are searched each for itself; a row without an id is
searched in full by every rule. Everything is DataFrame operations.
"""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: its expression, and the least length of one of its groups (0: the match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]
#: Kinds of the basic report, whose digest stays comparable when rules are added.
BASE = ("assign", "access", "hex")

#: Most strings that the analysis of an expression follows at once; beyond, it asks for less.
MOST = 64


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams: each match holds all trigrams of one alternative.

    An empty list means that the expression requires none. Letters are compared in lower case, so
    the query holds for expressions that ignore case, too.
    """

    def plain(items) -> set[str] | None:
        """All strings that a part matches, if they are few and of known letters."""
        out = {""}
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                step = {chr(value).lower()}
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
                step = {chr(v).lower() for _, v in value}
            elif name in ("SUBPATTERN", "BRANCH") or (name == "MAX_REPEAT" and tuple(value[:2]) == (0, 1)):
                parts = {"SUBPATTERN": lambda: [value[3]], "BRANCH": lambda: value[1]}.get(name, lambda: [[], value[2]])()
                sets = [plain(part) for part in parts]
                if None in sets:
                    return None
                step = set().union(*sets)
            else:
                return None
            if len(out) * len(step) > MOST:
                return None
            out = {a + b for a, b in product(out, step)}
        return out

    def close(found: list[frozenset[str]], ends: set[str]) -> list[frozenset[str]]:
        """Combine what was found with the trigrams of strings that end here."""
        grams = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in ends}
        if frozenset() in grams or len(found) * len(grams) > MOST:
            return found
        return [a | b for a, b in product(found, grams)]

    found, ends = [frozenset()], {""}
    for item in re._parser.parse(pattern):
        step = plain([item])
        if step is not None and len(ends) * len(step) <= MOST:
            ends = {a + b for a, b in product(ends, step)}
        else:
            found, ends = close(found, ends), {""}
    alternatives = set(close(found, ends))
    least = [a for a in alternatives if not any(b < a for b in alternatives)]
    return [] if frozenset() in alternatives else sorted(least, key=sorted)


def postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index: rows (trigram, id) for each of ``trigrams`` that a text holds, in lower case."""
    text = F.lower(F.col(text_col))
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.filter(F.col(id_col).isNotNull()).select(F.explode(held).alias("trigram"), F.col(id_col).alias("id")).distinct()


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Rows (id, kinds): the rules whose query the postings of a document satisfy."""
    asked = [(kind, n, len(grams), gram) for kind, query in queries.items() for n, grams in enumerate(query) for gram in sorted(grams)]
    table = index.sparkSession.createDataFrame(asked, "kind string, alternative int, size int, trigram string")
    met = index.join(F.broadcast(table), "trigram").groupBy("id", "kind", "alternative", "size").agg(F.count("*").alias("held"))
    return met.filter("held = size").groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """All spans of one rule in a text, as an array of (start, order, end, kind).

    The stretches between matches and the matches themselves alternate, so their lengths add up to
    the places of the matches.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    tested = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>").alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["between"]
        end = begin + x["matches"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(x["tested"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    zipped = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("between"), matches.alias("matches"), tested.alias("tested"))
    return F.aggregate(zipped, start, add, lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of all rules: rows (id, spans), one per input row, ordered by start, then rule."""
    queries = {r.kind: q for r in rules if (q := required_trigrams(r.pattern))}
    trigrams = sorted({gram for query in queries.values() for grams in query for gram in grams})
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if trigrams:
        rows = rows.join(candidates(postings(rows, trigrams, "id"), queries), "id", "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    found = []
    for order, rule in enumerate(rules):
        searched = F.lit(True) if rule.kind not in queries else F.col("id").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
        hit = searched & F.col("text").rlike(rule.pattern)
        found.append(F.when(hit, spans_of(F.col("text"), rule, order)).otherwise(F.array()))
    return rows.select(F.col("id").alias(id_col), F.array_sort(F.concat(*found)).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: numbers of the basic kinds, a digest of their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    spans = F.col("spans")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(joined(of(*BASE)), 256).alias("base_sha256"), joined(spans).alias("spans"))
