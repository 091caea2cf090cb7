"""Ranked lexical search: the best documents for many items at once.

Items share words, so their scores share sums. The items' term sets are mined for pairs that several
items hold; each pair becomes a node whose accumulator, one number for every document, is added up
once and used by all items and larger nodes above it. This gives a graph from single terms up to
whole items, through which every block of documents passes in one go.

1. One pass over the documents counts them, their terms, and the documents that hold each term asked for.
2. A second pass scores each block of documents for all items and keeps each item's best so far. A task
   hands on at most ``k`` rows for an item, so the final ranking shuffles little.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A term's weight is
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for N documents with a term, df of which hold it. A
document with n terms, tf of them this one, adds ``weight * (10**9 * tf div (1000 * tf + 8 * m))``,
where ``m = 10 + 90 * n * N div L`` and L is the number of all terms. Scores are whole numbers.

A null or empty text has no term: such a document is never found, such an item finds nothing. Rows that
repeat an item's id are one item with the terms of all; rows that repeat a document's id are ranked
one by one. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemrec.llm import text as tx

#: Items that are answered together, with their terms and sums in every task's memory.
ITEMS_AT_ONCE = 2_000
#: Partial sums that a task holds at once.
SUMS_AT_ONCE = 1 << 22

#: Bytes that are in no term: ASCII without letters and digits.
BETWEEN = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


class Plan(NamedTuple):
    """How items' scores are added up.

    Node ``i`` below ``len(terms)`` is a term. The nodes after them each add up the two nodes in
    ``pairs``, all earlier ones. ``items`` lists the nodes that make up each item.
    """

    terms: np.ndarray
    pairs: list[tuple[int, int]]
    items: list[np.ndarray]


def share_sums(items: list[np.ndarray]) -> Plan:
    """Mine the term sets of all items for shared pairs, the most frequent first."""
    terms = np.unique(np.concatenate([np.zeros(0, np.int64), *items]))
    parts = [set(np.searchsorted(terms, item).tolist()) for item in items]
    holders: dict[int, set[int]] = defaultdict(set)
    count: Counter[tuple[int, int]] = Counter()
    for i, nodes in enumerate(parts):
        ordered = sorted(nodes)
        for at, a in enumerate(ordered):
            holders[a].add(i)
            count.update((a, b) for b in ordered[at + 1 :])
    queue = [(-n, pair) for pair, n in count.items() if n > 1]
    heapq.heapify(queue)
    pairs: list[tuple[int, int]] = []
    while queue:
        n, (a, b) = heapq.heappop(queue)
        both = holders[a] & holders[b]
        if len(both) < -n:  # some were taken by another pair meanwhile
            if len(both) > 1:
                heapq.heappush(queue, (-len(both), (a, b)))
            continue
        node, beside = len(terms) + len(pairs), Counter()
        pairs.append((a, b))
        for i in both:
            parts[i] -= {a, b}
            beside.update(parts[i])
            parts[i].add(node)
        holders[a] -= both
        holders[b] -= both
        holders[node] = both
        for other, shared in beside.items():
            if shared > 1:
                heapq.heappush(queue, (-shared, (other, node)))
    return Plan(terms, pairs, [np.array(sorted(nodes), np.int64) for nodes in parts])


def term_counts(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of every text, and (text, term, occurrences) of the sorted ``terms`` it holds."""
    found = tx.words(texts, BETWEEN)
    hashes = tx.word_hashes(found, tx.lower_ascii(found.data)).view(np.int64)
    n = np.diff(found.first)
    at = np.searchsorted(terms, hashes)
    asked = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == hashes) if len(terms) else at[:0]
    row = np.repeat(np.arange(len(n)), n)[asked]
    cell, occurrences = np.unique(row * max(1, len(terms)) + at[asked], return_counts=True)
    return n, cell // max(1, len(terms)), cell % max(1, len(terms)), occurrences


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each item's id and the hashes of its distinct terms; items without a term are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tx.blocks(batches, "text"):
            found = tx.words(block.column("text"), BETWEEN)
            hashes = tx.word_hashes(found, tx.lower_ascii(found.data)).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(found.first.astype(np.int32)), pa.array(hashes))
            yield pa.RecordBatch.from_arrays([block.column("item"), lists], names=["item", "terms"])

    rows = items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text"))
    each = rows.mapInArrow(run, f"item {rows.schema['item'].dataType.simpleString()}, terms array<bigint>")
    return each.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).filter(F.size("terms") > 0)


def document_counts(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, total, holding = 0, 0, np.zeros(len(terms), np.int64)
        for block in tx.blocks(batches, "text"):
            n, _, term, _ = term_counts(block.column("text"), terms)
            some, total = some + np.count_nonzero(n), total + n.sum()
            holding += np.bincount(term, minlength=len(terms))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.concatenate([[-2, -1], held]), "count": np.concatenate([[some, total], holding[held]])})

    sums = docs.select("text").mapInArrow(run, "term long, count long").groupBy("term").agg(F.sum("count").alias("count"))
    found, df = {r.term: r["count"] for r in sums.collect()}, np.zeros(len(terms), np.int64)
    some, total = found.pop(-2, 0), found.pop(-1, 0)
    df[list(found)] = list(found.values())
    return some, total, df


def scores(texts: pa.Array, plan: Plan, weights: np.ndarray, some: int, total: int) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of scores, one row per item and one column per text, each with the place of its first text."""
    n, row, term, tf = term_counts(texts, plan.terms)
    m = 10 + 90 * n * some // max(1, total)
    part = weights[term] * (10**9 * tf // (1000 * tf + 8 * m[row]))
    nodes = len(plan.terms) + len(plan.pairs)
    width = max(1, SUMS_AT_ONCE // max(1, nodes))
    for begin in range(0, len(n), width):
        sums = np.zeros((nodes, min(width, len(n) - begin)), np.int64)
        a, b = np.searchsorted(row, (begin, begin + width))
        sums[term[a:b], row[a:b] - begin] = part[a:b]
        for node, (left, right) in enumerate(plan.pairs, len(plan.terms)):
            np.add(sums[left], sums[right], out=sums[node])
        yield begin, np.stack([sums[item].sum(0) for item in plan.items])


def best(rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows (item, score, doc) of every item, ordered by item."""
    rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("doc", "ascending")])
    item = rows.column("item").to_numpy()
    return rows.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def rank(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
         item_col: str = "item_id", item_text_col: str = "text", items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The ``k`` best documents of every item with a score above 0, ties by id: item, rank, id and ``score``.

    Items are answered in blocks of about ``items_at_once``, each of which reads the documents twice.
    """
    spark, asked = docs.sparkSession, item_terms(items, item_col, item_text_col)
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    blocks = max(1, -(-asked.count() // items_at_once))
    found = [block_best(rows, asked.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b), k) for b in range(blocks)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = every.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")


def block_best(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Every task's best rows (item, score, doc) for one block of items."""
    table = asked.toArrow()
    plan = share_sums([np.array(terms, np.int64) for terms in table.column("terms").to_pylist()])
    names = table.column("item").combine_chunks()
    some, total, df = document_counts(docs, plan.terms)
    weights = np.array([math.floor(1000 * math.log((2 * some + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, least = None, np.ones(len(names), np.int64)
        for block in tx.blocks(batches, "text") if len(names) else ():
            for begin, score in scores(block.column("text"), plan, weights, some, total):
                item, column = np.nonzero(score >= least[:, None])
                docs_of = block.column("doc").take(pa.array(begin + column))
                new = pa.table({"item": item, "score": score[item, column], "doc": docs_of})
                kept = best(new if kept is None else pa.concat_tables([kept, new]), k)
                last = np.flatnonzero(np.diff(kept.column("item").to_numpy(), append=-1))
                full = last[np.diff(last, prepend=-1) == k]
                least[kept.column("item").to_numpy()[full]] = kept.column("score").to_numpy()[full]
        for batch in kept.combine_chunks().to_batches() if kept is not None else ():
            yield pa.RecordBatch.from_arrays([names.take(batch.column("item")), batch.column("score"), batch.column("doc")], names=["item", "score", "doc"])

    kinds = {c: d.schema[c].dataType.simpleString() for d, c in ((asked, "item"), (docs, "doc"))}
    return docs.mapInArrow(run, f"item {kinds['item']}, score long, doc {kinds['doc']}")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank(docs, items).select("item_id", "rank", "doc_id", "score")
