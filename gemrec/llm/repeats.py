"""Repeated passages: words that a window of fixed length shares with an earlier document.

Every window of ``length`` words gets a Rabin-Karp hash. Consecutive windows of a document that
share the smallest hash of a fifth of their length, the anchor, form a run. Equal windows have equal anchors, so

1. runs are counted first: where a whole run also occurs in a document with a smaller id, all its
   windows repeat;
2. windows are counted one by one only in the first document of a run whose anchor also occurs in
   other surroundings, which is where a shared passage begins or ends.

This finds every repeated window, but a passage moves about one row for twenty words, however
many documents share it. Both counts combine rows in each task before the shuffle. Repeated windows
merge into maximal intervals, and the words outside them are kept.

Windows are judged on the whole input, not on what is left of it. A null text counts as an empty
one. A window that recurs only within its own document stays. Rows that repeat an id count as one
document for this purpose; rows without an id are returned whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemrec.llm import text as tx
from gemrec.session import checkpoint_dir

LENGTH = 50


def anchors(hashes: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash of a fifth of ``length`` words within every window."""
    size = max(1, length // 5)
    last = len(hashes) - size
    if last < 0 or not len(windows):
        return np.zeros(0, np.uint64)
    at = np.arange(last + 1)
    least, reach, wanted = tx.stretch_hashes(hashes, at, at + size), 1, length - size + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least[windows]


def runs_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, anchor, run, start, windows): each run with the hash of its words and its place."""
    for block in tx.blocks(batches, "body"):
        found = tx.words(block.column("body"))
        hashes, windows = tx.word_hashes(found), tx.window_starts(found.first, length)
        anchor = anchors(hashes, windows, length)
        if not len(windows):
            continue
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(windows) != 1)])
        opens = np.flatnonzero(new)
        count = np.diff(np.append(opens, len(windows)))
        start = windows[opens]
        row = np.searchsorted(found.first, start, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [
                block.column("id").take(pa.array(row)),
                pa.array(anchor[opens].view(np.int64)),
                pa.array(tx.stretch_hashes(hashes, start, start + count + length - 1).view(np.int64)),
                pa.array((start - found.first[row]).astype(np.int32)),
                pa.array(count.astype(np.int32)),
            ],
            names=["id", "anchor", "run", "start", "windows"],
        )


def windows_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, start, window, check): two hashes of every window that ``spans`` names."""
    for block in tx.blocks(batches, "body"):
        found, spans = tx.words(block.column("body")), block.column("spans")
        per_row = np.diff(spans.offsets.to_numpy())
        row = np.repeat(np.arange(block.num_rows), per_row)
        starts, counts = (spans.flatten().field(i).to_numpy() for i in (0, 1))
        row, begin = np.repeat(row, counts), np.repeat(starts, counts)
        begin = begin + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at, hashes = found.first[row] + begin, tx.word_hashes(found)
        yield pa.RecordBatch.from_arrays(
            [
                block.column("id").take(pa.array(row)),
                pa.array(begin.astype(np.int32)),
                *(pa.array(tx.stretch_hashes(hashes, at, at + length, base).view(np.int64)) for base in tx.BASES),
            ],
            names=["id", "start", "window", "check"],
        )


def cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, text, n_words, n_removed, removed): texts without the words that ``spans`` cover."""
    for batch in batches:
        out: list[tuple] = []
        for text, spans in zip(batch.column("body").to_pylist(), batch.column("spans").to_pylist()):
            found = (text or "").encode().split()
            keep = np.ones(len(found), bool)
            for span in spans or ():
                keep[span["start"] : span["start"] + span["windows"] + length - 1] = False
            edges = np.flatnonzero(np.diff(np.concatenate([[True], keep, [True]]).astype(np.int8))).tolist()
            left = found if keep.all() else [found[i] for i in np.flatnonzero(keep)]
            removed = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
            out.append((b" ".join(left).decode(), len(found), len(found) - len(left), removed))
        text, n_words, n_removed, removed = zip(*out) if out else ([],) * 4
        interval = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(text, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(removed, pa.list_(interval))],
            names=["id", "text", "n_words", "n_removed", "removed"],
        )


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Places (id, start, windows) of all windows that an earlier document holds too; ``docs`` has id and body."""
    checkpoint_dir(docs.sparkSession)
    kind = docs.schema["id"].dataType.simpleString()
    runs = docs.mapInArrow(lambda b: runs_of(b, length), f"id {kind}, anchor long, run long, start int, windows int")
    firsts = runs.groupBy("anchor", "run").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    crossed = firsts.groupBy("anchor").agg(F.count("*").alias("runs")).filter("runs > 1").select("anchor", F.lit(True).alias("crossed"))
    shared = firsts.join(crossed, "anchor", "left").filter("crossed or first < last").drop("last")
    placed = runs.join(shared, ["anchor", "run"]).select("id", "start", "windows", "first", "crossed").checkpoint()
    single = placed.filter("crossed and id = first").groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    windows = docs.join(single, "id").mapInArrow(lambda b: windows_of(b, length), f"id {kind}, start int, window long, check long")
    earlier = windows.groupBy("window", "check").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    partly = windows.join(earlier, ["window", "check"]).filter("first < id").select("id", "start", F.lit(1).alias("windows"))
    return placed.filter("first < id").select("id", "start", "windows").unionByName(partly)


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every passage of ``length`` or more words that also stands in a document with a smaller id.

    One row per input row: the id, ``text`` (the kept words, joined by one space), ``n_words``,
    ``n_removed`` and ``removed``, the maximal intervals of removed words (start, end exclusive).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    named = rows.filter("id is not null")
    spans = repeated_windows(named, length).groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    marked = named.join(spans, "id", "left").select("id", "body", "spans")
    nameless = rows.filter("id is null").withColumn("spans", F.lit(None).cast(marked.schema["spans"].dataType))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"
    return marked.unionByName(nameless).mapInArrow(lambda b: cut(b, length), schema).withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, with a digest of those kept."""
    cleaned = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")
