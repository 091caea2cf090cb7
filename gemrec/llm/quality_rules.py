"""Document quality from weak supervision: heuristic rules vote, their accuracies are estimated.

Each rule looks at counts of a whole text and votes good (1), bad (-1) or abstains (0). No rule has to
be right. Expectation-maximisation over the votes of all documents estimates how often each rule
votes for good and for bad documents, and Bayes' rule turns the votes of a document into the
probability that it is good. The table of distinct vote patterns holds at most three to the power
of the number of rules rows, whatever the number of documents, so the estimation runs on that table.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. A null or empty text has no words; all its counts are 0 and it is rejected for its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemrec.llm import text as tx

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_letters", "n_stops", "n_same_neighbour", "n_symbol_words",
]

#: Characters that prose seldom holds.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Marks that end or divide sentences.
STOPS = np.isin(np.arange(256), list(b".,;:?"))


def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between neighbouring ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def repeated(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its owner holds it twice or more, and whether the owner held it before."""
    order = np.lexsort((values, owner))
    same = (values[order][1:] == values[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    later, any_of = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[1:]] = same
    any_of[order] = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    return any_of[: len(values)], later


def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, counts...) of whole texts."""
    for block in tx.blocks(batches, "text"):
        found = tx.words(block.column("text"))
        data, offsets, first = found.data, found.offsets, found.first
        hashes = tx.word_hashes(found)
        owner = np.repeat(np.arange(block.num_rows), np.diff(first))

        windows = tx.window_starts(first, 3)
        twice, _ = repeated(tx.stretch_hashes(hashes, windows, windows + 3), owner[windows])
        cover = np.zeros(len(hashes), bool)
        for shift in range(3):
            cover[windows[twice] + shift] = True

        breaks = np.flatnonzero(data == 10)
        line_start = np.union1d(offsets[:-1], breaks + 1)
        line_start = line_start[line_start < len(data)]
        line_end = np.append(line_start[1:], len(data))
        line_end = line_end - (data[line_end - 1] == 10) if len(data) else line_end
        line_row = np.searchsorted(offsets, line_start, "right") - 1
        with_word = np.searchsorted(found.start, line_end) > np.searchsorted(found.start, line_start)
        line_start, line_end, line_row = (x[with_word] for x in (line_start, line_end, line_row))
        _, again = repeated(tx.stretch_hashes(data.astype(np.uint64) + np.uint64(1), line_start, line_end), line_row)

        inside = ~tx.WHITE_SPACE[data]
        upper = (data >= 65) & (data <= 90)
        neighbours = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])])[: len(hashes)]
        symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
        columns = [
            np.diff(first),
            total(inside & ((data & 0xC0) != 0x80), offsets),
            total(SYMBOLS[data], offsets),
            np.bincount(line_row[again], minlength=block.num_rows),
            total(cover, first),
            np.bincount(line_row, minlength=block.num_rows),
            total(upper, offsets),
            total(upper | ((data >= 97) & (data <= 122)), offsets),
            total(STOPS[data], offsets),
            total(neighbours, first),
            total(symbols[found.end] > symbols[found.start], first),
        ]
        yield pa.RecordBatch.from_arrays([block.column("id"), *(pa.array(c.astype(np.int64)) for c in columns)], names=["id", *COUNTS])


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts in ``COUNTS`` for every whole text: one row per input row.

    ``word_chars`` are code points in words, ``n_dup_lines`` lines with a word that equal an earlier
    line, ``n_repeat_words`` words in three-word windows found twice or more, ``n_same_neighbour``
    words equal to the word before, ``n_symbol_words`` words with a symbol.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_col)


def vote(value: Column, good: Column, bad: Column) -> Column:
    """Vote 1 where ``good`` holds, -1 where ``bad`` holds, else abstain with 0; no value abstains."""
    return F.when(value.isNull(), 0).when(good, 1).when(bad, -1).otherwise(0)


def share(part: str, whole: str) -> Column:
    """``part`` in proportion to ``whole``; null where the whole is 0."""
    return F.col(part) / F.when(F.col(whole) > 0, F.col(whole))


def rules() -> dict[str, Column]:
    """The votes of all rules, as expressions over the columns of ``text_counts``."""
    symbols, upper, repeats = share("n_symbols", "n_words"), share("n_upper", "n_letters"), share("n_repeat_words", "n_words")
    neighbours, lines, length = share("n_same_neighbour", "n_words"), share("n_dup_lines", "n_lines"), share("word_chars", "n_words")
    stops, marked, density = share("n_stops", "n_words"), share("n_symbol_words", "n_words"), share("n_symbols", "word_chars")
    return {
        "few_symbols": vote(symbols, symbols < 0.05, symbols > 0.3),
        "plain_words": vote(marked, marked < 0.05, marked > 0.3),
        "symbols_rare_in_words": vote(density, density < 0.01, density > 0.05),
        "mixed_case": vote(upper, upper < 0.2, upper > 0.5),
        "few_repeated_phrases": vote(repeats, repeats < 0.2, repeats > 0.5),
        "words_differ": vote(neighbours, neighbours < 0.05, neighbours > 0.3),
        "lines_differ": vote(lines, lines < 0.1, lines > 0.5),
        "word_length": vote(length, length.between(3, 10), (length < 2) | (length > 15)),
        "has_sentences": vote(stops, stops.between(0.02, 0.4), (stops < 0.005) | (stops > 0.8)),
    }


def fit_votes(patterns: np.ndarray, weights: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of each vote pattern to come from a good document, by expectation-maximisation.

    ``patterns`` holds the votes of each distinct pattern, ``weights`` its documents. An abstention
    says nothing about a document. The start doubts
    patterns with any bad vote; Laplace counts keep rules that never err below certainty.
    """
    good, bad = (patterns == 1).astype(float), (patterns == -1).astype(float)
    posterior = np.where(bad.sum(1) > 0, 0.2, 0.9)
    for _ in range(rounds):
        log_odds = np.zeros(len(patterns))
        for mass, sign in ((posterior * weights, 1), ((1 - posterior) * weights, -1)):
            right, wrong = mass @ good + 1, mass @ bad + 1
            log_odds += sign * (np.log(mass.sum() + 1) + good @ np.log(right / (right + wrong)) + bad @ np.log(wrong / (right + wrong)))
        updated = 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))
        if len(patterns) == 0 or np.abs(updated - posterior).max() < 1e-9:
            break
        posterior = updated
    return posterior


def judge(counts: DataFrame) -> DataFrame:
    """Add ``p_good`` and ``votes`` to the rows of ``text_counts``."""
    spark, named = counts.sparkSession, rules()
    voted = counts.withColumn("votes", F.array(*[v.cast("int") for v in named.values()]))
    table = voted.groupBy("votes").count().collect()
    patterns = np.array([r.votes for r in table], int).reshape(len(table), len(named))
    posterior = fit_votes(patterns, np.array([r["count"] for r in table], float))
    known = spark.createDataFrame([(r.votes, float(p)) for r, p in zip(table, posterior)], "votes array<int>, p_good double")
    return voted.join(F.broadcast(known), "votes")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, the fixed length and repetition test, and the weakly supervised verdict of every document."""
    judged = judge(text_counts(spark.read.parquet(f"{data_dir}/documents.parquet")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good",
    )
