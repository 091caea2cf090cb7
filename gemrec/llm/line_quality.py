"""Document quality from a linear-chain conditional random field over lines.

Every line with a word is good or bad. The field scores each line by its own features, those of the
lines before and after it, and the labels of neighbours together. Forward-backward gives the
probability that a line is good in the light of the whole text; a document's quality is the mean
over its lines, weighted by their length. Long lines are cut into pieces of ``PIECE`` words, so a
text without line breaks is a chain too.

The field learns from documents that are labelled as a whole: it maximises the likelihood of their
label on all their lines. Lines that good and bad documents share get no pull either way. A final
logistic curve turns the mean into a probability that the document's label is 1.

A null text, an empty one and one without words have no line; they get the share of good documents
among the labelled ones that have no line, or 0 where there is none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemrec.llm import text as tx

PIECE = 40
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>@^~=_+{}[]\\"))
PUNCTUATION = np.isin(np.arange(256), list(b".,;:?!"))
N_FEATURES = 9


class Model(NamedTuple):
    """Weights of the features and of neighbouring labels, and the curve from mean to probability."""

    weights: np.ndarray
    follow: np.ndarray
    slope: float
    offset: float
    empty: float


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length in words of all pieces, and the first piece of every text."""
    found = tx.words(texts)
    data, start, end, first = found.data, found.start, found.end, found.first
    if not len(start):
        return np.zeros((0, N_FEATURES)), np.zeros(0), np.zeros(len(texts) + 1, np.int64)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])[start]
    opens = np.concatenate([[True], breaks[1:] != breaks[:-1]])
    opens[first[:-1][first[:-1] < len(start)]] = True
    line = np.flatnonzero(opens)
    within = np.arange(len(start)) - np.repeat(line, np.diff(np.append(line, len(start))))
    piece = np.flatnonzero(within % PIECE == 0)
    size = np.diff(np.append(piece, len(start))).astype(float)

    def of_words(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.astype(float), piece)

    def of_bytes(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return of_words(sums[end] - sums[start])

    hashes = tx.word_hashes(found)
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    same[piece] = False
    chars, symbols = of_words(end - start), of_bytes(SYMBOLS[data])
    upper = (data >= 65) & (data <= 90)
    letters = of_bytes(upper | ((data >= 97) & (data <= 122)))
    features = np.column_stack([
        np.minimum(symbols / size, 3),
        np.minimum(5 * symbols / chars, 3),
        of_bytes(upper) / np.maximum(letters, 1),
        of_words(same) / size,
        np.minimum(of_bytes(PUNCTUATION[data]) / size, 2),
        np.minimum(of_bytes(data == 33) / size, 2),
        of_bytes((data >= 48) & (data <= 57)) / chars,
        np.minimum(chars / size, 30) / 10,
        size < 4,
    ])
    return features, size, np.searchsorted(piece, first)


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The features of each piece, of the one before and of the one after it, and a constant."""
    before, after = np.roll(features, 1, 0), np.roll(features, -1, 0)
    before[first[:-1][first[:-1] < len(features)]] = 0
    after[first[1:][first[1:] > 0] - 1] = 0
    return np.column_stack([features, before, after, np.ones(len(features))])


def chains(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place in a chain, the texts that reach it and their pieces there."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    at, reach = 0, np.count_nonzero(length)
    while reach:
        rows = order[:reach]
        yield rows, first[:-1][rows] + at
        at += 1
        reach = np.searchsorted(-length[order], -at, "left")


def marginals(score: np.ndarray, follow: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``score`` is each piece's log-odds of being good. Returns the probability of good for each piece
    and the expected number of each pair of neighbouring labels.
    """
    local = np.column_stack([np.zeros(len(score)), score])
    ahead, back, steps = local.copy(), np.zeros_like(local), list(chains(first))
    for (_, last), (rows, now) in zip(steps, steps[1:]):
        ahead[now] += np.logaddexp(ahead[last[: len(rows)], 0, None] + follow[0], ahead[last[: len(rows)], 1, None] + follow[1])
    for (_, last), (rows, now) in reversed(list(zip(steps, steps[1:]))):
        later = back[now] + local[now]
        back[last[: len(rows)]] = np.logaddexp(later[:, :1] + follow[:, 0], later[:, 1:] + follow[:, 1])
    both = ahead + back
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    pairs = np.zeros((2, 2))
    for (_, last), (rows, now) in zip(steps, steps[1:]):
        joint = ahead[last[: len(rows)], :, None] + follow + (back[now] + local[now])[:, None, :]
        joint = np.exp(joint - joint.max((1, 2), keepdims=True))
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
    return good, pairs


def weighted_mean(good: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean of ``good`` over the pieces of each text, weighted by length; 0 without pieces."""
    sums = [np.concatenate([[0], np.cumsum(x)]) for x in (good * size, size)]
    part, whole = (s[first[1:]] - s[first[:-1]] for s in sums)
    return part / np.where(whole > 0, whole, 1)


def fit(texts: list[str | None], labels: np.ndarray, rounds: int = 300, rate: float = 0.1) -> Model:
    """Learn from whole texts labelled 1 (good) or 0 (bad), by gradient ascent with momentum."""
    labels = np.asarray(labels, float)
    table = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    parts = [pieces(block.column("text")) for block in tx.blocks(iter([table]), "text")] or [pieces(table.column("text"))]
    features, size = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(part[2]) for part in parts]))]).astype(np.int64)
    inputs, count = with_neighbours(features, first), np.diff(first)
    some = count > 0
    empty = float(labels[~some].mean()) if (~some).any() else 0.0
    weights, follow = np.zeros(inputs.shape[1]), np.zeros((2, 2))
    if not some.any():
        return Model(weights, follow, 1.0, 0.0, empty)
    target = np.repeat(labels, count)
    seen = np.array([[np.sum((count - 1)[some & (labels == 0)]), 0], [0, np.sum((count - 1)[some & (labels == 1)])]], float)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, follow)]
    for step in range(1, rounds + 1):
        good, pairs = marginals(inputs @ weights, follow, first)
        slopes = (inputs.T @ (target - good) / len(good) - 1e-4 * weights, (seen - pairs) / len(good) - 1e-2 * follow)
        for value, slope, (mean, square) in zip((weights, follow), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    mean = weighted_mean(marginals(inputs @ weights, follow, first)[0], size, first)[some]
    slope, offset, truth = 1.0, 0.0, labels[some]
    for _ in range(2000):
        wrong = truth - 1 / (1 + np.exp(-(slope * mean + offset)))
        slope, offset = slope + 2 * (np.mean(wrong * mean) - 1e-4 * slope), offset + 2 * np.mean(wrong)
    return Model(weights, follow, float(slope), float(offset), empty)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, score, good_share): the probability that each whole text is good, and the share of good lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tx.blocks(batches, "text"):
            features, size, first = pieces(block.column("text"))
            mean = weighted_mean(marginals(with_neighbours(features, first) @ model.weights, model.follow, first)[0], size, first)
            chance = np.where(np.diff(first) > 0, 1 / (1 + np.exp(-(model.slope * mean + model.offset))), model.empty)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(chance), pa.array(mean)], names=["id", "score", "good_share"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double, good_share double"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


#: A document with this score or more counts as good.
GOOD = 0.3


def held_out(id_col: str = "doc_id"):
    """Whether a document is among the fifth that is never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame, learn_from: int = 4_000, learn_bytes: int = 32 << 20) -> Model:
    """Fit a model on about ``learn_from`` labelled documents, drawn by their id's hash, none held out.

    Their texts come to one process, so together they have at most ``learn_bytes``; shorter ones go first.
    """
    known = labels.filter(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality")
    share = min(1.0, learn_from / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    so_far = rows.withColumn("so_far", F.sum(size).over(Window.orderBy(size, "doc_id")))
    chosen = so_far.filter(F.col("so_far") <= learn_bytes).orderBy("doc_id").collect()
    return fit([r.text for r in chosen], np.array([r.quality for r in chosen], float))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; those whose id is in the held-out fifth never served to learn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"), "good_share")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is at least ``GOOD``, with all their columns."""
    low = score(docs, learn(docs, labels)).filter(F.col("score") < GOOD).select(F.col("doc_id").alias("__low_id"))
    return docs.join(low, docs["doc_id"] == low["__low_id"], "left_anti")
