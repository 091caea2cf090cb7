"""Hard negatives for contrastive training, found exactly by walking shared candidate lists.

For every anchor, its positives are the closest other rows of its own label. Hard negatives of a pair
are the closest rows of another label whose score lies between two percentages of the positive's.

Anchors that point in similar directions share the work. They are put in clusters, and each cluster
sorts the candidates once by an upper bound: no member can score more with a candidate than both
lengths times the cosine of the candidate's angle to the centre, less the angle of the cluster's
outermost member. Every member walks down that list until the bound falls below what it still needs,
which certifies its result. So clusters decide how far a walk goes, never what it finds.

Candidates and anchors are dealt into blocks of bounded size, and one task holds one block of each.
Each hands on a few rows for a pair, from which the overall best are taken.

Vectors count in steps of ``1 / SCALE``, rounded down, so scores are whole numbers. Rows with a null
label, a null or empty vector, or a component that is null, not finite or beyond ``LARGEST`` take no part.
A shorter vector counts as filled up with zeros. Of rows that repeat an id, the least by label and vector
counts. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
#: Largest size of a component; beyond it, scores of long vectors would not be exact.
LARGEST = 10_000.0
#: Rows of one block of candidates or anchors. Both are in a task's memory at once.
CANDIDATES, ANCHORS = 16_384, 4_096
#: Anchors from which the cluster centres are learned, and the number of centres.
SAMPLED, CENTRES = 2_000, 32
#: Candidates that a cluster takes from its list at a time.
STEP = 1_024


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; zero vectors stay."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Scaled components rounded down, one row for each vector."""
    ends, values = vectors.offsets.to_numpy(), vectors.flatten().to_numpy().astype(np.float64)
    lengths, out = np.diff(ends), np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(SCALE * values)
    return out


def centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Directions of ``count`` clusters at most, each the mean direction of its members."""
    found = unit(sample)
    middle = found[:count]
    for _ in range(rounds if len(found) > count else 0):
        nearest = (found @ middle.T).argmax(1)
        sums = np.stack([found[nearest == c].sum(0) for c in range(len(middle))])
        middle = np.where(sums.any(1)[:, None], unit(sums), middle)
    return middle


def distinct(block: pa.Table, width: int) -> tuple[pa.Table, np.ndarray]:
    """The rows of a block ordered by id, one for each id, and their vectors."""
    vectors = whole_numbers(block.column("vector").combine_chunks(), width)
    ids = pc.rank(block.column("id"), tiebreaker="dense").to_numpy() if len(block) else np.zeros(0, np.int64)
    labels = pc.rank(block.column("label"), tiebreaker="dense").to_numpy() if len(block) else ids
    order = np.lexsort((*vectors.T[::-1], labels, ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    order = order[np.diff(ids[order], prepend=0) > 0]
    return block.take(pa.array(order)), vectors[order]


def walk(anchors: np.ndarray, own: np.ndarray, middle: np.ndarray, vectors: np.ndarray, pair: np.ndarray,
         low: np.ndarray, high: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of every pair with a score from ``low`` to ``high``: (pair, candidate, score).

    Pair ``p`` belongs to anchor ``pair[p]``. ``allowed[g, c]`` tells whether anchors of group ``g``, their
    number in ``own``, may take candidate ``c``. Candidates are in the order in which ties are settled.
    """
    length, sizes = np.linalg.norm(vectors, axis=1), np.linalg.norm(anchors, axis=1)
    home = (unit(anchors) @ middle.T).argmax(1)
    out: list[np.ndarray] = []
    for centre in np.unique(home[pair]):
        pairs = np.flatnonzero(home[pair] == centre)
        members = np.unique(pair[pairs])
        spread = np.arccos(np.clip((unit(anchors[members]) @ middle[centre]).min(), -1, 1))
        angle = np.arccos(np.clip(unit(vectors) @ middle[centre], -1, 1))
        bound = length * np.cos(np.clip(angle - spread, 0, np.pi))
        falling = np.argsort(-bound)
        need, kept = low[pairs].astype(np.float64), np.zeros((0, 3), np.int64)
        for at in range(0, len(falling), STEP):
            # A little is added to the bound, so that rounding cannot end a walk too early.
            active = bound[falling[at]] * sizes[pair[pairs]] * (1 + 1e-9) + 1e-3 >= need
            if not active.any():
                break
            some, taken = pairs[active], falling[at : at + STEP]
            who, place = np.unique(pair[some], return_inverse=True)
            score = (anchors[who] @ vectors[taken].T)[place]
            fits = (score >= need[active, None]) & (score <= high[some, None]) & allowed[own[pair[some]]][:, taken]
            row, column = np.nonzero(fits)
            new = np.column_stack([np.flatnonzero(active)[row], taken[column], score[row, column].astype(np.int64)])
            kept = np.concatenate([kept, new])
            kept = kept[np.lexsort((kept[:, 1], -kept[:, 2], kept[:, 0]))]
            kept = kept[np.arange(len(kept)) - np.searchsorted(kept[:, 0], kept[:, 0]) < k]
            last = np.flatnonzero(np.diff(kept[:, 0], append=-1))
            full = last[np.diff(last, prepend=-1) == k]
            need[kept[full, 0]] = kept[full, 2]
        kept[:, 0] = pairs[kept[:, 0]]
        out.append(kept)
    found = np.concatenate(out) if out else np.zeros((0, 3), np.int64)
    return found[:, 0], found[:, 1], found[:, 2]


def usable(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """The rows that take part: id, vector and label."""
    named = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))  # NaN counts as larger than any number
    return named.filter("id is not null and label is not null").filter((F.size("vector") > 0) & fine)


def nearest_positives(dealt: DataFrame, asked: DataFrame, middle: np.ndarray, k: int) -> DataFrame:
    """Rows (anchor, positive, score): the ``k`` closest other rows of each anchor's label."""
    width = middle.shape[1]

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        (rows, vectors), (anchors, points) = distinct(left, width), distinct(right, width)
        labels, own = np.unique(np.array(anchors.column("label").to_pylist(), object), return_inverse=True)
        allowed = np.array(rows.column("label").to_pylist(), object)[None, :] == labels[:, None]
        pair = np.arange(len(points))
        # One more than asked for, as an anchor finds itself.
        place, found, score = walk(points, own, middle, vectors, pair, np.full(len(pair), -np.inf), np.full(len(pair), np.inf), allowed, k + 1)
        ids = anchors.column("id").take(pa.array(place)), rows.column("id").take(pa.array(found))
        table = pa.table({"anchor": ids[0], "positive": ids[1], "score": score})
        return table.filter(pc.not_equal(ids[0], ids[1]))

    kind = dealt.schema["id"].dataType.simpleString()
    each = dealt.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(run, f"anchor {kind}, positive {kind}, score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "positive")
    return each.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k).drop("place")


def nearest_negatives(dealt: DataFrame, asked: DataFrame, middle: np.ndarray, k: int, low: int, high: int) -> DataFrame:
    """Rows (anchor, positive, positive_score, negative, score); ``asked`` has each anchor's ``positives``."""
    width = middle.shape[1]

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        (rows, vectors), (anchors, points) = distinct(left, width), distinct(right, width)
        labels, own = np.unique(np.array(anchors.column("label").to_pylist(), object), return_inverse=True)
        allowed = np.array(rows.column("label").to_pylist(), object)[None, :] != labels[:, None]
        lists = anchors.column("positives").combine_chunks()
        pair = np.repeat(np.arange(len(points)), np.diff(lists.offsets.to_numpy()))
        positive, target = (lists.flatten().field(i) for i in (0, 1))
        wanted = target.to_numpy(zero_copy_only=False).astype(np.int64)
        place, found, score = walk(points, own, middle, vectors, pair, -(-low * wanted // 100), high * wanted // 100, allowed, k)
        return pa.table({
            "anchor": anchors.column("id").take(pa.array(pair[place])),
            "positive": positive.take(pa.array(place)),
            "positive_score": wanted[place],
            "negative": rows.column("id").take(pa.array(found)),
            "score": score,
        })

    kind = dealt.schema["id"].dataType.simpleString()
    schema = f"anchor {kind}, positive {kind}, positive_score long, negative {kind}, score long"
    return dealt.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(run, schema)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         candidates_at_once: int = CANDIDATES, anchors_at_once: int = ANCHORS) -> DataFrame:
    """Up to ``negatives`` hard negatives for every anchor and each of its ``positives`` closest rows.

    A negative's score is at least ``low`` and at most ``high`` percent of the positive's. ``is_anchor`` is a
    condition on the id. One row per anchor, positive and negative: anchor_id, positive_id, ``rank``,
    negative_id, positive_score, negative_score.
    """
    every = usable(rows, id_col, vector_col, label_col)
    chosen = usable(rows.filter(is_anchor), id_col, vector_col, label_col)
    size = every.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    draw = chosen.orderBy(F.xxhash64("id")).limit(SAMPLED).select("vector").toArrow().column(0).combine_chunks()
    middle = centres(whole_numbers(draw, size.width or 1), CENTRES) if len(draw) else np.zeros((1, size.width or 1))
    blocks, parts = -(-size.rows // candidates_at_once) or 1, -(-chosen.count() // anchors_at_once) or 1

    def deal(df: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        """Give each row its block by its id, and a copy for every block of the other side."""
        placed = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    dealt = deal(every, "block", blocks, "part", parts)
    close = nearest_positives(dealt, deal(chosen, "part", parts, "block", blocks), middle, positives)
    gathered = close.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("positive", "score")).alias("positives"))
    asked = deal(chosen.join(gathered, "id"), "part", parts, "block", blocks)
    found = nearest_negatives(dealt, asked, middle, negatives, low, high)
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "negative")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector."""
    return mine(vectors, F.col("vec_id") % 100 == 0)
