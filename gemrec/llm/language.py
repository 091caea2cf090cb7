"""Language identification with hyperdimensional profiles of letter trigrams.

Every letter has a random vector of ones and minus ones. A trigram's vector binds (multiplies) those
of its letters, each permuted by its place; a text's vector bundles (adds) those of its trigrams.
Prototypes bundle the texts of each language. A text gets the language whose prototype has the
largest cosine with its own vector.

Trigrams run over letters only, in lower case, with one mark for everything between two words. A
null text and one without a letter get ``und`` and score 0. Ties go to the language that comes first
by name. Languages without a text to learn from are never predicted.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemrec.llm import text as tx

SIZE = 1024
UNKNOWN = "und"
#: Letters share this many codes; code 0 stands between words. Rare letters may share a code.
CODES = 509
#: Trigrams whose vectors are in memory at once; a text in Chinese may hold several hundred thousand.
TRIGRAMS = 4096


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Code of every character: that of its lower-case letter, or 0 where it is no letter."""
    return np.array([1 + ord(c.lower()[0]) % (CODES - 1) if (c := chr(i)).isalpha() else 0 for i in range(sys.maxunicode + 1)], np.int64)


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """Vectors of all codes, in the three places of a trigram: permuted by one step for each place."""
    vectors = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (CODES, SIZE))
    return np.stack([np.roll(vectors, 2, 1), np.roll(vectors, 1, 1), vectors])


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """The bound vectors of trigram numbers."""
    first, second, third = letter_vectors()
    return (first[trigrams // CODES**2] * second[trigrams // CODES % CODES] * third[trigrams % CODES]).astype(np.float32)


def text_vectors(texts: pa.Array) -> np.ndarray:
    """The bundled vector of every text; all zero without letters."""
    codes, vectors = letter_codes(), np.zeros((len(texts), SIZE), np.float32)
    grams, rows, counts = [], [], []
    for row, text in enumerate(texts.to_pylist()):
        own = codes[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
        if own.any():
            own = np.concatenate([[0], own, [0]])
            own = own[(own > 0) | np.concatenate([[True], own[:-1] > 0])]
            found, count = np.unique((own[:-2] * CODES + own[1:-1]) * CODES + own[2:], return_counts=True)
            grams.append(found)
            counts.append(count.astype(np.float32))
            rows.append(row)
    if rows:
        known, at = np.unique(np.concatenate(grams), return_inverse=True)
        places = np.split(at, np.cumsum([len(count) for count in counts])[:-1])
        for low in range(0, len(known), TRIGRAMS):
            table = trigram_vectors(known[low : low + TRIGRAMS])
            for row, count, own in zip(rows, counts, places):
                a, b = np.searchsorted(own, (low, low + TRIGRAMS))
                vectors[row] += count[a:b] @ table[own[a:b] - low]
    return vectors


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; zero vectors stay."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Prototypes of all languages in ``labelled``: the mean direction of their texts.

    Each task bundles its own texts first, so what is gathered is one vector for each task and language.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for block in tx.blocks(batches, "text"):
            vectors, langs = unit(text_vectors(block.column("text"))), np.array(block.column("lang").to_pylist())
            for lang in np.unique(langs):
                sums[str(lang)] = sums.get(str(lang), 0) + vectors[langs == lang].sum(0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums), pa.array([v.tolist() for v in sums.values()])], names=["lang", "vector"])

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("text is not null and lang is not null")
    added = rows.mapInArrow(bundle, "lang string, vector array<double>").select("lang", F.posexplode("vector"))
    sums = added.groupBy("lang", "pos").agg(F.sum("col").alias("value")).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("v"))
    found = {r.lang: np.array([x.value for x in r.v]) for r in sums.collect()}
    return {lang: found[lang] for lang in sorted(found) if np.any(found[lang])}


def predict(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, lang_pred, score): the closest prototype of every whole text and the cosine, 0 at least."""
    langs = list(prototypes)
    profiles = unit(np.array([prototypes[x] for x in langs]).reshape(-1, SIZE)).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tx.blocks(batches, "text"):
            vectors = unit(text_vectors(block.column("text")))
            known = vectors.any(1) & bool(langs)
            cosine = vectors @ profiles.T if langs else np.zeros((len(vectors), 1))
            best = cosine.argmax(1)
            names = [langs[b] if k else UNKNOWN for b, k in zip(best, known)]
            score = np.where(known, np.clip(cosine.max(1), 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(names, pa.string()), pa.array(score)], names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str, learn_from: int = 50_000) -> DataFrame:
    """The language of every document; a fifth of them, chosen by their id, is never learned from.

    Prototypes are learned from about ``learn_from`` of the other documents, drawn by their id's hash.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = docs.filter(~held_out & F.col("lang").isNotNull())
    share = min(1.0, learn_from / max(1, labelled.count()))
    drawn = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return predict(docs, learn(drawn)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
