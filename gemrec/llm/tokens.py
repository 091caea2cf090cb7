"""Exact SentencePiece BPE encoding and decoding of whole text columns.

A BPE encoding is the only split of a text into pieces in which every two neighbours stay as they
are when their joined text is merged again. So the encoder needs no merge queue over the text: it
takes the longest piece that an Aho-Corasick automaton finds at a position, checks it against the
piece before it, tries shorter pieces when they don't fit, and steps back when none does. A bit
for each position marks those that lead nowhere, so no position is tried twice.

No piece holds a space after another character, so a text is encoded in units of spaces and the
word behind them, and units that recur are looked up. Characters without a piece become bytes.

Null and empty texts have no ids and decode to an empty text. Rows keep their id, whatever it is:
repeated and null ids give a row each.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gemrec.llm import text as tx

SPACE = "▁"
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Units that a task remembers before it drops those not met again since; longer ones are not kept.
REMEMBERED, LONGEST = 200_000, 64
#: Score of two pieces that never merge.
NEVER = float("-inf")

codecs.register_error("replace-each-byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class Tokenizer:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback, given as bytes."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids, self.scores, self.bytes, self.surface = {}, {}, [0] * 256, []
        for i in range(len(source)):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.surface.append(bytes([int(piece[1:-1], 16)]))
            elif source.is_control(i) or source.is_unknown(i):
                self.surface.append(" ⁇ ".encode() if source.is_unknown(i) else b"")
            else:
                self.ids[piece], self.scores[piece] = i, source.get_score(i)
                self.surface.append(piece.replace(SPACE, " ").encode())
        self.surface = np.array([*self.surface, None], object)[:-1]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.spaces = sorted((len(p) for p in self.ids if not p.strip(SPACE)), reverse=True)
        self.forget()

    def forget(self) -> None:
        """Drop all that was remembered of the texts so far."""
        self.fits: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text as the model was trained to: best score first, then leftmost."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NEVER:
            i = scores.index(best)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether both pieces survive when their joined text is merged again."""
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        fits = self.fits[left, right] = self.merge(left + right) == [x for x in (left, right) if x]
        return fits

    def longest(self, text: str, at: int) -> str:
        """The longest piece that begins at a position; a character without a piece stands for itself."""
        for end, piece in self.automaton.iter_long(text, at):
            return piece if end - len(piece) + 1 == at else text[at]
        return text[at]

    def next_shorter(self, piece: str) -> str:
        """The next shorter piece that a piece begins with, or an empty text."""
        shorter = next((piece[:i] for i in range(len(piece) - 1, 1, -1) if piece[:i] in self.ids), piece[: len(piece) > 1])
        self.shorter[piece] = shorter
        return shorter

    def split(self, text: str) -> list[str]:
        """The pieces of a text in which no two spaces meet."""
        failed, taken, last, at, fits, shorter = bytearray(len(text) + 1), [], "", 0, self.fits, self.shorter
        piece = self.longest(text, 0)
        while True:
            end = at + len(piece)
            if not failed[end] and (fit if (fit := fits.get((last, piece))) is not None else self.compatible(last, piece)):
                taken.append(piece)
                if end == len(text):
                    return taken
                last, at, piece = piece, end, self.longest(text, end)
                continue
            piece = less if (less := shorter.get(piece)) is not None else self.next_shorter(piece)
            if not piece:
                failed[at] = 1
                piece = taken.pop()
                last, at = taken[-1] if taken else "", at - len(piece)

    def unit(self, unit: str) -> bytes:
        """Ids of a run of spaces with the word behind it, as 32-bit integers in a row."""
        word = unit.lstrip(SPACE)
        spaces, pieces = len(unit) - len(word), []
        if word:
            pieces = self.split(SPACE + word)
            spaces -= 1
            if pieces[0] == SPACE:
                del pieces[0]
                spaces += 1
        ids = []
        for length in self.spaces if spaces else ():
            ids += [self.ids[SPACE * length]] * (spaces // length)
            spaces %= length
        for piece in pieces:
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text, without begin and end ids."""
        if not text:
            return np.zeros(0, np.int32)
        units, known = UNIT.findall(SPACE + text.replace(" ", SPACE)), self.known
        out = list(map(known.get, units))
        if None in out:
            for i, ids in enumerate(out):
                if ids is None:
                    out[i] = ids = known.get(units[i]) or self.older.get(units[i]) or self.unit(units[i])
                    if len(units[i]) <= LONGEST:
                        known[units[i]] = ids
            if len(known) >= REMEMBERED:
                self.older, self.known = known, {}
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of ids; bytes that form no character become U+FFFD."""
        out = b"".join(self.surface[ids].tolist())
        return (out[1:] if out[:1] == b" " and ids[0] != self.bytes[0x20] else out).decode("utf-8", "replace-each-byte")


@lru_cache(maxsize=2)
def tokenizer(model: bytes) -> Tokenizer:
    """The tokenizer of a model, built once in each Python process."""
    return Tokenizer(model)


def read_model(path: str | None = None) -> bytes:
    """Read a model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@contextmanager
def borrowed(model: bytes) -> Iterator[Tokenizer]:
    """The process's tokenizer for one task; what it remembers is freed at the end of the task."""
    own = tokenizer(model)
    try:
        yield own
    finally:
        own.forget()
        pa.default_memory_pool().release_unused()


def lists_of(ids: list[np.ndarray]) -> pa.ListArray:
    """Rows of ids as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32)), pa.array(np.concatenate(ids)))


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Encode every whole text: one row per input row with its id and ``ids``, an array of int.

    With ``decoded``, the ids are decoded again in the same pass, which adds ``text``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with borrowed(model) as own:
            for block in tx.blocks(batches, "text"):
                ids = [own.encode(text) for text in block.column("text").to_pylist()]
                columns = {"id": block.column("id"), "ids": lists_of(ids)}
                if decoded:
                    columns["text"] = pa.array([own.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + ", text string" * decoded
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Decode every list of ids: all columns of ``tokens`` and the ``text`` of the ids."""
    kept = tokens.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with borrowed(model) as own:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    lists = part.column(ids_col).fill_null([])
                    ids, ends = lists.flatten().to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
                    texts = [own.decode(ids[a:b]) for a, b in zip(ends[:-1] - ends[0], ends[1:] - ends[0])]
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("text", T.StringType())]))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; per document the number of ids and digests of ids and decoded text."""
    decoded = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model(), decoded=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
