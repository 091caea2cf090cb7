"""Word, shingle and window hashes of whole texts, computed a block of documents at a time.

Every function works on the UTF-8 bytes of many texts at once, as Arrow hands them to a task, so
the cost per document is a few passes of NumPy over its bytes. A word is a run of characters
other than space, tab, line feed, vertical tab, form feed and carriage return. A null text counts
as an empty one.

Hashes are Rabin-Karp sums modulo 2**64 with an odd base, finished by a bit mixer. Prefix sums
give the hash of any stretch by one subtraction, so all windows of a text cost one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

#: Odd bases of the rolling hashes: the second gives independent check values.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Words(NamedTuple):
    """The words of a block of texts, in order.

    ``start`` and ``end`` are byte positions in ``data``; the words of text ``i`` are those from
    ``first[i]`` up to, not including, ``first[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def blocks(batches: Iterator[pa.RecordBatch], text_col: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into row blocks of about ``size`` bytes of text, dropping nothing."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(lengths)]])
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets where each text begins and ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, between: np.ndarray = WHITE_SPACE) -> Words:
    """Find the words of every text; ``between`` marks the bytes that are in no word."""
    data, offsets = utf8(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), np.int64))
    inside = ~between[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    opens = inside & (begins[:-1] | np.concatenate([[True], ~inside[:-1]]))
    closes = inside & (begins[1:] | np.concatenate([~inside[1:], [True]]))
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power 0, 1, 2, ... modulo 2**64."""
    return _powers(base % 2**64, max(1 << 16, 1 << int(count).bit_length()))[:count]


def stretch_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Rabin-Karp hash of every stretch ``values[start:end]``; equal stretches get equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    inverse = powers(pow(base, -1, 2**64), len(values) + 1)
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def word_hashes(found: Words, data: np.ndarray | None = None, base: int = BASES[0]) -> np.ndarray:
    """A 64-bit hash of every word; ``data`` may replace the bytes, for example by lower-case ones."""
    data = found.data if data is None else data
    return stretch_hashes(data.astype(np.uint64) + np.uint64(1), found.start, found.end, base)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and everything else as it is."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Index of the first word of every window of ``length`` words that lies within one text."""
    count = np.maximum(np.diff(first) - length + 1, 0)
    skipped = np.concatenate([[0], np.cumsum(count)])
    return np.arange(skipped[-1]) + np.repeat(first[:-1] - skipped[:-1], count)
