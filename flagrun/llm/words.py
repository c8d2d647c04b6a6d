"""Words and word sequences of a batch of texts, hashed with numpy inside tasks.

A word is a run of bytes other than space and the controls 0x09-0x0D.  Equal
words get equal 64-bit hashes on every executor, and so do equal sequences of
words.  Work goes over a whole Arrow batch at once, never word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds a task's memory whatever the batch holds.
PIECE_BYTES = 8 << 20
#: Values summed at once when spans are hashed.
SPAN_PIECE = 1 << 20
#: Base of the polynomial over a span; any odd number has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15

#: Kinds of bytes; a word is a run of one kind, and kind 0 separates words.
BY_SPACE = np.ones(256, dtype=np.uint8)
BY_SPACE[[0x20, *range(0x09, 0x0E)]] = 0
#: Letters, digits and other scripts on one hand, ASCII punctuation on the other.
BY_SIGN = np.where(np.char.isalnum([chr(b) for b in range(128)] + ["a"] * 128), 1, 2) * (BY_SPACE > 0)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                table: np.ndarray | None = None) -> np.ndarray:
    """Hash of ``values[start:end]`` for spans whose starts and ends never go back.

    Prefix sums of a polynomial give each span in constant time.  ``table``
    replaces the values (bytes, say) by 64-bit numbers first.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + SPAN_PIECE, side="right")))
        high = int(ends[j - 1])
        size = SPAN_PIECE if high - low <= SPAN_PIECE else high - low
        part = values[low:high] if table is None else table[values[low:high]]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(part * _powers(BASE, size)[:high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        shift = _powers(pow(BASE, -1, 1 << 64), size)
        out[i:j] = (sums[e] - sums[s]) * shift[np.minimum(s, size - 1)]
        i = j
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(BASE))


@dataclass
class Words:
    """Word hashes of a batch; those of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of all runs of ``size`` words within one text, and their hashes."""
        at = np.arange(len(self.hashes))
        at = at[at + size <= np.repeat(self.first[1:], self.counts())]
        return at, span_hashes(self.hashes, at, at + size)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def read_words(texts: pa.Array, fold: bool = False, kinds: np.ndarray = BY_SPACE) -> Words:
    """Split texts into words; ``fold`` lower-cases A-Z (no other letter) first."""
    data, offsets = text_bytes(texts)
    if fold:
        data = LOWER[data]
    kind = kinds[data]
    changes = np.ones(len(data) + 1, dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=changes[1:-1])
    changes[offsets] = True  # a text's edge ends a word even where the next starts with a letter
    starts = np.flatnonzero(changes[:-1] & (kind > 0))
    ends = np.flatnonzero(changes[1:] & (kind > 0)) + 1
    return Words(span_hashes(data, starts, ends, BYTE_VALUES), np.searchsorted(starts, offsets),
                 starts, ends, data)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of text, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(lengths, dtype=np.int64))
        at = 0
        while at < len(ends):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def signed(hashes: np.ndarray) -> pa.Array:
    """Hashes as the 64-bit integers that Spark has."""
    return pa.array(hashes.view(np.int64))
