"""Find benchmark items in documents, word for word or slightly changed.

Windows as long as an item get SimHash fingerprints.  Fingerprints are cut into one
block more than the bits in which they may differ, so a window within that radius
shares a block with the item.  The weighted shingles of both then decide.  Only windows
that hold most of an item's shingles can be similar to it; others get no fingerprint.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrun.llm.words import Words, mix, pieces, read_words, span_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: Sets at similarity 0.8 differ in 10 of 64 bits on average, in more than 20 hardly ever.
RADIUS = 20
#: Items compared in one pass over the documents; bounds what each task is sent.
ITEMS_AT_ONCE = 20_000
_BITS = np.arange(64, dtype=np.uint64)
_EDGES = np.linspace(0, 64, RADIUS + 2).astype(int)


#: Distinct shingles and how often each occurs.
Weighted = tuple[np.ndarray, np.ndarray]


class ItemIndex:
    """Fingerprints and weighted shingles of a bounded number of items."""

    def __init__(self, items: list[tuple[int, str]]):
        words = read_words(pa.array([text for _, text in items], pa.string()), fold=True)
        self.ids = [item_id for item_id, _ in items]
        self.sizes = words.counts()
        self.sets, owners = [], defaultdict(set)
        for i, size in enumerate(self.sizes):
            own = words.hashes[words.first[i]:words.first[i + 1]]
            width = min(SHINGLE, int(size))
            at = np.arange(size - width + 1) if size else np.zeros(0, np.int64)
            shingles = span_hashes(own, at, at + width)
            self.sets.append(np.unique(shingles, return_counts=True))
            if size:
                owners[width] |= {(shingle, i) for shingle in shingles.tolist()}
        #: For each width, the sorted shingles and the item that has each, once per item.
        self.owners = {width: (np.array([s for s, _ in pairs], np.uint64), np.array([i for _, i in pairs]))
                       for width, pairs in ((w, sorted(o)) for w, o in owners.items())}
        self.lengths = np.maximum(self.sizes - SHINGLE + 1, 1)
        self.prints = [self.fingerprint(s) for s in self.sets]
        self.blocks = defaultdict(set)
        for i, value in enumerate(self.prints):
            for block in self.cut(value):
                self.blocks[int(self.sizes[i]), block].add(i)

    @staticmethod
    def fingerprint(weighted: Weighted) -> int:
        shingles, weights = weighted
        signs = ((mix(shingles)[:, None] >> _BITS) & np.uint64(1)).astype(np.int64) * 2 - 1
        return int(sum(1 << i for i in np.flatnonzero(weights @ signs > 0).tolist()))

    @staticmethod
    def cut(value: int) -> list[tuple[int, int]]:
        return [(int(a), value >> int(a) & ((1 << int(b - a)) - 1)) for a, b in zip(_EDGES, _EDGES[1:], strict=False)]

    @staticmethod
    def similarity(one: Weighted, other: Weighted) -> float:
        """Jaccard similarity of two sets of shingles that weigh as often as they occur."""
        _, a, b = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
        common = int(np.minimum(one[1][a], other[1][b]).sum())
        return common / max(1, int(one[1].sum() + other[1].sum()) - common)

    def windows(self, words: Words) -> dict[int, set[tuple[int, int, int]]]:
        """By text, the (start, size, width of shingles) of windows that may be similar to an item.

        A similar window holds at least 0.8 of an item's shingles, in whatever order, so all
        windows of the item's size around as many hits are taken and no others.
        """
        found = defaultdict(set)
        for width, (known, owners) in self.owners.items():
            at, hashes = words.windows(width)
            low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, side="right")
            hits = np.flatnonzero(high > low)
            times = (high - low)[hits]
            # One row for each hit and item that has the shingle.
            rank = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            item, place = owners[np.repeat(low[hits], times) + rank], np.repeat(at[hits], times)
            text = np.searchsorted(words.first, place, side="right") - 1
            order = np.lexsort((place, item, text))
            item, place, text = item[order], place[order], text[order]
            # The hit that has just enough others up to this one.
            head = np.arange(len(item)) - np.ceil(SIMILARITY * self.lengths[item] - 1e-9).astype(np.int64) + 1
            enough, head = head >= 0, np.maximum(head, 0)
            near = enough & (item[head] == item) & (text[head] == text) & (place - place[head] < self.lengths[item])
            if width < SHINGLE:  # the item is one shingle, so its first place is as good as any
                near[1:] &= (item[1:] != item[:-1]) | (text[1:] != text[:-1])
            for i, t, first, last in zip(*(a[near].tolist() for a in (item, text, place[head], place)), strict=True):
                start, size = int(words.first[t]), int(self.sizes[i])
                end = max(int(words.first[t + 1]) - start - size, 0)
                for at_word in range(max(last - start - int(self.lengths[i]) + 1, 0), first - start + 1):
                    found[t].add((min(at_word, end), size, width))
        return found

    def search(self, hashes: np.ndarray, windows: set[tuple[int, int, int]]) -> Iterator[tuple[int, int, float]]:
        """(item, first word, similarity) at the most similar window of one text, the first of equals."""
        best: dict[int, tuple[float, int]] = {}
        for start, size, width in sorted(windows):
            at = np.arange(start, max(start + 1, min(start + size, len(hashes)) - width + 1))
            shingles = np.unique(span_hashes(hashes, at, at + width), return_counts=True)
            value = self.fingerprint(shingles)
            for i in set().union(*(self.blocks.get((size, block), ()) for block in self.cut(value))):
                if (value ^ self.prints[i]).bit_count() <= RADIUS:
                    score = self.similarity(shingles, self.sets[i])
                    if score >= SIMILARITY and (i not in best or score > best[i][0]):
                        best[i] = (score, start)
        for i, (score, start) in sorted(best.items()):
            yield i, start, score


def _search(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value)
        for batch in pieces(batches):
            words = read_words(batch.column("text"), fold=True)
            doc_ids = batch.column("doc_id")
            rows = [(doc_ids[t].as_py(), index.ids[i], start, int(index.sizes[i]), score)
                    for t, windows in index.windows(words).items()
                    for i, start, score in index.search(words.hashes[words.first[t]:words.first[t + 1]], windows)]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(),) * 4 + (pa.float64(),)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "item_id", "start", "n_words", "similarity"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, item_id long, start long, n_words long, similarity double")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each benchmark item found in a document, at its most similar place.

    Similar means 0.8 or more of the weighted five-word shingles of both, A-Z
    lower-cased; a shorter item is one shingle.  Items and documents without words
    match nothing.  Columns: doc_id, item_id, start (first word), n_words, similarity.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    passes = -(-items.count() // ITEMS_AT_ONCE) or 1
    found = None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        matches = _search(docs, [tuple(row) for row in part.collect()])
        found = matches if found is None else found.unionByName(matches)
    return found
