"""Remove long passages that an earlier document holds too, wherever they stand.

Runs of ``window`` words are the edges of a de Bruijn graph.  Consecutive edges
that share an anchor (the smallest hash among their runs of ``anchor`` words) form
a path, and equal windows always lie on paths with equal anchors.  So documents are
compared by whole paths, a fortieth of the windows; only where an anchor leads to
different paths, the graph branches and one copy of each path is opened into its
windows.  Coordinates in the source documents then say which words go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrun.llm.words import Words, pieces, read_words, signed, span_hashes
from flagrun.session import stage_table

WINDOW = 50
ANCHOR = 12


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - size + width], values[size - width:]) if size > width else values


def paths(words: Words, window: int = WINDOW, anchor: int = ANCHOR):
    """Text, first word, number of windows, anchor and hash of each path in a batch."""
    total = len(words.hashes)
    if total < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(total - anchor + 1)
    marks = _smallest(span_hashes(words.hashes, at, at + anchor), window - anchor + 1)
    text_of = np.repeat(np.arange(len(words.first) - 1), words.counts())
    starts = np.arange(total - window + 1)
    starts = starts[text_of[starts] == text_of[starts + window - 1]]
    marks = marks[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (marks[1:] != marks[:-1]) | (text_of[starts[1:]] != text_of[starts[:-1]])
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(starts)))
    begin = starts[heads]
    # Ends of neighbouring paths never go back, as each path starts after the last one.
    return text_of[begin], begin, sizes, marks[heads], span_hashes(words.hashes, begin, begin + sizes + window - 1)


def _find_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = read_words(batch.column("text"))
        text, begin, sizes, anchors, hashes = paths(words)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(text)), pa.array(begin - words.first[text]),
             pa.array(sizes), signed(anchors), signed(hashes)],
            ["doc_id", "start", "windows", "anchor", "path"])


def _open_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the paths listed with each document."""
    for batch in pieces(batches):
        words = read_words(batch.column("text"))
        text, begin, sizes, _, hashes = paths(words)
        wanted = batch.column("paths")
        listed = np.asarray(wanted.flatten())
        owner = np.repeat(np.arange(len(batch)), np.asarray(wanted.value_lengths()))
        # A path is wanted if its text lists it; hashes from other texts of the batch do no harm.
        chosen = np.isin(hashes.view(np.int64), listed) & np.isin(text, owner)
        begin, sizes, text = begin[chosen], sizes[chosen], text[chosen]
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts = np.repeat(begin, sizes) + inner
        text = np.repeat(text, sizes)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(text)), pa.array(starts - words.first[text]),
             signed(span_hashes(words.hashes, starts, starts + WINDOW))],
            ["doc_id", "start", "edge"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        rows = []
        for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans")),
                                       strict=True):
            words = (text or "").encode().split()
            keep = np.ones(len(words), dtype=bool)
            for span in spans or ():
                keep[span["start"]:span["start"] + span["windows"] + WINDOW - 1] = False
            kept = b" ".join(compress(words, keep) if spans else words)
            rows.append((doc_id, len(words), int(len(words) - keep.sum()), kept.decode()))
        doc_ids, counts, removed, texts = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(texts, pa.string()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts])],
            ["doc_id", "n_words", "n_removed", "text", "kept_sha256"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, windows): runs of windows that also start in a smaller doc_id."""
    found = stage_table(docs.select("doc_id", "text").mapInArrow(
        _find_paths, "doc_id long, start long, windows long, anchor long, path long"), "paths")
    first = stage_table(found.groupBy("anchor", "path").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")), "first-paths")
    whole = (found.join(first.where("first_doc < last_doc").drop("last_doc"), ["anchor", "path"])
             .where("first_doc < doc_id").select("doc_id", "start", "windows"))

    branches = first.groupBy("anchor").agg(
        F.min("path").alias("a"), F.max("path").alias("b"), F.min("first_doc").alias("c"),
        F.max("first_doc").alias("d")).where("a <> b and c < d").select("anchor")
    opened = (first.join(stage_table(branches, "branches"), "anchor")
              .groupBy(F.col("first_doc").alias("doc_id")).agg(F.collect_set("path").alias("paths")))
    edges = stage_table(docs.select("doc_id", "text").join(opened, "doc_id").mapInArrow(
        _open_paths, "doc_id long, start long, edge long"), "edges")
    repeated = stage_table(edges.groupBy("edge").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc").drop("last_doc"), "repeated-edges")
    single = (edges.join(repeated, "edge").where("first_doc < doc_id")
              .select("doc_id", "start", F.lit(1).cast("long").alias("windows")))
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the words that lie in a repeated window.

    Returns doc_id, n_words, n_removed, text (kept words joined by one space) and
    kept_sha256.  Null text has no words.  Rows without an id are returned whole, as
    no order says which of them comes first; so are texts shorter than a window.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, text string, kept_sha256 string")
