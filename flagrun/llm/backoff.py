"""A smoothed n-gram language model as a weighted backoff automaton, learned and run in Spark.

States are the word sequences seen in training.  An n-gram that was seen is an arc
with its smoothed probability; any other word follows the state's failure arc to the
next shorter sequence, at the cost of that arc's weight.

The model grows with the corpus, so no task ever holds all of it.  Documents form
blocks of bounded size.  A block asks for the n-grams that occur in it, once each;
what comes back is the part of the automaton that its documents can reach.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrun.llm.words import mix, pieces, read_words, signed

#: Text scored together; bounds what one task holds of texts and model.
BLOCK_BYTES = 16 << 20
#: Longest n-gram, and the weight of every failure arc.
ORDER, FAILURE = 2, 0.6
END = np.uint64(0xE0D)
START = np.uint64(0x57A47)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Corpus:
    """What training needs to know of the whole corpus."""

    text_bytes: int
    tokens: int
    distinct: int
    documents: int

    @property
    def blocks(self) -> int:
        return max(1, -(-self.text_bytes // BLOCK_BYTES))


def measure(docs: DataFrame) -> Corpus:
    """Count training tokens, distinct ones and documents, and the size of all text."""
    def count(batches):
        for batch in pieces(batches):
            held = np.asarray(batch.column("held_out"))
            words = read_words(batch.column("text"), fold=True)
            own, counts = np.unique(words.hashes[np.repeat(~held, words.counts())], return_counts=True)
            sizes = np.append(counts, 0)
            size = np.zeros(len(sizes), np.int64)
            size[-1] = len(words.data)
            documents = np.zeros(len(sizes), np.int64)
            documents[-1] = (~held).sum()
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([signed(own), pa.nulls(1, pa.int64())]), pa.array(sizes), pa.array(size),
                 pa.array(documents)], ["word", "tokens", "bytes", "documents"])

    rows = docs.select("text", "held_out").mapInArrow(count, "word long, tokens long, bytes long, documents long")
    total = (rows.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("tokens", "bytes", "documents")))
             .agg(F.count("word"), *(F.sum(c) for c in ("tokens", "bytes", "documents"))).first())
    distinct, tokens, size, documents = (value or 0 for value in total)
    # Each document's end is a token too.
    return Corpus(size, tokens + documents, distinct + (documents > 0), documents)


def _ngrams(texts: pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the n-grams that end at each token, by order, and each text's first token."""
    words = read_words(texts, fold=True)
    tokens = np.insert(words.hashes, words.first[1:], END)
    first = words.first + np.arange(len(words.first))
    keys = [tokens]
    for _ in range(1, ORDER):
        before = np.roll(keys[-1], 1)
        before[first[:-1]] = START
        keys.append(mix(before * _FACTOR + tokens))
    return keys, first


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte, which shuffles compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def score(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model of the rows that aren't held out.

    ``docs`` has doc_id, text and held_out.  Tokens are words with A-Z lower-cased and
    one end for each text; null counts as empty, which is its end alone.  Any unseen
    word counts as the same one.  Returns doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score (word frequencies alone) and score.
    """
    corpus = measure(docs)
    blocks = corpus.blocks
    buckets = 1 << max(0, (blocks - 1).bit_length())
    keyed = docs.select("doc_id", "text", "held_out",
                        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Each distinct n-gram of a block and how often training rows of the block have it."""
        keys, first = _ngrams(table.column("text"))
        learned = np.repeat(~np.asarray(table.column("held_out")), np.diff(first))
        rows = []
        for order, values in enumerate(keys):
            distinct, where = np.unique(values, return_inverse=True)
            counts = np.bincount(where[learned], minlength=len(distinct)).astype(np.uint32)
            cuts = np.searchsorted(distinct, np.arange(1, buckets, dtype=np.uint64) << np.uint64(64 - _bits(buckets)))
            bounds = [0, *cuts.tolist(), len(distinct)]
            rows += [(key[0].as_py(), order, bucket, _pack(distinct[a:b]), counts[a:b].tobytes())
                     for bucket, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if a < b]
        return _table(rows, ("block", "order", "bucket"), ("keys", "counts"))

    def answer(table: pa.Table) -> pa.Table:
        """The corpus's count of each n-gram, for every block that asked."""
        asked = [_unpack(k) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table.column("counts").to_pylist()])
        _, where = np.unique(np.concatenate(asked), return_inverse=True)
        sums = np.bincount(where, weights=counts).astype(np.uint32)[where]
        parts = np.split(sums, np.cumsum([len(a) for a in asked])[:-1])
        rows = list(zip(*(table.column(c).to_pylist() for c in ("block", "order", "bucket")),
                        (p.tobytes() for p in parts), strict=True))
        return _table(rows, ("block", "order", "bucket"), ("counts",))

    def traverse(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Run the block's part of the automaton over its documents, left to right."""
        keys, first = _ngrams(texts.column("text"))
        replies = sorted(zip(*(answers.column(c).to_pylist() for c in ("order", "bucket", "counts")), strict=True))
        smooth = corpus.tokens + 0.5 * (corpus.distinct + 1)
        chance = seen = known = base = None
        for order, values in enumerate(keys):
            counts = np.frombuffer(b"".join(c for o, _, c in replies if o == order), np.uint32)
            arcs = counts[np.unique(values, return_inverse=True)[1]].astype(np.float64)
            if order == 0:
                chance = (arcs + 0.5) / smooth
                known, base = arcs > 0, np.log10(chance)
            else:
                # The state before a token is the n-gram that ended at the one before it.
                state = np.roll(seen, 1)
                state[first[:-1]] = corpus.documents
                leaves = state > 0
                chance[leaves] = ((1 - FAILURE) * arcs[leaves] / state[leaves] + FAILURE * chance[leaves])
            seen = arcs
        at = first[:-1]
        return pa.table({
            "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"),
            "n_tokens": np.diff(first), "n_known": np.add.reduceat(known.astype(np.int64), at),
            "train_tokens": np.full(len(at), corpus.tokens), "base_score": np.add.reduceat(base, at),
            "score": np.add.reduceat(np.log10(chance), at)})

    requests = keyed.groupBy("block").applyInArrow(
        ask, "block long, order long, bucket long, keys binary, counts binary")
    answers = requests.groupBy("order", "bucket").applyInArrow(
        answer, "block long, order long, bucket long, counts binary")
    return keyed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        traverse, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                  "base_score double, score double")


def _bits(buckets: int) -> int:
    return buckets.bit_length() - 1


def _table(rows: list[tuple], numbers: tuple[str, ...], binaries: tuple[str, ...]) -> pa.Table:
    columns = list(zip(*rows, strict=True))
    types = [pa.int64()] * len(numbers) + [pa.binary()] * len(binaries)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[*numbers, *binaries])
