"""Choose documents that read like good ones, by importance resampling.

Two generative models over hashed word n-grams, one of labelled good documents and
one of all documents, give each text a log importance weight.  Gumbel noise on the
weights and a cut at the k largest draws k documents without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrun.llm.words import BY_SIGN, pieces, read_words
from flagrun.operators.ranking import positions
from flagrun.session import stage_table

BUCKET_BITS = 20
#: Buckets of words, and a last one for words that repeat.
BUCKETS = (1 << BUCKET_BITS) + 1
#: Times a word stands in a row before that counts as an n-gram of its own.
REPEATS = 10
#: Labelled rows that the target model is fitted on, at most.
LABELLED_ROWS = 50_000
#: A bucket's frequencies count as different beyond so many standard deviations and
#: this log ratio.  Small ratios of common words would otherwise add up in long texts.
CHANCE, RATIO = 4.0, 0.5
CARE = 3
#: Factor on the weights before noise: 1 draws in proportion to them, more draws closer to a ranking.
SHARPNESS = 8.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams that each text has, once each, and the index of each text's first one.

    They are single words, and one for any word that stands ``REPEATS`` times in a row.
    """
    words = read_words(texts, fold=True, kinds=BY_SIGN)
    owner = np.repeat(np.arange(len(words.first) - 1), words.counts())
    same = np.ones(max(0, len(owner) - REPEATS + 1), dtype=bool)
    for i in range(1, REPEATS):
        same &= (words.hashes[i:len(same) + i] == words.hashes[:len(same)]) & (owner[i:len(same) + i] == owner[:len(same)])
    buckets = np.concatenate([(words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.full(same.sum(), BUCKETS - 1)])
    held = np.unique(np.concatenate([owner, owner[:len(same)][same]]) * BUCKETS + buckets)
    return held % BUCKETS, np.searchsorted(held, np.arange(len(words.first)) * BUCKETS)


def fit(marked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that tell good documents from others, and their log ratios of frequency.

    ``good`` marks the rows of the target model; all rows make the raw one.

    Frequencies count documents, not places, so that one long text doesn't outweigh many.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in pieces(batches):
            buckets, first = features(batch.column("text"))
            good = np.asarray(batch.column("good").fill_null(False))
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[np.repeat(good, np.diff(first))], minlength=BUCKETS)
        held = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(raw[held]), pa.array(target[held])],
                                         ["bucket", "raw", "target"])

    documents = marked.agg(F.count("*").alias("raw"), F.count_if("good").alias("target")).first()
    if not documents["target"]:
        return np.zeros(0, np.int64), np.zeros(0)
    expected = F.col("raw") * (documents["target"] / documents["raw"])
    ratio = F.log((F.col("target") + 1) / (expected + 1))
    # Most buckets tell nothing and stay behind; the others are bounded by the buckets' number.
    telling = (marked.select("text", "good").mapInArrow(count, "bucket long, raw long, target long")
               .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
               .where((F.abs(F.col("target") - expected) > CHANCE * F.sqrt(expected + 1)) & (F.abs(ratio) > RATIO))
               .select("bucket", ratio.alias("ratio")).toPandas())
    return telling["bucket"].to_numpy(), telling["ratio"].to_numpy()


def _best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which on labelled documents are best taken as good.

    Losing a good document counts as much as keeping ``CARE`` bad ones.
    """
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    # Errors if all before i are rejected: good ones below, bad ones from i on.
    errors = np.concatenate([[0], CARE * np.cumsum(good)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    possible = np.concatenate([[True], weights[1:] > weights[:-1], [True]])
    at = int(np.argmin(np.where(possible, errors, np.inf)))
    return float(np.mean(weights[max(at - 1, 0):at + 1])) if 0 < at < len(weights) else float("-inf")


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, log_weight and kept for each document.

    As many documents are drawn as have a weight that speaks for them, judged by the
    labelled rows.  Empty and null texts weigh 0.  Without labels, all are kept.
    Labels that are null, or repeat for one id, count as bad if any of them does.
    """
    sample = (labels.where("doc_id is not null and quality is not null and toxic is not null")
              .groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
              .orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS))
    marked = docs.select("doc_id", "text").join(F.broadcast(stage_table(sample, "labelled")), "doc_id", "left")
    telling = fit(marked)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = np.zeros(BUCKETS)
        ratios[telling[0]] = telling[1]
        for batch in pieces(batches):
            buckets, first = features(batch.column("text"))
            sums = np.concatenate([[0.0], np.cumsum(ratios[buckets])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("good"), pa.array(sums[first[1:]] - sums[first[:-1]])],
                ["doc_id", "good", "log_weight"])

    weighed = stage_table(marked.select("doc_id", "text", "good").mapInArrow(
        weigh, "doc_id long, good boolean, log_weight double"), "weights")
    known = weighed.where("good is not null").select("log_weight", "good").toPandas()
    cut = _best_cut(known["log_weight"].to_numpy(), known["good"].to_numpy(dtype=bool)) if len(known) else float("-inf")
    size = weighed.where(F.col("log_weight") >= cut).count()

    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = weighed.select("doc_id", "log_weight",
                           (SHARPNESS * F.col("log_weight") - F.log(-F.log(chance))).alias("drawn"))
    return positions(drawn, [], [F.desc("drawn"), F.asc("doc_id")]).select(
        "doc_id", "log_weight", (F.col("position") <= size).alias("kept"))
