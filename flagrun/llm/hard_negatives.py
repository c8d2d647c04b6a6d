"""Hard negatives: rows of another label that score close to an anchor's positives.

Every vector has summaries at several levels: it is cut into 1, 4 and 16 segments, and
each keeps its mean and deviation.  The inner product of two segments lies within the
product of the means plus or minus the product of the deviations (times their length),
so summed bounds show which rows can reach a wanted score.  Only these go on to finer
segments and in the end to the exact score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagrun.session import stage_table

#: Components are rounded down to this fraction of one, so that scores are exact integers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score in per cent of the positive's, least and most.
LEAST, MOST = 30, 90
SEGMENTS = (1, 4, 16)
#: Rows and anchors that one task compares at a time.
ROW_BLOCK, ANCHOR_BLOCK = 4096, 2048
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the whole-number vector ``v`` of rows that can take part.

    Left out are rows without an id, a label or a vector, or with a null or
    non-finite component.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(value, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v"))


class Summaries:
    """Vectors of one length with their segment means and deviations at every level."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.levels = []
        for count in SEGMENTS:
            parts = np.array_split(vectors, min(count, vectors.shape[1]), axis=1)
            # Scaled by the root of its length, a segment's products need no further factor.
            root = np.sqrt([p.shape[1] for p in parts])
            self.levels.append((np.stack([p.mean(axis=1) for p in parts], axis=1) * root,
                                np.stack([p.std(axis=1) for p in parts], axis=1) * root))


def nearest(anchor: Summaries, at: int, rows: Summaries, ids: np.ndarray, allowed: np.ndarray, count: int,
            low: float = -np.inf, high: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the first ``count`` allowed rows that score from low to high.

    Higher scores come first, ties by smaller id.
    """
    left = allowed
    for (means, spreads), (own_mean, own_spread) in zip(rows.levels, anchor.levels):
        if len(left) <= count:
            break
        middle = means[left] @ own_mean[at]
        reach = spreads[left] @ own_spread[at]
        reach += 1e-9 * (np.abs(middle) + reach + 1)  # rounding must not rule a row out
        least, most = middle - reach, middle + reach
        keep = (most >= low) & (least <= high)
        sure = least[(least >= low) & (most <= high)]
        if len(sure) >= count:
            keep &= most >= np.partition(sure, len(sure) - count)[len(sure) - count]
        left = left[keep]
    scores = rows.vectors[left] @ anchor.vectors[at]
    fit = (scores >= low) & (scores <= high)
    left, scores = left[fit], scores[fit]
    first = np.lexsort((ids[left], -scores))[:count]
    return left[first], scores[first]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    sizes = np.asarray(column.value_lengths(), np.int64)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.asarray(column.flatten())
    return out


def _table(found: list[tuple]) -> pa.Table:
    names = [c.split()[0] for c in _FOUND.split(", ")]
    columns = [np.concatenate(c) if c else np.zeros(0) for c in zip(*found)] or [np.zeros(0)] * 5
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], names)


def _sides(anchors: pa.Table, rows: pa.Table) -> tuple[Summaries, Summaries, np.ndarray, np.ndarray]:
    """Both blocks with summaries, and the rows' ids and labels."""
    width = max(1, *(max(pc.list_value_length(t["v"]).to_pylist()) for t in (anchors, rows)))
    return (Summaries(_matrix(anchors["v"], width)), Summaries(_matrix(rows["v"], width)),
            np.asarray(rows["vec_id"]), np.asarray(rows["label"]))


def _positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """Of one block of rows, the best of each anchor's own label."""
    found = []
    if anchors.num_rows and rows.num_rows:
        a, r, ids, labels = _sides(anchors, rows)
        for i, (own, label) in enumerate(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist())):
            others = np.flatnonzero((labels == label) & (ids != own))
            at, scores = nearest(a, i, r, ids, others, POSITIVES)
            found.append((np.full(len(at), own), ids[at], scores, ids[at], scores))
    return _table(found)


def _negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """Of one block of rows, the best fitting ones of other labels for each positive."""
    found = []
    if anchors.num_rows and rows.num_rows:
        a, r, ids, labels = _sides(anchors, rows)
        for i, row in enumerate(anchors.select(["vec_id", "label", "positives"]).to_pylist()):
            others = np.flatnonzero(labels != row["label"])
            for positive in row["positives"]:
                score = positive["score"]
                # Whole-number limits: LEAST * score <= 100 * x <= MOST * score.
                low, high = -(-LEAST * score // 100), MOST * score // 100
                if low <= high:
                    at, scores = nearest(a, i, r, ids, others, NEGATIVES, low, high)
                    same = np.ones(len(at), np.int64)
                    found.append((same * row["vec_id"], same * positive["id"], same * score, ids[at], scores))
    return _table(found)


def _search(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], compare) -> DataFrame:
    """All anchors against all rows, in blocks of bounded size that Spark deals to its tasks."""
    anchor_blocks, row_blocks = (-(-n // block) or 1 for n, block in zip(sizes, (ANCHOR_BLOCK, ROW_BLOCK)))

    def dealt(df: DataFrame, own: str, count: int, other: str, times: int) -> DataFrame:
        # Both sides come from one table; new names for their columns keep them apart.
        df = df.select([F.col(c).alias(c) for c in df.columns])
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(times - 1).cast("long"))))
                .groupBy("anchor_block", "row_block"))

    return dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(
        dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)).applyInArrow(compare, _FOUND)


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor) -> DataFrame:
    """The hardest fitting negatives for every anchor and each of its positives.

    ``vectors`` has vec_id (unique), label and embedding; ``is_anchor`` is a condition
    on it.  A score is the inner product of whole-number vectors, exact below 2**53; of
    vectors that differ in length, the shorter one counts as ending in zeros.  An anchor's
    positives are the five rows of its label that score highest.  Its negatives for one of
    them are the first ten rows of other labels that score 30 to 90 per cent of it; a
    positive with a negative score has none.  Anchors without positives give no rows.
    """
    rows = stage_table(usable(vectors), "vectors")
    anchors = rows.where(is_anchor)
    sizes = anchors.count(), rows.count()
    positives = _first(_search(anchors, rows, sizes, _positives), ["anchor_id"], POSITIVES).groupBy(
        F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = anchors.join(stage_table(positives, "positives"), "vec_id")
    found = _first(_search(asked, rows, sizes, _negatives), ["anchor_id", "positive_id"], NEGATIVES)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
