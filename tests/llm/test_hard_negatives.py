import math
import random

import pytest
from pyspark.sql import functions as F

from flagrun.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, id long"


def expected(rows, is_anchor):
    """Every anchor against every row, in plain Python."""
    use = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            use[i] = label, [math.floor(256 * x) for x in v]
    out = set()
    for a in filter(is_anchor, use):
        scored = sorted((-sum(x * y for x, y in zip(use[a][1], v)), i, label) for i, (label, v) in use.items())
        positives = [(i, -s) for s, i, label in scored if label == use[a][0] and i != a][:5]
        for positive, score in positives:
            fit = [(i, -s) for s, i, label in scored if label != use[a][0] and 30 * score <= -100 * s <= 90 * score][:10]
            out |= {(a, positive, rank, i, score, s) for rank, (i, s) in enumerate(fit, 1)}
    return out


def found(df, is_anchor):
    rows = hn.hard_negatives(df, is_anchor).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


def odd_vectors():
    """Invented vectors: missing parts, repeats, ties, zeros, different lengths and very unlike sizes."""
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = [(i, i % 3, [c + draw.gauss(0, 0.4) for c in centres[i % 4]]) for i in range(400)]
    rows += [(400 + i, i % 2, list(rows[5][2])) for i in range(60)] + [(500 + i, i % 4, [0.0] * 20) for i in range(5)]
    rows += [(600, 1, []), (601, 0, [1.0, 2.0]), (602, 2, [1.0] * 33), (603, None, [1.0] * 20), (604, 1, None),
             (605, 1, [None] * 20), (606, 1, [float("nan")] * 20), (607, 2, [float("inf")] * 20), (None, 1, [1.0] * 20),
             (608, 9, [0.5] * 20), (609, 1, [300.0] * 20), (610, 2, [-300.0] * 20)]
    return rows


@pytest.mark.parametrize("block", [50, 4096])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "ROW_BLOCK", block)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", max(7, block // 20))
    rows = odd_vectors()
    df = spark.createDataFrame([(i, label, v, "x", 5) for i, label, v in rows], SCHEMA)
    rows = [tuple(r) for r in df.select("vec_id", "label", "embedding").collect()]
    assert found(df, F.col("vec_id") % 10 == 0) == expected(rows, lambda i: i % 10 == 0)


def test_given_vectors(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    rows = [tuple(r) for r in df.select("vec_id", (F.col("vec_id") % 4).alias("label"), "embedding").collect()]
    mixed = df.withColumn("label", F.col("vec_id") % 4)
    assert found(mixed, F.col("vec_id") % 50 == 0) == expected(rows, lambda i: i % 50 == 0) != set()


def test_no_rows(spark):
    assert not found(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0)
    assert not found(spark.createDataFrame([(1, 1, [1.0], "", 0)], SCHEMA), F.lit(True))
