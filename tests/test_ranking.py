"""Distributed positions equal row_number() over the same order."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from flagrun.operators.ranking import positions


def test_positions_match_row_number(spark):
    rng = random.Random(7)
    # a skewed group ("hot") holding most rows, and many small ones
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 30)}", rng.randint(0, 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, score long, id long").repartition(7)
    got = positions(df, ["g"], [F.desc("score"), F.asc("id")])
    w = Window.partitionBy("g").orderBy(F.desc("score"), F.asc("id"))
    want = df.withColumn("want", F.row_number().over(w))
    joined = got.join(want, ["g", "score", "id"])
    assert joined.where(F.col("position") != F.col("want")).count() == 0
    assert joined.count() == 3000
    overall = positions(df, [], [F.asc("id")]).select("id", "position").collect()
    assert sorted(r["position"] for r in overall) == list(range(1, 3001))
    assert all(r["position"] == r["id"] + 1 for r in overall)
