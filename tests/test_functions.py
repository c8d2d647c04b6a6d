"""Column functions: clocks, rounding, keys, slugs and URL encoding."""

from pyspark.sql import functions as F

from flagrun.functions.clock import clock_cs
from flagrun.functions.metrics import r1, r2, ratio
from flagrun.functions.text import career_key, map_slug, percent_encode


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("o")).first()["o"]


def test_clock_parsing(spark):
    cases = {"00:00.00": 0, "01:02.54": 6254, "1:02.5": 6250, "12:07": 72700,
             "68:33.79": 411379, "oops": None, "": None, "12:xx.00": None, "--:--.--": None,
             "1:2.00": None}
    for text, cs in cases.items():
        assert one(spark, clock_cs, text) == cs, text


def test_round_half_even_after_scaling(spark):
    # pandas-style rounding: 33/200 -> 0.16, 23/40 -> 0.57, 0.125 -> 0.12
    rows = spark.createDataFrame([(33, 200), (23, 40), (1, 8), (-1, 8), (5, 0)], "a long, b long")
    got = [r[0] for r in rows.select(r2(ratio("a", "b"))).collect()]
    assert got == [0.16, 0.57, 0.12, -0.12, 0.0]
    assert str(rows.select(r2(F.lit(-0.001))).first()[0]) == "0.0"


def test_minutes_rounding(spark):
    got = [r[0] for r in spark.createDataFrame([(477,), (3,), (45,)], "s long")
           .select(r1(F.col("s") / 60.0)).collect()]
    assert got == [8.0, 0.0, 0.8]


def test_career_key_strips_unicode_space(spark):
    assert one(spark, career_key, "  Bob\t ") == "bob"
    assert one(spark, career_key, "ΣΊΣΥΦΟΣ") == "σίσυφος"


def test_map_slug(spark):
    assert one(spark, map_slug, "Zig/Zag 2.7 4x4") == "Zig_Zag_2.7_4x4"
    assert len(one(spark, map_slug, "x" * 40)) == 31


def test_percent_encoding(spark):
    assert one(spark, percent_encode, 'a b+c/~_.-*"é') == "a%20b%2Bc/~_.-%2A%22%C3%A9"
