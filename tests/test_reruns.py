"""Writing jobs run again: nothing new, and positions over many rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flagrun.functions.clock import clock_cs
from flagrun.operators.profiles import extract_profile_ratings
from flagrun.operators.ranking import positions
from flagrun.plans import jobs
from flagrun.sources.files import read_published_json
from flagrun.sources.tables import SCHEMAS


def test_positions_hold_every_row_once(spark):
    """Enough rows for several partitions, and a text column beside the sort keys."""
    n = 1_000_000
    rows = spark.range(n).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("k"),
                                 F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    got = positions(rows, ["g"], [F.asc("k")]).groupBy("g").agg(
        F.count("*").alias("n"), F.count_distinct("position").alias("d"), F.max("position").alias("m")).collect()
    assert sum(r.n for r in got) == n and all(r.n == r.d == r.m for r in got)


def test_clock_with_a_line_break_does_not_parse(spark):
    rows = spark.createDataFrame([("1:02.5",), ("1:02.5\n",)], "clock string")
    assert [r[0] for r in rows.select(clock_cs(F.col("clock"))).collect()] == [6250, None]


def test_ratings_come_from_inside_the_block(spark):
    body = ('<table><tr><td>Ranked CTF (NA)</td><td><div class="profile-tier-display">'
            '<span class="tier-badge">Gold</span></div><span class="skill-value">99</span></td></tr></table>')
    pages = spark.createDataFrame([("u", dt.datetime(2025, 1, 1), 200, body)], SCHEMAS["web_landing"])
    linked = spark.createDataFrame([("p", "u")], "player string, url string")
    row = extract_profile_ratings(linked, pages).first()
    assert (row.tier, row.skill) == ("Gold", "")


@pytest.mark.parametrize("mode", ["Ranked CTF (NA)", "Ranked&#32;CTF &#40;NA&#41;"])
def test_ratings_behind_a_nested_block(spark, mode):
    body = (f'<table><tr><td>Casual</td><td>x</td></tr><tr><td><b>{mode}</b></td><td><DIV class="profile-tier-display">'
            '<div><div>!</div></div><span class="tier-badge">Gold</span><div class="x"><span class="skill-value">12</span>'
            '</div></DIV><span class="rank-value">7</span></td></tr></table>')
    pages = spark.createDataFrame([("u", dt.datetime(2025, 1, 1), 200, body)], SCHEMAS["web_landing"])
    linked = spark.createDataFrame([("p", "u")], "player string, url string")
    assert tuple(extract_profile_ratings(linked, pages).first()) == ("p", "Gold", "12", "")
