"""Build tiny in-memory match tables for hand-worked tests."""

from __future__ import annotations

import datetime as dt

from flagrun.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def clock(seconds: float) -> str:
    m, s = divmod(round(seconds * 100), 6000)
    return f"{m:02d}:{s // 100:02d}.{s % 100:02d}"


def grid(rows=5, cols=21, blue=(2, 2), red=(2, 20)):
    tiles = [[0] * cols for _ in range(rows)]
    if blue:
        tiles[blue[0]][blue[1]] = 40
    if red:
        tiles[red[0]][red[1]] = 30
    return tiles


def tables(spark, events, splats, roster=None, tiles=None, duration_s=100, match_id=1,
           red="Red", blue="Blue"):
    """events: (seconds or clock text, label, player); splats: (seconds, x, y, player, team)."""
    t = Tables(spark, "/nonexistent")
    t.games = spark.createDataFrame(
        [(match_id, 7, 8.0, "", duration_s, red, blue, T0, T0)], SCHEMAS["games"])
    t.arenas = spark.createDataFrame([(7, "Hand Map", tiles if tiles is not None else grid())],
                                     SCHEMAS["arenas"])
    t.flag_log = spark.createDataFrame(
        [(match_id, i, c if isinstance(c, str) else clock(c), label, p)
         for i, (c, label, p) in enumerate(events)], SCHEMAS["flag_log"])
    t.splat_log = spark.createDataFrame(
        [(match_id, i, clock(s), x, y, p, team) for i, (s, x, y, p, team) in enumerate(splats)],
        SCHEMAS["splat_log"])
    t.roster = spark.createDataFrame(roster or [], SCHEMAS["roster"])
    return t
