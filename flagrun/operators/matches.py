"""Landed match records, eligibility and map dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrun.rules import DEFAULT_RULES, Rules

_GAME_FIELDS = ["map_id", "time_limit", "group_id", "duration_s", "red_name", "blue_name",
                "started_at"]


def latest_landings(games: DataFrame) -> DataFrame:
    """One row per match id, from its latest landing, with landing statistics.

    Repeated landings carry the same content, so the latest one stands for the
    match.  ``max(struct(landed_at, ...))`` is a plain aggregate with a partial
    (map-side) step, so duplicates collapse before the shuffle.
    """
    latest = F.max(F.struct("landed_at", *_GAME_FIELDS))
    return (games.groupBy("match_id")
            .agg(latest.alias("_l"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.count(F.lit(1)).alias("landings"))
            .select("match_id", *[F.col(f"_l.{c}").alias(c) for c in _GAME_FIELDS],
                    F.col("_l.landed_at").alias("landed_at"), "first_landed_at", "landings"))


def landed_match_catalog(games: DataFrame, arenas: DataFrame) -> DataFrame:
    """One clean record per landed match: repeats collapsed, delay measured, map named."""
    maps = arenas.select("map_id", F.coalesce("map_name", F.lit("Unknown Map")).alias("map_name"))
    return (latest_landings(games)
            .join(maps, "map_id", "left")
            .select("match_id", "map_id", "map_name", "duration_s", "first_landed_at", "landings",
                    F.timestamp_diff("SECOND", F.col("started_at"), F.col("first_landed_at"))
                    .cast("bigint").alias("delay_s")))


def is_eligible(rules: Rules = DEFAULT_RULES):
    """Eight-minute public games: no group key, or an empty one."""
    return ((F.col("time_limit") == F.lit(rules.time_limit_min))
            & (F.col("group_id").isNull() | (F.col("group_id") == "")))


def eligible_matches(games: DataFrame, arenas: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Matches the analysis accepts: eight-minute public games on a known, non-empty map.

    Rejected matches are skipped, not failures.  The map dimension is small and
    the join is left to the optimizer, which broadcasts it when its measured size
    is under the broadcast threshold and shuffles otherwise.
    """
    maps = arenas.where(F.size("tiles") >= 1).select("map_id", "map_name")
    return (latest_landings(games)
            .where(is_eligible(rules))
            .join(maps, "map_id")
            .select("match_id", "map_id", "map_name", "duration_s", "red_name", "blue_name"))


def _flag_cells(arenas: DataFrame, rules: Rules) -> DataFrame:
    """Per map, the last cell (row-major) of each flag tile, as ``struct(row, col)``."""
    cells = (arenas
             .select("map_id", F.posexplode("tiles").alias("row", "cells"))
             .select("map_id", "row", F.posexplode("cells").alias("col", "tile")))
    last = {c: F.max(F.when(F.col("tile") == code, F.struct("row", "col"))).alias(c)
            for c, code in (("blue", rules.blue_flag_tile), ("red", rules.red_flag_tile))}
    return cells.groupBy("map_id").agg(*last.values())


def _centre(cell: str, axis: str, rules: Rules):
    return F.col(f"{cell}.{axis}").cast("bigint") * rules.tile_px + rules.tile_px // 2


def map_flag_positions(arenas: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pixel centre of each colour's flag tile; the last in row-major order wins."""
    flags = _flag_cells(arenas, rules)
    per_colour = F.explode(F.array(*[
        F.struct(F.lit(c).alias("colour"), _centre(c, "col", rules).alias("x"),
                 _centre(c, "row", rules).alias("y")) for c in ("blue", "red")]))
    return (flags.select("map_id", per_colour.alias("f"))
            .select("map_id", "f.colour", "f.x", "f.y")
            .where(F.col("x").isNotNull()))


def match_context(games: DataFrame, arenas: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible matches with both flag positions side by side (null when missing)."""
    flags = _flag_cells(arenas, rules).select(
        "map_id", *[_centre(c, a, rules).alias(f"{c}_{xy}")
                    for c in ("blue", "red") for a, xy in (("col", "x"), ("row", "y"))])
    return eligible_matches(games, arenas, rules).join(flags, "map_id", "left")
