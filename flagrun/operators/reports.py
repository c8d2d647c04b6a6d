"""Career, per-map and batch reports built from player-match history rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagrun.functions.metrics import (BATCH_RATE_TOTALS, CAREER_RATIOS, REPORT_TOTALS,
                                       add_ratios, per_8_minutes, r1, ratio, rounded_ratio,
                                       sum_minutes)
from flagrun.functions.text import batch_key, capitalise, career_key, map_slug
from flagrun.operators.ranking import positions

RECORD_COLUMNS = ["games", "wins", "losses", "red_games", "blue_games", "win_pct",
                  "red_win_pct", "blue_win_pct", "minutes"]


def _record_aggs(totals: list[str], first_order: list[str]) -> list[Column]:
    """Aggregates of one report row: record, minutes, totals and displayed spelling."""
    won, colour = F.col("won"), F.col("colour")
    return [
        F.min(F.struct(*first_order, "player")).player.alias("player"),
        F.count(F.lit(1)).alias("games"),
        F.count_if(won).alias("wins"),
        F.count_if(colour == "red").alias("red_games"),
        F.count_if(colour == "blue").alias("blue_games"),
        F.count_if(won & (colour == "red")).alias("red_wins"),
        F.count_if(won & (colour == "blue")).alias("blue_wins"),
        sum_minutes("minutes").alias("minutes"),
        *[F.sum(t).cast("bigint").alias(t) for t in totals],
    ]


def _with_record(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "games": F.col("games").cast("bigint"), "wins": F.col("wins").cast("bigint"),
        "losses": (F.col("games") - F.col("wins")).cast("bigint"),
        "red_games": F.col("red_games").cast("bigint"),
        "blue_games": F.col("blue_games").cast("bigint"),
        "win_pct": ratio("wins", "games"),
        "red_win_pct": ratio("red_wins", "red_games"),
        "blue_win_pct": ratio("blue_wins", "blue_games"),
    })


def career_rows(outcomes: DataFrame, totals: list[str] = REPORT_TOTALS) -> DataFrame:
    """Per player key over valid matches: record, minutes and summed totals.

    The key is the name stripped and lower-cased; the spelling shown is that of
    the row with the smallest match id, then run id.  Partial aggregation keeps
    a very common name (a guest name) from reaching one task row by row.
    """
    keyed = outcomes.withColumn("player_key", career_key(F.col("player")))
    agg = keyed.groupBy("player_key").agg(*_record_aggs(totals, ["match_id", "run_id"]))
    return _with_record(agg)


def map_player_rows(outcomes: DataFrame, totals: list[str] = REPORT_TOTALS) -> DataFrame:
    """Per map (the match's map) and player key: the career row, within that map."""
    keyed = (outcomes.where(F.col("match_map").isNotNull())
             .withColumns({"player_key": career_key(F.col("player")),
                           "map_name": F.col("match_map")}))
    agg = keyed.groupBy("map_name", "player_key").agg(
        *_record_aggs(totals, ["match_id", "run_id"]))
    return _with_record(agg)


def map_team_rows(outcomes: DataFrame, totals: list[str] = REPORT_TOTALS) -> DataFrame:
    """Per map and team colour: player-games, wins and totals (a team of 4 adds 4 games)."""
    keyed = (outcomes.where(F.col("match_map").isNotNull())
             .withColumn("map_name", F.col("match_map")))
    agg = keyed.groupBy("map_name", "colour").agg(*_record_aggs(totals, ["match_id", "run_id"]))
    return (_with_record(agg)
            .withColumn("team", capitalise(F.col("colour")))
            .withColumn("player", F.col("team")))


def with_career_ratios(df: DataFrame) -> DataFrame:
    """Add the 21 unrounded career ratios and the 26 per-8-minute rates."""
    df = add_ratios(df, CAREER_RATIOS)
    return df.withColumns({f"{t}_per_8": per_8_minutes(t) for t in REPORT_TOTALS})


REPORT_COLUMNS = (["player", "minutes", "games", "wins", "losses", "red_games", "blue_games",
                   "red_win_pct", "blue_win_pct"] + REPORT_TOTALS
                  + [name for name, _, _ in CAREER_RATIOS]
                  + [f"{t}_per_8" for t in REPORT_TOTALS])


def overall_report(outcomes: DataFrame, ratings: DataFrame) -> DataFrame:
    """The career report: 82 columns plus ``skill``, looked up by displayed name."""
    rows = with_career_ratios(career_rows(outcomes))
    return attach_skill(rows, ratings).select(
        "player_key", "player", "skill", *REPORT_COLUMNS[1:])


def per_map_report(outcomes: DataFrame) -> DataFrame:
    """Per map: one row per player and one per team colour, 82 columns each.

    ``entity_type`` keeps players and teams apart, so a player named like a
    team never merges into the team row.
    """
    players = (with_career_ratios(map_player_rows(outcomes))
               .select("map_name", F.lit("player").alias("entity_type"),
                       F.col("player_key").alias("entity_key"), *REPORT_COLUMNS))
    teams = (with_career_ratios(map_team_rows(outcomes))
             .select("map_name", F.lit("team").alias("entity_type"),
                     F.col("colour").alias("entity_key"), *REPORT_COLUMNS))
    return players.unionByName(teams).withColumn("map_slug", map_slug(F.col("map_name")))


def attach_skill(record: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the stored skill of the displayed name (exact text), null if none.

    The rating cache is a small dimension; the optimizer broadcasts it when its
    measured size allows and falls back to a shuffle join otherwise.
    """
    skill = ratings.select(F.col("player").alias("_rated"), F.col("skill"))
    return (record.join(skill, record["player"] == skill["_rated"], "left")
            .drop("_rated"))


def map_win_rates(results: DataFrame) -> DataFrame:
    """Per map: valid matches, red and blue wins and their fractions."""
    return (results.where(F.col("map_name").isNotNull())
            .groupBy("map_name")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("winner") == "red").alias("red_wins"),
                 F.count_if(F.col("winner") == "blue").alias("blue_wins"))
            .withColumns({"red_win_pct": ratio("red_wins", "games"),
                          "blue_win_pct": ratio("blue_wins", "games")}))


def map_report_slugs(results: DataFrame) -> DataFrame:
    """Per map name, the report slug and whether another map shares it."""
    names = (results.where(F.col("map_name").isNotNull()).select("map_name").distinct()
             .withColumn("slug", map_slug(F.col("map_name"))))
    return names.withColumn(
        "collides", F.count(F.lit(1)).over(Window.partitionBy("slug")) > 1)


def minutes_leaderboard(record: DataFrame) -> DataFrame:
    """Players by career minutes, most first, ties by key; exact positions from 1."""
    return positions(record, [], [F.desc("minutes"), F.asc("player_key")])


def map_minutes_leaderboard(map_rows: DataFrame) -> DataFrame:
    """Per map, players by minutes there, most first; hot maps are split across tasks."""
    return positions(map_rows, ["map_name"], [F.desc("minutes"), F.asc("player_key")])


# Totals of a batch report, in published order.
BATCH_TOTALS = ["cd", "captures", "grabs", "hold", "drops", "pops", "returns", "tags",
                "prevent", "pups", "pups_available", "block", "button", "support",
                "hold_against", "ndpops", "nrtags", "kf", "long_holds", "flaccids", "handoffs",
                "good_handoffs", "captures_off_handoffs", "quick_returns", "key_returns",
                "returns_in_base"]


def batch_totals(rows: DataFrame) -> DataFrame:
    """Per run and case-insensitive name: summed counters and recomputed rounded ratios.

    Names are lower-cased but not stripped.  The spelling shown is the most
    frequent one, the smallest by code point on ties.  No validity filter.
    """
    keyed = rows.where(F.col("player").isNotNull()).withColumn(
        "player_key", batch_key(F.col("player")))
    agg = keyed.groupBy("run_id", "player_key").agg(
        F.mode("player", True).alias("player"),
        sum_minutes("minutes").alias("minutes"),
        *[F.sum(t).cast("bigint").alias(t) for t in BATCH_TOTALS])
    agg = agg.withColumn("minutes", r1(F.col("minutes")))
    ratios = {
        "kd": rounded_ratio("tags", "pops"),
        "hold_per_grab": rounded_ratio("hold", "grabs"),
        "prevent_per_return": rounded_ratio("prevent", "returns"),
        "prevent_per_hold_against": rounded_ratio("prevent", "hold_against"),
        "score_pct": rounded_ratio("captures", "grabs", 100.0),
        "pup_pct": rounded_ratio("pups", "pups_available", 100.0),
        "flaccid_pct": rounded_ratio("flaccids", "grabs", 100.0),
        "chain_pct": rounded_ratio("good_handoffs", "handoffs", 100.0),
        "qr_pct": rounded_ratio("quick_returns", "returns", 100.0),
        "rib_pct": rounded_ratio("returns_in_base", "returns", 100.0),
    }
    rates = {f"{t}_per_min": rounded_ratio(t, "minutes") for t in BATCH_RATE_TOTALS}
    return agg.withColumns({**ratios, **rates})
