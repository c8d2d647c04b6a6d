"""Player ratings from match results alone, allowing for team mates and opponents.

Red wins a match with probability 1 / (1 + e^-d), where d is red's advantage plus the
strengths of its players minus those of blue's.  The strengths are the most likely ones
under a normal prior, which makes them unique.  They are found by conjugate gradients:
every step is two joins with aggregates over the match rows.  Only sums over all players
reach the driver, never the players.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrun.functions.text import career_key
from flagrun.session import stage_table

#: No strength is further from its exact value than this; a rating then errs by half a point at most.
TOLERANCE = 0.003
#: An average player's rating, and the points that make a win ten times as likely.
AVERAGE, TENFOLD = 1500, 400


def _sides(outcomes: DataFrame) -> DataFrame:
    """Per match and name: ``side`` 1 for red, -1 for blue, 0 for a name on both; and who won."""
    rows = outcomes.select("match_id", career_key(F.col("player")).alias("player_key"),
                           (F.col("winner") == "red").cast("double").alias("red_won"),
                           F.when(F.col("team_key") == "red", 1.0).when(F.col("team_key") == "blue", -1.0).alias("side"))
    # Valid matches have two team keys; both must be colours.
    mixed = rows.where("side is null").select("match_id").distinct()
    return (rows.join(mixed, "match_id", "left_anti").distinct()
            .groupBy("match_id", "player_key").agg(F.sum("side").alias("side"), F.max("red_won").alias("red_won")))


def player_strength(outcomes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """player_key, matches, strength and rating of every player in matches of red against blue.

    ``outcomes`` are the rows of :func:`flagrun.operators.history.outcomes`.  A name counts
    once per match and team, and cancels out when it is on both.  Each strength equals the
    player's wins minus the wins that all strengths together predict.
    """
    played = stage_table(_sides(outcomes), "sides")
    sides = played.where("side <> 0").select("match_id", "player_key", "side")
    matches = stage_table(played.groupBy("match_id").agg(F.max("red_won").alias("red_won"))
                          .withColumn("margin", F.lit(0.0)), "margins")
    counted = played.groupBy("player_key").agg(F.count(F.lit(1)).alias("matches"),
                                               F.sum(F.abs("side")).alias("sided"))
    # Steps are scaled by a bound on the curvature, so that players with many matches keep pace.
    players = counted.select("player_key", "matches", (1 + F.col("sided") / 4).alias("scale"),
                             *[F.lit(0.0).alias(c) for c in ("strength", "slope", "way")])
    # Red's advantage is one more unknown, in every match; it stays on the driver.
    red, red_way, red_slope, red_scale = 0.0, 0.0, 0.0, 1 + matches.count() / 4
    step = 0.0
    while True:
        # Slopes at the strengths reached: predicted minus actual wins, plus the prior's pull.
        missed = (1 / (1 + F.exp(-F.col("margin"))) - F.col("red_won")).alias("missed")
        missed_by = matches.select("match_id", missed)
        pull = (sides.join(missed_by, "match_id").groupBy("player_key")
                .agg(F.sum(F.col("side") * F.col("missed")).alias("pull")))
        strength = F.col("strength") + step * F.col("way")
        players = stage_table(players.join(pull, "player_key", "left").select(
            "player_key", "matches", "scale", strength.alias("strength"), "way", F.col("slope").alias("last_slope"),
            (strength + F.coalesce("pull", F.lit(0.0))).alias("slope")), "strengths")
        red += step * red_way
        sums = players.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in {
            "steep": F.col("slope") ** 2,
            "change": F.col("slope") * (F.col("slope") - F.col("last_slope")) / F.col("scale"),
            "last": F.col("last_slope") ** 2 / F.col("scale"),
            "down": F.col("slope") ** 2 / F.col("scale"),
            "along": F.col("slope") * F.col("way"),
            "way": F.col("way") ** 2,
            "scaled": F.col("way") * F.col("slope") / F.col("scale"),
            "direct": (F.col("slope") / F.col("scale")) ** 2}.items()]).select(
                "*", missed_by.agg(F.coalesce(F.sum("missed"), F.lit(0.0))).scalar().alias("missed")).first()
        last_red, red_slope = red_slope, sums.missed + red
        if math.sqrt(sums.steep + red_slope ** 2) <= tolerance:
            rating = AVERAGE + TENFOLD * F.col("strength") / math.log(10)
            return players.select("player_key", "matches", "strength", rating.alias("rating"))
        # The next way: straight down, bent towards the last one.
        last = sums.last + last_red ** 2 / red_scale
        bend = max(0.0, (sums.change + red_slope * (red_slope - last_red) / red_scale) / last) if last else 0.0
        length = bend ** 2 * sums.way - 2 * bend * sums.scaled + sums.direct
        descent = bend * (sums.along + red_slope * red_way) - sums.down - red_slope ** 2 / red_scale
        if descent >= 0:
            bend, descent, length = 0.0, -sums.down - red_slope ** 2 / red_scale, sums.direct
        players = players.withColumn("way", bend * F.col("way") - F.col("slope") / F.col("scale"))
        red_way = bend * red_way - red_slope / red_scale
        # How far: to where the slope along the way vanishes, by the curvature here.
        moves = (sides.join(players.select("player_key", "way"), "player_key").groupBy("match_id")
                 .agg(F.sum(F.col("side") * F.col("way")).alias("move")))
        moved = stage_table(matches.join(moves, "match_id", "left").select(
            "match_id", "red_won", "margin", (F.coalesce("move", F.lit(0.0)) + red_way).alias("move")), "moves")
        chance = 1 / (1 + F.exp(-F.col("margin")))
        curve = moved.agg(F.sum(chance * (1 - chance) * F.col("move") ** 2)).first()[0] or 0.0
        step = -descent / (curve + length + red_way ** 2)
        matches = moved.select("match_id", "red_won", (F.col("margin") + step * F.col("move")).alias("margin"))
