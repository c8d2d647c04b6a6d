"""Players over time and under all their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagrun.functions.metrics import per_8_minutes, ratio, sum_minutes, tenths
from flagrun.functions.text import career_key
from flagrun.operators.components import components

#: Counters whose rate per eight-minute game shows a player's form.
FORM_TOTALS = ["cd", "captures", "hold", "returns", "prevent"]


def player_form(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Per player and calendar month with a game: games, minutes and rates per eight minutes.

    ``stats`` are per-match player rows, ``games`` one row per match with ``started_at``.
    ``previous_cd_per_8`` is that of the player's last month with a game, null in the first.
    Rows are summed per month before a player's months are put in order, so a guest name
    with a large share of all games has no more rows there than months.
    """
    months = games.select("match_id", F.trunc("started_at", "month").alias("month"))
    by_month = (stats.join(months, "match_id")
                .groupBy(career_key(F.col("player")).alias("player_key"), "month")
                .agg(F.count(F.lit(1)).alias("games"), sum_minutes("minutes").alias("minutes"),
                     *[F.sum(c).alias(c) for c in (*FORM_TOTALS, "tags", "pops")]))
    rates = {f"{c}_per_8": per_8_minutes(c) for c in FORM_TOTALS}
    earlier = Window.partitionBy("player_key").orderBy("month")
    return (by_month.withColumns({**rates, "kd": ratio("tags", "pops")})
            .select("player_key", "month", "games", "minutes", *rates, "kd",
                    F.lag("cd_per_8").over(earlier).alias("previous_cd_per_8")))


def same_person(aliases: DataFrame, profiles: DataFrame) -> DataFrame:
    """(a, b): name keys of one person, by a change of name or by a profile page they share.

    All names with one page are linked to the smallest of them, never to each other.
    """
    renamed = aliases.select(career_key(F.col("player")).alias("a"), career_key(F.col("new_name")).alias("b"))
    linked = profiles.where("url <> ''").select("url", career_key(F.col("player")).alias("a"))
    page = linked.groupBy("url").agg(F.min("a").alias("b"))
    return renamed.unionByName(linked.join(page, "url").select("a", "b"))


def person_careers(outcomes: DataFrame, aliases: DataFrame, profiles: DataFrame) -> DataFrame:
    """One career per person, whatever names they played under.

    Links between names chain without limit, also through names that never played.  A
    person goes by the smallest name key that did.
    """
    by_name = (outcomes.groupBy(career_key(F.col("player")).alias("player_key"))
               .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"),
                    F.sum(tenths("minutes")).alias("tenths")))
    people = components(same_person(aliases, profiles))
    return (by_name.join(people, by_name.player_key == people.node, "left")
            .groupBy(F.coalesce("component", "player_key").alias("_person"))
            .agg(F.min("player_key").alias("person"), F.count(F.lit(1)).alias("names"),
                 F.sum("games").alias("games"), F.sum("wins").alias("wins"),
                 (F.sum("tenths") / 10.0).alias("minutes"))
            .select("person", "names", "games", "wins", (F.col("wins") / F.col("games")).alias("win_pct"),
                    "minutes"))
