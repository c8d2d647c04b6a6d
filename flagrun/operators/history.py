"""Imported player-match history: cleaning, match validity, winners and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagrun.functions.metrics import ratio
from flagrun.functions.text import career_key
from flagrun.rules import DEFAULT_RULES, Rules
from flagrun.sources.tables import HISTORY_COUNTERS


def clean_history(history: DataFrame) -> DataFrame:
    """Rows usable for reports (match id, player and team present) with ``team_key``.

    The team key is the team stripped of white space at both ends and
    lower-cased; an empty team is kept.
    """
    return (history.where(F.col("match_id").isNotNull() & F.col("player").isNotNull()
                          & F.col("team").isNotNull())
            .withColumn("team_key", career_key(F.col("team"))))


def team_captures(clean: DataFrame) -> DataFrame:
    """Captures per match and team key, over every run holding the match."""
    return clean.groupBy("match_id", "team_key").agg(F.sum("captures").alias("captures"))


def _match_summary(clean: DataFrame) -> DataFrame:
    """Per match: team-key count, red and blue captures, longest minutes, map name.

    Two aggregation levels: per (match, team key) first, which also shrinks the
    rows a team contributes to one, then per match.
    """
    named = F.when(F.col("map_name").isNotNull(), F.struct("run_id", "player", "map_name"))
    per_team = (clean.groupBy("match_id", "team_key")
                .agg(F.sum("captures").alias("captures"), F.max("minutes").alias("max_minutes"),
                     F.min(named).alias("named")))
    caps = lambda key: F.coalesce(F.sum(F.when(F.col("team_key") == key, F.col("captures"))),
                                  F.lit(0)).cast("bigint")
    return (per_team.groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("team_keys"), caps("red").alias("red_captures"),
                 caps("blue").alias("blue_captures"), F.max("max_minutes").alias("max_minutes"),
                 F.min("named").map_name.alias("map_name")))


def _complete(rules: Rules):
    gap = F.abs(F.col("red_captures") - F.col("blue_captures"))
    return ((F.col("max_minutes") >= rules.full_game_minutes) | (gap == rules.mercy_gap)
            | (gap == 0))


def match_results(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid matches with red and blue captures, the winner and the map.

    Valid: exactly two team keys, and a full-length game, a mercy-margin win or
    a tie.  Red wins with more captures, otherwise blue (ties go to blue).
    """
    other = "red" if rules.tie_winner == "blue" else "blue"
    ahead = (F.col("red_captures") > F.col("blue_captures")) if other == "red" else \
        (F.col("blue_captures") > F.col("red_captures"))
    return (_match_summary(clean)
            .where((F.col("team_keys") == 2) & _complete(rules))
            .select("match_id", "red_captures", "blue_captures", "max_minutes",
                    F.when(ahead, other).otherwise(rules.tie_winner).alias("winner"),
                    "map_name"))


def rejected_history_matches(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """History matches left out of reports, with the reason."""
    s = _match_summary(clean)
    reason = (F.when(F.col("team_keys") != 2, "team_count")
              .when(~_complete(rules), "incomplete"))
    return (s.select("match_id", reason.alias("reason"), "team_keys")
            .where(F.col("reason").isNotNull()))


def player_outcomes(clean: DataFrame, results: DataFrame) -> DataFrame:
    """Each row of a valid match marked a win or a loss; ``colour`` is the team key.

    ``match_map`` is the match's map from its results, ``map_name`` the row's own.
    """
    r = results.select("match_id", "winner", F.col("map_name").alias("match_map"))
    return (clean.join(r, "match_id")
            .withColumns({"colour": F.col("team_key"),
                          "won": F.col("team_key") == F.col("winner")}))


def outcomes(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows of valid matches marked won or lost, in one pass over the history.

    The same results as :func:`match_results` joined back with
    :func:`player_outcomes`, computed as window aggregates over each match's
    rows: the history is shuffled once, by match id, instead of being
    aggregated and then joined with itself.  A window never holds more than one
    match's rows.
    """
    w = Window.partitionBy("match_id")
    caps = lambda key: F.coalesce(F.sum(F.when(F.col("team_key") == key, F.col("captures")))
                                  .over(w), F.lit(0))
    named = F.when(F.col("map_name").isNotNull(), F.struct("run_id", "player", "map_name"))
    rows = clean.withColumns({
        "team_keys": F.size(F.collect_set("team_key").over(w)),
        "red_captures": caps("red"), "blue_captures": caps("blue"),
        "max_minutes": F.max("minutes").over(w),
        "match_map": F.min(named).over(w).map_name,
    })
    other = "red" if rules.tie_winner == "blue" else "blue"
    ahead = (F.col("red_captures") > F.col("blue_captures")) if other == "red" else \
        (F.col("blue_captures") > F.col("red_captures"))
    winner = F.when(ahead, other).otherwise(rules.tie_winner)
    return (rows.where((F.col("team_keys") == 2) & _complete(rules))
            .withColumns({"winner": winner, "colour": F.col("team_key")})
            .withColumn("won", F.col("team_key") == F.col("winner"))
            .drop("team_keys", "red_captures", "blue_captures", "max_minutes"))


def duo_win_rates(outcomes: DataFrame) -> DataFrame:
    """How often each pair of players wins when on the same team of a match.

    Teams are gathered as sets of names first, so a repeated row or run counts once,
    and pairs are formed within one match's team only.
    """
    teams = (outcomes.groupBy("match_id", "colour")
             .agg(F.sort_array(F.collect_set(career_key(F.col("player")))).alias("team"),
                  F.max("won").alias("won")))
    pairs = (teams.select("team", "won", F.posexplode("team").alias("at", "player_a"))
             .select("player_a", "won",
                     F.explode(F.slice("team", F.col("at") + 2, F.size("team"))).alias("player_b")))
    return (pairs.groupBy("player_a", "player_b")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
            .withColumn("win_pct", F.col("wins") / F.col("games")))


def win_factors(outcomes: DataFrame) -> DataFrame:
    """For each counter: matches in which one team had more of it, and how often that team won.

    Only matches of red against blue count.  Power-ups available are left out, since both
    teams share them.  Every counter has a row, also if no match counts.
    """
    counters = [c for c in HISTORY_COUNTERS if c != "pups_available"]
    side = F.when(F.col("team_key") == "red", 1).when(F.col("team_key") == "blue", -1)
    ahead = (outcomes.withColumn("side", side).groupBy("match_id")
             .agg(F.every(F.col("side").isNotNull()).alias("coloured"),
                  F.max(F.when(F.col("winner") == "red", 1).otherwise(-1)).alias("won"),
                  *[F.signum(F.sum(F.col(c) * F.col("side"))).alias(c) for c in counters])
             .where("coloured"))
    counts = ahead.agg(F.array(*[
        F.struct(F.lit(c).alias("statistic"), F.count_if(F.col(c) != 0).alias("matches"),
                 F.count_if(F.col(c) == F.col("won")).alias("wins")) for c in counters]).alias("counts"))
    return counts.select(F.inline("counts")).withColumn("win_pct", ratio("wins", "matches"))


def duplicate_run_matches(history: DataFrame) -> DataFrame:
    """Match ids held under more than one run."""
    per_run = history.groupBy("match_id", "run_id").agg(F.count(F.lit(1)).alias("rows"))
    return (per_run.groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("runs"), F.min("run_id").alias("first_run"),
                 F.max("run_id").alias("last_run"), F.sum("rows").alias("rows"))
            .where(F.col("runs") >= 2))
