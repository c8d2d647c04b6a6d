"""What becomes of each landed match: skipped, known, failed or added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrun.operators.matches import is_eligible, latest_landings
from flagrun.operators.possessions import JOIN, MatchAnalysis
from flagrun.rules import DEFAULT_RULES, Rules
from flagrun.session import stage_table
from flagrun.sources.tables import Tables

#: A landed match without a place in history is looked at again, whatever became of it.
OUTCOMES = ["added", "failed", "known", "skipped"]


def classified(tables: Tables, games: DataFrame, history: DataFrame,
               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The latest landing of each match, marked ``eligible`` and ``known`` (held by history)."""
    maps = tables.arenas.select("map_id", (F.size("tiles") >= 1).alias("_has_grid"))
    held = history.select("match_id").distinct().withColumn("_held", F.lit(True))
    return (latest_landings(games).join(maps, "map_id", "left").join(held, "match_id", "left")
            .withColumns({"eligible": F.coalesce(is_eligible(rules) & F.col("_has_grid"), F.lit(False)),
                          "known": F.coalesce("_held", F.lit(False))})
            .drop("_has_grid", "_held"))


def _joined_names(analysis: MatchAnalysis) -> DataFrame:
    """One row per match and joined name, and one without a name, with the match's failure reason."""
    return (analysis.frame
            .groupBy("match_id", F.when(F.col("cls") == JOIN, F.col("player")).alias("player"))
            .agg(F.max("reason").alias("reason")))


def _judged(analysis: MatchAnalysis, names: DataFrame) -> DataFrame:
    """Per match of the analysis: why it failed, or how many roster slots have a joined name."""
    slots = (analysis.t.roster.select("match_id", "slot", "player").distinct()
             .groupBy("match_id", "player").agg(F.count(F.lit(1)).alias("slots")))
    per_match = (names.join(slots, ["match_id", "player"], "left").groupBy("match_id")
                 .agg(F.max("reason").alias("_reason"), F.sum("slots").alias("slots")))
    # A match without any timeline row can still lack a flag.
    no_flag = F.when(F.col("blue_x").isNull() | F.col("red_x").isNull(), "missing_flag")
    return (analysis.context.select("match_id", no_flag.alias("_no_flag"))
            .join(per_match, "match_id", "left")
            .select("match_id", F.coalesce("_reason", "_no_flag").alias("reason"), "slots"))


def match_outcomes(tables: Tables, games: DataFrame, history: DataFrame,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per landed match: its outcome, a failure's reason, and the rows it brings.

    The first that applies: ``skipped`` (not eligible), ``known`` (history holds it),
    ``failed`` (the analysis rejects it), ``added``.  ``player_rows`` counts the roster
    slots of an added match whose name joined a team; it is 0 while its logs are missing.
    """
    landed = stage_table(classified(tables, games, history, rules), "landed-matches")
    analysis = MatchAnalysis(tables, rules, games=unjudged(landed))
    return judged_outcomes(landed, analysis, _joined_names(analysis))


def unjudged(landed: DataFrame) -> DataFrame:
    """The :func:`classified` matches whose outcome depends on their logs."""
    return landed.where(F.col("eligible") & ~F.col("known"))


def judged_outcomes(landed: DataFrame, analysis: MatchAnalysis, names: DataFrame) -> DataFrame:
    """:func:`match_outcomes` of :func:`classified` matches, from the names that joined them.

    ``names`` has the failure reason of each match of the analysis with every name, or
    with none where nobody joined.
    """
    judged = _judged(analysis, names)
    outcome = (F.when(~F.col("eligible"), "skipped").when(F.col("known"), "known")
               .when(F.col("reason").isNotNull(), "failed").otherwise("added"))
    return (landed.join(judged, "match_id", "left").withColumn("outcome", outcome)
            .select("match_id", "landed_at", "outcome", "reason",
                    F.when(F.col("outcome") == "added", F.coalesce("slots", F.lit(0)))
                    .otherwise(0).cast("bigint").alias("player_rows")))
