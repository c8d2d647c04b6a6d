"""Per-match box scores: roster counters, team, minutes and derived ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagrun.functions.metrics import ADVANCED_RATIOS, BOX_RATIOS, add_ratios, r1
from flagrun.operators.credits import COUNTERS, counters_with_teams
from flagrun.operators.lookup import attach_by_key
from flagrun.operators.possessions import MatchAnalysis
from flagrun.sources.tables import ROSTER_COUNTERS

BOX_COUNTERS = [c for c in ROSTER_COUNTERS if c != "time_s"]
BOX_COLUMNS = ["player", "team", "minutes", *BOX_COUNTERS, "support"]


def _eligible_roster(analysis: MatchAnalysis) -> DataFrame:
    """Distinct roster rows of eligible matches, clustered by match id."""
    ids = analysis.context.select("match_id")
    return (analysis.by_match(analysis.t.roster).dropDuplicates()
            .join(ids.hint("shuffle_hash"), "match_id", "left_semi"))


def _box_columns(rows: DataFrame, *extra: str) -> DataFrame:
    return rows.select(
        "match_id", "slot", "player", "team",
        r1(F.col("time_s") / 60.0).alias("minutes"),
        *BOX_COUNTERS,
        (F.floor(F.col("button") / 5) + 2 * F.floor(F.col("block") / 5)).cast("bigint")
        .alias("support"), *extra)


def box_score(analysis: MatchAnalysis) -> DataFrame:
    """Per roster slot of each eligible match: counters, last team, minutes, support.

    Identical roster rows count once.  The team is the name's last joined team,
    null if the name never joined.
    """
    teams = analysis.player_teams.select("match_id", "player", F.col("last_team").alias("team"))
    return _box_columns(attach_by_key(_eligible_roster(analysis), teams,
                                      ["match_id", "player"], ["team"]))


def with_match_context(box: DataFrame) -> DataFrame:
    """Add power-ups available in the match and hold time of the other teams.

    Rows with no team form their own group, so their hold against is the hold
    of every joined row.
    """
    match = Window.partitionBy("match_id")
    team = Window.partitionBy("match_id", "team")
    return box.withColumns({
        "pups_available": F.sum("pups").over(match),
        "hold_against": F.sum("hold").over(match) - F.sum("hold").over(team),
    })


def with_residuals(box: DataFrame) -> DataFrame:
    """Pops not caused by drops, tags that were not returns, grabs neither dropped nor capped."""
    return box.withColumns({
        "ndpops": F.col("pops") - F.col("drops"),
        "nrtags": F.col("tags") - F.col("returns"),
        "kf": F.col("grabs") - F.col("drops") - F.col("captures"),
    })


def full_box_score(analysis: MatchAnalysis) -> DataFrame:
    """Box score with match context, residual counts and the six rounded ratios."""
    box = with_residuals(with_match_context(box_score(analysis)))
    return add_ratios(box, BOX_RATIOS, rounded=True)


def match_player_stats(analysis: MatchAnalysis, counters: DataFrame | None = None) -> DataFrame:
    """The per-match statistics: box score joined with the possession counters.

    Joined on match and exact name, so a name on two slots gets the same
    counters twice and players who never joined drop out; quarantined matches
    have no counters and drop out entirely.

    The timeline is read once: the counters carry each player's last team, so
    the roster takes its team from them instead of from a second pass over the
    join events.  Roster rows that find no counters still count towards the
    match-wide power-ups and hold-against sums, and are dropped only after them.
    ``counters`` are those of an earlier pass, as :func:`counters_with_teams` gives them.
    """
    adv = counters_with_teams(analysis) if counters is None else analysis.by_match(counters)
    adv = adv.withColumnRenamed("last_team", "team")
    rows = attach_by_key(_eligible_roster(analysis), adv, ["match_id", "player"],
                         ["team", *COUNTERS], how="mark")
    box = with_residuals(with_match_context(_box_columns(rows, *COUNTERS, "matched")))
    box = add_ratios(box, BOX_RATIOS, rounded=True).where(F.col("matched"))
    return add_ratios(box, ADVANCED_RATIOS, rounded=True).select(*MATCH_STATS_COLUMNS)


# The per-match statistics table, in the published column order, keyed by slot.
MATCH_STATS_COLUMNS = [
    "match_id", "slot", "player", "team", "minutes", "cd", "captures", "grabs", "hold",
    "drops", "pops", "returns", "tags", "prevent", "pups", "pups_available", "block", "button",
    "support", "hold_against", "kd", "pup_pct", "score_pct", "ndpops", "nrtags", "kf",
    "hold_per_grab", "prevent_per_return", "prevent_per_hold_against", *COUNTERS,
    "flaccid_pct", "chain_pct", "qr_pct", "rib_pct",
]


def rename_players(roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace exact names by their alias; one substitution, never chained."""
    a = aliases.select(F.col("player").alias("_old"), F.col("new_name"))
    return (roster.join(a, roster["player"] == a["_old"], "left")
            .select("match_id", "slot", F.coalesce("new_name", "player").alias("player"),
                    F.col("_old").isNotNull().alias("renamed")))
