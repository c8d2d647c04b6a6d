"""The eight possession counters, credited per match and player.

Every counter is a condition on one possession, on it and its predecessor on
the same side (a lag), on the latest earlier return of the capturing team (an
as-of lookup written as a running window), or on the first pop at a return's
instant (a window of the analysis frame over the carrier team's pops).
All windows are keyed by match id first, so they reuse the analysis's
partitioning and never gather more than one match into a window group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagrun.operators.possessions import MatchAnalysis

COUNTERS = ["long_holds", "flaccids", "handoffs", "good_handoffs", "captures_off_handoffs",
            "quick_returns", "key_returns", "returns_in_base"]


def _plays(analysis: MatchAnalysis, with_joins: bool, with_rejected: bool = False) -> DataFrame:
    """Credited plays ``(match_id, player, counter, join_order, reason)`` of accepted matches.

    One pass over the paired frame: a lag over each side's possessions gives the
    handoff rules, and a running window over each team's captures and returns
    (returns first at an instant) is a backward as-of join that finds the latest
    return at or before each capture.  Each possession then emits its credits;
    with ``with_joins`` each team join also emits a ``joined`` row carrying its
    order, so joined players need no second evaluation of the analysis.
    ``with_rejected`` keeps the plays of rejected matches, with the reason, and adds a
    row without a name for matches in which nobody may have joined.
    """
    r = analysis.rules
    p = analysis.paired
    if not with_rejected:
        p = p.where(F.col("n").isNotNull() & F.col("reason").isNull())
    if not with_joins:
        p = p.where(~F.col("is_join"))
    by_side = Window.partitionBy("match_id", "side").orderBy("n")
    side, red, blue = F.col("side"), F.col("red_name"), F.col("blue_name")
    is_capture = F.col("end_kind") == "capture"
    is_return = F.col("end_kind") == "return"
    # Captures are keyed by the capturing side, returns by the returner's side.
    acting = (F.when(is_capture, side)
              .when(is_return, F.when(side == blue, red).otherwise(blue)))
    by_team = (Window.partitionBy("match_id", "_acting")
               .orderBy("end_cs", F.col("_cap"), "n")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest_return = F.last(F.when(is_return, F.struct("end_cs", "end_player")),
                           ignorenulls=True).over(by_team)
    p = p.withColumns({
        "_prev_carrier": F.lag("carrier").over(by_side),
        "_handoff": F.coalesce((F.lag("hold_cs").over(by_side) < r.handoff_hold_cs)
                               & (F.abs(F.col("start_cs") - F.lag("end_cs").over(by_side))
                                  < r.handoff_gap_cs), F.lit(False)),
        "_acting": acting,
        "_cap": is_capture.cast("int"),
    }).withColumn("_ret", latest_return)
    hold, carrier = F.col("hold_cs"), F.col("carrier")
    handoff, prev = F.col("_handoff") & ~F.col("is_join"), F.col("_prev_carrier")
    key = is_capture & (F.col("end_cs") - F.col("_ret.end_cs") < r.key_return_cs)
    credited = {
        "long_holds": F.when(hold >= r.long_hold_cs, carrier),
        "flaccids": F.when(hold < r.flaccid_cs, carrier),
        "handoffs": F.when(handoff, prev),
        "good_handoffs": F.when(handoff & (hold >= r.good_handoff_cs), prev),
        # The capturing player scores, even where pairing by position gives another carrier.
        "captures_off_handoffs": F.when(handoff & is_capture, F.col("end_player")),
        "quick_returns": F.when((hold < r.flaccid_cs) & is_return, F.col("end_player")),
        "key_returns": F.when(key, F.col("_ret.end_player")),
        "returns_in_base": F.when(is_return & F.col("in_base"), F.col("end_player")),
    }
    no_order = F.lit(None).cast("struct<seq:bigint,label:string,team:string>")
    plays = [F.struct(F.lit(c).alias("counter"), e.alias("player"), no_order.alias("join_order"))
             for c, e in credited.items()]
    if with_joins:
        plays.append(F.struct(F.lit("joined").alias("counter"), F.col("joiner").alias("player"),
                              F.col("join_order")))
    named = F.col("player").isNotNull()
    if with_rejected:
        plays.append(F.struct(F.when(F.col("n").isNull(), "unnamed").alias("counter"),
                              F.lit(None).cast("string").alias("player"), no_order.alias("join_order")))
        named = named | (F.col("counter") == "unnamed")
    return (p.select("match_id", "reason", F.explode(F.array(*plays)).alias("c"))
            .select("match_id", "c.player", "c.counter", "c.join_order", "reason")
            .where(named))


def credits(analysis: MatchAnalysis) -> DataFrame:
    """One row per credited play: ``(match_id, player, counter)``."""
    return _plays(analysis, with_joins=False).select("match_id", "player", "counter")


def counter_table(analysis: MatchAnalysis, counter: str) -> DataFrame:
    """Per match and player, the count of one counter, rows with at least one."""
    return (credits(analysis).where(F.col("counter") == counter)
            .groupBy("match_id", "player")
            .agg(F.count(F.lit(1)).alias(counter)))


def counters_with_teams(analysis: MatchAnalysis) -> DataFrame:
    """The eight counters of every joined player of each accepted match, with the
    first team joined (used by the analysis) and the last (shown in box scores).

    Joins and credits come out of one pass and meet in one aggregate per
    (match, player); credits to names that never joined are dropped.
    """
    return (_per_player(_plays(analysis, with_joins=True)).where(F.col("_joins") > 0)
            .select("match_id", "player", "first_team", "last_team", *COUNTERS))


def _per_player(plays: DataFrame, *more) -> DataFrame:
    counts = [F.count_if(F.col("counter") == c).cast("bigint").alias(c) for c in COUNTERS]
    return plays.groupBy("match_id", "player").agg(
        F.min("join_order").team.alias("first_team"), F.max("join_order").team.alias("last_team"),
        F.count_if(F.col("counter") == "joined").alias("_joins"), *more, *counts)


def judged_players(analysis: MatchAnalysis) -> DataFrame:
    """:func:`counters_with_teams` of accepted and rejected matches, with the match's failure ``reason``.

    Every match with a row in its logs is there, if need be with a row that has no name.
    One pass over the logs so tells both what becomes of a match and what its players did.
    """
    return (_per_player(_plays(analysis, with_joins=True, with_rejected=True), F.max("reason").alias("reason"))
            .where((F.col("_joins") > 0) | F.col("player").isNull())
            .select("match_id", "player", "reason", "first_team", "last_team", *COUNTERS))


def advanced_counters(analysis: MatchAnalysis) -> DataFrame:
    """The eight counters for every joined player of each accepted match, zero by default."""
    return counters_with_teams(analysis).select(
        "match_id", "player", F.col("first_team").alias("team"), *COUNTERS)
