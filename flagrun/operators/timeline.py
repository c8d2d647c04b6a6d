"""Timeline events: team joins, flag events and pops, with integer times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagrun.functions.clock import clock_cs

# Timeline labels of flag events and the kind each one means.  The temporary
# flag counts as the opponent flag.
FLAG_KINDS = {
    "Grab Opponent flag": "grab",
    "Drop Opponent flag": "drop",
    "Capture Opponent flag": "capture",
    "Grab Temporary flag": "grab",
    "Drop Temporary flag": "drop",
    "Capture Temporary flag": "capture",
    "Return": "return",
}

# Order of kinds at one instant: capture, drop, grab, return; a game end is last.
KIND_RANK = {"capture": 0, "drop": 1, "grab": 2, "return": 3, "game_end": 9}

FLAG_COLUMNS = ["match_id", "seq", "clock", "label", "player"]
SPLAT_COLUMNS = ["match_id", "seq", "clock", "x", "y", "player", "team"]


def flag_kind(label):
    kind = None
    for text, k in FLAG_KINDS.items():
        kind = (F.when(label == text, k) if kind is None else kind.when(label == text, k))
    return kind


def label_number(label):
    """The place of a flag event's label in :data:`FLAG_KINDS`, null for other labels."""
    number = None
    for i, text in enumerate(FLAG_KINDS):
        number = F.when(label == text, i) if number is None else number.when(label == text, i)
    return number


def kind_rank_of_number(number):
    """The place of an event's kind in the order at one instant, from its label's number."""
    ranks = F.array(*[F.lit(KIND_RANK[kind]) for kind in FLAG_KINDS.values()])
    return F.get(ranks, number)


def kind_of_rank(rank):
    """The kind with a given place in :data:`KIND_RANK`."""
    kind = None
    for k, r in KIND_RANK.items():
        kind = F.when(rank == r, k) if kind is None else kind.when(rank == r, k)
    return kind


def is_join(label):
    return label.contains("Join team")


def is_used(label):
    """Whether the analysis reads a timeline row: team joins and flag events."""
    return label.isin(*FLAG_KINDS) | is_join(label)


def joined_team(label):
    """The team of a join label: its last white-space separated word."""
    return F.regexp_extract(label, r"(?Us)^(?:.*\s)?(\S+)\s*$", 1)


def player_teams(flag_log: DataFrame) -> DataFrame:
    """Per match and exact name: the first team joined, the last, and how many joins.

    The first team is used for possession analysis, the last is shown in box
    scores.  Identical rows count once; equal ``seq`` is broken by label.
    """
    joins = (flag_log.where(is_join(F.col("label")))
             .dropDuplicates(FLAG_COLUMNS)
             .withColumn("team", joined_team(F.col("label"))))
    order = F.struct("seq", "label", "team")
    return (joins.groupBy("match_id", "player")
            .agg(F.min(order).alias("_first"), F.max(order).alias("_last"),
                 F.count(F.lit(1)).alias("joins"))
            .select("match_id", "player", F.col("_first.team").alias("first_team"),
                    F.col("_last.team").alias("last_team"), "joins"))


def order_events(events: DataFrame) -> DataFrame:
    """Number each match's flag events in analysis order (time, kind, seq, player).

    The window is per match, whose size is bounded by one game's events.
    """
    w = Window.partitionBy("match_id").orderBy("t_cs", "kind_rank", "seq", "player")
    return (events.where(F.col("t_cs").isNotNull())
            .select("match_id", F.row_number().over(w).cast("bigint").alias("position"),
                    "seq", "t_cs", "kind", "player"))


def bad_clock_matches(events: DataFrame, splats: DataFrame) -> DataFrame:
    """Matches with an unparsable clock on a flag event or a pop."""
    bad_events = (events.where(F.col("t_cs").isNull())
                  .select("match_id", "seq", F.lit(True).alias("is_flag")))
    bad_splats = (splats.where(F.col("t_cs").isNull())
                  .select("match_id", "seq", F.lit(False).alias("is_flag")))
    # Identical rows were collapsed upstream; a flag event of one seq may still
    # carry several labels, and each counts.
    return (bad_events.unionByName(bad_splats)
            .groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("bad_rows"),
                 F.min(F.when(F.col("is_flag"), F.col("seq"))).alias("first_bad_seq")))


def unknown_player_matches(events: DataFrame) -> DataFrame:
    """Matches where a flag event's actor never joined a team."""
    return (events.where(F.col("team").isNull())
            .groupBy("match_id")
            .agg(F.count_distinct("player").alias("unknown_players"),
                 F.min("player").alias("first_unknown")))
