"""Flag possessions: routing, clean-up of end events, pairing and quarantine.

The rules run in a fixed order, and changing it changes the answers:

1. flag events get a kind, an integer time and the actor's first team;
2. grabs, drops and captures belong to the actor's side, returns to the other;
3. a drop whose next end is a return at the same instant is removed, then of
   each adjacent pair of ends under a quarter second apart the earlier is
   removed if it is a drop, else the later (all pairs judged first);
4. a side with fewer ends than grabs is closed once at the game's end;
5. a match with a bad clock, an unjoined actor, a side whose first end is a
   return, a side still unbalanced, or a map without both flags is quarantined;
6. the n-th grab of a side pairs with its n-th end.

Plan shape: the timeline and the pops are each shuffled once, by match id, and
unioned into one frame.  Every later step is a window or aggregate keyed by
match id first, so it reuses that partitioning: quarantine reasons are
match-wide window flags, the clean-up passes are windows over one side's ends,
and pairing is one aggregate on ``(match_id, side, n)``.  No window group is
larger than one match.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagrun.operators import timeline as tl
from flagrun.operators.matches import match_context
from flagrun.rules import DEFAULT_RULES, Rules
from flagrun.sources.files import stored_bytes
from flagrun.sources.tables import Tables

#: Parquet bytes of the logs per partition: about a million rows.
PARTITION_BYTES = 4 << 20
#: The same for lists of events and pops, whose short plans start quickly in many small tasks.
LIST_BYTES = 1 << 20
#: Logs that fill fewer partitions than this are small.
FEW_PARTITIONS = 32

FAILURE_ORDER = ["bad_clock", "unknown_player", "orphan_return", "dimension_mismatch",
                 "missing_flag"]
CONTEXT = ["red_name", "blue_name", "duration_s", "blue_x", "blue_y", "red_x", "red_y"]
POSSESSION_COLUMNS = ["match_id", "side", "n", "start_cs", "end_cs", "hold_cs", "carrier",
                      "end_kind", "end_player"]

# Row classes of the analysis frame: team joins, grabs and ends of a side,
# flag events of no side (a third team, or an actor who never joined), pops.
JOIN, GRAB, END, OFFSIDE, POP = range(5)


def _first_true(flags: list[str]):
    reason = None
    for r in flags:
        reason = F.when(F.col(r), r) if reason is None else reason.when(F.col(r), r)
    return reason


class MatchAnalysis:
    """All per-match possession results of one set of tables, built lazily."""

    def __init__(self, tables: Tables, rules: Rules = DEFAULT_RULES,
                 games: DataFrame | None = None):
        self.t = tables
        self.rules = rules
        self._games = games if games is not None else tables.games

    # -- inputs -----------------------------------------------------------------------
    @cached_property
    def context(self) -> DataFrame:
        """Eligible matches with team names, duration and flag positions."""
        return match_context(self._games, self.t.arenas, self.rules)

    def by_match(self, rows: DataFrame, partition_bytes: int | None = None) -> DataFrame:
        """Rows dealt out by match id, to as many partitions as the size of the logs asks for.

        Small logs leave the number to the session.  For large ones it is fixed, because
        partitions merged by their compressed size would need far more memory in a task.
        """
        needed = self._log_bytes // (partition_bytes or PARTITION_BYTES)
        if needed < FEW_PARTITIONS:
            return rows.repartition("match_id")
        # With fewer than the session's number, a join would shuffle the logs again.
        return rows.repartition(max(needed, int(self.t.spark.conf.get("spark.sql.shuffle.partitions"))), "match_id")

    @cached_property
    def _log_bytes(self) -> int:
        return sum(stored_bytes(self.t.spark, self.t.path(name)) for name in ("flag_log", "splat_log"))

    @cached_property
    def base(self) -> DataFrame:
        """Join rows, flag events and pops of eligible matches, before clean-up.

        Timeline and pop rows are unioned first and shuffled once, together, by
        match id; deduplication (per source), the join with the small match
        context and the first-team window all reuse that partitioning.
        """
        timeline = self._numbered(self.t.flag_log.where(tl.is_used(F.col("label"))))
        return self._classified(timeline.unionByName(self.t.splat_log.select(*tl.SPLAT_COLUMNS), allowMissingColumns=True))

    @staticmethod
    def _numbered(timeline: DataFrame) -> DataFrame:
        """Timeline rows with flag events' labels as numbers, worked out before any shuffle; joins keep theirs."""
        number = tl.label_number(F.col("label"))
        return timeline.select("match_id", "seq", "clock", "player", F.when(number.isNull(), F.col("label")).alias("label"),
                               number.alias("event"))

    def _classified(self, raw: DataFrame) -> DataFrame:
        """Distinct rows of eligible matches with kind, side, class and integer time.

        What all rows of a match share stays behind: joins and pops are compared with it here,
        so that the rows that are sorted later are short.
        """
        ctx = self.context.select("match_id", *CONTEXT)
        team, red, blue = F.col("team"), F.col("red_name"), F.col("blue_name")
        join = F.col("event").isNull() & F.col("label").isNotNull()
        is_pop = F.col("event").isNull() & F.col("label").isNull()
        content = ["seq", "event", "label", "clock", "x", "y", "pop_team"]
        # A partition's matches are few beside its events, which so need no sort for the join.
        rows = (self.by_match(raw).join(ctx.hint("shuffle_hash"), "match_id")
                .withColumns({"pop_team": team, "team": F.when(is_pop, team).when(join, tl.joined_team(F.col("label")))})
                .select("match_id", "player", *content, F.when(is_pop, self._near_flag()).alias("near"),
                        F.when(join, F.struct("seq", "label", "team", F.when(team == red, blue).when(team == blue, red).alias("other"),
                                              (team == blue).alias("blue"), (team == red).alias("red"))).alias("joined"),
                        (F.col("blue_x").isNull() | F.col("red_x").isNull()).alias("missing_flag")))
        # One sort brings each player's rows together, and copies of a row next to each other.
        of_player = Window.partitionBy("match_id", "player")
        rows = (rows.sortWithinPartitions("match_id", "player", *content)
                # The actor's first joined team; pops keep the popped player's team.
                .withColumn("joined", F.min("joined").over(of_player))
                .withColumn("before", F.lag(F.struct(*content)).over(of_player.orderBy(*content)))
                .where(~F.struct(*content).eqNullSafe(F.col("before")))
                .withColumn("kind_rank", tl.kind_rank_of_number(F.col("event"))))
        first, rank = F.col("joined"), F.col("kind_rank")
        is_return = rank == tl.KIND_RANK["return"]
        # Only flag events have a side; join rows keep it null; a pop's side is its team.
        side = (F.when(is_pop, F.col("pop_team")).when(is_return, first.other)
                .when(rank.isNotNull() & (first.blue | first.red), first.team))
        cls = (F.when(is_pop, POP).when(join, JOIN).when(F.col("side").isNull(), OFFSIDE)
               .when(rank == tl.KIND_RANK["grab"], GRAB).otherwise(END))
        return (rows.withColumn("side", side)
                .select("match_id", "seq", "label", "player", F.when(~is_pop, first.team).alias("team"), "kind_rank",
                        "side", cls.alias("cls"), F.when(is_pop, F.struct("seq", "x", "y", "near")).alias("pop"),
                        tl.clock_cs(F.col("clock")).alias("t_cs"), "missing_flag",
                        F.when(is_return, first.red).otherwise(first.blue).alias("blue"),
                        F.when(is_return, first.blue).otherwise(first.red).alias("red")))

    def _near_flag(self):
        """Whether a pop lies within the base radius of the flag that the popped team attacks."""
        r, attacks_red = self.rules.base_radius_px, F.col("team") == F.col("blue_name")
        dx = F.col("x") - F.when(attacks_red, F.col("red_x")).otherwise(F.col("blue_x"))
        dy = F.col("y") - F.when(attacks_red, F.col("red_y")).otherwise(F.col("blue_y"))
        return dx.between(-r, r) & dy.between(-r, r) & (dx * dx + dy * dy <= r * r)

    @cached_property
    def events(self) -> DataFrame:
        """Flag events with kind, ``t_cs`` and the actor's first team.

        Teams are looked up in their match, which takes no sort and no memory for events.
        """
        label, player, rank = F.col("label"), F.col("player"), tl.kind_rank_of_number(F.col("event"))
        joins = self.t.flag_log.where(tl.is_join(label)).select("match_id", "player", "seq", "label")
        team = tl.joined_team(F.col("first.label"))
        teams = (self.by_match(joins, LIST_BYTES)
                 .groupBy("match_id", "player").agg(F.min(F.struct("seq", "label")).alias("first"))
                 .groupBy("match_id").agg(
                     F.map_from_entries(F.collect_list(F.when(player.isNotNull(), F.struct(player, team)))).alias("teams"),
                     # A map has no null keys.
                     F.max(F.when(player.isNull(), team)).alias("nameless")))
        flags = self._numbered(self.t.flag_log.where(label.isin(*tl.FLAG_KINDS))).drop("label")
        return (self.context.select("match_id").join(teams, "match_id", "left").hint("shuffle_hash")
                .join(self.by_match(flags, LIST_BYTES).dropDuplicates(), "match_id")
                .select("match_id", "seq", "player", rank.alias("kind_rank"), tl.kind_of_rank(rank).alias("kind"),
                        tl.clock_cs(F.col("clock")).alias("t_cs"),
                        F.when(player.isNull(), F.col("nameless")).otherwise(F.element_at("teams", player)).alias("team")))

    @cached_property
    def splats(self) -> DataFrame:
        """Distinct pops of eligible matches with ``t_cs``; ``team`` is the popped team."""
        pops = self.by_match(self.t.splat_log.select(*tl.SPLAT_COLUMNS), LIST_BYTES).dropDuplicates()
        return (pops.join(self.context.select("match_id").hint("shuffle_hash"), "match_id", "left_semi")
                .select("match_id", "seq", tl.clock_cs(F.col("clock")).alias("t_cs"), "x", "y",
                        "player", "team"))

    @cached_property
    def player_teams(self) -> DataFrame:
        """First and last team per name, for eligible matches."""
        return tl.player_teams(self.t.flag_log.join(
            self.context.select("match_id"), "match_id", "left_semi"))

    # -- clean-up and quarantine ----------------------------------------------------------
    @cached_property
    def frame(self) -> DataFrame:
        """The base rows after clean-up, with per-row marks and the match's failure reason.

        Grabs are numbered ``n`` per side by time and listing order, surviving
        ends likewise by time, kind and listing order.  ``reason`` is the first
        quarantine reason of the match, null for an accepted match.
        """
        r = self.rules
        in_match = Window.partitionBy("match_id")
        # Pops lie before the ends of their instant, so that one sort serves all windows of a side.
        in_class, in_time = ["match_id", "side", "lane"], ["t_cs", "kind_rank", "seq", "player"]
        per_class = Window.partitionBy(*in_class).orderBy(*in_time)
        is_event = F.col("cls").isin(GRAB, END, OFFSIDE)
        is_end = F.col("cls") == END
        is_drop = F.col("kind_rank") == tl.KIND_RANK["drop"]
        is_return = F.col("kind_rank") == tl.KIND_RANK["return"]
        # The pop of the carrier's team at a return's instant, first by seq.
        pop = F.min("pop").over(Window.partitionBy(*in_class, "t_cs"))
        df = (self.base.withColumn("lane", F.when(F.col("cls") == POP, END).otherwise(F.col("cls")))
              .sortWithinPartitions(*in_class, *in_time)
              .withColumn("pop", pop)
              # From here on, pops only matter for a clock that can't be read.
              .where((F.col("cls") != POP) | F.col("t_cs").isNull())
              .withColumn("in_base", is_end & is_return & F.coalesce(F.col("pop.near"), F.lit(False)))
              .drop("pop"))
        df = df.withColumns({
            "first_is_return": is_end & (F.row_number().over(per_class) == 1) & is_return,
            "_nk": F.lead("kind_rank").over(per_class),
            "_nt": F.lead("t_cs").over(per_class),
        })
        # Pass 1: a drop immediately followed by a return at the same instant.
        same_instant = (is_end & is_drop & (F.col("_nk") == tl.KIND_RANK["return"])
                        & (F.col("_nt") == F.col("t_cs")))
        df = df.where(~F.coalesce(same_instant, F.lit(False))).drop("_nk", "_nt")
        # Pass 2 over the survivors: judge every adjacent pair first, then remove.
        df = df.withColumns({"_nt": F.lead("t_cs").over(per_class),
                             "_pt": F.lag("t_cs").over(per_class),
                             "_pk": F.lag("kind_rank").over(per_class)})
        earlier = is_drop & (F.col("_nt") - F.col("t_cs") < r.debounce_cs)
        later = (F.col("_pk") != tl.KIND_RANK["drop"]) & (F.col("t_cs") - F.col("_pt") < r.debounce_cs)
        df = df.where(~(is_end & (F.coalesce(earlier, F.lit(False))
                                  | F.coalesce(later, F.lit(False))))).drop("_nt", "_pt", "_pk")
        # Number grabs and surviving ends; count them per side.  No pass removes a row that
        # gives a match one of these flags.
        df = df.withColumn("n", F.row_number().over(per_class).cast("bigint"))
        blue, red = F.col("blue"), F.col("red")
        count = lambda side, cls: F.count_if(side & (F.col("cls") == cls)).over(in_match)
        df = df.withColumns({
            "bad_clock": F.max((F.col("cls") != JOIN) & F.col("t_cs").isNull()).over(in_match),
            "unknown_player": F.max(is_event & F.col("team").isNull()).over(in_match),
            "orphan_return": F.max("first_is_return").over(in_match),
            "_blue_starts": count(blue, GRAB), "_blue_ends": count(blue, END),
            "_red_starts": count(red, GRAB), "_red_ends": count(red, END),
        })
        unbalanced = lambda s: ~(F.col(f"_{s}_starts") - F.col(f"_{s}_ends")).isin(0, 1)
        df = df.withColumns({
            "starts": F.when(blue, F.col("_blue_starts")).when(red, F.col("_red_starts")),
            "ends": F.when(blue, F.col("_blue_ends")).when(red, F.col("_red_ends")),
            "dimension_mismatch": unbalanced("blue") | unbalanced("red"),
        })
        return (df.withColumn("reason", _first_true(FAILURE_ORDER))
                .drop("lane", "first_is_return", "_blue_starts", "_blue_ends", "_red_starts", "_red_ends"))

    @cached_property
    def cleaned_ends(self) -> DataFrame:
        """Surviving end events of matches with parseable clocks and joined actors."""
        return (self.frame.where((F.col("cls") == END) & ~F.col("bad_clock")
                                 & ~F.col("unknown_player"))
                .select("match_id", "side", "n", "t_cs", tl.kind_of_rank(F.col("kind_rank")).alias("kind"),
                        "player", "seq"))

    @cached_property
    def balance(self) -> DataFrame:
        """Per match and side: grabs, cleaned ends, and whether game end closes one."""
        rows = self.frame.where(F.col("cls").isin(GRAB, END) & ~F.col("bad_clock")
                                & ~F.col("unknown_player"))
        closed = F.col("ends") < F.col("starts")
        return (rows.groupBy("match_id", "side")
                .agg(F.max("starts").alias("starts"), F.max("ends").alias("ends"))
                .withColumn("closed", closed)
                .withColumn("balanced", F.col("starts")
                            == F.col("ends") + F.when(closed, 1).otherwise(0)))

    @cached_property
    def failures(self) -> DataFrame:
        """Eligible matches the analysis rejects, with the first reason that applies.

        A match with no timeline rows at all can still lack a flag tile, so the
        match context supplies that reason too.
        """
        from_rows = self.frame.groupBy("match_id").agg(F.max("reason").alias("_r"))
        no_flag = F.col("blue_x").isNull() | F.col("red_x").isNull()
        return (self.context.select("match_id", no_flag.alias("_missing"))
                .join(from_rows, "match_id", "left")
                .select("match_id", F.coalesce("_r", F.when(F.col("_missing"), "missing_flag"))
                        .alias("reason"))
                .where(F.col("reason").isNotNull()))

    # -- pairing --------------------------------------------------------------------------
    @cached_property
    def paired(self) -> DataFrame:
        """Possessions of every eligible match, plus one row per team join.

        Pairing is by position, not by carrier or time: one aggregate on
        ``(match_id, side, n)`` over grabs and ends.  The one grab a closed side
        has left over ends at the game's end, with no player.  Join rows (side
        null, ``n`` unique in the match) pass through the same aggregate as rows
        of their own, so later steps read joined players from this one frame
        instead of evaluating the analysis a second time.  What is neither leaves one row
        per match without ``n``, since it may be all that a rejected match has.
        """
        grab, end, join = (F.col("cls") == GRAB), (F.col("cls") == END), (F.col("cls") == JOIN)
        order = F.struct("seq", "label", tl.joined_team(F.col("label")).alias("team"))
        paired = (self.frame.withColumns({"side": F.when(grab | end, F.col("side")),
                                          "n": F.when(grab | end | join, F.col("n"))})
                  .groupBy("match_id", "side", "n")
                  .agg(F.max(F.when(grab, F.col("t_cs"))).alias("start_cs"),
                       F.max(F.when(grab, F.col("player"))).alias("carrier"),
                       F.max(F.when(end, F.col("t_cs"))).alias("_end_cs"),
                       F.max(F.when(end, F.col("kind_rank"))).alias("_end_rank"),
                       F.max(F.when(end, F.col("player"))).alias("end_player"),
                       F.max(F.when(end, F.col("in_base"))).alias("in_base"),
                       F.max(F.when(join, F.col("player"))).alias("joiner"),
                       F.max(F.when(join, order)).alias("join_order"),
                       F.max("reason").alias("reason"))
                  .join(self.context.select("match_id", *CONTEXT).hint("shuffle_hash"), "match_id"))
        is_join = F.col("joiner").isNotNull()
        end_cs = F.when(~is_join, F.coalesce("_end_cs", F.col("duration_s") * 100))
        end_kind = F.when(~is_join, F.coalesce(tl.kind_of_rank(F.col("_end_rank")), F.lit("game_end")))
        return (paired.withColumns({"is_join": is_join, "end_cs": end_cs, "end_kind": end_kind})
                .withColumn("hold_cs", F.abs(F.col("end_cs") - F.col("start_cs")))
                .drop("_end_cs", "_end_rank"))

    @cached_property
    def possessions(self) -> DataFrame:
        """The n-th grab of a side paired with its n-th end, for accepted matches."""
        return self.paired.where(F.col("n").isNotNull() & ~F.col("is_join") & F.col("reason").isNull())
