"""One match built on the thresholds, and one change per quarantine reason.

All names, times and positions are made up for the test.
"""

import pytest

from flagrun.operators import credits
from flagrun.operators.people import person_careers
from flagrun.operators.possessions import MatchAnalysis
from matchbuilder import tables

JOINS = [(0, "Join team Blue", "b1"), (0, "Join team Blue", "b2"),
         (0, "Join team Red", "r1"), (0, "Join team Red", "r2")]
EVENTS = [
    (1.00, "Grab Opponent flag", "b1"),
    (2.50, "Drop Opponent flag", "b1"), (2.50, "Return", "r1"),
    (3.00, "Grab Temporary flag", "b2"), (23.00, "Capture Opponent flag", "b2"),
    (97.00, "Grab Opponent flag", "b1"),
    (10.00, "Grab Opponent flag", "r2"),
    (23.00, "Drop Opponent flag", "r2"), (23.00, "Return", "b1"), (23.10, "Return", "b2"),
    (30.00, "Grab Opponent flag", "r1"), (32.00, "Drop Opponent flag", "r1"),
    (32.20, "Return", "b2"),
    (34.20, "Grab Opponent flag", "r2"), (36.20, "Drop Temporary flag", "r2"),
]
SPLATS = [(2.50, 600, 100, "b1", "Blue"), (23.00, 321, 100, "r2", "Red"),
          (32.00, 100, 100, "r1", "Red")]

EXPECTED = {
    "b1": dict(flaccids=1, handoffs=1, good_handoffs=1, key_returns=1),
    "b2": dict(long_holds=1, captures_off_handoffs=1),
    "r1": dict(quick_returns=1, returns_in_base=1),
    "r2": {},
}


def counters(spark, events=EVENTS, splats=SPLATS, **kw):
    a = MatchAnalysis(tables(spark, JOINS + events, splats, **kw))
    rows = credits.advanced_counters(a).collect()
    return a, {r["player"]: {c: r[c] for c in credits.COUNTERS} for r in rows}


def test_threshold_match(spark):
    a, got = counters(spark)
    assert a.failures.count() == 0
    want = {p: {c: EXPECTED[p].get(c, 0) for c in credits.COUNTERS} for p in EXPECTED}
    assert got == want


def test_possessions_pair_by_position(spark):
    a = MatchAnalysis(tables(spark, JOINS + EVENTS, SPLATS))
    rows = {(r["side"], r["n"]): r for r in a.possessions.collect()}
    assert rows[("Blue", 1)]["end_kind"] == "return" and rows[("Blue", 1)]["hold_cs"] == 150
    assert rows[("Blue", 2)]["hold_cs"] == 2000
    closing = rows[("Blue", 3)]
    assert (closing["end_kind"], closing["end_cs"], closing["end_player"]) == ("game_end", 10000, None)
    assert rows[("Red", 1)]["end_player"] == "b1"
    assert rows[("Red", 2)]["end_cs"] == 3220  # the drop at 32.00 was removed
    assert rows[("Red", 3)]["hold_cs"] == 200
    balance = {r["side"]: r for r in a.balance.collect()}
    assert balance["Blue"]["closed"] and balance["Blue"]["balanced"]
    assert not balance["Red"]["closed"]


def _replace(events, old, new):
    return [new if e == old else e for e in events]


@pytest.mark.parametrize("change,reason", [
    ("bad_clock", "bad_clock"),
    ("unjoined", "unknown_player"),
    ("orphan", "orphan_return"),
    ("extra_grab", "dimension_mismatch"),
    ("no_red_flag", "missing_flag"),
])
def test_each_failure_reason(spark, change, reason):
    from matchbuilder import grid
    joins, events, kw = JOINS, EVENTS, {}
    if change == "bad_clock":
        events = _replace(EVENTS, (30.00, "Grab Opponent flag", "r1"),
                          ("oops", "Grab Opponent flag", "r1"))
    elif change == "unjoined":
        joins = [j for j in JOINS if j[2] != "r2"]
    elif change == "orphan":
        events = [e for e in EVENTS if e != (2.50, "Drop Opponent flag", "b1")]
    elif change == "extra_grab":
        events = EVENTS + [(98.00, "Grab Opponent flag", "b2")]
    elif change == "no_red_flag":
        kw["tiles"] = grid(red=None)
    a = MatchAnalysis(tables(spark, joins + events, SPLATS, **kw))
    assert [(r["match_id"], r["reason"]) for r in a.failures.collect()] == [(1, reason)]
    assert a.possessions.count() == 0
    assert credits.advanced_counters(a).count() == 0


def test_bad_clock_on_a_pop_only(spark):
    a = MatchAnalysis(tables(spark, JOINS + EVENTS, SPLATS))
    t = a.t
    t.splat_log = t.splat_log.withColumn("clock", t.splat_log["clock"].substr(1, 0))
    a = MatchAnalysis(t)
    assert [r["reason"] for r in a.failures.collect()] == ["bad_clock"]


def test_third_team_events_are_ignored(spark):
    extra = [(0, "Join team Green", "g1"), (40.0, "Grab Opponent flag", "g1"),
             (41.0, "Return", "g1")]
    a, got = counters(spark, events=EVENTS + extra)
    assert a.failures.count() == 0
    assert got["g1"] == {c: 0 for c in credits.COUNTERS}


def test_names_chain_to_one_person(spark):
    """Made-up names: b and c share a page, c was renamed to d, and d never played."""
    played = spark.createDataFrame([("B ", True, 8.0), ("c", False, 4.5), ("e", True, 8.0), ("b", True, 1.0)],
                                   "player string, won boolean, minutes double")
    aliases = spark.createDataFrame([("c", "D"), ("a", "d")], "player string, new_name string")
    pages = spark.createDataFrame([("b", "u"), ("C", "u"), ("e", ""), ("a", "")], "player string, url string")
    got = {tuple(r) for r in person_careers(played, aliases, pages).collect()}
    assert got == {("b", 2, 3, 2, 2 / 3, 13.5), ("e", 1, 1, 1, 1.0, 8.0)}
