"""Properties of the match analysis on generated and reshuffled input.

* Random, tie-heavy matches give the same quarantine reasons, possessions and
  counters as the sequential model, whatever the mix of events.
* Results do not depend on the order of input rows or on how they are split
  into partitions.
"""

import collections
import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flagrun.operators import boxscore, credits
from flagrun.operators.possessions import MatchAnalysis
from flagrun.sources.tables import SCHEMAS, Tables
from matchbuilder import clock, grid
from possession_model import analyse

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)
FLAG_LABELS = ["Grab Opponent flag", "Drop Opponent flag", "Capture Opponent flag",
               "Grab Temporary flag", "Drop Temporary flag", "Capture Temporary flag", "Return"]
OTHER_LABELS = ["Pop", "Tag", "Powerup"]
# Made-up player names for generated matches, some of them awkward on purpose.
NAMES = ["Some Ball", "ann", "Bob", "ß-man", "ΣIGMA", "tab\tname", "x y", "NA", "zed"]


HOLDS = [0, 5, 10, 20, 24, 25, 150, 199, 200, 201, 299, 300, 499, 500, 1999, 2000, 2600]
GAPS = [0, 5, 24, 25, 100, 199, 200, 201, 900]


def _side_events(rnd, own, other):
    """Possessions of one side: grab, then a drop, capture or return, on tie-prone times."""
    out, t = [], rnd.choice([0, 50, 100])
    for i in range(rnd.randint(0, 8)):
        carrier = rnd.choice(own)
        out.append((t, rnd.choice(["Grab Opponent flag", "Grab Temporary flag"]), carrier))
        t += rnd.choice(HOLDS)
        end = rnd.random()
        if end < 0.35:
            out.append((t, "Capture Opponent flag", carrier))
        elif end < 0.6 and (i > 0 or rnd.random() < 0.2):
            # A side whose first end is a return is quarantined, so keep that rarer.
            out.append((t, "Return", rnd.choice(other)))
        elif end < 0.8:
            out.append((t, "Drop Opponent flag", carrier))
            if rnd.random() < 0.5:  # a return at the same instant or just after
                out.append((t + rnd.choice([0, 0, 3, 30]), "Return", rnd.choice(other)))
        else:
            out.append((t, "Drop Temporary flag", carrier))
            if rnd.random() < 0.3:  # a second end a few hundredths later
                out.append((t + rnd.choice([1, 10, 24]), rnd.choice(FLAG_LABELS[1:3]), carrier))
        t += rnd.choice(GAPS)
    if rnd.random() < 0.3:  # a possession still open at the end
        out.append((t, "Grab Opponent flag", rnd.choice(own)))
    return out


def _match(seed: int, match_id: int):
    """One generated match: possessions on a coarse clock so that ties are common."""
    rnd = random.Random(seed)
    players = rnd.sample(NAMES, rnd.randint(2, 6))
    red, blue = players[::2], players[1::2]
    teams = {p: "Red" for p in red} | {p: "Blue" for p in blue}
    if rnd.random() < 0.05:
        teams[players[0]] = "Green"
    events = [(rnd.randint(0, 50), f"Join team {teams[p]}", p) for p in players]
    if rnd.random() < 0.1:  # a switch: analysed on the first team, shown on the last
        events.append((rnd.randint(100, 3000), f"Join team {rnd.choice(['Red', 'Blue'])}",
                       players[-1]))
    events += _side_events(rnd, red, blue) + _side_events(rnd, blue, red)
    for _ in range(rnd.randint(0, 3)):
        events.append((rnd.randint(0, 3000), rnd.choice(OTHER_LABELS), rnd.choice(players)))
    if rnd.random() < 0.05:
        events.append((rnd.randint(0, 3000), rnd.choice(FLAG_LABELS), "ghost"))
    if rnd.random() < 0.05:
        events.append((rnd.randint(0, 3000), rnd.choice(FLAG_LABELS), rnd.choice(players)))
    # Listing order mostly follows time, with some events listed late.
    events.sort(key=lambda e: e[0] + (rnd.randint(0, 400) if rnd.random() < 0.1 else 0))
    flag_rows = []
    for seq, (t, label, p) in enumerate(events):
        text = "oops" if rnd.random() < 0.003 else clock(t / 100)
        flag_rows.append((match_id, seq, text, label, p))
    pops = []
    for t, label, p in events:
        if label == "Return" and rnd.random() < 0.8:
            carrier_team = "Blue" if teams.get(p) == "Red" else "Red"
            if rnd.random() < 0.1:
                carrier_team = teams.get(p, "Red")
            pops.append((t, rnd.randint(0, 840), rnd.randint(0, 200), rnd.choice(players),
                         carrier_team))
            if rnd.random() < 0.2:  # a second pop of that team at the same instant
                pops.append((t, rnd.randint(0, 840), rnd.randint(0, 200), rnd.choice(players),
                             carrier_team))
    splat_rows = [(match_id, seq, clock(t / 100), x, y, p, team)
                  for seq, (t, x, y, p, team) in enumerate(pops)]
    map_id = 2 if rnd.random() < 0.03 else 1
    duration = rnd.randint(20, 120)
    game = (match_id, map_id, 8.0, "", duration, "Red", "Blue", T0, T0)
    return game, flag_rows, splat_rows


def _tables(spark, seeds):
    games, flags, splats = [], [], []
    for i, seed in enumerate(seeds):
        g, f, s = _match(seed, 1000 + i)
        games.append(g)
        flags += f
        splats += s
    t = Tables(spark, "/nonexistent")
    t.games = spark.createDataFrame(games, SCHEMAS["games"])
    t.arenas = spark.createDataFrame(
        [(1, "Both Flags", grid()), (2, "No Red Flag", grid(red=None))], SCHEMAS["arenas"])
    t.flag_log = spark.createDataFrame(flags, SCHEMAS["flag_log"])
    t.splat_log = spark.createDataFrame(splats, SCHEMAS["splat_log"])
    return t, games, flags, splats


def _model(games, flags, splats):
    by_match_f, by_match_s = collections.defaultdict(set), collections.defaultdict(set)
    for r in flags:
        by_match_f[r[0]].add(r[1:])
    for r in splats:
        by_match_s[r[0]].add(r[1:])
    where = {1: {"blue": (2 * 40 + 20, 2 * 40 + 20), "red": (20 * 40 + 20, 2 * 40 + 20)},
             2: {"blue": (2 * 40 + 20, 2 * 40 + 20), "red": None}}
    return {g[0]: analyse(dict(red_name=g[5], blue_name=g[6], duration_s=g[4]),
                          by_match_f[g[0]], by_match_s[g[0]], where[g[1]]) for g in games}


# Each example is a whole Spark job, so examples are few and failures are not shrunk.
@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(st.integers(0, 2 ** 32 - 1), min_size=40, max_size=40, unique=True))
def test_generated_matches_equal_model(spark, seeds):
    t, games, flags, splats = _tables(spark, seeds)
    model = _model(games, flags, splats)
    assert sum(len(poss) for _, poss, _ in model.values()) >= 40
    a = MatchAnalysis(t)
    failures = {r["match_id"]: r["reason"] for r in a.failures.collect()}
    assert failures == {m: r for m, (r, _, _) in model.items() if r}
    got = collections.defaultdict(list)
    for r in a.possessions.collect():
        got[r["match_id"]].append((r["side"], r["n"], r["start_cs"], r["end_cs"], r["hold_cs"],
                                   r["carrier"], r["end_kind"], r["end_player"]))
    want = {m: sorted((p["side"], p["n"], p["start_cs"], p["end_cs"], p["hold_cs"], p["carrier"],
                       p["end_kind"], p["end_player"]) for p in poss)
            for m, (_, poss, _) in model.items() if poss}
    assert {m: sorted(v) for m, v in got.items()} == want
    counts = {(r["match_id"], r["player"]): {c: r[c] for c in credits.COUNTERS if r[c]}
              for r in credits.advanced_counters(a).collect()}
    expected = {(m, p): {k: v for k, v in cs.items() if v}
                for m, (_, _, by_player) in model.items() for p, cs in by_player.items()}
    for key, cs in expected.items():
        assert counts.get(key, {}) == cs, key
    assert all(counts[k] == expected.get(k, {}) for k in counts)
    for r in credits.advanced_counters(a).collect():
        assert r["good_handoffs"] <= r["handoffs"]


def _reshuffled(spark, folder, seed, parts):
    """The tables of ``folder`` with rows in a random order, split into ``parts`` partitions."""
    plain = Tables(spark, folder)
    t = Tables(spark, folder)
    for name in ("games", "arenas", "roster", "flag_log", "splat_log"):
        df = getattr(plain, name)
        setattr(t, name, df.orderBy(F.rand(seed)).repartition(parts))
    return t


@pytest.mark.parametrize("seed,parts", [(1, 3), (2, 7)])
def test_results_ignore_row_order_and_partitioning(spark, small_dir, seed, parts):
    base = MatchAnalysis(Tables(spark, small_dir))
    moved = MatchAnalysis(_reshuffled(spark, small_dir, seed, parts))
    for job in (boxscore.match_player_stats, lambda a: a.failures, lambda a: a.possessions):
        want = sorted(map(tuple, job(base).collect()), key=repr)
        got = sorted(map(tuple, job(moved).collect()), key=repr)
        assert got == want
