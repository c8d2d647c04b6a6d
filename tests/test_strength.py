"""Ratings fit the results: each strength is what the player won beyond what all strengths predict."""

import math
from collections import defaultdict

import pytest

from flagrun.operators import history
from flagrun.operators.strength import player_strength
from flagrun.sources.tables import SCHEMAS, Tables


def outcomes(tables):
    return history.outcomes(history.clean_history(tables.history_rows))


def check(rows, strengths, within):
    """Wins minus expected wins, in plain Python; red's advantage is found by bisection."""
    teams, won = defaultdict(lambda: defaultdict(set)), {}
    for r in rows:
        teams[r.match_id][r.team_key].add(r.player.strip().lower())
        won[r.match_id] = r.winner == "red"
    played = {m: (t["red"] - t["blue"], t["blue"] - t["red"]) for m, t in teams.items() if set(t) == {"red", "blue"}}
    gap = {m: sum(strengths[p] for p in red) - sum(strengths[p] for p in blue) for m, (red, blue) in played.items()}
    chance = lambda m, b: 1 / (1 + math.exp(-gap[m] - b))
    low, high = -20.0, 20.0
    for _ in range(60):
        b = (low + high) / 2
        low, high = (low, b) if sum(chance(m, b) - won[m] for m in played) + b > 0 else (b, high)
    left = defaultdict(float)
    for m, (red, blue) in played.items():
        for p in red:
            left[p] += won[m] - chance(m, b)
        for p in blue:
            left[p] -= won[m] - chance(m, b)
    assert played
    assert all(abs(left[p] - s) < within for p, s in strengths.items())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_strength_is_wins_beyond_expectation(spark, request, which):
    rows = outcomes(Tables(spark, request.getfixturevalue(which)))
    found = player_strength(rows).collect()
    assert len({r.player_key for r in found}) == len(found)
    check(rows.collect(), {r.player_key: r.strength for r in found}, 0.01)


def test_made_up_league(spark):
    # Invented results: Ann always wins, whoever is with her; Eve is on both teams.
    names = ["Ann", "bob", "cid", "dora"]
    rows = []
    for match in range(12):
        mate = names[1 + match % 3]
        others = [n for n in names if n not in ("Ann", mate)]
        for team, players, captures in (("Red", ["Ann", mate, "eve"], 3), ("blue ", [*others, " EVE"], 0)):
            rows += [(match, 1, p, team, 9.0, captures) for p in players]
    df = spark.createDataFrame(rows, "match_id long, run_id long, player string, team string, minutes double, captures long")
    for field in SCHEMAS["history_rows"]:
        if field.name not in df.columns:
            df = df.selectExpr("*", f"cast(null as {field.dataType.simpleString()}) {field.name}")
    rated = {r.player_key: r for r in player_strength(history.outcomes(history.clean_history(df))).collect()}
    assert rated["eve"].rating == 1500 and rated["eve"].matches == 12
    assert rated["ann"].rating > 1600 > 1500 > max(rated[n].rating for n in names[1:])


def test_no_matches(spark, small_dir):
    assert player_strength(outcomes(Tables(spark, small_dir)).where("false")).count() == 0
