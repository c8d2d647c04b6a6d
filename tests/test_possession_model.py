"""The Spark possession analysis equals a sequential model, match by match."""

import collections

import duckdb
import pytest

from flagrun.operators import credits
from flagrun.operators.possessions import MatchAnalysis
from flagrun.sources.tables import Tables
from possession_model import analyse


def model_results(folder):
    con = duckdb.connect()
    games = con.sql(f"""
        SELECT match_id, arg_max(map_id, landed_at), arg_max(time_limit, landed_at),
               arg_max(group_id, landed_at), arg_max(duration_s, landed_at),
               arg_max(red_name, landed_at), arg_max(blue_name, landed_at)
        FROM '{folder}/games.parquet' GROUP BY match_id""").fetchall()
    arenas = {r[0]: r[1] for r in con.sql(
        f"SELECT map_id, tiles FROM '{folder}/arenas.parquet'").fetchall()}
    flags, pops = collections.defaultdict(list), collections.defaultdict(list)
    for r in con.sql(f"SELECT DISTINCT * FROM '{folder}/flag_log.parquet'").fetchall():
        flags[r[0]].append(r[1:])
    for r in con.sql(f"SELECT DISTINCT * FROM '{folder}/splat_log.parquet'").fetchall():
        pops[r[0]].append(r[1:])
    out = {}
    for mid, map_id, limit, group, duration, red, blue in games:
        tiles = arenas.get(map_id)
        if limit != 8.0 or group not in (None, "") or not tiles:
            continue
        where = {}
        for code, colour in ((40, "blue"), (30, "red")):
            cells = [(i, j) for i, row in enumerate(tiles) for j, v in enumerate(row) if v == code]
            where[colour] = (cells[-1][1] * 40 + 20, cells[-1][0] * 40 + 20) if cells else None
        out[mid] = analyse(dict(red_name=red, blue_name=blue, duration_s=duration),
                           flags[mid], pops[mid], where)
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_model(spark, request, which):
    folder = request.getfixturevalue(which)
    model = model_results(folder)
    a = MatchAnalysis(Tables(spark, folder))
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
                for m, (_, _, cs_by) in model.items() for p, cs in cs_by.items()}
    for key, cs in expected.items():
        assert counts.get(key, {}) == cs, key
    assert all(counts[k] == expected.get(k, {}) for k in counts)
