"""A plain-Python, one-match-at-a-time model of the possession rules.

It walks each match's events in order with lists, the way the rules are
stated, and serves as the brute-force check of the Spark windows.
"""

from __future__ import annotations

import re
from collections import defaultdict

CLOCK = re.compile(r"^([0-9]+):([0-9]{2})(?:\.([0-9]{1,2}))?$")
KINDS = {"Grab Opponent flag": "grab", "Grab Temporary flag": "grab",
         "Drop Opponent flag": "drop", "Drop Temporary flag": "drop",
         "Capture Opponent flag": "capture", "Capture Temporary flag": "capture",
         "Return": "return"}
RANK = {"capture": 0, "drop": 1, "grab": 2, "return": 3}


def clock_cs(text):
    m = CLOCK.match(text or "")
    if not m:
        return None
    frac = m.group(3) or ""
    f = 0 if not frac else (int(frac) * 10 if len(frac) == 1 else int(frac))
    return int(m.group(1)) * 6000 + int(m.group(2)) * 100 + f


def analyse(match, flag_rows, splat_rows, flags):
    """Return (reason, possessions, counters) for one match.

    match: dict with red_name, blue_name, duration_s; flag_rows / splat_rows:
    distinct tuples (seq, clock, label, player) / (seq, clock, x, y, player, team);
    flags: {'blue': (x, y) or None, 'red': ...}.
    """
    joins = sorted((seq, label, player) for seq, _, label, player in flag_rows
                   if "Join team" in label)
    first_team = {}
    for seq, label, player in joins:
        first_team.setdefault(player, label.split()[-1])
    events = []
    for seq, clock, label, player in flag_rows:
        if label in KINDS:
            events.append((clock_cs(clock), KINDS[label], seq, player,
                           first_team.get(player)))
    pops = [(clock_cs(c), seq, x, y, team) for seq, c, x, y, _, team in splat_rows]
    if any(e[0] is None for e in events) or any(p[0] is None for p in pops):
        return "bad_clock", [], {}
    if any(e[4] is None for e in events):
        return "unknown_player", [], {}
    red, blue = match["red_name"], match["blue_name"]
    starts, ends = defaultdict(list), defaultdict(list)
    for e in sorted(events, key=lambda e: (e[0], RANK[e[1]], e[2], e[3])):
        t, kind, seq, player, team = e
        if kind == "return":
            side = blue if team == red else red if team == blue else None
        else:
            side = blue if team == blue else red if team == red else None
        if side is None:
            continue
        (starts if kind == "grab" else ends)[side].append(e)
    reason = None
    cleaned = {}
    for side, lst in ends.items():
        if lst and lst[0][1] == "return" and reason is None:
            reason = "orphan_return"
        survivors = []
        for i, e in enumerate(lst):
            nxt = lst[i + 1] if i + 1 < len(lst) else None
            if e[1] == "drop" and nxt and nxt[1] == "return" and nxt[0] == e[0]:
                continue
            survivors.append(e)
        drop = set()
        for i in range(1, len(survivors)):
            if survivors[i][0] - survivors[i - 1][0] < 25:
                drop.add(i - 1 if survivors[i - 1][1] == "drop" else i)
        cleaned[side] = [e for i, e in enumerate(survivors) if i not in drop]
    for side in set(starts) | set(cleaned):
        s, e = starts.get(side, []), cleaned.get(side, [])
        if len(e) < len(s):
            e = e + [(match["duration_s"] * 100, "game_end", None, None, None)]
            cleaned[side] = e
        if len(e) != len(s) and reason is None:
            reason = "dimension_mismatch"
    if reason is None and (flags.get("blue") is None or flags.get("red") is None):
        reason = "missing_flag"
    if reason:
        return reason, [], {}
    poss = []
    for side in starts:
        for n, (s, e) in enumerate(zip(sorted(starts[side], key=lambda e: (e[0], e[2], e[3])),
                                       cleaned[side]), start=1):
            poss.append(dict(side=side, n=n, start_cs=s[0], end_cs=e[0], hold_cs=abs(e[0] - s[0]),
                             carrier=s[3], end_kind=e[1], end_player=e[3]))
    counters = defaultdict(lambda: defaultdict(int))
    by_side = defaultdict(list)
    for p in poss:
        by_side[p["side"]].append(p)
    for side, lst in by_side.items():
        lst.sort(key=lambda p: p["n"])
        other = red if side == blue else blue
        for i, p in enumerate(lst):
            if p["hold_cs"] >= 2000:
                counters[p["carrier"]]["long_holds"] += 1
            if p["hold_cs"] < 200:
                counters[p["carrier"]]["flaccids"] += 1
                if p["end_kind"] == "return":
                    counters[p["end_player"]]["quick_returns"] += 1
            if i > 0:
                q = lst[i - 1]
                if q["hold_cs"] < 300 and abs(p["start_cs"] - q["end_cs"]) < 200:
                    counters[q["carrier"]]["handoffs"] += 1
                    if p["hold_cs"] >= 500:
                        counters[q["carrier"]]["good_handoffs"] += 1
                    if p["end_kind"] == "capture":
                        counters[p["end_player"]]["captures_off_handoffs"] += 1
            if p["end_kind"] == "capture":
                rets = [r for r in by_side.get(other, [])
                        if r["end_kind"] == "return" and r["end_cs"] <= p["end_cs"]]
                if rets:
                    best = max(rets, key=lambda r: (r["end_cs"], r["n"]))
                    if p["end_cs"] - best["end_cs"] < 300:
                        counters[best["end_player"]]["key_returns"] += 1
            if p["end_kind"] == "return":
                hits = sorted((s for s in pops if s[0] == p["end_cs"] and s[4] == side),
                              key=lambda s: s[1])
                if hits:
                    fx, fy = flags["red"] if side == blue else flags["blue"]
                    dx, dy = hits[0][2] - fx, hits[0][3] - fy
                    if dx * dx + dy * dy <= 220 * 220:
                        counters[p["end_player"]]["returns_in_base"] += 1
    return None, poss, counters
