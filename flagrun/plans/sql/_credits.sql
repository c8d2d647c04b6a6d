-- helper view: one row per credited play (match_id, player, counter) of accepted matches
WITH p AS (
  SELECT *,
         coalesce(lag(hold_cs) OVER w < 300 AND abs(start_cs - lag(end_cs) OVER w) < 200, false) AS handoff,
         lag(carrier) OVER w AS prev_carrier
  FROM possessions_v WINDOW w AS (PARTITION BY match_id, side ORDER BY n)
),
caps AS (SELECT * FROM possessions_v WHERE end_kind = 'capture'),
rets AS (SELECT * FROM possessions_v WHERE end_kind = 'return'),
key_credit AS (
  SELECT c.match_id, c.side, c.n, c.end_cs AS cap_cs,
         arg_max(r.end_player, (r.end_cs, r.n)) AS returner, max(r.end_cs) AS ret_cs
  FROM caps c JOIN rets r ON r.match_id = c.match_id AND r.side <> c.side AND r.end_cs <= c.end_cs
  GROUP BY c.match_id, c.side, c.n, c.end_cs
),
pops AS (
  SELECT match_id, team, t_cs, arg_min(x, seq) AS x, arg_min(y, seq) AS y
  FROM splat_points_v WHERE t_cs IS NOT NULL GROUP BY match_id, team, t_cs
),
base_credit AS (
  SELECT r.match_id, r.end_player,
         (s.x - f.x) * (s.x - f.x) + (s.y - f.y) * (s.y - f.y) <= 48400 AS in_base
  FROM rets r JOIN eligible_matches m USING (match_id)
       JOIN pops s ON s.match_id = r.match_id AND s.team = r.side AND s.t_cs = r.end_cs
       JOIN flag_tiles_v f ON f.map_id = m.map_id
         AND f.colour = CASE WHEN r.side = m.blue_name THEN 'red' ELSE 'blue' END
)
SELECT match_id, carrier AS player, 'long_holds' AS counter FROM p WHERE hold_cs >= 2000
UNION ALL SELECT match_id, carrier, 'flaccids' FROM p WHERE hold_cs < 200
UNION ALL SELECT match_id, end_player, 'quick_returns' FROM p WHERE hold_cs < 200 AND end_kind = 'return'
UNION ALL SELECT match_id, prev_carrier, 'handoffs' FROM p WHERE handoff
UNION ALL SELECT match_id, prev_carrier, 'good_handoffs' FROM p WHERE handoff AND hold_cs >= 500
UNION ALL SELECT match_id, end_player, 'captures_off_handoffs' FROM p WHERE handoff AND end_kind = 'capture'
UNION ALL SELECT match_id, returner, 'key_returns' FROM key_credit WHERE cap_cs - ret_cs < 300
UNION ALL SELECT match_id, end_player, 'returns_in_base' FROM base_credit WHERE in_base
