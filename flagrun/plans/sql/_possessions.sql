-- helper view: possessions of accepted matches; the n-th grab of a side (by time, then
-- listing order) paired with its n-th cleaned end, a side with one end fewer than grabs
-- closed at game end
WITH grabs AS (
  SELECT match_id, side, t_cs, player,
         row_number() OVER (PARTITION BY match_id, side ORDER BY t_cs, seq, player) AS n
  FROM routed_v
  WHERE kind = 'grab' AND side IS NOT NULL
    AND match_id NOT IN (SELECT match_id FROM failures_v)
),
ends AS (
  SELECT match_id, side, n, t_cs, kind, player FROM side_ends_v
  WHERE match_id NOT IN (SELECT match_id FROM failures_v)
)
SELECT g.match_id, g.side, g.n, g.t_cs AS start_cs,
       coalesce(e.t_cs, m.duration_s * 100) AS end_cs,
       abs(coalesce(e.t_cs, m.duration_s * 100) - g.t_cs) AS hold_cs,
       g.player AS carrier, coalesce(e.kind, 'game_end') AS end_kind, e.player AS end_player
FROM grabs g JOIN eligible_matches m USING (match_id)
     LEFT JOIN ends e USING (match_id, side, n)
