-- helper view: flag events of eligible matches routed to the side whose possession they
-- start or end; grabs, drops and captures go to the actor's side, returns to the other
-- side; a third team's events are dropped.  Also carries the match's quarantine flags
-- for an unparsable clock (on a flag event or a pop) and an actor who never joined.
WITH bad AS (
  SELECT match_id, bool_or(t_cs IS NULL) AS bad_clock, bool_or(team IS NULL) AS unknown_player
  FROM (SELECT match_id, t_cs, team FROM flag_events_v
        UNION ALL SELECT match_id, t_cs, 'pop' FROM splat_points_v)
  GROUP BY match_id
)
SELECT e.match_id, e.seq, e.kind, e.t_cs, e.player, e.team,
       CASE WHEN e.kind = 'return' THEN
              CASE WHEN e.team = m.red_name THEN m.blue_name WHEN e.team = m.blue_name THEN m.red_name END
            ELSE CASE WHEN e.team = m.blue_name THEN m.blue_name WHEN e.team = m.red_name THEN m.red_name END
       END AS side,
       CASE e.kind WHEN 'capture' THEN 0 WHEN 'drop' THEN 1 WHEN 'grab' THEN 2 ELSE 3 END AS kind_rank,
       coalesce(b.bad_clock, false) AS bad_clock, coalesce(b.unknown_player, false) AS unknown_player
FROM flag_events_v e JOIN eligible_matches m USING (match_id) LEFT JOIN bad b USING (match_id)
