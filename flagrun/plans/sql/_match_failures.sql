-- helper view: eligible matches the possession analysis rejects, with the first reason
-- that applies: bad clock, unknown player, a side whose first end is a return, a side
-- whose grabs and ends still differ after closing at game end, a map lacking a flag tile
WITH m AS (
  SELECT match_id, bool_or(t_cs IS NULL) AS bad_clock, bool_or(team IS NULL) AS unknown_player
  FROM (SELECT match_id, t_cs, team FROM flag_events_v
        UNION ALL SELECT match_id, t_cs, 'pop' FROM splat_points_v)
  GROUP BY match_id
),
sides AS (
  SELECT match_id, side, count(*) FILTER (WHERE kind = 'grab') AS starts
  FROM routed_v WHERE side IS NOT NULL AND NOT bad_clock AND NOT unknown_player
  GROUP BY match_id, side
),
side_ends AS (
  SELECT match_id, side, count(*) AS ends, bool_or(first_is_return) AS orphan
  FROM side_ends_v GROUP BY match_id, side
),
per_match AS (
  SELECT s.match_id,
         bool_or(coalesce(e.orphan, false)) AS orphan_return,
         bool_or(s.starts <> coalesce(e.ends, 0) AND s.starts <> coalesce(e.ends, 0) + 1) AS dimension_mismatch
  FROM sides s LEFT JOIN side_ends e USING (match_id, side) GROUP BY s.match_id
),
flags AS (
  SELECT map_id, count(DISTINCT colour) = 2 AS both_flags FROM flag_tiles_v GROUP BY map_id
)
SELECT match_id, reason FROM (
  SELECT em.match_id,
         CASE WHEN coalesce(m.bad_clock, false) THEN 'bad_clock'
              WHEN coalesce(m.unknown_player, false) THEN 'unknown_player'
              WHEN coalesce(p.orphan_return, false) THEN 'orphan_return'
              WHEN coalesce(p.dimension_mismatch, false) THEN 'dimension_mismatch'
              WHEN NOT coalesce(f.both_flags, false) THEN 'missing_flag' END AS reason
  FROM eligible_matches em LEFT JOIN m USING (match_id) LEFT JOIN per_match p USING (match_id)
       LEFT JOIN flags f USING (map_id))
WHERE reason IS NOT NULL
