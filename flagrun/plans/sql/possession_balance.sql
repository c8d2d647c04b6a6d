WITH sides AS (
  SELECT match_id, side, count(*) FILTER (WHERE kind = 'grab') AS starts
  FROM routed_v WHERE side IS NOT NULL AND NOT bad_clock AND NOT unknown_player
  GROUP BY match_id, side
),
ends AS (SELECT match_id, side, count(*) AS ends FROM side_ends_v GROUP BY match_id, side)
SELECT s.match_id, s.side, s.starts, coalesce(e.ends, 0) AS ends,
       coalesce(e.ends, 0) < s.starts AS closed,
       s.starts = coalesce(e.ends, 0) + CASE WHEN coalesce(e.ends, 0) < s.starts THEN 1 ELSE 0 END AS balanced
FROM sides s LEFT JOIN ends e USING (match_id, side)
