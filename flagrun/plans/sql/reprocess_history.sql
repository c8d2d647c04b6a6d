WITH recomputed AS (
  SELECT s.*, coalesce(m.map_name, 'Unknown Map') AS map_name FROM match_stats_v s JOIN eligible_matches m USING (match_id)
  WHERE s.match_id IN (SELECT match_id FROM history_rows)
),
whole AS (
  SELECT * EXCLUDE (run_id), false AS reprocessed FROM history_rows
  WHERE match_id IS NULL OR match_id NOT IN (SELECT match_id FROM recomputed)
)
SELECT * FROM whole
UNION ALL BY NAME
SELECT match_id, player, team, minutes, cd, captures, grabs, hold, drops, pops, returns, tags, prevent, pups,
       pups_available, block, button, support, hold_against, ndpops, nrtags, kf, long_holds, flaccids, handoffs,
       good_handoffs, captures_off_handoffs, quick_returns, key_returns, returns_in_base, map_name, true AS reprocessed
FROM recomputed
