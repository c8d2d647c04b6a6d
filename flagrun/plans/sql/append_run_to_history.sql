WITH newest AS (SELECT max(run_id) AS r FROM history_rows),
earlier AS (SELECT * FROM history_rows WHERE run_id <> (SELECT r FROM newest))
SELECT match_id, run_id, player, team, minutes, captures, grabs, map_name FROM earlier
UNION ALL
SELECT match_id, run_id, player, team, minutes, captures, grabs, map_name
FROM history_rows h
WHERE run_id = (SELECT r FROM newest) AND match_id NOT IN (SELECT match_id FROM earlier WHERE match_id IS NOT NULL)
