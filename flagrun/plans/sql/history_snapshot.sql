SELECT match_id, run_id, player, team, minutes, captures, map_name
FROM history_rows WHERE run_id <= (SELECT max(run_id) FROM history_rows)
